"""Top products by click count in each sales area."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from clickloom.jobs.commerce.parameters import TaskParameters
from clickloom.jobs.commerce.products import with_seller_type
from clickloom.jobs.commerce.sessions import NO_CLICK, filter_by_date_range
from clickloom.operators.ranking import top_n_per_group
from clickloom.sources.tables import from_rows

# City lookup rows: (city_id, city_name, area).
CITIES = (
    (0, "city0", "North"),
    (1, "city1", "East"),
    (2, "city2", "East"),
    (3, "city3", "South"),
    (4, "city4", "South"),
    (5, "city5", "Central"),
    (6, "city6", "Central"),
    (7, "city7", "Northwest"),
    (8, "city8", "Southwest"),
    (9, "city9", "Northeast"),
)
# Maps each sales area to its level. Unlisted areas fall back to DEFAULT_AREA_LEVEL.
AREA_LEVELS = {
    "North": "A_Level",
    "East": "A_Level",
    "Central": "B_Level",
    "South": "B_Level",
    "Southwest": "C_Level",
    "Northwest": "C_Level",
}
DEFAULT_AREA_LEVEL = "D_Level"


def rank_area_products(
    actions: DataFrame,
    products: DataFrame,
    parameters: TaskParameters,
    cities: Sequence[tuple[int, str, str]] = CITIES,
    area_levels: Mapping[str, str] = AREA_LEVELS,
    top_n: int = 3,
) -> DataFrame:
    """Return the most clicked known products per area, with their seller type and the cities the clicks came from."""
    city_lookup = from_rows(
        actions.sparkSession, cities, "city_id bigint, city_name string, area string"
    )
    clicks = (
        filter_by_date_range(actions, parameters)
        .filter(col("click_product_id") != NO_CLICK)
        .groupBy("city_id", col("click_product_id").alias("product_id"))
        .count()
        .join(products.select("product_id"), "product_id", "left_semi")
        # Safe to broadcast: the lookup is built from an in-memory list of known size.
        .join(broadcast(city_lookup), "city_id")
    )
    city_info = struct("city_id", concat_ws(":", "city_id", "city_name").alias("info"))
    totals = clicks.groupBy("area", "product_id").agg(
        F.sum("count").alias("n_clicks"),
        array_join(sort_array(collect_list(city_info))["info"], ",").alias(
            "city_infos"
        ),
    )
    top_products = top_n_per_group(
        totals, ["area"], [-col("n_clicks"), "product_id"], top_n
    )
    level = coalesce(
        *(when(col("area") == area, name) for area, name in area_levels.items()),
        lit(DEFAULT_AREA_LEVEL)
    )
    # Join names and JSON only for the top products. With at most ``top_n`` per listed area, they are safe to broadcast.
    enriched = with_seller_type(
        broadcast(top_products).join(products, "product_id"), "product_status"
    )
    return enriched.withColumn("area_level", level).select(
        "area",
        "place",
        "area_level",
        "product_id",
        "n_clicks",
        "city_infos",
        "product_name",
        "product_status",
    )
