"""Parse and aggregate the multi-site visit log: ``date,ip,user,region,site,action``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr

from clickloom.functions.columns import explode_rows
from clickloom.operators.ranking import top_n_per_group
from clickloom.sources.files import split_fields

VISIT_FIELDS = ("visit_date", "ip", "visitor", "region", "site", "action")


def parse_visits(
    lines: DataFrame,
    separator: str = ",",
    field_names: Sequence[str | None] = VISIT_FIELDS,
) -> DataFrame:
    """Split lines into the string columns in ``field_names``, dropping lines with too few fields or no site."""
    fields = split_fields(lines, separator, field_names)
    return fields.filter(f"n_fields >= {len(field_names)} AND site <> ''").drop(
        "n_fields"
    )


def count_site_traffic(visits: DataFrame, region: str) -> DataFrame:
    """Count each site's page views and exact unique visitors: by IP, by user, and by IP within ``region``."""
    # Explode each visit into an IP row and a user row. Three distinct counts would expand it to four rows.
    identities = [
        (True, col("ip"), col("region") == region),
        (False, col("visitor"), False),
    ]
    views_per_identity = (
        visits.select(
            "site", explode_rows(["is_ip", "identity", "in_region"], identities)
        )
        .groupBy("site", "is_ip", "identity")
        .agg(count("*").alias("views"), bool_or("in_region").alias("in_region"))
    )
    return views_per_identity.groupBy("site").agg(
        expr("sum(views) FILTER (WHERE is_ip) AS pv"),
        expr("count_if(identity <> '' AND is_ip) AS uv_ips"),
        expr("count_if(identity <> '' AND NOT is_ip) AS uv_users"),
        expr("count_if(identity <> '' AND in_region) AS uv_region_ips"),
    )


def rank_values_per_site(visits: DataFrame, field: str, top_n: int = 3) -> DataFrame:
    """Return each site's top non-empty values of ``field`` by visit count, as ``site, place, field, visits``."""
    counts = (
        visits.filter(col(field) != "")
        .groupBy("site", field)
        .agg(count("*").alias("visits"))
    )
    ranked = top_n_per_group(counts, ["site"], [-col("visits"), field], top_n)
    return ranked.select("site", "place", field, "visits")
