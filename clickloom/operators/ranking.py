"""Top-N, deduplication and row indexing. ``order`` lists ascending sort expressions; negate one for descending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from clickloom.operators.ordered import Order, with_row_number


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return at most the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For small ``n``, Spark applies the group limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    Above that threshold, large groups are split into chunks.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_row_number(df, keys, order, "place")
    return ranked.filter(col("place") <= n).withColumn(
        "place", col("place").cast("int")
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows with a leading 1-based ``place`` column. Each task emits at most ``k`` rows."""
    entry = struct(struct(*order).alias("sort_key"), struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    ranked = top_entries.select(posexplode("entries").alias("position", "entry"))
    return ranked.select((col("position") + 1).alias("place"), "entry.row.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the last row per key by ``order``. Partial aggregation keeps one row per key in each task."""
    latest = max_by(struct(*df.columns), struct(*order))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select("_latest.*")


def with_index(df: DataFrame, order: Order, name: str = "idx") -> DataFrame:
    """Add a consecutive 0-based row index, computed in parallel."""
    return with_row_number(df, [], order, name, first=0)


def zip_rows(
    left: DataFrame, left_order: Order, right: DataFrame, right_order: Order
) -> DataFrame:
    """Join two DataFrames on their 0-based row index ``idx``, truncating to the shorter one."""
    return with_index(left, left_order).join(with_index(right, right_order), "idx")
