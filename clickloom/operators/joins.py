"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    sequence,
    shiftright,
    when,
)

from clickloom.functions.columns import all_of, explode_rows, all_not_null
from clickloom.functions.times import floor_div
from clickloom.operators.bundles import bundle_rows, unbundle_rows
from clickloom.plans.scratch import materialize

MAX_BROADCAST_KEYS = 100_000
_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if it is small, and otherwise splits hot keys across tasks. This skew join
    optimization applies only if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning, which rules out a plain join next to an aggregate on the same key. Null-safe keys are
    partitioned differently from plain keys, so both conditions always hold here.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    tolerance: int,
    how: str = "inner",
) -> DataFrame:
    """Join rows with the same ``key`` whose ``time_cols`` (left, right) differ by at most ``tolerance``.

    Only a key's distinct timestamps are compared, and the rows are then attached with equi-joins. The cost is thus
    proportional to input and output size, even if many rows on both sides fall just outside the tolerance. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``key`` must be the only column the two sides share.
    """
    left_keys, right_keys = ([key, time_col] for time_col in time_cols)
    right = right.filter(all_not_null(*right_keys))
    right_times_df = right.select(*right_keys).distinct()
    if how in ("left_semi", "left_anti"):
        return _time_bucket_join(left, right_times_df, key, time_cols, tolerance, how)
    if how not in ("inner", "left"):
        raise ValueError(
            f"cannot keep unmatched right rows in a {how!r} join; swap the sides"
        )
    matches_df = _time_bucket_join(
        left.select(*left_keys).distinct(), right_times_df, key, time_cols, tolerance
    )
    return join_lookup(
        join_lookup(left, matches_df, left_keys, how), right, right_keys, how
    )


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    tolerance: int,
    condition: Column,
) -> DataFrame:
    """Run an inner :func:`interval_join` as a single streaming-compatible join, filtering pairs by ``condition``.

    Timestamps are bucketed. Each left row is held in state once, under its own bucket, and each right row under the one
    or two buckets its tolerance range overlaps. Rows with the same key and time are bundled first, so large groups just
    outside the tolerance are not compared row by row.
    """
    left_time, right_time = map(col, time_cols)
    bucket_bits = (4 * tolerance).bit_length()
    first = shiftright(right_time - tolerance, bucket_bits)
    last = shiftright(right_time + tolerance, bucket_bits)
    buckets = explode_rows(["_span"], [(first,), (when(first < last, last),)])
    left_bundles_df = _bundle_by_key_and_time(
        left, key, time_cols[0], "_left_rows"
    ).withColumn("_span", shiftright(left_time, bucket_bits))
    right_bundles_df = (
        _bundle_by_key_and_time(right, key, time_cols[1], "_right_rows")
        .select("*", buckets)
        .filter(isnotnull("_span"))
    )
    aliases = {name: f"_right{name}" for name in (key, "_span")}
    keys_match = all_of(col(name) == col(alias) for name, alias in aliases.items())
    matches_df = left_bundles_df.join(
        right_bundles_df.withColumnsRenamed(aliases),
        keys_match & (F.abs(right_time - left_time) <= tolerance),
    )
    # Spark pushes event-time predicates down into the join, which needs them to evict old state.
    pairs_df = unbundle_rows(
        unbundle_rows(matches_df, "_left_rows"), "_right_rows"
    ).filter(condition)
    return pairs_df.select(*left.columns, *right.drop(key).columns)


def _bundle_by_key_and_time(
    df: DataFrame, key: str, time_col: str, bundle_col: str
) -> DataFrame:
    """Bundle rows by key and time, keeping watermarked columns at the top level so the join can use them."""
    watermark_cols = [
        field.name
        for field in df.drop(key, time_col).schema
        if _WATERMARK_METADATA_KEY in field.metadata
    ]
    return bundle_rows(df, [key, time_col, *watermark_cols], bundle_col)


def _time_bucket_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    tolerance: int,
    how: str = "inner",
) -> DataFrame:
    """Join on the key and a time bucket, so each row is compared only with rows close in time."""
    left_time, right_time = map(col, time_cols)
    width = 4 * tolerance + 1
    buckets = sequence(
        floor_div(right_time - tolerance, width),
        floor_div(right_time + tolerance, width),
    )
    candidates_df = right.withColumnRenamed(key, "_right_key").withColumn(
        "_right_slice", explode(buckets)
    )
    conditions = [
        col(key) == col("_right_key"),
        col("_slice") == col("_right_slice"),
        F.abs(right_time - left_time) <= tolerance,
    ]
    joined_df = left.withColumn("_slice", floor_div(left_time, width)).join(
        candidates_df, all_of(conditions), how
    )
    return joined_df.drop("_slice", "_right_key", "_right_slice")
