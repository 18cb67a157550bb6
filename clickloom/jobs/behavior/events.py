"""Filtering, exporting and deduplicating behaviour events."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickloom.functions.columns import all_not_null
from clickloom.session import bind_to_session
from clickloom.sources.tables import from_rows

VIEW = "pv"
CART = "cart"
BUY = "buy"

EVENT_SCHEMA = (
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint"
)


def is_behavior(behavior: str) -> Column:
    return col("behavior") == behavior


def select_events(events: DataFrame, behavior: str, *columns: str) -> DataFrame:
    """Filter events by behaviour and select ``columns``, dropping rows where any is null. Supports streaming."""
    return events.filter(is_behavior(behavior) & all_not_null(*columns)).select(
        *columns
    )


def export_purchases(events: DataFrame, path: str, initial_count: int = 0) -> DataFrame:
    """Write complete purchase records as Parquet and return one row of metrics collected in the same pass.

    ``folded_count`` is ``initial_count`` plus the number of exported rows.
    """
    is_complete = all_not_null("user_id", "item_id", "ts")
    should_export = is_complete & is_behavior(BUY)
    metrics = {
        "n_rows": count("*"),
        "n_incomplete": count_if(~is_complete),
        "n_exported": count_if(should_export),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "folded_count": count_if(should_export) + initial_count,
    }
    # Use a separate session: in Spark 4.1, one that has run an observation cannot score with newly trained models.
    isolated_events = bind_to_session(events, events.sparkSession.newSession())
    # Collect metrics in the write stage, where Spark counts each partition once even if a task is retried.
    observation = Observation()
    observed_events = isolated_events.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_events.filter(should_export).write.parquet(path)
    schema = ", ".join(f"{name} bigint" for name in metrics)
    return from_rows(
        events.sparkSession, [[observation.get[name] for name in metrics]], schema
    )


def write_snapshot(events: DataFrame, path: str) -> None:
    """Deduplicate events, ignoring ``seq``, and write them as Parquet."""
    events.select(
        "user_id", "item_id", "category_id", "behavior", "ts"
    ).distinct().write.parquet(path)


def summarize_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Count events, distinct users and distinct user-item pairs per behaviour in a stored snapshot."""
    # Aggregating in stages reads each row once; two distinct counts in one aggregate would triple the rows.
    pair_counts = (
        spark.read.schema(EVENT_SCHEMA)
        .parquet(path)
        .groupBy("behavior", "user_id", "item_id")
        .count()
    )
    user_counts = pair_counts.groupBy("behavior", "user_id").agg(
        F.sum("count").alias("n_events"),
        count_if(all_not_null("user_id", "item_id")).alias("n_pairs"),
    )
    return user_counts.groupBy("behavior").agg(
        F.sum("n_events").alias("n_events"),
        count("user_id").alias("n_users"),
        F.sum("n_pairs").alias("n_pairs"),
    )
