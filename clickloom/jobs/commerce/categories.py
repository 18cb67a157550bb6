"""Top categories and the sessions with the most clicks in each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from clickloom.operators.joins import broadcast_if_small, join_lookup
from clickloom.operators.ranking import top_k, top_n_per_group

_COUNT_COLUMNS = ("n_clicks", "n_orders", "n_pays")


def aggregate_category_activity(
    aggregated_facts: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return ``session_id, category_id, n_clicks, n_orders, n_pays`` from the given sessions' aggregated facts."""
    counts = aggregated_facts.filter(isnotnull("category_id")).select(
        "session_id", "category_id", *_COUNT_COLUMNS
    )
    return join_lookup(
        counts, sessions.select("session_id"), ["session_id"], "left_semi"
    )


def rank_categories(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top categories by clicks, breaking ties by orders, then payments, then ID."""
    totals = activity.groupBy("category_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return top_k(
        totals, [*(-col(name) for name in _COUNT_COLUMNS), "category_id"], top_n
    )


def rank_category_sessions(
    activity: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top sessions by click count for each of the given categories."""
    category_ids = broadcast_if_small(categories.select("category_id"))
    clicks = join_lookup(
        activity.filter("n_clicks > 0"), category_ids, ["category_id"], "left_semi"
    )
    totals = clicks.groupBy("category_id", "session_id").agg(
        F.sum("n_clicks").alias("n_clicks")
    )
    ranked = top_n_per_group(
        totals, ["category_id"], [-col("n_clicks"), "session_id"], top_n
    )
    return ranked.select("category_id", "place", "session_id", "n_clicks")
