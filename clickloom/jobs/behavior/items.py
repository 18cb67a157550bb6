"""Trending items and global item rankings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import HOUR, MINUTE
from clickloom.jobs.behavior.events import BUY, VIEW, select_events, is_behavior
from clickloom.operators.ranking import with_index, zip_rows
from clickloom.operators.sliding import Windows, pane_counts, sliding_top
from clickloom.plans.scratch import materialize
from clickloom.streaming.job import StreamJob
from clickloom.streaming.windows import start_sliding_report

HOT_ITEM_WINDOWS = Windows(size=HOUR, slide=5 * MINUTE)


def rank_hot_items(
    events: DataFrame, windows: Windows = HOT_ITEM_WINDOWS, places: int = 3
) -> DataFrame:
    """Return ``window_end, place, item_id, views`` for each window's most viewed items, breaking ties by lowest id."""
    views = select_events(events, VIEW, "item_id", "ts")
    return _rank_items_from_panes(
        pane_counts(views, ["item_id"], windows), windows, places
    )


def start_hot_items(
    job: StreamJob,
    events: DataFrame,
    windows: Windows = HOT_ITEM_WINDOWS,
    places: int = 3,
) -> StreamingQuery:
    """Run :func:`rank_hot_items` as a stream, writing each window to ``rankings`` once event time passes its end."""
    views = select_events(events, VIEW, "item_id", "ts")
    return start_sliding_report(
        job,
        "rankings",
        views,
        ["item_id"],
        windows,
        lambda panes, closed_windows: _rank_items_from_panes(
            panes, closed_windows, places
        ),
    )


def _rank_items_from_panes(
    panes: DataFrame, windows: Windows, places: int
) -> DataFrame:
    return sliding_top(panes, "item_id", windows, places).selectExpr(
        "window_end", "place", "item_id", "n AS views"
    )


def rank_all_items(events: DataFrame) -> DataFrame:
    """Assign each item a zero-based rank ``idx`` by descending purchases, descending views, then ascending id."""
    ranked = with_index(
        _count_item_events(events), [-col("n_buys"), -col("n_views"), "item_id"]
    )
    return ranked.select("idx", "item_id", "n_buys", "n_views")


def pair_item_rankings(events: DataFrame) -> DataFrame:
    """Pair the n-th most viewed item with the n-th most purchased item, for every n."""
    counts = _count_item_events(events)
    return zip_rows(
        counts.selectExpr("item_id AS viewed_item", "n_views"),
        [-col("n_views"), "viewed_item"],
        counts.selectExpr("item_id AS bought_item", "n_buys"),
        [-col("n_buys"), "bought_item"],
    )


def _count_item_events(events: DataFrame) -> DataFrame:
    by_item = events.filter(isnotnull("item_id")).groupBy("item_id")
    return materialize(
        by_item.agg(
            count_if(is_behavior(BUY)).alias("n_buys"),
            count_if(is_behavior(VIEW)).alias("n_views"),
        )
    )
