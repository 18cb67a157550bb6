"""Sliding window counts whose cost does not grow with window overlap.

Spark's ``window`` replicates every event into each window that contains it: 720 times for a one-hour window with a
five-second slide. Here events are pre-aggregated per *pane*, an interval one slide long (Li et al., "No Pane, No
Gain", 2005). A pane changes the window count twice, when it enters and when it exits, and a running sum of these
deltas gives the count for every window. The sum restarts in each *block*, an interval one window long, so no task
processes more than a few rows per pane of one block, even for a hot key.

With a size of 30 and a slide of 10, a pane of 5 events ending at 40 produces these deltas, and is therefore counted
in the windows ending at 40, 50 and 60::

    block  at   n
       30  40  +5    enters
       60  60  +5    carries over into the next block
       60  70  -5    exits
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    when,
)

from clickloom.functions.columns import ColumnOrName, explode_rows
from clickloom.functions.times import floor_to
from clickloom.operators.ranking import top_n_per_group

# Larger than any event time, with enough headroom to avoid bigint overflow.
UNBOUNDED_TIME = 2**62


@dataclass(frozen=True)
class Windows:
    """Time windows ``[end - size, end)`` in seconds, ending at each multiple of ``slide`` in ``(after, until]``."""

    size: int
    slide: int
    after: int = -UNBOUNDED_TIME
    until: int = UNBOUNDED_TIME

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"size {self.size} is not a positive multiple of slide {self.slide}"
            )

    @classmethod
    def tumbling(cls, size: int) -> "Windows":
        return cls(size, size)

    def ending_in(self, after: int, until: int) -> "Windows":
        return replace(self, after=after, until=until)

    def pane_end(self, seconds: ColumnOrName) -> Column:
        """Return the end of the earliest window that contains the given time."""
        return floor_to(seconds, self.slide) + self.slide


def pane_counts(events: DataFrame, keys: Sequence[str], windows: Windows) -> DataFrame:
    """Count events per key and pane of ``ts``, returning ``pane_end, keys, n`` for the ``sliding_*`` functions."""
    return events.groupBy(windows.pane_end("ts").alias("pane_end"), *keys).agg(
        count("*").alias("n")
    )


def sliding_counts(
    panes: DataFrame, keys: Sequence[str], windows: Windows
) -> DataFrame:
    """Return event counts as ``window_end, keys, n`` for each key's non-empty windows."""
    return _explode_windows(
        _accumulate_deltas(_count_deltas(panes, keys, windows), keys, ["n"], windows),
        windows,
    )


def sliding_top(panes: DataFrame, key: str, windows: Windows, top_n: int) -> DataFrame:
    """Return ``window_end, key, n, place`` for each window's most frequent keys, breaking ties by ascending key."""
    order = [-col("n"), key]
    totals = _accumulate_deltas(
        _count_deltas(panes, [key], windows), [key], ["n"], windows
    )
    # A key outranked by ``top_n`` others over the same window range cannot be in the top N of any of those
    # windows. Pruning it here avoids exploding the long tail of rare keys into every window.
    candidates = top_n_per_group(totals, ["_first", "_last"], order, top_n).drop(
        "place"
    )
    return top_n_per_group(
        _explode_windows(candidates, windows), ["window_end"], order, top_n
    )


def sliding_distinct_counts(
    panes: DataFrame, keys: Sequence[str], value_col: str, windows: Windows
) -> DataFrame:
    """Return ``window_end, keys, n, n_distinct``, with an exact count of distinct non-null ``value_col`` values.

    ``panes`` must be grouped by both ``keys`` and ``value_col``.
    """
    deltas = _count_deltas(panes, keys, windows).withColumn("n_distinct", lit(0))
    deltas = deltas.unionByName(
        _distinct_count_deltas(panes, keys, value_col, windows).withColumn("n", lit(0))
    )
    measures = ["n", "n_distinct"]
    net_deltas = deltas.groupBy(*keys, "_block", "_at").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return _explode_windows(
        _accumulate_deltas(net_deltas, keys, measures, windows), windows
    )


def sliding_aggregates(
    panes: DataFrame, keys: Sequence[str], windows: Windows, *aggregates: Column
) -> DataFrame:
    """Return ``window_end, keys, aggregates`` for non-invertible aggregates such as ``min``.

    Each pane is replicated into all of its windows, so window overlap should be small.
    """
    spans = panes.withColumns(
        _span(col("pane_end"), col("pane_end") + windows.size, windows)
    )
    return (
        _explode_windows(spans.filter("_first <= _last"), windows)
        .groupBy("window_end", *keys)
        .agg(*aggregates)
    )


def _count_deltas(panes: DataFrame, keys: Sequence[str], windows: Windows) -> DataFrame:
    """Emit three count deltas per pane: its entry in its own block, and its carry-over and exit in the next."""
    pane_end, n = col("pane_end"), col("n")
    block = floor_to(pane_end, windows.size)
    next_block = block + windows.size
    deltas = [
        (block, pane_end, n),
        (next_block, next_block, n),
        (next_block, pane_end + windows.size, -n),
    ]
    return panes.select(*keys, explode_rows(["_block", "_at", "n"], deltas))


def _distinct_count_deltas(
    panes: DataFrame, keys: Sequence[str], value_col: str, windows: Windows
) -> DataFrame:
    """Emit distinct count deltas from each value's entry and exit times per block.

    Two timestamps suffice because a value is absent for at most one interval of a block: from the exit of its last
    pane of the previous block to the entry of its first pane of the current one.
    """
    pane_end = col("pane_end")
    pane_block = floor_to(pane_end, windows.size)
    transitions = [
        (pane_block, pane_end, None),
        (pane_block + windows.size, None, pane_end + windows.size),
    ]
    transition_times = (
        panes.filter(isnotnull(value_col))
        .select(
            *keys,
            value_col,
            explode_rows(["_block", "_enters", "_leaves"], transitions),
        )
        .groupBy(*keys, value_col, "_block")
        .agg(F.min("_enters").alias("_enters"), F.max("_leaves").alias("_leaves"))
    )
    block = col("_block")
    entry_time = col("_enters")
    exit_time = col("_leaves")
    deltas = [
        (when(exit_time.isNotNull(), block), 1),
        (exit_time, -1),
        (when(entry_time.isNotNull(), greatest(entry_time, exit_time)), 1),
    ]
    return transition_times.select(
        *keys, block, explode_rows(["_at", "n_distinct"], deltas)
    ).filter(isnotnull("_at"))


def _accumulate_deltas(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str], windows: Windows
) -> DataFrame:
    """Sum the deltas into running totals, each valid for the window ends from ``_first`` to ``_last``."""
    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    next_delta_time = coalesce(
        lead("_at").over(block_window), col("_block") + windows.size
    )
    running_sums = {name: F.sum(name).over(cumulative_window) for name in measures}
    totals = deltas.withColumns(
        running_sums | _span(col("_at"), next_delta_time, windows)
    )
    return totals.select("_first", "_last", *keys, *measures).filter(
        "n > 0 AND _first <= _last"
    )


def _span(start: Column, stop: Column, windows: Windows) -> dict[str, Column]:
    """Return inclusive bounds for the window ends in ``[start, stop)``, clamped to the range of ``windows``."""
    min_window_end = (windows.after // windows.slide + 1) * windows.slide
    return {
        "_first": greatest(start, lit(min_window_end)),
        "_last": least(stop - windows.slide, lit(windows.until)),
    }


def _explode_windows(spans: DataFrame, windows: Windows) -> DataFrame:
    window_ends = explode(sequence("_first", "_last", lit(windows.slide)))
    return spans.select(window_ends.alias("window_end"), "*").drop("_first", "_last")
