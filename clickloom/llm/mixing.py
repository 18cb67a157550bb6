"""Mixing the sources of a corpus at a temperature, within a budget of tokens.

A source with the share ``p`` of all tokens gets a weight in proportion to ``p ** exponent``: 1 keeps the natural mix
and 0 makes all sources equal. Its quota is its weight times the budget. The quota is filled by reading the source
epoch after epoch, each time in a new random order of its blocks, so no document is used twice before all were used
once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from clickloom.functions.columns import ColumnOrName, as_column
from clickloom.plans.scratch import store

ROWS_PER_BLOCK = 50_000
BISECTION_STEPS = 50
TOLERANCE = 1e-12


def word_count(text: ColumnOrName) -> Column:
    """The number of tokens between white space, a measure of size that needs no tokenizer."""
    return regexp_count(text, lit(r"\S+"))


@dataclass(frozen=True)
class TemperatureMix:
    """The natural mix, flattened until it reaches the first of two bounds. ``None`` turns a bound off.

    ``entropy`` is the wanted entropy of the weights, as a share of that of equal weights. ``max_epochs`` is the most
    often that any source may be read. Without either, the mix stays natural. ``budget`` is the size of the mix as a
    multiple of the corpus. Each source is dealt by a hash into ``blocks`` blocks, or into more if one could otherwise
    outgrow ``ROWS_PER_BLOCK``, so a large source is spread over many tasks.
    """

    entropy: float | None = 0.99
    max_epochs: float | None = 2.0
    budget: float = 1.0
    blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget <= 0 or self.budget > (self.max_epochs or math.inf):
            raise ValueError("the budget must be positive and within max_epochs")

    def exponent(self, sizes: np.ndarray, sources: np.ndarray) -> float:
        """The exponent for a corpus that has ``sources[i]`` sources of ``sizes[i]`` tokens."""

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sources @ sizes**exponent)

        def too_uneven(exponent: float) -> bool:
            entropy = -sources @ (weights(exponent) * np.log(weights(exponent)))
            return entropy < self.entropy * math.log(sources.sum()) - TOLERANCE

        def within_epochs(exponent: float) -> bool:
            return (
                weights(exponent) * self.budget * (sources @ sizes) / sizes
            ).max() <= self.max_epochs + TOLERANCE

        tests = [(too_uneven, self.entropy), (within_epochs, self.max_epochs)]
        return max(
            (_bisect_exponent(test) for test, target in tests if target is not None),
            default=1.0,
        )

    def realise(
        self,
        docs: DataFrame,
        tokens: ColumnOrName,
        source: str = "source",
        doc_id: str = "doc_id",
    ) -> DataFrame:
        """A row for each use of a document: ``doc`` with all its columns, ``n_tokens, weight, epoch, progress``.

        ``weight`` is that of the source, and ``progress``, from 0 to 1, is how much of the source's quota comes before
        this row. Sorting by it interleaves the sources so that every stretch of the mix has the target weights.

        Documents are never cut: one is taken if its middle lies within the quota, so a source misses its quota by half
        a document at most. A null source is a source of its own. Null or negative ``tokens`` count as 0, and a source
        without tokens is left out. Repeated rows are separate documents, and ids may be null. The result does not
        depend on partitioning. The input is read more than once.
        """
        size = greatest(as_column(tokens).cast("long"), lit(0)).alias("n_tokens")
        # Arrays that hold a null are equal in joins.
        rows = docs.select(
            struct("*").alias("doc"), array(source).alias("source"), size
        )
        rows = rows.withColumn(
            "draw", xxhash64(lit(self.seed), col("doc")[doc_id], "n_tokens")
        )
        count = max(self.blocks, math.ceil(docs.count() / ROWS_PER_BLOCK))
        # A block that might be null would be tested ahead of the join, which would count the tokens once more.
        rows = rows.withColumn("block", coalesce(pmod("draw", lit(count)), lit(0)))
        blocks = store(
            rows.groupBy("source", "block").agg(
                F.sum("n_tokens").alias("block_tokens")
            ),
            "mix-blocks",
        )

        in_block = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
        placed = rows.withColumn("offset", _exclusive_running_sum("n_tokens", in_block))
        uses = placed.join(self._schedule(blocks), ["source", "block"])
        position = col("block_start") + col("offset")
        taken = uses.filter(position + col("n_tokens") / 2 <= col("quota"))
        return taken.select(
            "doc",
            "n_tokens",
            "weight",
            "epoch",
            (position / col("quota")).alias("progress"),
        )

    def _schedule(self, blocks: DataFrame) -> DataFrame:
        """``source, block, epoch, block_start, weight, quota`` for each reading of a block."""
        totals = blocks.withColumn(
            "total", F.sum("block_tokens").over(Window.partitionBy("source"))
        )
        totals = totals.filter(col("total") > 0)
        # However many sources there are, n tokens allow fewer than sqrt(2n) different sizes.
        histogram = (
            totals.select("source", "total")
            .distinct()
            .groupBy("total")
            .count()
            .collect()
        )
        sizes, sources = np.array(sorted(histogram) or [(1, 1)], np.float64).T
        exponent = self.exponent(sizes, sources)

        weight = F.pow("total", exponent) / float(sources @ sizes**exponent)
        quota = F.round(weight * float(self.budget * (sources @ sizes))).cast("long")
        planned = totals.withColumns({"weight": weight, "quota": quota}).filter(
            col("quota") > 0
        )
        last_epoch = ceil(col("quota") / col("total")).cast("int") - 1
        readings = planned.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        shuffled = xxhash64(lit(self.seed), "source", "epoch", "block")
        permutation = Window.partitionBy("source", "epoch").orderBy(shuffled, "block")
        start = col("epoch") * col("total") + _exclusive_running_sum(
            "block_tokens", permutation
        )
        scheduled = readings.select(
            "source", "block", "epoch", start.alias("block_start"), "weight", "quota"
        )
        return scheduled.filter(col("block_start") <= col("quota"))


def _bisect_exponent(holds: Callable[[float], bool]) -> float:
    """Where in [0, 1] a test turns from false to true; 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _exclusive_running_sum(name: str, order: Window) -> Column:
    return F.sum(name).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(name)
