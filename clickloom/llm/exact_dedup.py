"""Sort-based exact text deduplication using only built-in Spark functions.

Normalised texts are range-partitioned on sampled bounds, so that ranges are roughly equal in bytes. Spark's external
sort makes equal texts adjacent within each range, and each text is compared in full with the previous one. Hashes are
used only for partitioning, never to decide whether a text is a duplicate.

A range bound is a fixed-width key: a text prefix, a hash of the full text and a hash of the id. The text hash spreads
out texts with a common prefix, and the id hash salts large duplicate groups. When a group spans a bound, each range
contributes one representative row, and those few rows are compared in a second pass.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    first,
    isnotnull,
    lag,
    last,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rpad,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from clickloom.functions.columns import with_column_evaluated_once, unit_hash
from clickloom.plans.scratch import store

PREFIX_BYTES = 16
CONTENT_KEY_BYTES = PREFIX_BYTES + 8
KEY_BYTES = CONTENT_KEY_BYTES + 8
ROWS_PER_RANGE = 50_000
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 40


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes an empty string."""
    # ``lower`` is many times faster, but would also change non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    lowered = when(is_ascii, F.lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return coalesce(lowered, lit(""))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates rows whose texts are identical after ``normalise``, keeping one row per group.

    ``keep`` selects the row with the smallest or the largest id. Null ids rank last either way.
    A text that normalises to null is treated as empty. Fully identical rows are also reduced to exactly one.
    """

    keep: Literal["smallest", "largest"] = "smallest"
    normalise: Callable[[Column], Column] = ascii_lower

    def groups(
        self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per row. The digest is of the normalised text."""
        rows = docs.select(
            struct(
                col(doc_id).alias("id"), self._content(col(text)).alias("text")
            ).alias("row")
        )
        sorted_rows = self._sort(rows, col("row.id"), col("row.text"))
        cumulative_window = self._order().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        run_start = last(
            when(col("leads"), struct("position", "id")), ignorenulls=True
        ).over(cumulative_window)
        runs = sorted_rows.select(
            "id",
            "range",
            "leads",
            run_start.alias("run"),
            sha2("content", 256).alias("text_sha256"),
            when(col("leads") & col("divided"), col("content")).alias("content"),
        ).select("*", col("run.position").alias("start"), col("run.id").alias("run_id"))
        runs = store(
            runs.withColumn(
                "run_size", count("*").over(Window.partitionBy("range", "start"))
            ),
            "runs",
        )

        content_window = Window.partitionBy("content").orderBy(
            self._best_first(), "range"
        )
        group_window = content_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundary_runs = runs.filter(isnotnull("content")).select(
            "range",
            "start",
            first("id").over(group_window).alias("group_id"),
            F.sum("run_size").over(group_window).alias("total"),
            (row_number().over(content_window) == 1).alias("best_run"),
        )
        # Safe to broadcast: there are two narrow rows per range bound, and at most MAX_RANGES bounds.
        return runs.join(broadcast(boundary_runs), ["range", "start"], "left").select(
            col("id").alias(doc_id),
            coalesce("group_id", "run_id").alias("keep_id"),
            coalesce("total", "run_size").alias("group_size"),
            (col("leads") & coalesce("best_run", lit(True))).alias("kept"),
            "text_sha256",
        )

    def drop_duplicates(
        self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Return the deduplicated rows with all their columns. Rows are shuffled once."""
        row = col("row")
        sorted_rows = self._sort(
            docs.select(struct("*").alias("row")), row[doc_id], self._content(row[text])
        )
        run_starts = sorted_rows.filter("leads")
        rank = row_number().over(
            Window.partitionBy("content").orderBy(self._best_first())
        )
        deduped_boundary_rows = (
            run_starts.filter("divided")
            .withColumn("place", rank)
            .filter(col("place") == 1)
        )
        return (
            run_starts.filter(~col("divided"))
            .select("row.*")
            .union(deduped_boundary_rows.select("row.*"))
        )

    def _sort(self, rows: DataFrame, row_id: Column, content: Column) -> DataFrame:
        """Range-partition and sort the rows, adding ``id, content, range, position, leads, divided``.

        ``leads`` flags the first row of each run of equal texts in a range, and ``divided`` flags groups that may span
        a range bound. The content is recomputed after the shuffle to avoid shuffling it.
        """
        bounds = _sample_range_bounds(rows, row_id, content)
        keyed = rows.select("row", row_id.alias("id"), content.alias("content")).select(
            "row", _range_key().alias("key")
        )
        partitioned = (
            _with_range_id(keyed, bounds)
            .drop("key")
            .repartitionById(len(bounds) + 1, "range")
        )
        keyed = partitioned.withColumns({"id": row_id, "content": content})
        is_run_start = ~col("content").eqNullSafe(lag("content").over(self._order()))
        return keyed.withColumns(
            {"position": row_number().over(self._order()), "leads": is_run_start}
        )

    def _content(self, text: Column) -> Column:
        return coalesce(self.normalise(text), lit("")).cast("binary")

    def _order(self) -> Window:
        return Window.partitionBy("range").orderBy("content", self._best_first())

    def _best_first(self) -> Column:
        return {"smallest": asc_nulls_last, "largest": desc_nulls_last}[self.keep]("id")


def _range_key() -> Column:
    """Build the ``KEY_BYTES``-wide range partitioning key from a row's ``content`` and ``id``."""
    hashes = (unhex(lpad(F.hex(xxhash64(name)), 16, "0")) for name in ("content", "id"))
    return concat(rpad("content", PREFIX_BYTES, lit(b"\0")), *hashes)


def _sample_range_bounds(
    rows: DataFrame, row_id: Column, content: Column
) -> list[bytes]:
    """Sample range bounds in ascending order. They become plan literals, so task retries partition rows identically."""
    row_count = rows.count()
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        max(shuffle_partitions, math.ceil(row_count / ROWS_PER_RANGE)), MAX_RANGES
    )
    sample_size = num_ranges * SAMPLES_PER_RANGE
    sampled_rows = rows.filter(
        unit_hash([monotonically_increasing_id()], 0) * row_count < sample_size
    )
    sampled_rows = sampled_rows.select(row_id.alias("id"), content.alias("content"))
    sample = sorted(
        sampled_rows.select(_range_key(), length("content") + KEY_BYTES).collect()
    )

    end_offsets = list(accumulate(size for _, size in sample))
    upper_bounds = {
        (end - 1) * num_ranges // end_offsets[-1]: bytes(key)
        for (key, _), end in zip(sample, end_offsets)
    }
    return sorted(set(upper_bounds.values()))[:-1]


def _with_range_id(keyed: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Add ``divided`` and ``range``, the number of bounds below ``key``, using a binary search in generated code."""
    packed_bounds = lit(b"".join(bounds))
    key = col("key")
    range_id = col("range")

    def get_bound(index: Column, width: int) -> Column:
        return when(
            index.between(0, len(bounds) - 1),
            substring(packed_bounds, index * KEY_BYTES + 1, width),
        )

    with_range = keyed.withColumn("range", lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        exceeds_bound = get_bound(range_id + (2**power - 1), KEY_BYTES) < key
        with_range = with_range.withColumn(
            "range", range_id + when(exceeds_bound, 2**power).otherwise(0)
        )
    content_key = substring(key, 1, CONTENT_KEY_BYTES)
    lower, upper = (
        get_bound(index, CONTENT_KEY_BYTES) for index in (range_id - 1, range_id)
    )
    return with_column_evaluated_once(with_range, "range", range_id).withColumn(
        "divided", content_key.eqNullSafe(lower) | content_key.eqNullSafe(upper)
    )
