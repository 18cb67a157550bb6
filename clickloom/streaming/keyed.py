"""A versioned table with one row per key, where each micro-batch upserts only the changed rows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from clickloom.operators.joins import broadcast_if_small, join_lookup
from clickloom.sources.storage import StoragePath
from clickloom.streaming.snapshots import has_success_marker, write_with_success_marker

MAX_PARTS = 8
_VERSION = "_version"

# The inclusive (first, last) range of versions stored in one Parquet directory.
Part = tuple[int, int]


class KeyedTable:
    """A merge-on-read table: each update writes its own Parquet directory, and reads take the latest row per key.

    When the number of parts would exceed ``MAX_PARTS``, the newest are compacted. An older part is included only if
    it is not much larger than the newer ones combined, so the bulk of the table is rarely rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._written: set[Part] = set()
        self._reader = spark.read

    def last_version(self) -> int:
        """Return the latest committed version, or -1 before the first update."""
        return max((last for _, last in self._parts(math.inf)), default=-1)

    def current(self, before: float = math.inf) -> DataFrame | None:
        """Return the latest row per key across versions below ``before``, or ``None`` if no such version exists."""
        parts = self._parts(before)
        return self._newest(self._read(parts)).drop(_VERSION) if parts else None

    def look_up(
        self, keys_df: DataFrame, before: float = math.inf, due: Column | None = None
    ) -> DataFrame | None:
        """Like :meth:`current`, but only for keys in ``keys_df`` and keys with any stored row matching ``due``."""
        parts = self._parts(before)
        if not parts:
            return None
        stored_df = self._read(parts)
        lookup_keys = keys_df.select(self.keys)
        if due is not None:
            lookup_keys = lookup_keys.union(stored_df.filter(due).select(self.keys))
        matched_df = join_lookup(
            stored_df,
            broadcast_if_small(lookup_keys.distinct()),
            self.keys,
            "left_semi",
        )
        return self._newest(matched_df).drop(_VERSION)

    def update(
        self, updates_df: DataFrame, version: int, keep: Column | None = None
    ) -> None:
        """Upsert ``updates_df`` as ``version``. Writing the same version again overwrites it.

        ``keep`` is a retention predicate on the key columns; rows that do not match are dropped during compaction.
        """
        parts = self._parts(version)
        df = updates_df.withColumn(_VERSION, lit(version).cast("long"))
        first_version = version
        if len(parts) >= MAX_PARTS:
            sizes = [StoragePath(self.spark, self._path(part)).size() for part in parts]
            num_parts = next(
                (n for n in range(1, len(parts)) if sizes[n] > 2 * sum(sizes[:n])),
                len(parts),
            )
            df = self._newest(df.unionByName(self._read(parts[:num_parts])))
            first_version = parts[num_parts - 1][0]
            df = df if keep is None else df.filter(keep)
        write_with_success_marker(df, self._path((first_version, version)))
        self._reader.schema(df.schema)
        # Retain ``parts``, because a retry of this version reads them again.
        for stale_part in self._written - {*parts, (first_version, version)}:
            StoragePath(self.spark, self._path(stale_part)).remove()
        self._written = self._written.intersection(parts) | {(first_version, version)}

    def _parts(self, before: float) -> list[Part]:
        """List the committed parts that cover the versions below ``before``, newest first."""
        matches = (
            re.fullmatch(r"versions-(\d+)-(\d+)", name)
            for name in StoragePath(self.spark, self.folder).names()
        )
        parts = []
        for last, first in sorted(
            ((int(match[2]), int(match[1])) for match in matches if match), reverse=True
        ):
            if last < before and has_success_marker(
                self.spark, self._path((first, last))
            ):
                parts.append((first, last))
                before = first
        return parts

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        return self._reader.parquet(*map(self._path, parts))

    def _newest(self, df: DataFrame) -> DataFrame:
        # Keep the keys out of the struct so that filters on them are pushed down to the file scan.
        value_columns = [name for name in df.columns if name not in self.keys]
        latest_df = df.groupBy(self.keys).agg(
            max_by(struct(value_columns), _VERSION).alias("_newest")
        )
        return latest_df.select(*self.keys, "_newest.*").select(df.columns)

    def _path(self, part: Part) -> str:
        return f"{self.folder}/versions-{part[0]}-{part[1]}"
