"""Versioned snapshots of a table that a streaming job replaces from one micro-batch to the next."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.storage import StoragePath

_PREFIX = "version-"


def write_with_success_marker(df: DataFrame, path: str) -> None:
    """Write Parquet, overwriting any earlier attempt, with the marker that :func:`has_success_marker` checks."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path, mode="overwrite"
    )


def has_success_marker(spark: SparkSession, path: str) -> bool:
    return StoragePath(spark, f"{path}/_SUCCESS").exists()


class SnapshotStore:
    """Versioned Parquet snapshots of one table. A version becomes visible only once it is fully written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._written: set[int] = set()
        self._reader = spark.read

    def latest_version(self, before: float = float("inf")) -> int | None:
        names = StoragePath(self.spark, self.folder).names()
        versions = (
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )
        for version in sorted(versions, reverse=True):
            if version < before and has_success_marker(self.spark, self._path(version)):
                return version
        return None

    def latest(self, before: float = float("inf")) -> DataFrame | None:
        """Read the latest snapshot with a version below ``before``, or return ``None`` if there is none."""
        version = self.latest_version(before)
        return None if version is None else self._reader.parquet(self._path(version))

    def save(self, df: DataFrame, version: int) -> None:
        """Write a snapshot and delete older ones written by this instance, except the one a retry would read."""
        write_with_success_marker(df, self._path(version))
        self._reader.schema(df.schema)
        self._written.add(version)
        for stale_version in sorted(self._written)[:-2]:
            StoragePath(self.spark, self._path(stale_version)).remove()
            self._written.remove(stale_version)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{_PREFIX}{version}"
