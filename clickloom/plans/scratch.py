"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickloom.session import session_settings
from clickloom.sources.storage import StoragePath

# By default, Parquet buffers 100 rows before checking their size, and reads them all back at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="clickloom-")
        )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a shared path that is stable across applications."""
    return f"{shared_root(spark)}/clickloom/{name}"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique shared path under the application's scratch directory."""
    return persistent_folder(
        spark, f"{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which provides size statistics and column pruning."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkingTables:
    """Named intermediate tables for one job, deleted from disk when replaced or when the context exits.

    Supports multi-megabyte rows. Write the job's result elsewhere before exiting the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[str, StoragePath] = {}

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as ``name``, then drop the table's previous version, which ``df`` may read from."""
        path = scratch_folder(self.spark, name)
        with eager_shuffle_cleanup(self.spark):
            df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
        if name in self._folders:
            self.drop(name)
        self._folders[name] = StoragePath(self.spark, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            self._folders.pop(name).remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, delete shuffle files after each action instead of waiting for driver garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context and unpersist it on exit."""
    # Let AQE coalesce small shuffle partitions; otherwise each one is cached and becomes a task and a file.
    with session_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
