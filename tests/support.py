"""Shared test helpers."""

import math
import os
import random
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.session import build_session
from clickloom.sources.files import watch_folder
from clickloom.sources.tables import SCHEMAS
from clickloom.streaming.job import StreamJob

# Each row is either a tuple of all columns or a dict with a subset of them.
Rows = Iterable[Sequence | Mapping]
# Queries on small tables finish before the optimising JIT compiler pays off, and spawn a process per output file.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


def create_test_session(folder: Path) -> SparkSession:
    """Create a local session in a time zone with DST and a large UTC offset, to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.stream.error.file={folder}/derby.log",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
    }
    spark = build_session("clickloom-tests", "local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table_of(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def append_to_table(folder: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir())) + 1
    file = table_dir / f"part-{part_number}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), file)
    os.utime(file, (part_number, part_number))


def count_rows_per_file(folder: Path) -> dict[Path, int]:
    """Return the row count of each Parquet part file under a folder."""
    return {
        file: pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    }


def measure_remaining_shuffle_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run a job and return the total size in bytes of the new shuffle files it leaves on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for folder in local_dirs
            for file in Path(folder).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )


def random_texts(num_texts: int, words_per_text: int, seed: int) -> list[str]:
    """Generate random texts from a vocabulary of 400 two-letter words."""
    rng = random.Random(seed)
    vocabulary = ["".join(pair) for pair in product("abcdefghijklmnopqrst", repeat=2)]
    return [
        " ".join(rng.choices(vocabulary, k=words_per_text)) for _ in range(num_texts)
    ]


def _to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


class LiveRun:
    """Run a streaming job on manually supplied batches, stopping after each batch and resuming for the next."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        start: Callable,
        *tables: str,
        delay: int = 0,
        **options: object,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self._start = start
        self._delay = delay
        self._options = options
        self.job = self._new_job()

    def push(self, *batches: Rows) -> StreamingQuery:
        """Append one batch to each input table and process the new rows."""
        for table_name, rows in zip(self.tables, batches, strict=True):
            append_to_table(self.folder, table_name, rows)
        return self.resume()

    def close(self) -> None:
        self.job.clock.close()
        self.resume()

    def resume(self) -> StreamingQuery:
        self.job = self._new_job()
        streams = (
            watch_folder(self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name])
            for name in self.tables
        )
        query = self._start(self.job, *streams, **self._options)
        query.awaitTermination()
        return query

    def delivered(self, output_name: str, *columns: str) -> list[tuple]:
        if not (self.folder / "job" / "outputs" / output_name).exists():
            return []
        return collect_sorted_rows(self.job.read(output_name).select(*columns or "*"))

    def _new_job(self) -> StreamJob:
        return StreamJob(self.spark, f"{self.folder}/job", delay=self._delay)


def parametrize_queries(cases: Sequence[tuple[Callable, str]]) -> pytest.MarkDecorator:
    """Parametrize a test with each ``query`` and the reference SQL for its ``expected`` result."""
    return pytest.mark.parametrize(
        ("query", "expected"), cases, ids=[query.__name__ for query, _ in cases]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, folder: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so that floating-point noise does not affect the order."""

    def sort_key(row: tuple) -> list:
        values = (
            f"{value:.6e}" if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sorted_rows(expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _nearly_equal(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, folder: str | Path, allow_empty: bool = False
) -> None:
    columns, expected = run_sql(sql, folder)
    assert actual.columns == columns
    assert expected or allow_empty, "the data does not exercise this query"
    assert_rows(actual, expected)


def _nearly_equal(row: tuple, other: tuple) -> bool:
    def is_close(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return len(row) == len(other) and all(map(is_close, row, other))
