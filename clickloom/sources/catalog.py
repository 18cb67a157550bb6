"""Named tables and views in Spark's catalog."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import parse_delimited, read_lines


def query_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL over batch or streaming DataFrames, each exposed under its keyword name for this query only.

    The names are bound as CTEs, so existing session views with the same names are unaffected.
    """
    temp_names = {name: f"{name}_{uuid.uuid4().hex}" for name in views}
    for name, temp_name in temp_names.items():
        views[name].createTempView(temp_name)
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {temp_name})"
        for name, temp_name in temp_names.items()
    )
    try:
        return spark.sql(f"WITH {ctes} (\n{sql}\n)" if views else sql)
    finally:
        for temp_name in temp_names.values():
            spark.catalog.dropTempView(temp_name)


@contextmanager
def shared_view(df: DataFrame, name: str) -> Iterator[str]:
    """Register ``df`` as a global temp view for the duration of the context and yield its qualified name."""
    spark = df.sparkSession
    df.createGlobalTempView(name)
    try:
        yield f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
    finally:
        spark.catalog.dropGlobalTempView(name)


class Warehouse:
    """A catalog database of Parquet tables, created if it does not exist (at ``location``, if given)."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {location!r}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}{location_clause}"
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def recreate(self, name: str, schema: str) -> None:
        """Drop the table if it exists and create it empty."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self._qualified(name)} ({schema}) USING parquet")

    def load_delimited(self, name: str, path: str, separator: str = "\t") -> None:
        """Append headerless, unquoted delimited files to the table, matching fields to columns by position."""
        schema = self.table(name).schema.toDDL()
        parsed = parse_delimited(read_lines(self.spark, path), schema, separator)
        parsed.write.insertInto(self._qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._qualified(name), format="parquet", mode="overwrite")

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows to the table, creating it if it does not exist."""
        df.write.saveAsTable(
            self._qualified(name),
            format="parquet",
            mode="append",
            partitionBy=partition_by,
        )

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
