"""Ingest source files into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.catalog import Warehouse
from clickloom.sources.files import read_json_lines

USER_EXPORT_SCHEMA = "user_id bigint, age int"
PURCHASE_EXPORT_SCHEMA = "user_id bigint, item_id bigint, ts bigint"


def load_user_purchases(
    warehouse: Warehouse, users_path: str, purchases_path: str
) -> DataFrame:
    """Fully reload both TSV exports, overwrite ``user_purchases`` with their join, and return that table."""
    exports = (
        ("users", USER_EXPORT_SCHEMA, users_path),
        ("purchases", PURCHASE_EXPORT_SCHEMA, purchases_path),
    )
    for table, schema, path in exports:
        warehouse.recreate(table, schema)
        warehouse.load_delimited(table, path)
    warehouse.replace(
        "user_purchases",
        warehouse.table("users").join(warehouse.table("purchases"), "user_id"),
    )
    return warehouse.table("user_purchases")


def append_json_batch(
    spark: SparkSession, input_path: str, output_path: str, schema: str | None
) -> None:
    """Append a JSON Lines batch to a Parquet directory. The schema is inferred if ``schema`` is ``None``."""
    read_json_lines(spark, input_path, schema).write.parquet(output_path, mode="append")
