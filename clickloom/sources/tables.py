"""Input table schemas and readers. Each table is a file or folder at ``<data folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickloom.functions.columns import explode_rows

# ``seq`` is a row's arrival order in its log. ``ts`` is its event time in epoch seconds, except in
# marketing_events, where it is in milliseconds. Stored tables may have additional columns.
SCHEMAS = {
    "user_behavior": """seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string,
        ts bigint""",
    "marketing_events": "seq bigint, user_id string, behavior string, channel string, ts bigint",
    "ad_clicks": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, ts bigint",
    "order_events": "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint",
    "receipts": "seq bigint, tx_id string, channel string, ts bigint",
    "sensor_readings": "seq bigint, sensor_id string, ts bigint, temperature double",
    "visit_actions": """action_date string, user_id bigint, session_id string, page_id bigint,
        action_time string, search_keywords string, click_category_id bigint, click_product_id bigint,
        order_category_ids string, order_product_ids string, pay_category_ids string,
        pay_product_ids string, city_id bigint""",
    "user_info": """user_id bigint, username string, full_name string, age int, professional string,
        city string, sex string""",
    "product_info": "product_id bigint, product_name string, extend_info string",
    "raw_lines": "seq bigint, feed string, line string",
    "labeled_points": "sample_id bigint, label double, response double, features array<double>",
    "documents": "doc_id bigint, text string, lang string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "customer": "c_custkey bigint, c_nationkey int",
    "orders": """o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "lineitem": "l_suppkey bigint, l_quantity double, l_extendedprice double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def filter_feed(raw_lines_df: DataFrame, feed: str) -> DataFrame:
    """Return ``seq, line`` for one feed from a batch or streaming DataFrame of raw lines."""
    return raw_lines_df.filter(col("feed") == feed).select("seq", "line")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return filter_feed(read_table(spark, data_dir, "raw_lines"), feed)


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, evaluating it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    df = spark.range(1, numPartitions=1).select(
        explode_rows(schema.names, rows or [[None] * len(schema)])
    )
    return df.select(*(col(field.name).cast(field.dataType) for field in schema)).limit(
        len(rows)
    )
