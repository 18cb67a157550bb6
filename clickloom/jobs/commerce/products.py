"""Extract product attributes and offers from the ``extend_info`` JSON column, and split orders into line items."""

import re
from collections.abc import Iterator
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, posexplode, when

from clickloom.functions.json import (
    get_array_field,
    get_string_field,
    get_integer_field,
    with_parsed_json,
)
from clickloom.functions.text import full_match_or_null
from clickloom.operators.user_functions import register_table_function
from clickloom.sources.catalog import query_views

_STATUS_JSON_PATH = "$.product_status"


def extract_product_attributes(products: DataFrame) -> DataFrame:
    """Return one typed row per product. Missing or mistyped fields become null without affecting other fields."""
    status_digits = full_match_or_null(
        get_string_field("info", _STATUS_JSON_PATH), "[0-9]+"
    )
    return _with_parsed_info(products).select(
        "product_id",
        coalesce(
            get_integer_field("info", _STATUS_JSON_PATH, "int"),
            status_digits.try_cast("int"),
        ).alias("product_status"),
        get_string_field("info", "$.seller.shop").alias("shop"),
        get_integer_field("info", "$.seller.grade", "int").alias("grade"),
        array_size(get_array_field("info", "$.offers")).alias("n_offers"),
    )


def explode_product_offers(products: DataFrame) -> DataFrame:
    """Return one row per product offer, numbered from 1."""
    offers = _with_parsed_info(products).select(
        "product_id",
        posexplode(get_array_field("info", "$.offers")).alias("at", "offer"),
    )
    return offers.select(
        "product_id",
        (col("at") + 1).alias("offer_no"),
        get_integer_field("offer", "$.price").alias("price"),
        get_integer_field("offer", "$.stock").alias("stock"),
        get_string_field("offer", "$.coupon").alias("coupon"),
    )


def with_seller_type(products: DataFrame, output_col: str) -> DataFrame:
    """Add a seller type column: ``Self`` for first-party products (status 0), otherwise ``Third Party``."""
    is_first_party = (get_integer_field("info", _STATUS_JSON_PATH) == 0) | (
        get_string_field("info", _STATUS_JSON_PATH) == "0"
    )
    return (
        _with_parsed_info(products)
        .withColumn(output_col, when(is_first_party, "Self").otherwise("Third Party"))
        .drop("info")
    )


def _with_parsed_info(products: DataFrame) -> DataFrame:
    return with_parsed_json(products, "info", "extend_info")


def order_lines(actions: DataFrame) -> DataFrame:
    """Return ``session_id, line_no, product_id`` for each ordered product, using a Python table function.

    The function stays registered as ``order_lines`` so callers can use it in their own SQL.
    """
    spark = actions.sparkSession
    register_table_function(
        spark,
        "order_lines",
        _parse_order_lines,
        "line_no int, product_id bigint",
        resource=lambda: nullcontext(re.compile(" *[0-9]{1,18} *")),
    )
    orders = actions.filter("order_product_ids <> ''").select(
        "session_id", "order_product_ids"
    )
    sql = "SELECT session_id, line.* FROM orders, LATERAL inline(order_lines(order_product_ids)) AS line"
    return query_views(spark, sql, orders=orders)


def _parse_order_lines(
    id_pattern: re.Pattern, product_ids: str | None
) -> Iterator[tuple[int, int]]:
    """Yield ``(line_no, product_id)`` pairs. Invalid IDs are skipped, leaving gaps in the line numbers."""
    for line_no, token in enumerate((product_ids or "").split(","), start=1):
        if id_pattern.fullmatch(token):
            yield line_no, int(token)
