"""Strict parsing of JSON with unreliable field types.

``from_json`` coerces numbers to strings and may reject a whole record because of one field. These helpers parse a
document once into a variant and extract a field only if it has the requested type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from clickloom.functions.columns import ColumnOrName
from clickloom.session import apply_default_settings


def with_parsed_json(df: DataFrame, name: str, text: ColumnOrName) -> DataFrame:
    """Add a column parsed with :func:`parse_json_strict`. Duplicate object keys keep their last value.

    Spark reads the duplicate-key setting at execution time, so it is left enabled on the session.
    """
    apply_default_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    return df.withColumn(name, parse_json_strict(text))


def parse_json_strict(text: ColumnOrName) -> Column:
    """Parse the text into a variant, or return null unless it is exactly one valid JSON value.

    Spark ignores content after the first value. To detect it, the text is wrapped in an array whose second element
    must be a sentinel: the text's own MD5 digest, which the text cannot contain.
    """
    sentinel = md5(text)
    values = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return when(
        get_string_field(values, "$[1]") == sentinel,
        try_variant_get(values, "$[0]", "variant"),
    )


def get_string_field(document: ColumnOrName, path: str) -> Column:
    """Return the JSON string at ``path``, else null."""
    return _get_typed_field(document, path, "STRING", "string")


def get_integer_field(
    document: ColumnOrName, path: str, data_type: str = "bigint"
) -> Column:
    """Return the JSON integer at ``path`` if it fits ``data_type``, else null."""
    return _get_typed_field(document, path, "BIGINT", data_type)


def get_array_field(document: ColumnOrName, path: str) -> Column:
    """Return the JSON array at ``path`` as an array of variants, else null."""
    return try_variant_get(document, path, "array<variant>")


def _get_typed_field(
    document: ColumnOrName, path: str, expected_type: str, data_type: str
) -> Column:
    actual_type = schema_of_variant(try_variant_get(document, path, "variant"))
    return when(
        actual_type == expected_type, try_variant_get(document, path, data_type)
    )
