"""Splitting, parsing and cleaning text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    lower,
    map_entries,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from clickloom.functions.columns import ColumnOrName, as_column


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(as_column(text), lit(""))


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, else null."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def words(text: ColumnOrName, separators: str = " \n\r") -> Column:
    """Split on any whitespace character in ``separators`` and return the non-empty tokens unchanged."""
    first_separator, *other_separators = separators
    for separator in other_separators:
        text = replace(text, lit(separator), lit(first_separator))
    return array_remove(split(text, first_separator), "")


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of consecutive ASCII letters.

    Other characters are replaced with spaces first, because some non-ASCII letters lowercase to ASCII ones.
    """
    return words(lower(regexp_replace(text, "[^A-Za-z]+", " ")), " ")


def parse_unsigned_int(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits. Return null for any other input."""
    return full_match_or_null(text, f"[0-9]{{1,{max_digits}}}").try_cast("bigint")


def parse_signed_int(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign. Return null on invalid input or overflow."""
    return full_match_or_null(text, "[-+]?[0-9]+").try_cast("bigint")


def parse_unsigned_decimal(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional fractional part as a double. Return null for any other input."""
    return full_match_or_null(text, r"[0-9]+(\.[0-9]+)?").try_cast("double")


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional sign and exponent. Return null for inputs such as ``NaN`` or ``1d``."""
    return full_match_or_null(
        text, r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?"
    ).try_cast("double")


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse comma-separated ids, keeping duplicates and skipping invalid entries. Null becomes an empty array."""
    ids = regexp_extract_all(text, lit(r"(?:\A|,) *([0-9]{1,18}) *(?=,|\z)"), 1)
    return coalesce(ids, array()).cast("array<bigint>")


def format_sorted_list(values: ColumnOrName) -> Column:
    """Sort an array in ascending order, then format it as a comma-separated string."""
    return array_join(sort_array(values).cast("array<string>"), ",")


def clean_text(text: ColumnOrName) -> Column:
    """Trim spaces, then strip one trailing comma. Return null if the result is empty."""
    return null_if_empty(regexp_replace(trim(text), r",\z", ""))


def columns_to_map(column_names: Sequence[str]) -> Column:
    """Build a map from column name to string value, in the given order."""
    return create_map(
        *(arg for name in column_names for arg in (lit(name), col(name).cast("string")))
    )


def format_key_values(map_column: ColumnOrName, separator: str = "|") -> Column:
    """Format a map as delimited ``key=value`` pairs, omitting null and empty values."""
    pairs = transform(
        map_entries(map_column),
        lambda entry: concat(entry["key"], lit("="), null_if_empty(entry["value"])),
    )
    return array_join(pairs, separator)
