"""Timestamp helpers based on UTC epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring,
    timestamp_add,
    translate,
    unix_timestamp,
)

from clickloom.functions.columns import ColumnOrName, as_column
from clickloom.functions.text import full_match_or_null

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_WEB_LOG_TIMESTAMP_PATTERN = r"\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d"

# Length of the ``yyyy-MM-dd_HH:mm`` prefix that identifies each period.
_KEY_LENGTHS = {"month": 7, "day": 10, "hour": 13, "minute": 16}


def parse_time(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp to epoch seconds. Return null if invalid."""
    return _to_epoch_seconds(full_match_or_null(text, _TIMESTAMP_PATTERN))


def parse_web_log_time(text: ColumnOrName) -> Column:
    """Strictly parse a ``dd/MM/yyyy:HH:mm:ss`` timestamp to epoch seconds. Return null if invalid."""
    matched = full_match_or_null(text, _WEB_LOG_TIMESTAMP_PATTERN)
    dash = lit("-")
    year = matched.substr(7, 4)
    month = matched.substr(4, 2)
    day = matched.substr(1, 2)
    time = matched.substr(12, 8)
    return _to_epoch_seconds(concat(year, dash, month, dash, day, lit(" "), time))


def _to_epoch_seconds(timestamp_str: Column) -> Column:
    return unix_timestamp(timestamp_str.try_cast("timestamp_ntz"))


def format_time(epoch_seconds: ColumnOrName) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("SECOND", epoch_seconds, epoch).cast("string")


def time_key(epoch_seconds: ColumnOrName, period: str) -> Column:
    """Return a sortable key for a timestamp's month, day, hour or minute, such as ``2018-08-29_13``."""
    return translate(
        substring(format_time(epoch_seconds), 1, _KEY_LENGTHS[period]), " ", "_"
    )


def floor_to(column: ColumnOrName, step: int) -> Column:
    """Round toward negative infinity to a multiple of ``step``."""
    column = as_column(column)
    return column - pmod(column, lit(step))


def floor_div(column: ColumnOrName, divisor: int) -> Column:
    """Perform integer floor division without converting to double."""
    return call_function("div", floor_to(column, divisor), lit(divisor))


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    return date_from_unix_date(floor_div(epoch_seconds, DAY).try_cast("int"))
