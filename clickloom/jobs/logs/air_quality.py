"""Hourly PM2.5 readings in ``station,time,value`` format, with interleaved header lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, substring

from clickloom.functions.columns import bucketize
from clickloom.functions.text import parse_unsigned_decimal
from clickloom.functions.times import parse_time
from clickloom.sources.files import split_fields

# Inclusive PM2.5 upper bound for each grade. Values above the last bound get TOP_GRADE.
GRADE_LIMITS = {
    "healthy": 50,
    "moderate": 100,
    "unhealthy_for_sensitive": 150,
    "unhealthy": 200,
    "very_unhealthy": 300,
    "hazardous": 500,
}
TOP_GRADE = "off_scale"


def parse_readings(lines: DataFrame) -> DataFrame:
    """Parse lines with a valid timestamp into ``station, reading_year, value``.

    Negative or unparseable values become null.
    """
    fields = split_fields(lines, ",", ["station", "time", "value"])
    return fields.filter((col("n_fields") == 3) & isnotnull(parse_time("time"))).select(
        "station",
        substring("time", 1, 4).try_cast("int").alias("reading_year"),
        parse_unsigned_decimal("value").alias("value"),
    )


def compute_grade_shares(
    readings: DataFrame, period_col: str = "reading_year"
) -> DataFrame:
    """Compute each grade's count and share of readings per period. Null values are counted under a null grade."""
    grade = bucketize("value", GRADE_LIMITS, above=TOP_GRADE)
    counts = readings.groupBy(period_col, grade.alias("grade")).agg(
        count("*").alias("n_readings")
    )
    return counts.withColumn(
        "share",
        col("n_readings") / F.sum("n_readings").over(Window.partitionBy(period_col)),
    )
