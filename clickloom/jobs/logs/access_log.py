"""Course site access logs in ``time,url,traffic,ip`` format, where each URL is the domain followed by ``type/id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    replace,
    rtrim,
    size,
    split,
    substr,
    substring,
    substring_index,
    when,
)

from clickloom.functions.columns import all_not_null
from clickloom.functions.text import parse_unsigned_int
from clickloom.functions.times import parse_time
from clickloom.operators.joins import join_lookup
from clickloom.operators.ordered import with_row_number
from clickloom.operators.ranking import top_n_per_group
from clickloom.plans.scratch import materialize
from clickloom.sources.files import split_fields, write_partitioned

CLEAN_SCHEMA = """seq bigint, url string, cms_type string, cms_id bigint, traffic bigint, ip string,
    log_time string, rejected_line string, is_valid boolean, log_day string"""
CLEAN_FIELDS = ("url", "cms_type", "cms_id", "traffic", "ip", "log_time", "log_day")


def clean_lines(lines: DataFrame, domain: str) -> DataFrame:
    """Parse log lines into ``CLEAN_FIELDS`` and an ``is_valid`` flag.

    Invalid lines have null ``CLEAN_FIELDS`` and keep their raw text in ``rejected_line``. A URL with fewer than two
    path segments after ``domain`` gets an empty ``cms_type`` and a ``cms_id`` of 0.
    """
    fields = split_fields(
        lines.withColumn("rejected_line", col("line")),
        ",",
        ["log_time", "url", "traffic", "ip"],
    )
    path_segments = split(rtrim(substr("url", lit(len(domain) + 1)), lit("/")), "/")
    has_id = size("path") >= 2
    parsed = fields.withColumn("path", path_segments).withColumns(
        {
            "cms_type": when(has_id, get("path", 0)).otherwise(""),
            "cms_id": when(has_id, parse_unsigned_int(get("path", 1))).otherwise(0),
            "traffic": parse_unsigned_int("traffic", max_digits=12),
            "log_day": replace(substring("log_time", 1, 10), lit("-")),
        }
    )
    is_valid = all_not_null("ip", "traffic", "cms_id", parse_time("log_time")) & col(
        "url"
    ).startswith(domain)
    return parsed.withColumn("is_valid", is_valid).select(
        *(name for name in lines.columns if name != "line"),
        "is_valid",
        *(when(col("is_valid"), col(name)).alias(name) for name in CLEAN_FIELDS),
        when(~col("is_valid"), col("rejected_line")).alias("rejected_line"),
    )


def write_clean_log(lines: DataFrame, path: str, domain: str) -> None:
    """Overwrite ``path`` with the cleaned log, partitioned by day with a separate partition for invalid lines."""
    write_partitioned(
        clean_lines(lines, domain), path, ["is_valid", "log_day"], replace=True
    )


def read_clean_log(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read the cleaned log. If ``day`` (``yyyyMMdd``) is given, only that day's partition is scanned."""
    log = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    return log if day is None else log.filter(col("log_day") == day)


def rank_content_by_day(log: DataFrame, cms_type: str = "video") -> DataFrame:
    """Return daily visits and traffic for every content item, with its rank by each measure."""
    by_content = _filter_valid_hits(log, cms_type).groupBy("log_day", "cms_id")
    ranked = by_content.agg(
        count("*").alias("visits"), F.sum("traffic").alias("traffic")
    )
    for measure in ("visits", "traffic"):
        ranked = with_row_number(
            materialize(ranked),
            ["log_day"],
            [-col(measure), "cms_id"],
            f"{measure}_place",
        )
    return ranked


def rank_content_by_city(
    log: DataFrame,
    ip_cities: DataFrame | None = None,
    cms_type: str = "video",
    places: int = 3,
) -> DataFrame:
    """Return the top ``places`` content items by visits for each day and city.

    ``ip_cities`` is a lookup table with one ``ip, city`` row per known address. If omitted, the network prefix (the
    first two octets of the IP address) is used as the city.
    """
    hits = _filter_valid_hits(log, cms_type)
    if ip_cities is None:
        hits_with_city = hits.withColumn("city", substring_index("ip", ".", 2))
    else:
        hits_with_city = join_lookup(
            hits, ip_cities.select("ip", "city"), ["ip"], "left"
        )
    visits = hits_with_city.groupBy("log_day", "city", "cms_id").agg(
        count("*").alias("visits")
    )
    ranked = top_n_per_group(
        visits, ["log_day", "city"], [-col("visits"), "cms_id"], places
    )
    return ranked.select("log_day", "city", "place", "cms_id", "visits")


def _filter_valid_hits(log: DataFrame, cms_type: str) -> DataFrame:
    return log.filter(col("is_valid") & (col("cms_type") == cms_type))
