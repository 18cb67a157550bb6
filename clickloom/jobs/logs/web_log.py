"""Analyse the web server log: ``ip user - dd/MM/yyyy:HH:mm:ss zone method url``. Timestamps are treated as UTC."""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, split, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import bucketize, with_column_evaluated_once
from clickloom.functions.times import MINUTE, parse_web_log_time
from clickloom.operators.ordered import with_running_max
from clickloom.operators.sliding import Windows, pane_counts, sliding_top
from clickloom.plans.scratch import store
from clickloom.sources.files import split_fields
from clickloom.streaming.job import StreamJob
from clickloom.streaming.windows import start_updating_report

# Lines are expected up to MAX_OUT_OF_ORDERNESS seconds out of order, and accepted for ALLOWED_LATENESS seconds more.
MAX_OUT_OF_ORDERNESS = 1
ALLOWED_LATENESS = 60
HOT_URL_WINDOWS = Windows(size=10 * MINUTE, slide=5)
# File extensions that identify static files.
STATIC_FILE_PATTERN = r"\.(css|js|ico|png)\z"

AssetFilter = Literal["only", "exclude", "all"]

_FIELDS = ["ip", "user_name", None, "ts", None, "http_method", "url"]


def parse_web_log(lines: DataFrame) -> DataFrame:
    """Parse lines into ``ip, user_name, ts, http_method, url``, all null if malformed. Supports streaming input."""
    fields = split_fields(lines, " ", _FIELDS).drop("n_fields")
    parsed = with_column_evaluated_once(
        fields, "ts", when(isnotnull("url"), parse_web_log_time("ts"))
    )
    return parsed.withColumns(
        {name: when(isnotnull("ts"), col(name)) for name in _FIELDS if name}
    )


def line_epoch_seconds() -> Column:
    """Return a raw line's event time in epoch seconds, matching ``ts`` from :func:`parse_web_log`."""
    return when(isnotnull(_get_field("url")), parse_web_log_time(_get_field("ts")))


def classify_lateness(
    lines: DataFrame,
    disorder: int = MAX_OUT_OF_ORDERNESS,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Parse each line and add ``behind``, its lag from the maximum event time seen so far in ``seq`` order.

    ``status`` shows which lines a streaming job would drop with the given ``disorder`` and ``lateness`` thresholds.
    """
    with_max_ts = with_running_max(
        store(parse_web_log(lines), "web-log"), [], ["seq"], "newest", "ts"
    )
    lag_seconds = col("newest") - col("ts")
    lateness_bucket = bucketize(
        lag_seconds,
        {"on_time": disorder, "late": disorder + lateness},
        above="too_late",
    )
    status = coalesce(lateness_bucket, lit("malformed"))
    return with_max_ts.select(
        "seq",
        status.alias("status"),
        *filter(None, _FIELDS),
        lag_seconds.alias("behind")
    )


def rank_hot_urls(
    lines: DataFrame,
    windows: Windows = HOT_URL_WINDOWS,
    places: int = 5,
    assets: AssetFilter = "only",
) -> DataFrame:
    """Return the most requested URLs per window as ``window_end, place, url, hits``.

    ``assets`` selects whether to rank static files, non-static URLs or both.
    """
    return _rank_urls_from_panes(
        pane_counts(_parse_requests(lines, assets), ["url"], windows), windows, places
    )


def start_hot_urls(
    job: StreamJob,
    lines: DataFrame,
    windows: Windows = HOT_URL_WINDOWS,
    places: int = 5,
    assets: AssetFilter = "only",
    disorder: int = MAX_OUT_OF_ORDERNESS,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Stream :func:`rank_hot_urls`, emitting each window to ``rankings`` ``disorder`` seconds after it ends.

    A late line causes the whole window to be re-ranked, so read the latest row per ``window_end`` and ``place``.
    """
    return start_updating_report(
        job,
        "rankings",
        _parse_requests(lines, assets),
        ["url"],
        windows,
        lambda panes, due_windows: _rank_urls_from_panes(panes, due_windows, places),
        wait=disorder,
        lateness=lateness,
    )


def drop_blacklisted(lines: DataFrame, blacklist: Collection[str]) -> DataFrame:
    """Drop null lines and lines from blacklisted users, keeping those without a user. Supports streaming input."""
    is_blacklisted = _get_field("user_name").isin(list(blacklist)).eqNullSafe(True)
    return lines.filter(isnotnull("line") & ~is_blacklisted)


def start_blacklist_filter(
    job: StreamJob, lines: DataFrame, blacklist: Collection[str]
) -> StreamingQuery:
    """Stream the output of :func:`drop_blacklisted` to ``passed``."""
    return job.start_output("passed", drop_blacklisted(lines, blacklist))


def _get_field(name: str) -> Column:
    return get(split("line", " "), _FIELDS.index(name))


def _parse_requests(lines: DataFrame, assets: AssetFilter) -> DataFrame:
    is_static = col("url").rlike(STATIC_FILE_PATTERN)
    url_filter = {"only": is_static, "exclude": ~is_static, "all": isnotnull("url")}[
        assets
    ]
    requests = split_fields(lines, " ", _FIELDS).filter(url_filter)
    return with_column_evaluated_once(
        requests.select("url", "ts"), "ts", parse_web_log_time("ts")
    ).filter(isnotnull("ts"))


def _rank_urls_from_panes(panes: DataFrame, windows: Windows, places: int) -> DataFrame:
    return sliding_top(panes, "url", windows, places).selectExpr(
        "window_end", "place", "url", "n AS hits"
    )
