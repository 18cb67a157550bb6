"""Click fraud detection: limit clicks per user, ad and UTC day, and warn on the first click over the limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import all_not_null
from clickloom.functions.times import DAY, HOUR, utc_date
from clickloom.operators.lists import explode_copies
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.sliding import Windows, pane_counts, sliding_counts
from clickloom.streaming.job import MicroBatch, StreamJob
from clickloom.streaming.ordered import start_ordered_stream
from clickloom.streaming.windows import emit_closed_windows

MAX_CLICKS = 100
PROVINCE_WINDOWS = Windows(size=HOUR, slide=5)

_CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]
_CLICK_LIMIT_KEYS = ["user_id", "ad_id", "click_date"]


def count_excess_clicks(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Count clicks over the daily limit as ``user_id, ad_id, click_date, n_dropped``. Requires no sort."""
    daily_groups = _with_click_date(_select_valid_clicks(clicks)).groupBy(
        *_CLICK_LIMIT_KEYS
    )
    return daily_groups.agg((count("*") - max_clicks).alias("n_dropped")).filter(
        "n_dropped > 0"
    )


def filter_allowed_clicks(clicks: DataFrame, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Keep the first ``max_clicks`` clicks per user, ad and day, ranked by ``ts``, then ``seq``."""
    return _expand_allowed_clicks(
        _select_earliest_clicks(
            _select_valid_clicks(clicks).withColumn("copies", lit(1)), max_clicks
        ),
        max_clicks,
    )


def count_by_province(
    clicks: DataFrame, windows: Windows = PROVINCE_WINDOWS, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Count allowed clicks per window and province as ``window_end, province, n_clicks``."""
    return _build_province_report(
        pane_counts(filter_allowed_clicks(clicks, max_clicks), ["province"], windows),
        windows,
    )


def start_click_screening(
    job: StreamJob, clicks: DataFrame, max_clicks: int = MAX_CLICKS
) -> StreamingQuery:
    """Stream allowed clicks to ``passed``, warnings to ``warnings`` and running excess counts to ``dropped``."""

    def process_batch(batch: MicroBatch, new_clicks: DataFrame) -> None:
        allowed_clicks, dropped_counts = _apply_click_limit(
            batch, new_clicks, max_clicks
        )
        batch.deliver("passed", allowed_clicks)
        batch.deliver("dropped", dropped_counts)

    return start_ordered_stream(
        job, process_batch, _select_valid_clicks(clicks), counted=True
    )


def start_by_province(
    job: StreamJob,
    clicks: DataFrame,
    windows: Windows = PROVINCE_WINDOWS,
    max_clicks: int = MAX_CLICKS,
) -> StreamingQuery:
    """Stream :func:`count_by_province`, emitting closed windows to ``counts`` and warnings to ``warnings``."""

    def process_batch(batch: MicroBatch, new_clicks: DataFrame) -> None:
        allowed_clicks, _ = _apply_click_limit(batch, new_clicks, max_clicks)
        emit_closed_windows(
            batch,
            "counts",
            pane_counts(allowed_clicks, ["province"], windows),
            windows,
            _build_province_report,
        )

    return start_ordered_stream(
        job, process_batch, _select_valid_clicks(clicks), counted=True
    )


def read_blacklist(job: StreamJob) -> DataFrame:
    """Return each warning from :func:`start_click_screening` with its total number of dropped clicks."""
    dropped_counts = (
        job.read("dropped")
        .groupBy(*_CLICK_LIMIT_KEYS)
        .agg(F.max("n_dropped").alias("n_dropped"))
    )
    return job.read("warnings").join(dropped_counts, _CLICK_LIMIT_KEYS)


def _apply_click_limit(
    batch: MicroBatch, new_clicks: DataFrame, max_clicks: int
) -> tuple[DataFrame, DataFrame]:
    """Emit a micro-batch's warnings, and return its allowed clicks and updated dropped-click counts."""
    # State holds the day's earlier clicks as one row per key, counted in ``copies``, which sorts before new clicks.
    state_table = batch.job.keyed_table("tallies", _CLICK_LIMIT_KEYS)
    clicks_with_state = batch.with_remembered(state_table, _with_click_date(new_clicks))
    daily_totals = clicks_with_state.groupBy(*_CLICK_LIMIT_KEYS).agg(
        F.max("ts").alias("ts"), F.sum("copies").alias("copies")
    )
    batch.remember(
        state_table, daily_totals, keep=col("ts") >= batch.until // DAY * DAY
    )

    dropped_counts = daily_totals.selectExpr(
        *_CLICK_LIMIT_KEYS, f"copies - {max_clicks} AS n_dropped"
    )
    earliest_clicks = batch.cached(
        _select_earliest_clicks(clicks_with_state, max_clicks).filter(
            batch.settles(col("ts"))
        )
    )
    first_excess_clicks = earliest_clicks.filter(
        f"earlier <= {max_clicks} AND earlier + copies > {max_clicks}"
    )
    batch.deliver(
        "warnings",
        first_excess_clicks.selectExpr(*_CLICK_LIMIT_KEYS, "ts AS warned_ts"),
    )
    return _expand_allowed_clicks(earliest_clicks, max_clicks), dropped_counts.filter(
        "n_dropped > 0"
    )


def _select_valid_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.filter(all_not_null("user_id", "ad_id", "ts")).select(*_CLICK_COLUMNS)


def _with_click_date(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("click_date", utc_date("ts"))


def _select_earliest_clicks(click_counts: DataFrame, max_clicks: int) -> DataFrame:
    """Return the first ``max_clicks + 1`` rows per key, with the number of preceding clicks in ``earlier``.

    Only these rows can be allowed or trigger a warning, so a bot's remaining clicks are never shuffled.
    """
    earliest_clicks = top_n_per_group(
        _with_click_date(click_counts), _CLICK_LIMIT_KEYS, ["ts", "seq"], max_clicks + 1
    )
    cumulative_window = Window.partitionBy(*_CLICK_LIMIT_KEYS).orderBy("place")
    return earliest_clicks.withColumn(
        "earlier", F.sum("copies").over(cumulative_window) - col("copies")
    )


def _expand_allowed_clicks(earliest_clicks: DataFrame, max_clicks: int) -> DataFrame:
    allowed_copies = least("copies", max_clicks - col("earlier"))
    return explode_copies(
        earliest_clicks.select(*_CLICK_COLUMNS, allowed_copies.alias("copies"))
    )


def _build_province_report(panes: DataFrame, windows: Windows) -> DataFrame:
    return sliding_counts(panes, ["province"], windows).withColumnRenamed(
        "n", "n_clicks"
    )
