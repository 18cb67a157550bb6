"""Alerts for temperature jumps, sustained rises, and threshold breaches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    max_by,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import HOUR, floor_div
from clickloom.jobs.sensors.readings import SENSOR, TIME_ORDER, usable
from clickloom.operators.bundles import bundle_rows, unbundle_rows
from clickloom.operators.folds import Fold, fold_in_order
from clickloom.operators.ordered import with_previous
from clickloom.operators.ranking import last_per_key
from clickloom.plans.scratch import materialize
from clickloom.streaming.job import MicroBatch, StreamJob
from clickloom.streaming.ordered import start_ordered_stream

MAX_JUMP = 10.0
RISE_SECONDS = 10
FREEZING_POINT = 32.0
HIGH_TEMPERATURE_THRESHOLD = 30.0


def jump_alerts(readings: DataFrame, max_jump: float = MAX_JUMP) -> DataFrame:
    """Return readings that differ from the sensor's previous reading by more than ``max_jump``."""
    lagged = with_previous(
        usable(readings), SENSOR, TIME_ORDER, previous_temperature="temperature"
    )
    jumps = lagged.filter(
        F.abs(col("temperature") - col("previous_temperature")) > max_jump
    )
    return jumps.select("seq", "sensor_id", "ts", "previous_temperature", "temperature")


def start_jump_alerts(
    job: StreamJob, readings: DataFrame, max_jump: float = MAX_JUMP
) -> StreamingQuery:
    """Run :func:`jump_alerts` on a stream and write to ``alerts``. State holds one reading per sensor."""
    last_readings = job.keyed_table("last_readings", SENSOR)

    def process_batch(batch: MicroBatch, new_readings: DataFrame) -> None:
        combined = batch.cached(batch.with_remembered(last_readings, new_readings))
        batch.remember(last_readings, last_per_key(new_readings, SENSOR, TIME_ORDER))
        batch.deliver("alerts", jump_alerts(combined, max_jump))

    return start_ordered_stream(job, process_batch, usable(readings))


def rising_alerts(readings: DataFrame, duration: int = RISE_SECONDS) -> DataFrame:
    """Return ``sensor_id, alert_ts`` for every ``duration`` seconds of strictly increasing temperature.

    A reading higher than the previous one starts a timer unless one is already active. Any other reading cancels
    the timer if it occurs before the timer fires. A gap in the readings does not cancel it.
    """
    return _fired_timers(_with_rise_flag(usable(readings)), duration)


def start_rising_alerts(
    job: StreamJob, readings: DataFrame, duration: int = RISE_SECONDS
) -> StreamingQuery:
    """Run :func:`rising_alerts` on a stream, writing to ``alerts`` when event time reaches ``alert_ts``.

    State holds each sensor's latest reading and timer expiry. Readings with the same timestamp are released
    together, so they are buffered in bundles.
    """
    sensor_state = job.keyed_table("sensors", SENSOR)
    alert_ts = col("alert_ts")

    def process_batch(batch: MicroBatch, bundles: DataFrame) -> None:
        new_readings = unbundle_rows(bundles)
        is_due = (alert_ts > batch.since) & (alert_ts <= batch.until)
        without_timers = new_readings.withColumn("alert_ts", lit(None).cast("bigint"))
        combined = batch.cached(
            batch.with_remembered(sensor_state, without_timers, is_due)
        )
        # Restore each stored timer by replaying the rise that started it.
        replay_cols = {
            "ts": coalesce(alert_ts - duration, "ts"),
            "is_rise": col("is_rise") | alert_ts.isNotNull(),
        }
        alerts = batch.cached(
            _fired_timers(_with_rise_flag(combined).withColumns(replay_cols), duration)
        )
        batch.deliver("alerts", alerts.filter(is_due))
        pending = alerts.filter(alert_ts > batch.until)
        batch.remember(
            sensor_state,
            last_per_key(new_readings, SENSOR, TIME_ORDER).join(
                pending, SENSOR, "left"
            ),
        )

    return start_ordered_stream(
        job, process_batch, bundle_rows(usable(readings), ["ts"])
    )


def _with_rise_flag(readings: DataFrame) -> DataFrame:
    lagged = with_previous(readings, SENSOR, TIME_ORDER, previous="temperature")
    return lagged.withColumn(
        "is_rise", coalesce(col("temperature") > col("previous"), lit(False))
    )


def _fired_timers(readings: DataFrame, duration: int) -> DataFrame:
    """Return ``sensor_id, alert_ts`` for each timer that fires.

    Only sustained rises need to be folded: any timer still active at a sustained rise was also started by one.
    """
    timer_fold = Fold(
        "due bigint",
        step=lambda state, rise: (
            state if state and rise.ts < state.due else (rise.ts + duration,)
        ),
        # Precompute the segment's final timer expiry for each possible overlap, in seconds, with an earlier timer.
        summary=(
            "min(ts) AS first_ts",
            f"""transform(sequence(0, {duration}), reach -> aggregate(
                sort_array(collect_list(ts)), min(ts) + reach, (due, rise) -> if(rise < due, due, rise + {duration})
            )) AS dues""",
        ),
        leap=lambda state, segment: (
            segment.dues[max(state.due - segment.first_ts, 0) if state else 0],
        ),
    )
    timers = fold_in_order(
        materialize(_find_sustained_rises(readings, duration)),
        SENSOR,
        ["ts"],
        timer_fold,
    )
    return timers.filter(col("state.due") == col("ts") + duration).selectExpr(
        "sensor_id", "state.due AS alert_ts"
    )


def _find_sustained_rises(readings: DataFrame, duration: int) -> DataFrame:
    """Return ``sensor_id, ts`` for each second whose last reading is a rise not cancelled within ``duration``.

    Readings are partitioned by sensor and time bucket. Each bucket overlaps the next by ``duration`` seconds.
    """
    ts, width = col("ts"), max(HOUR, duration)
    per_second = readings.groupBy("sensor_id", "ts").agg(
        bool_or(~col("is_rise")).alias("cancels"),
        max_by("is_rise", "seq").alias("ends_rising"),
    )
    bucketed = per_second.withColumn(
        "block",
        explode(sequence(floor_div(ts - duration, width), floor_div(ts, width))),
    )
    lookahead = (
        Window.partitionBy("sensor_id", "block")
        .orderBy(ts.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    not_cancelled = coalesce(
        F.min(when(col("cancels"), ts)).over(lookahead) >= ts + duration, lit(True)
    )
    is_sustained = (
        not_cancelled & col("ends_rising") & (col("block") == floor_div(ts, width))
    )
    return (
        bucketed.withColumn("is_lasting", is_sustained)
        .filter("is_lasting")
        .select("sensor_id", "ts")
    )


def with_freezing_route(
    readings: DataFrame, freezing_point: float = FREEZING_POINT
) -> DataFrame:
    """Set ``route`` to ``alert``, with a message, for readings below the freezing point, and to ``main`` otherwise."""
    is_freezing = col("temperature") < freezing_point
    return usable(readings).withColumns(
        {
            "route": when(is_freezing, "alert").otherwise("main"),
            "message": when(
                is_freezing, concat(lit("freezing alert for "), "sensor_id")
            ),
        }
    )


def start_freezing_alerts(
    job: StreamJob, readings: DataFrame, freezing_point: float = FREEZING_POINT
) -> StreamingQuery:
    """Route freezing readings to ``alerts`` and all others to ``main``."""
    is_alert = col("route") == "alert"
    return job.start_routes(
        with_freezing_route(readings, freezing_point), alerts=is_alert, main=~is_alert
    )


def split_by_temperature(
    readings: DataFrame, high_above: float = HIGH_TEMPERATURE_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split readings into high (``warning``) and low (``healthy``). Only the high side keeps ``temperature``."""
    is_high = col("temperature") > high_above
    return (
        usable(readings)
        .filter(is_high)
        .selectExpr("seq", "sensor_id", "temperature", "'warning' AS status"),
        usable(readings)
        .filter(~is_high)
        .selectExpr("seq", "sensor_id", "'healthy' AS status"),
    )


def merge_statuses(high: DataFrame, low: DataFrame) -> DataFrame:
    """Union the two outputs of :func:`split_by_temperature`. Both functions also support streaming DataFrames."""
    merged = high.withColumn("route", lit("high")).unionByName(
        low.withColumn("route", lit("low")), allowMissingColumns=True
    )
    return merged.select("seq", "sensor_id", "route", "temperature", "status")


def start_statuses(
    job: StreamJob, readings: DataFrame, high_above: float = HIGH_TEMPERATURE_THRESHOLD
) -> StreamingQuery:
    """Split a stream into the ``high`` and ``low`` outputs, and write their union to ``statuses``."""

    def process_batch(batch: MicroBatch) -> None:
        high, low = split_by_temperature(batch.cached(batch.rows), high_above)
        batch.deliver("high", high)
        batch.deliver("low", low)
        batch.deliver("statuses", merge_statuses(high, low))

    return job.start(usable(readings), process_batch)
