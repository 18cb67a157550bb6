"""Detect patterns in each user's login events, ordered by ``ts``, then ``seq``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import all_not_null
from clickloom.operators.ordered import change_points, with_previous, with_running_sum
from clickloom.operators.ranking import top_n_per_group
from clickloom.plans.scratch import store
from clickloom.sources.files import read_csv, write_csv
from clickloom.sources.tables import SCHEMAS
from clickloom.streaming.job import MicroBatch, StreamJob
from clickloom.streaming.ordered import start_ordered_stream, with_lookback_events

_TIME_ORDER = ["ts", "seq"]


def failure_alerts(logins: DataFrame, within: int = 2) -> DataFrame:
    """Return one row per pair of consecutive login failures less than ``within`` seconds apart.

    Any other event between them breaks the pair. Pairs can overlap, so three rapid failures produce two rows.
    """
    attempts = _select_login_attempts(logins).withColumn(
        "failed_at", when(_is_failure(), col("ts"))
    )
    pairs = with_previous(attempts, ["user_id"], _TIME_ORDER, first_fail="failed_at")
    alerts = pairs.filter(col("failed_at") - col("first_fail") < within)
    return alerts.selectExpr(
        "seq AS last_seq", "user_id", "first_fail", "ts AS last_fail"
    )


def start_failure_alerts(
    job: StreamJob, logins: DataFrame, within: int = 2
) -> StreamingQuery:
    """Run :func:`failure_alerts` on a stream.

    A pair is emitted to ``alerts`` once no out-of-order event can fall between the two failures.
    """

    def process_batch(batch: MicroBatch, attempts: DataFrame) -> None:
        alerts = failure_alerts(with_lookback_events(batch, attempts, within), within)
        batch.deliver("alerts", alerts.filter(batch.settles(col("last_fail"))))

    return start_ordered_stream(job, process_batch, _select_login_attempts(logins))


def failure_bursts(
    logins: DataFrame, min_failures: int = 2, within: int = 2
) -> DataFrame:
    """Return one row per run of consecutive failures with at least ``min_failures`` in its first ``within`` seconds."""
    run_boundary = (~_is_failure()).cast("int")
    with_run_ids = with_running_sum(
        _select_login_attempts(logins), ["user_id"], _TIME_ORDER, "run", run_boundary
    )
    failures_per_second = (
        with_run_ids.filter(_is_failure())
        .groupBy("user_id", "run", "ts")
        .agg(F.min("seq").alias("seq"), count("*").alias("failures"))
    )
    # Only the first ``within`` seconds of a run are needed, regardless of how long the attack lasts.
    initial_failures = top_n_per_group(
        failures_per_second, ["user_id", "run"], ["ts"], within
    ).withColumn("first_fail", F.min("ts").over(Window.partitionBy("user_id", "run")))
    candidate_bursts = (
        initial_failures.filter(col("ts") - col("first_fail") < within)
        .groupBy("user_id", "run", "first_fail")
        .agg(
            min_by("seq", "ts").alias("first_seq"),
            F.max("ts").alias("last_fail"),
            F.sum("failures").alias("failures"),
        )
    )
    bursts = candidate_bursts.filter(col("failures") >= min_failures)
    return bursts.select("first_seq", "user_id", "first_fail", "last_fail", "failures")


def ip_changes(logins: DataFrame) -> DataFrame:
    """Return logins where the user's next login came from a different IP address, given in ``next_ip``."""
    login_ips = logins.filter(all_not_null("user_id", "ts")).select(
        "seq", "user_id", "ts", "ip"
    )
    return change_points(login_ips, ["user_id"], _TIME_ORDER, "ip")


def export_ip_changes(
    spark: SparkSession,
    input_glob: str,
    output_path: str,
    schema: str | None = SCHEMAS["login_events"],
    multiline: bool = False,
) -> DataFrame:
    """Run :func:`ip_changes` on the CSV files matching ``input_glob`` and overwrite the CSV at ``output_path``.

    Input files must have headers. Pass ``schema=None`` to infer the schema, and set ``multiline`` if fields may
    contain line breaks. Returns the exported data, read back from ``output_path``.
    """
    logins = read_csv(spark, input_glob, schema, multiline=multiline).select(
        "seq", "user_id", "ts", "ip"
    )
    changes = ip_changes(store(logins, "logins"))
    write_csv(changes, output_path, replace=True)
    return read_csv(spark, output_path, changes.schema.toDDL(), multiline=multiline)


def _select_login_attempts(logins: DataFrame) -> DataFrame:
    return logins.filter(all_not_null("user_id", "ts")).select(
        "seq", "user_id", "event_type", "ts"
    )


def _is_failure() -> Column:
    return col("event_type").eqNullSafe("fail")
