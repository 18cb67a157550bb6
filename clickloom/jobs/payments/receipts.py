"""Match payments to receipts on transaction id, with timestamps at most ``tolerance`` seconds apart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import HOUR, floor_to
from clickloom.jobs.payments.orders import (
    PAYMENT_TIMEOUT,
    earliest_timestamp_aggs,
    select_create_and_pay_events,
    order_status_column,
)
from clickloom.operators.joins import interval_join, stream_interval_join
from clickloom.streaming.clock import EVENT_TIME
from clickloom.streaming.job import MicroBatch, StreamJob
from clickloom.streaming.ordered import start_ordered_stream, with_lookback_events

TOLERANCE_SECONDS = 5
STATUSES = ("matched", "unmatched_pay", "unmatched_receipt")

_PAIR_COLUMNS = [
    "pay_seq",
    "receipt_seq",
    "tx_id",
    "order_id",
    "channel",
    "pay_ts",
    "receipt_ts",
]
_HAS_TRANSACTION = "tx_id <> '' AND ts IS NOT NULL"


def reconcile(
    order_events: DataFrame, receipts: DataFrame, tolerance: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return all matched pairs, unmatched payments and unmatched receipts, labelled by ``status``."""
    payments = _select_payments(order_events)
    valid_receipts = _select_receipts(receipts)
    joined_payments = interval_join(
        payments, valid_receipts, "tx_id", ("pay_ts", "receipt_ts"), tolerance, "left"
    )
    unmatched_receipts = interval_join(
        valid_receipts,
        payments,
        "tx_id",
        ("receipt_ts", "pay_ts"),
        tolerance,
        "left_anti",
    )
    status = (
        when(isnull("receipt_ts"), "unmatched_pay")
        .when(isnull("pay_ts"), "unmatched_receipt")
        .otherwise("matched")
    )
    return joined_payments.unionByName(
        unmatched_receipts, allowMissingColumns=True
    ).select(*_PAIR_COLUMNS, status.alias("status"))


def start_receipt_join(
    job: StreamJob,
    order_events: DataFrame,
    receipts: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Emit each payment-receipt pair to ``matched`` as soon as both events have arrived."""

    def with_watermark(df: DataFrame, prefix: str) -> DataFrame:
        return job.clock.watermarked(df, job.delay, f"{prefix}_ts").withColumnRenamed(
            EVENT_TIME, f"{prefix}_time"
        )

    # Repeat the tolerance as an event-time range condition so Spark can evict join state.
    interval = f"INTERVAL {tolerance} SECONDS"
    within_tolerance = expr(
        f"receipt_time >= pay_time - {interval} AND receipt_time <= pay_time + {interval}"
    )
    payments = with_watermark(_select_payments(order_events), "pay")
    valid_receipts = with_watermark(_select_receipts(receipts), "receipt")
    pairs = stream_interval_join(
        payments,
        valid_receipts,
        "tx_id",
        ("pay_ts", "receipt_ts"),
        tolerance,
        within_tolerance,
    )
    return job.start_output("matched", pairs.select(*_PAIR_COLUMNS))


def start_reconciliation(
    job: StreamJob,
    order_events: DataFrame,
    receipts: DataFrame,
    tolerance: int = TOLERANCE_SECONDS,
) -> StreamingQuery:
    """Run :func:`reconcile` on two streams, with one output for each of the ``STATUSES``.

    A row is emitted as unmatched once event time on both streams has advanced far enough to rule out a match.
    """

    def process_batch(batch: MicroBatch, new_events: DataFrame) -> None:
        events = with_lookback_events(batch, new_events, 2 * tolerance)
        is_payment = col("is_payment")
        outcomes = reconcile(
            events.filter(is_payment), events.filter(~is_payment), tolerance
        )
        status = col("status")
        emit_ts = greatest("pay_ts", "receipt_ts") + when(
            status == "matched", 0
        ).otherwise(tolerance)
        batch.route(
            outcomes.filter(batch.settles(emit_ts)),
            **{name: status == name for name in STATUSES},
        )

    return start_ordered_stream(
        job,
        process_batch,
        order_events.filter(_HAS_TRANSACTION).selectExpr(
            "true AS is_payment", "seq", "tx_id", "order_id", "ts"
        ),
        receipts.filter(_HAS_TRANSACTION).selectExpr(
            "false AS is_payment", "seq", "tx_id", "channel", "ts"
        ),
    )


def settlement_by_hour(
    order_events: DataFrame,
    receipts: DataFrame,
    within: int = PAYMENT_TIMEOUT,
    tolerance: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Count total and settled orders by hour of first event and status.

    An order is settled if any of its pay events has a matching receipt.
    """
    events = select_create_and_pay_events(order_events).select(
        "order_id", "tx_id", "created_ts", "paid_ts"
    )
    payments = events.filter("paid_ts IS NOT NULL AND tx_id <> ''")
    matched_payments = interval_join(
        payments,
        _select_receipts(receipts),
        "tx_id",
        ("paid_ts", "receipt_ts"),
        tolerance,
        "left_semi",
    )
    orders = (
        events.unionByName(
            matched_payments.selectExpr("order_id", "true AS settled"),
            allowMissingColumns=True,
        )
        .groupBy("order_id")
        .agg(*earliest_timestamp_aggs(), bool_or("settled").alias("settled"))
    )
    hour_start = floor_to(least("created_ts", "paid_ts"), HOUR)
    return orders.groupBy(
        hour_start.alias("hour_start"), order_status_column(within).alias("status")
    ).agg(count("*").alias("n_orders"), count_if("settled").alias("n_settled"))


def _select_payments(order_events: DataFrame) -> DataFrame:
    """Select order events that have a transaction id and a timestamp as payments, regardless of event type."""
    return order_events.filter(_HAS_TRANSACTION).selectExpr(
        "seq AS pay_seq", "tx_id", "order_id", "ts AS pay_ts"
    )


def _select_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter(_HAS_TRANSACTION).selectExpr(
        "seq AS receipt_seq", "tx_id", "channel", "ts AS receipt_ts"
    )
