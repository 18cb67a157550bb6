"""Track orders from their ``create`` event to their ``pay`` event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import all_not_null
from clickloom.functions.times import MINUTE
from clickloom.operators.ordered import with_running_min
from clickloom.operators.ranking import last_per_key
from clickloom.streaming.job import MicroBatch, StreamJob
from clickloom.streaming.ordered import start_ordered_stream, with_lookback_events

# A payment is on time if it occurs less than this many seconds after the create event.
PAYMENT_TIMEOUT = 15 * MINUTE


def select_create_and_pay_events(events: DataFrame) -> DataFrame:
    """Select create and pay events, copying ``ts`` to ``created_ts`` or ``paid_ts``. Supports streaming input."""
    event_type, ts = col("event_type"), col("ts")
    valid_events = events.filter(
        all_not_null("order_id", "ts") & event_type.isin("create", "pay")
    )
    return valid_events.withColumns(
        {
            "created_ts": when(event_type == "create", ts),
            "paid_ts": when(event_type == "pay", ts),
        }
    )


def order_timeouts(events: DataFrame, within: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Match each create event to its first on-time payment. Status is ``paid`` if there is one, else ``timeout``."""
    # A running minimum in reverse time order finds the next payment without a many-to-many join per order.
    newest_first = [-col("ts"), isnull("paid_ts"), "seq"]
    with_next_payment = with_running_min(
        select_create_and_pay_events(events),
        ["order_id"],
        newest_first,
        "next_pay",
        "paid_ts",
    )
    is_on_time = col("next_pay") < col("created_ts") + within
    return with_next_payment.filter(isnotnull("created_ts")).select(
        col("seq").alias("create_seq"),
        "order_id",
        "created_ts",
        when(is_on_time, col("next_pay")).alias("paid_ts"),
        when(is_on_time, "paid").otherwise("timeout").alias("status"),
    )


def start_order_timeouts(
    job: StreamJob, events: DataFrame, within: int = PAYMENT_TIMEOUT
) -> StreamingQuery:
    """Run :func:`order_timeouts` on a stream, emitting to ``paid`` on payment or ``timeouts`` at the deadline."""

    def process_batch(batch: MicroBatch, new_events: DataFrame) -> None:
        outcomes = order_timeouts(
            with_lookback_events(batch, new_events, within), within
        )
        emit_ts = coalesce("paid_ts", _payment_deadline(within))
        batch.route(
            outcomes.filter(batch.settles(emit_ts)),
            paid=_is_paid(),
            timeouts=~_is_paid(),
        )

    return start_ordered_stream(
        job,
        process_batch,
        select_create_and_pay_events(events).select(
            "seq", "order_id", "event_type", "ts"
        ),
    )


def order_status_column(within: int = PAYMENT_TIMEOUT) -> Column:
    """Derive an order's status from its earliest ``created_ts`` and ``paid_ts``. Payment may precede creation."""
    return (
        when(isnull("created_ts"), "pay_without_create")
        .when(isnull("paid_ts"), "timeout")
        .when(col("paid_ts") <= _payment_deadline(within), "paid")
        .otherwise("paid_late")
    )


def earliest_timestamp_aggs() -> list[Column]:
    return [F.min("created_ts").alias("created_ts"), F.min("paid_ts").alias("paid_ts")]


def order_statuses(events: DataFrame, within: int = PAYMENT_TIMEOUT) -> DataFrame:
    """Return one row of ``order_id, created_ts, paid_ts, status`` per order."""
    return _aggregate_order_statuses(select_create_and_pay_events(events), within)


def start_order_statuses(
    job: StreamJob, events: DataFrame, within: int = PAYMENT_TIMEOUT
) -> StreamingQuery:
    """Emit an order to ``paid`` or ``problems`` whenever its status changes as event time advances.

    Order state never expires, so a timeout is updated to a late payment no matter how late the payment is.
    """
    order_state = job.keyed_table("orders", ["order_id"])

    def process_batch(batch: MicroBatch, new_events: DataFrame) -> None:
        deadline_in_batch = col("created_ts").between(
            batch.since - within + 1, batch.until - within
        )
        events_with_state = batch.with_remembered(
            order_state, new_events, due=deadline_in_batch & isnull("paid_ts")
        )
        updated_ts = greatest("created_ts", "paid_ts")
        emit_ts = when(isnull("paid_ts"), _payment_deadline(within)).otherwise(
            updated_ts
        )
        orders = _aggregate_order_statuses(events_with_state, within)
        should_emit = batch.settles(emit_ts)
        batch.route(
            orders, paid=should_emit & _is_paid(), problems=should_emit & ~_is_paid()
        )
        batch.remember(
            order_state, orders.filter(batch.settles(updated_ts)).drop("status")
        )

    return start_ordered_stream(
        job,
        process_batch,
        select_create_and_pay_events(events).select(
            "order_id", "created_ts", "paid_ts", "ts"
        ),
        counted=True,
    )


def read_order_statuses(job: StreamJob) -> DataFrame:
    """Return the latest status emitted by :func:`start_order_statuses` for each order."""
    status_history = job.history("paid").unionByName(job.history("problems"))
    return last_per_key(status_history, ["order_id"], ["batch_id"]).drop("batch_id")


def _aggregate_order_statuses(order_timestamps: DataFrame, within: int) -> DataFrame:
    return (
        order_timestamps.groupBy("order_id")
        .agg(*earliest_timestamp_aggs())
        .withColumn("status", order_status_column(within))
    )


def _payment_deadline(within: int) -> Column:
    return col("created_ts") + (within - 1)


def _is_paid() -> Column:
    return col("status") == "paid"
