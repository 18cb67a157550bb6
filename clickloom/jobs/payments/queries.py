"""Run the payment jobs on the stored ``order_events`` and ``receipts`` tables."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.payments import orders, receipts
from clickloom.sources.tables import read_tables
from clickloom.streaming.backfill import StoredLog, backfill

_SOURCE_TABLES = ("order_events", "receipts")


def order_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order events and report whether each created order was paid within 15 minutes."""
    job = backfill(
        orders.start_order_timeouts, StoredLog(spark, data_dir, "order_events")
    )
    return job.read("paid", "timeouts")


def order_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order on the stream as paid, paid late, timed out or paid without a create event."""
    job = backfill(
        orders.start_order_statuses, StoredLog(spark, data_dir, "order_events")
    )
    return orders.read_order_statuses(job)


def payment_receipt_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the payment and receipt streams on transaction id with a five-second tolerance."""
    logs = (StoredLog(spark, data_dir, table) for table in _SOURCE_TABLES)
    return backfill(receipts.start_receipt_join, *logs).read("matched")


def payment_reconciliation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream matched payments, payments without a receipt and receipts without a payment."""
    logs = (StoredLog(spark, data_dir, table) for table in _SOURCE_TABLES)
    return backfill(receipts.start_reconciliation, *logs).read(*receipts.STATUSES)


def order_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and receipt-confirmed orders by hour and status."""
    return receipts.settlement_by_hour(*read_tables(spark, data_dir, *_SOURCE_TABLES))
