"""Entry points that run the sensor jobs on the stored ``sensor_readings`` table."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.sensors import alerts
from clickloom.plans.scratch import scratch_folder
from clickloom.sources.tables import SCHEMAS, read_table
from clickloom.streaming.backfill import StoredLog, backfill, run_available_now
from clickloom.streaming.documents import FolderIndex

TABLE = "sensor_readings"


def sensor_rising_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an alert whenever a temperature rises continuously for ten seconds."""
    return backfill(alerts.start_rising_alerts, StoredLog(spark, data_dir, TABLE)).read(
        "alerts"
    )


def sensor_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an alert whenever a sensor's consecutive readings differ by more than ten degrees."""
    return backfill(alerts.start_jump_alerts, StoredLog(spark, data_dir, TABLE)).read(
        "alerts"
    )


def sensor_freezing_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream freezing readings to ``alerts`` and the rest to ``main``, and return both outputs."""
    return run_available_now(
        alerts.start_freezing_alerts, StoredLog(spark, data_dir, TABLE)
    ).read("alerts", "main")


def sensor_route_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into warnings (above 30 degrees) and healthy readings, then union them."""
    return run_available_now(
        alerts.start_statuses, StoredLog(spark, data_dir, TABLE)
    ).read("statuses")
