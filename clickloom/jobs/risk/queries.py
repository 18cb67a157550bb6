"""Entry points that run the risk jobs on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.risk import logins, users
from clickloom.sources.tables import read_table, read_tables
from clickloom.streaming.backfill import StoredLog, backfill


def login_failure_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an alert for each pair of consecutive failed logins within two seconds."""
    return backfill(
        logins.start_failure_alerts, StoredLog(spark, data_dir, "login_events")
    ).read("alerts")


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of failed logins that start with at least two failures within two seconds."""
    return logins.failure_bursts(read_table(spark, data_dir, "login_events"))


def user_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with login alerts or click-fraud warnings, along with the count of each."""
    return users.suspicious_users(
        *read_tables(spark, data_dir, "login_events", "ad_clicks", "user_info")
    )


def buyers_not_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered buyers who have never been flagged for click fraud."""
    return users.trusted_buyers(
        *read_tables(spark, data_dir, "user_info", "user_behavior", "ad_clicks")
    )
