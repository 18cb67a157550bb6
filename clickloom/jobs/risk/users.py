"""Identify suspicious users and trusted buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from clickloom.jobs.behavior.events import BUY, select_events
from clickloom.jobs.marketing.ad_clicks import count_excess_clicks
from clickloom.jobs.risk.logins import failure_alerts


def suspicious_users(
    logins: DataFrame, clicks: DataFrame, users: DataFrame
) -> DataFrame:
    """Return users with a login alert or click-fraud warning, including their profile if registered."""
    alerts = failure_alerts(logins).select("user_id", "last_fail")
    warnings = count_excess_clicks(clicks).select("user_id", "n_dropped")
    totals = (
        alerts.unionByName(warnings, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("last_fail").alias("login_alerts"),
            count("n_dropped").alias("ad_warnings"),
            zeroifnull(F.sum("n_dropped")).alias("dropped_clicks"),
        )
    )
    return users.select("user_id", "username", "city").join(totals, "user_id", "right")


def trusted_buyers(users: DataFrame, events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return registered users who made a purchase and never exceeded the click limit."""
    buyers = select_events(events, BUY, "user_id").distinct()
    blacklist = count_excess_clicks(clicks).select("user_id").distinct()
    profiles = users.select("user_id", "username", "city")
    return profiles.join(buyers, "user_id", "left_semi").join(
        blacklist, "user_id", "left_anti"
    )
