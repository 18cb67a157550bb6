"""Compare users across the user table, the behaviour log and the ad click log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, when, zeroifnull

from clickloom.functions.columns import all_not_null
from clickloom.jobs.behavior.events import BUY, CART, select_events, is_behavior
from clickloom.operators.lists import set_operations, concat_values_by_key


def reconcile_users_with_events(users: DataFrame, events: DataFrame) -> DataFrame:
    """Full outer join users with their event summaries. ``side`` indicates which tables contain each user."""
    activity = (
        events.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("n_events"), F.max("ts").alias("last_ts"))
    )
    joined = users.selectExpr("user_id", "username", "true AS registered").join(
        activity, "user_id", "full"
    )
    side = (
        when(isnull("registered"), "log_only")
        .when(isnull("n_events"), "registry_only")
        .otherwise("both")
    )
    return joined.select(
        "user_id",
        side.alias("side"),
        "username",
        zeroifnull("n_events").alias("n_events"),
        "last_ts",
    )


def purchases_and_ads(events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Cogroup purchases and ad clicks by user, listing all items bought and all ads clicked."""
    inputs = {
        "bought_items": select_events(events, BUY, "user_id", "item_id"),
        "clicked_ads": clicks.filter(all_not_null("user_id", "ad_id")).select(
            "user_id", "ad_id"
        ),
    }
    return concat_values_by_key(inputs, "user_id")


def combine_audiences(
    events: DataFrame, left: str = CART, right: str = BUY
) -> DataFrame:
    """Compute the union, intersection and difference of two behaviours' users, with one input row per event."""
    return set_operations(
        *(
            events.filter(is_behavior(behavior)).select("user_id")
            for behavior in (left, right)
        )
    )
