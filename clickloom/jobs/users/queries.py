"""Entry points that run the user jobs on stored tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.users import audiences, profiles
from clickloom.session import bind_to_session
from clickloom.sources.catalog import query_views, shared_view
from clickloom.sources.tables import read_table, read_tables

CAMPAIGN_SELECTION = r"""
SELECT user_id, username AS login_name, age + 1 AS next_age
FROM users
WHERE age BETWEEN 18 AND 60 AND sex IN ('female', 'male') AND user_id % 3 <> 0
  AND (username LIKE 'k%' OR full_name LIKE '%ren%' OR city RLIKE r'\A[a-z]+wick\z')
"""


def user_profile_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cleaned name, handle, age band and serialized attributes."""
    return profiles.clean_profiles(read_table(spark, data_dir, "user_info"))


def user_fixed_size_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly ten users."""
    return profiles.sample_users(
        read_table(spark, data_dir, "user_info"), size=10, seed=100
    )


def scalar_function_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name lengths with scalar Python UDFs, called from SQL and the DataFrame API."""
    return profiles.name_lengths(read_table(spark, data_dir, "user_info"))


def custom_mean_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age per occupation with a mergeable Python aggregate."""
    return profiles.mean_age_by_occupation(read_table(spark, data_dir, "user_info"))


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign selection SQL in a separate session against a shared view of the user table."""
    campaign_spark = spark.newSession()
    with shared_view(
        read_table(spark, data_dir, "user_info"), f"users_{uuid.uuid4().hex}"
    ) as view:
        return bind_to_session(
            query_views(
                campaign_spark, CAMPAIGN_SELECTION, users=campaign_spark.table(view)
            ),
            spark,
        )


def user_activity_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users as registered and active, registered only, or present only in the event log."""
    return audiences.reconcile_users_with_events(
        *read_tables(spark, data_dir, "user_info", "user_behavior")
    )


def user_buys_and_ads_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchased items and clicked ads."""
    return audiences.purchases_and_ads(
        *read_tables(spark, data_dir, "user_behavior", "ad_clicks")
    )


def audience_set_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union, intersection and difference of the add-to-cart and purchase audiences."""
    return audiences.combine_audiences(read_table(spark, data_dir, "user_behavior"))
