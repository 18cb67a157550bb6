"""Tests for the user jobs."""

from clickloom.jobs.users import queries, sql
from clickloom.sources.catalog import query_views, shared_view
from clickloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    data_dir,
    parametrize_queries,
    append_to_table,
    collect_sorted_rows,
)

PROFILE_QUERIES = [
    (queries.user_profile_cleanup, sql.CLEAN_PROFILES),
    (queries.scalar_function_sql, sql.NAME_LENGTHS),
    (queries.custom_mean_aggregate, sql.MEAN_AGE_BY_OCCUPATION),
    (queries.sql_over_views, sql.CAMPAIGN_USERS),
]
AUDIENCE_QUERIES = [
    (queries.user_activity_outer_join, sql.USER_EVENT_RECONCILIATION),
    (queries.user_buys_and_ads_cogroup, sql.PURCHASES_AND_ADS),
    (queries.audience_set_operations, sql.COMBINED_AUDIENCES),
]

# Synthetic user records.
EDGE_CASE_USERS = [
    (1, "kim", " Kim \U0001f4a1,, ", 18, "", "", "male"),
    (2, "_x_y", " , ", -1, None, "awick\n", "female"),
    (-4, "K", "", 60, "clerk", "awick\n", "female"),
    (5, "lo_5", None, None, "Clerk", None, None),
    (6, "kay", "Karen", 50, "clerk", "bwick", "female"),
]


@parametrize_queries(PROFILE_QUERIES + AUDIENCE_QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


@parametrize_queries(PROFILE_QUERIES)
def test_matches_sql_on_edge_cases(spark, tmp_path, query, expected):
    append_to_table(tmp_path, "user_info", EDGE_CASE_USERS)
    assert_matches_sql(query(spark, tmp_path), expected, tmp_path)


def test_shared_view_returns_same_users_in_new_session(spark):
    new_session = spark.newSession()
    with shared_view(read_table(spark, data_dir(), "user_info"), "registry") as view:
        campaign_users = query_views(
            new_session, queries.CAMPAIGN_SELECTION, users=new_session.table(view)
        )
    assert_matches_sql(campaign_users, sql.CAMPAIGN_USERS, data_dir())


def test_sample_contains_ten_distinct_registered_users(spark):
    users = collect_sorted_rows(
        read_table(spark, data_dir(), "user_info").select("user_id", "username", "age")
    )
    sample = collect_sorted_rows(queries.user_fixed_size_sample(spark, data_dir()))
    assert [(row[0], row[4]) for row in sample] == [
        (rank, len(users)) for rank in range(1, 11)
    ]
    assert len({row[1:4] for row in sample} & set(users)) == 10
