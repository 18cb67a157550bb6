"""Clean and summarize user profiles using built-in functions and Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, length, lit, substring_index

from clickloom.functions.columns import bucketize
from clickloom.functions.text import columns_to_map, format_key_values, clean_text
from clickloom.operators.sampling import fixed_size_sample
from clickloom.operators.user_functions import (
    Aggregate,
    partial_states,
    register_aggregate,
    register_scalar,
)
from clickloom.sources.catalog import query_views

# Inclusive upper bound of each age band.
AGE_BANDS = {"unknown": -1, "young": 19, "target": 50}

# Mergeable mean aggregate with (sum, count) state.
MEAN = Aggregate(
    start=lambda: (0, 0),
    add=lambda state, value: (
        state if value is None else (state[0] + value, state[1] + 1)
    ),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda state: (*state, state[0] / state[1] if state[1] else None),
    result_type="struct<total bigint, n bigint, mean double>",
)


def clean_profiles(users: DataFrame) -> DataFrame:
    """Return each user's cleaned name, handle and age band, with the other fields serialized into ``attributes``."""
    return users.withColumn("clean_name", clean_text("full_name")).select(
        "user_id",
        "clean_name",
        length("clean_name").alias("name_length"),
        substring_index("username", "_", 1).alias("handle"),
        coalesce(bucketize("age", AGE_BANDS, above="older"), lit("unknown")).alias(
            "age_band"
        ),
        format_key_values(columns_to_map(["city", "professional", "sex"])).alias(
            "attributes"
        ),
    )


def sample_users(users: DataFrame, size: int, seed: int) -> DataFrame:
    """Randomly sample ``size`` users, numbered in ``pick``, with the total user count in ``population``."""
    population = users.agg(count("*")).scalar()
    sampled = fixed_size_sample(
        users.select("user_id", "username", "age"), ["user_id"], size, seed
    )
    return sampled.withColumn("population", population)


def name_lengths(users: DataFrame, padding: int = 10) -> DataFrame:
    """Compute raw and padded full name lengths, calling one Python UDF from SQL and one from the DataFrame API."""
    spark = users.sparkSession
    register_scalar(
        spark, "text_length", lambda text: None if text is None else len(text), "int"
    )
    padded_length = register_scalar(
        spark,
        "padded_text_length",
        lambda text, extra: None if text is None else len(text) + extra,
        "int",
    )
    lengths = query_views(
        spark, "SELECT *, text_length(full_name) AS name_length FROM users", users=users
    )
    return lengths.select(
        "user_id",
        "name_length",
        padded_length("full_name", lit(padding)).alias("padded_length"),
    )


def mean_age_by_occupation(users: DataFrame) -> DataFrame:
    """Compute age sum, count and mean per occupation with the ``MEAN`` UDAF, merging partial states in SQL."""
    spark = users.sparkSession
    register_aggregate(spark, "python_mean", MEAN)
    means = query_views(
        spark,
        "SELECT professional, python_mean_merge(state) AS ages FROM states GROUP BY professional",
        states=partial_states(users, ["professional"], "age", MEAN),
    )
    return means.selectExpr(
        "professional",
        "ages.total AS age_sum",
        "ages.n AS n_ages",
        "ages.mean AS mean_age",
    )
