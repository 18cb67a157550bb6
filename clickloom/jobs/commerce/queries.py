"""Commerce queries over the ``visit_actions``, ``user_info`` and ``product_info`` tables."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.commerce import categories, journeys, products, sessions, tasks
from clickloom.jobs.commerce.parameters import TaskParameters
from clickloom.plans.scratch import persistent_folder, materialize, store
from clickloom.sources.tables import read_table, read_tables

# Default task parameters: August sessions in the target age range, and the funnel from landing page to payment.
AUGUST_PARAMS_JSON = json.dumps(
    {
        "start_date": "2018-08-01",
        "end_date": "2018-08-30",
        "start_age": 20,
        "end_age": 50,
        "page_flow": [1, 2, 3, 4, 5, 6, 7],
    }
)
AUGUST_PARAMS = TaskParameters.from_json(AUGUST_PARAMS_JSON)
HOMEWARE_PARAMS = replace(
    AUGUST_PARAMS,
    professionals=("clerk", "student", "driver", "nurse", "teacher"),
    keywords=("kettle", "lamp", "mug"),
    categories=(0, 1, 23),
)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, start time, duration, step count, search keywords and clicked categories."""
    return sessions.summarize_sessions(_load_action_facts(spark, data_dir))


def session_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions in which users matching the target profile searched for homeware."""
    selected = _load_selected_sessions(spark, data_dir, HOMEWARE_PARAMS)
    return selected.select(
        "session_id", "user_id", "age", "professional", "city", "sex", "step_length"
    )


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of sessions in each duration bucket and step count bucket."""
    return sessions.compute_length_distribution(
        _load_selected_sessions(spark, data_dir)
    )


def session_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 sessions, allocated evenly across days and in proportion to traffic across hours."""
    sample = sessions.sample_sessions(
        materialize(_load_selected_sessions(spark, data_dir))
    )
    return sessions.enrich_sample(sample, _load_action_facts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by clicks, orders and payments."""
    return categories.rank_categories(_load_category_activity(spark, data_dir))


def top_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sessions by click count for each of the top 10 categories."""
    activity = materialize(_load_category_activity(spark, data_dir))
    return categories.rank_category_sessions(
        activity, categories.rank_categories(activity)
    )


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's full page path and the number of sessions with that path."""
    return journeys.build_page_paths(_read_actions(spark, data_dir))


def user_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's duration, with running, overall and two-visit moving totals per user."""
    return journeys.compute_duration_totals(_read_actions(spark, data_dir))


def table_function_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ordered product, using a Python table function."""
    return products.order_lines(_read_actions(spark, data_dir))


def product_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's status, seller and offer count as typed columns."""
    return products.extract_product_attributes(
        read_table(spark, data_dir, "product_info")
    )


def product_offers_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product offer."""
    return products.explode_product_offers(read_table(spark, data_dir, "product_info"))


def _read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def _load_action_facts(
    spark: SparkSession, data_dir: str, parameters: TaskParameters = AUGUST_PARAMS
) -> DataFrame:
    return sessions.build_action_facts(_read_actions(spark, data_dir), parameters)


def _load_selected_sessions(
    spark: SparkSession, data_dir: str, parameters: TaskParameters = AUGUST_PARAMS
) -> DataFrame:
    users = read_table(spark, data_dir, "user_info")
    return sessions.select_sessions(
        _load_action_facts(spark, data_dir, parameters), users, parameters
    )


def _load_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    aggregated_facts = store(
        sessions.aggregate_facts(_load_action_facts(spark, data_dir)), "session-tallies"
    )
    selected = sessions.select_sessions(
        aggregated_facts, read_table(spark, data_dir, "user_info"), AUGUST_PARAMS
    )
    return categories.aggregate_category_activity(aggregated_facts, selected)
