"""End-to-end commerce tasks: parse JSON parameters, compute reports and append them to report tables.

Each task validates its parameters before writing any output and returns its new task ID.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, zeroifnull

from clickloom.jobs.commerce import sessions
from clickloom.jobs.commerce.areas import CITIES, rank_area_products
from clickloom.jobs.commerce.categories import (
    aggregate_category_activity,
    rank_categories,
    rank_category_sessions,
)
from clickloom.jobs.commerce.journeys import (
    compute_conversion_rates,
    format_conversion_rates,
)
from clickloom.jobs.commerce.parameters import TaskParameters
from clickloom.plans import scratch
from clickloom.sources.reports import ReportStore, new_task_id

# Maps each output table of the session task to the aggregate expression that summarizes it.
SESSION_TABLES = {
    "session_stat_ratio": "sum(n_sessions)",
    "session_extract": "count(DISTINCT session_id)",
    "top10_category": "sum(n_clicks)",
    "top10_session": "sum(n_clicks)",
}
CONVERSION_HOPS_TABLE = "page_conversion_hops"
CONVERSION_TEXT_TABLE = "page_conversion_rates"
AREA_TABLE = "area_top_products"


def run_session_task(
    parameters_json: str, actions: DataFrame, users: DataFrame, store: ReportStore
) -> str:
    """Compute reports for the sessions matching the parameters and append them to the four ``SESSION_TABLES``."""
    parameters = TaskParameters.from_json(
        parameters_json, required=["start_age", "end_age"]
    )
    aggregated_facts = scratch.store(
        sessions.aggregate_facts(sessions.build_action_facts(actions, parameters)),
        "session-tallies",
    )
    selected = scratch.materialize(
        sessions.select_sessions(aggregated_facts, users, parameters)
    )
    activity = scratch.materialize(
        aggregate_category_activity(aggregated_facts, selected)
    )
    top_categories = scratch.materialize(rank_categories(activity))
    reports = [
        sessions.compute_length_distribution(selected),
        sessions.enrich_sample(sessions.sample_sessions(selected), aggregated_facts),
        top_categories,
        rank_category_sessions(activity, top_categories),
    ]
    task_id = new_task_id()
    for table, report in zip(SESSION_TABLES, reports, strict=True):
        store.append(table, report, task_id)
    return task_id


def summarize_session_task(store: ReportStore, task_id: str) -> DataFrame:
    """Return ``report, n_rows, total, task_id`` for each output table of the given session task."""
    summaries = (
        store.read(table, task_id).select(
            lit(table).alias("report"),
            count("*").alias("n_rows"),
            zeroifnull(expr(total_expr)).alias("total"),
            lit(task_id).alias("task_id"),
        )
        for table, total_expr in SESSION_TABLES.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def run_conversion_task(
    parameters_json: str, actions: DataFrame, store: ReportStore
) -> str:
    """Append the funnel conversion rates, both as one row per hop and as a single row of text."""
    parameters = TaskParameters.from_json(parameters_json, required=["page_flow"])
    rates = scratch.materialize(compute_conversion_rates(actions, parameters))
    task_id = new_task_id()
    store.append(CONVERSION_HOPS_TABLE, rates, task_id)
    store.append(CONVERSION_TEXT_TABLE, format_conversion_rates(rates), task_id)
    return task_id


def run_area_task(
    parameters_json: str,
    actions: DataFrame,
    products: DataFrame,
    store: ReportStore,
    cities: Sequence[tuple[int, str, str]] = CITIES,
) -> str:
    """Append the three most clicked products in each area."""
    parameters = TaskParameters.from_json(parameters_json)
    task_id = new_task_id()
    store.append(
        AREA_TABLE, rank_area_products(actions, products, parameters, cities), task_id
    )
    return task_id
