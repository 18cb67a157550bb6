"""User journey metrics: funnel conversion rates, page paths and visit durations."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    sort_array,
    try_divide,
)

from clickloom.functions.columns import explode_rows, all_not_null
from clickloom.jobs.commerce.parameters import TaskParameters
from clickloom.jobs.commerce.sessions import filter_by_date_range, select_valid_actions
from clickloom.operators.joins import join_lookup
from clickloom.operators.lists import concat_in_order
from clickloom.operators.ordered import with_moving_sum, with_previous
from clickloom.plans.scratch import materialize


def compute_conversion_rates(
    actions: DataFrame, parameters: TaskParameters
) -> DataFrame:
    """Return ``hop, from_page, to_page, n_moves, rate`` for each hop in the ``page_flow`` funnel.

    ``n_moves`` counts transitions between consecutive actions in a session, ordered by time, then page. ``rate``
    divides that count by the previous hop's count or, for the first hop, by the views of the first page. Visitors can
    enter mid-funnel, so the rate can exceed 1.
    """
    views = select_valid_actions(filter_by_date_range(actions, parameters)).filter(
        isnotnull("page_id")
    )
    view_counts = materialize(
        views.groupBy("session_id", "ts", "page_id").agg(count("*").alias("views"))
    )
    transitions = with_previous(
        view_counts, ["session_id"], ["ts", "page_id"], from_page="page_id"
    )

    hops = []
    previous_count = expr(
        f"sum(views) FILTER (WHERE page_id = {parameters.page_flow[0]})"
    )
    for hop, (from_page, to_page) in enumerate(pairwise(parameters.page_flow), start=1):
        transition_count = expr(
            f"count_if(from_page = {from_page} AND page_id = {to_page})"
        )
        if from_page == to_page:
            transition_count += expr(
                f"zeroifnull(sum(views - 1) FILTER (WHERE page_id = {to_page}))"
            )
        hops.append(
            (
                hop,
                from_page,
                to_page,
                transition_count,
                try_divide(transition_count, previous_count),
            )
        )
        previous_count = transition_count
    rates = transitions.select(
        explode_rows(["hop", "from_page", "to_page", "n_moves", "rate"], hops)
    )
    return rates.withColumns(
        {name: col(name).cast("bigint") for name in ("from_page", "to_page")}
    )


def format_conversion_rates(rates: DataFrame) -> DataFrame:
    """Format the rates as one row of text, e.g. ``1_2=0.5|2_3=0.25``. Null rates are left empty."""
    entry = expr(
        "(hop, concat(from_page, '_', to_page, '=', coalesce(string(rate), '')) AS text)"
    )
    return rates.agg(
        array_join(sort_array(collect_list(entry))["text"], "|").alias("rates")
    )


def build_page_paths(actions: DataFrame) -> DataFrame:
    """Return each session's ordered page path, e.g. ``1>2>2>5``, and the number of sessions with that path."""
    concatenated = concat_in_order(
        select_valid_actions(actions), ["session_id"], ["ts"], "page_id", ">"
    )
    paths = materialize(concatenated.toDF("session_id", "page_path", "n_steps"))
    return join_lookup(
        paths,
        paths.groupBy("page_path").agg(count("*").alias("same_path")),
        ["page_path"],
    )


def compute_duration_totals(actions: DataFrame) -> DataFrame:
    """Compute each visit's duration in seconds, with per-user totals. A visit is one user's session on one date.

    ``running_total`` sums all visits up to and including that date, ``user_total`` sums all visits, and
    ``moving_total`` sums the current and previous visit.
    """
    visit_keys = ["user_id", "action_date", "session_id"]
    by_visit = (
        select_valid_actions(actions)
        .filter(all_not_null(*visit_keys))
        .groupBy(*visit_keys)
    )
    visits = materialize(by_visit.agg((F.max("ts") - F.min("ts")).alias("duration")))
    # Pre-aggregate so each window partition has one row per date, regardless of the user's session count.
    user_window = Window.partitionBy("user_id")
    totals_by_date = visits.groupBy("user_id", "action_date").agg(
        F.sum(F.sum("duration"))
        .over(user_window.orderBy("action_date"))
        .alias("running_total"),
        F.sum(F.sum("duration")).over(user_window).alias("user_total"),
    )
    moving_totals = with_moving_sum(
        visits, ["user_id"], ["action_date", "session_id"], "moving_total", "duration"
    )
    totals = join_lookup(moving_totals, totals_by_date, ["user_id", "action_date"])
    return totals.select(
        *visit_keys, "duration", "running_total", "user_total", "moving_total"
    )
