"""Aggregation, filtering, bucketing and sampling of shopping sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    when,
)

from clickloom.functions.columns import (
    all_of,
    explode_rows,
    with_column_evaluated_once,
    all_not_null,
)
from clickloom.functions.text import format_sorted_list, parse_id_list, null_if_empty
from clickloom.functions.times import (
    DAY,
    HOUR,
    floor_to,
    format_time,
    parse_time,
    time_key,
)
from clickloom.jobs.commerce.parameters import TaskParameters
from clickloom.operators.joins import broadcast_if_small, join_lookup
from clickloom.operators.sampling import stratified_sample

# Sentinel value in the click ID columns of non-click actions.
NO_CLICK = -1

# Maps each session length measure to its column and the inclusive lower bound of each bucket.
LENGTH_BUCKETS = {
    "seconds": ("visit_length", (0, 1, 4, 7, 10, 31, 61, 181, 601, 1801)),
    "steps": ("step_length", (1, 4, 7, 10, 31, 61)),
}


def filter_by_date_range(actions: DataFrame, parameters: TaskParameters) -> DataFrame:
    return actions.filter(
        col("action_date").between(parameters.start_date, parameters.end_date)
    )


def select_valid_actions(actions: DataFrame) -> DataFrame:
    """Return actions with a session ID and a valid timestamp, adding the parsed timestamp as ``ts``."""
    return with_column_evaluated_once(actions, "ts", parse_time("action_time")).filter(
        all_not_null("session_id", "ts")
    )


def build_action_facts(actions: DataFrame, parameters: TaskParameters) -> DataFrame:
    """Build one fact row per valid action in the date range, as input for the session reports.

    Returns ``session_id, keyword, category_id, user_id, first_ts, last_ts, n_steps, n_clicks`` plus the ``ordered``
    and ``paid`` category arrays. ``category_id`` is the clicked category.
    """
    clicked_category_id = nullif(col("click_category_id"), lit(NO_CLICK))
    return select_valid_actions(filter_by_date_range(actions, parameters)).select(
        "session_id",
        col("search_keywords").alias("keyword"),
        clicked_category_id.alias("category_id"),
        "user_id",
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).alias("n_steps"),
        clicked_category_id.isNotNull().cast("int").alias("n_clicks"),
        parse_id_list("order_category_ids").alias("ordered"),
        parse_id_list("pay_category_ids").alias("paid"),
    )


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_action_facts` by session, keyword and category.

    The ``ordered`` and ``paid`` arrays are exploded and counted as ``n_orders`` and ``n_pays``. All session reports
    can be derived from the result, so a task scans the actions only once.
    """
    category_arrays = [array("category_id"), col("ordered"), col("paid")]
    exploded = facts.select(
        "*", explode_rows(["kind", "ids"], enumerate(category_arrays))
    ).withColumn("category_id", explode("ids"))
    is_action = col("kind") == 0
    return exploded.groupBy("session_id", "keyword", "category_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count_if(is_action).alias("n_steps"),
        count_if(is_action & isnotnull("category_id")).alias("n_clicks"),
        count_if(col("kind") == 1).alias("n_orders"),
        count_if(col("kind") == 2).alias("n_pays"),
    )


def summarize_sessions(facts: DataFrame) -> DataFrame:
    """Return one row per session, with its distinct search keywords and clicked categories as strings.

    Here and below, ``facts`` is the output of :func:`build_action_facts` or :func:`aggregate_facts`.
    """
    summaries = _aggregate_by_session(
        facts,
        format_sorted_list(collect_set(null_if_empty("keyword"))).alias("keywords"),
        format_sorted_list(collect_set(_clicked_category())).alias("categories"),
    )
    return summaries.withColumn("start_ts", format_time("start_ts")).withColumnRenamed(
        "start_ts", "start_time"
    )


def select_sessions(
    facts: DataFrame, users: DataFrame, parameters: TaskParameters
) -> DataFrame:
    """Return registered users' sessions that match all filters, with start time, lengths and user profile."""
    profile_filters = {
        "professional": parameters.professionals,
        "city": parameters.cities,
        "sex": parameters.sex,
    }
    profiles = users.select("user_id", "age", *profile_filters).filter(
        col("age").between(parameters.start_age, parameters.end_age)
        & all_of(
            col(name).isin(*allowed)
            for name, allowed in profile_filters.items()
            if allowed
        )
    )
    action_filters = [
        (col("keyword"), parameters.keywords),
        (_clicked_category(), parameters.categories),
    ]
    matches_filters = all_of(
        bool_or(column.isin(*allowed)) for column, allowed in action_filters if allowed
    )
    sessions = _aggregate_by_session(facts, matches_filters.alias("passes")).filter(
        "passes AND user_id IS NOT NULL"
    )
    return join_lookup(sessions.drop("passes"), profiles, ["user_id"])


def _aggregate_by_session(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate facts by session. A session with multiple users is attributed to the lowest user ID."""
    return facts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_ts").alias("start_ts"),
        (F.max("last_ts") - F.min("first_ts")).alias("visit_length"),
        F.sum("n_steps").alias("step_length"),
        *extra_aggs,
    )


def _clicked_category() -> Column:
    return when(col("n_clicks") > 0, col("category_id"))


def compute_length_distribution(sessions: DataFrame) -> DataFrame:
    """Return ``measure, bucket, n_sessions, session_count, ratio`` for all ``LENGTH_BUCKETS``, including empty ones."""
    buckets = []
    for measure, (column, lower_bounds) in LENGTH_BUCKETS.items():
        for lower, upper in zip(lower_bounds, [*lower_bounds[1:], None]):
            if upper is None:
                label = f"{lower}+"
                predicate = f"{column} >= {lower}"
            else:
                label = f"{lower}-{upper - 1}" if upper - 1 > lower else str(lower)
                predicate = f"{column} >= {lower} AND {column} < {upper}"
            buckets.append((measure, label, count_if(expr(predicate)), count("*")))
    counts = sessions.select(
        explode_rows(["measure", "bucket", "n_sessions", "session_count"], buckets)
    )
    # Use integer arithmetic for exact half-up rounding; floating-point error could round a tie down.
    hundredths = expr(
        "(200 * n_sessions + session_count) div greatest(2 * session_count, 1)"
    )
    return counts.withColumn("ratio", hundredths / 100)


def sample_sessions(
    sessions: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` sessions, stratified by start hour.

    Each day gets an equal quota, split across its hours in proportion to their session counts and rounded down.
    """
    session_hours = sessions.select(
        "session_id", floor_to("start_ts", HOUR).alias("hour")
    )
    hourly_counts = session_hours.groupBy(
        floor_to("hour", DAY).alias("day"), "hour"
    ).agg(count("*").alias("hour_sessions"))
    strata = hourly_counts.withColumns(
        {
            "days": hourly_counts.agg(count_distinct("day")).scalar(),
            "day_sessions": F.sum("hour_sessions").over(Window.partitionBy("day")),
        }
    )
    quota = expr(
        f"int(least(({sample_size} div days) * hour_sessions div day_sessions, hour_sessions))"
    )
    sample = stratified_sample(
        session_hours,
        ["session_id"],
        strata.withColumn("quota", quota),
        ["hour"],
        sample_size,
        seed,
    )
    return sample.select(
        time_key("hour", "hour").alias("start_hour"),
        "pick",
        "quota",
        "hour_sessions",
        "session_id",
    )


def enrich_sample(sample: DataFrame, facts: DataFrame) -> DataFrame:
    """Add start time, search keywords and clicked categories, aggregating only the sampled sessions."""
    sample = broadcast_if_small(sample)
    details = summarize_sessions(
        join_lookup(facts, sample.select("session_id"), ["session_id"], "left_semi")
    )
    return sample.join(details, "session_id").select(
        *sample.columns, "start_time", "keywords", "categories"
    )
