"""DuckDB reference SQL for the behaviour queries."""

from clickloom.jobs.sql_parts import floor_to, utc_date, window_ends

HOT_ITEMS = f"""
WITH placed AS (
    SELECT item_id, {window_ends("ts", 3600, 300)} AS window_end
    FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), counted AS (SELECT window_end, item_id, count(*) AS views FROM placed GROUP BY ALL)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id))::INT AS place,
       item_id, views
FROM counted QUALIFY place <= 3
"""

HOURLY_TRAFFIC = f"""
WITH views AS (
    SELECT {floor_to("ts", 3600)} + 3600 AS window_end, user_id,
           list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
                       lambda h, code: (h * 61 + code) % 536870912) AS user_bit
    FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv, count(DISTINCT user_bit) AS bitmap_uv
FROM views GROUP BY ALL
"""

HOURLY_PAGE_VIEWS = f"SELECT window_end, pv FROM ({HOURLY_TRAFFIC})"

HOURLY_VISITORS = f"SELECT window_end, uv FROM ({HOURLY_TRAFFIC}) WHERE uv > 0"

HOURLY_BITMAP_VISITORS = (
    f"SELECT window_end, bitmap_uv AS uv FROM ({HOURLY_TRAFFIC}) WHERE bitmap_uv > 0"
)

DAILY_PURCHASES = f"""
WITH dated AS (SELECT category_id, behavior, {utc_date("ts")} AS event_date FROM user_behavior),
grid AS (
    SELECT category_id, unnest((SELECT list(DISTINCT event_date) FROM dated)) AS event_date
    FROM (SELECT DISTINCT category_id FROM dated)
), buys AS (SELECT category_id, event_date, count(*) AS n FROM dated WHERE behavior = 'buy' GROUP BY ALL)
SELECT category_id, event_date, coalesce(n, 0) AS n_buys
FROM grid LEFT JOIN buys USING (category_id, event_date)
WHERE category_id IS NOT NULL AND event_date IS NOT NULL
"""

DAILY_VIEW_PEAKS = f"""
WITH hours AS (
    SELECT category_id, {utc_date("ts")} AS event_date, {floor_to("ts", 3600)} AS hour_start, count(*) AS n
    FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), peaks AS (SELECT category_id, event_date, max(n) AS peak FROM hours GROUP BY ALL)
SELECT category_id, count(*) AS n_days, sum(peak)::BIGINT AS peak_sum, sum(peak) / count(*) AS peak_mean
FROM peaks GROUP BY ALL
"""

_ITEM_COUNTS = """
SELECT item_id, count(*) FILTER (behavior = 'buy') AS n_buys, count(*) FILTER (behavior = 'pv') AS n_views
FROM user_behavior WHERE item_id IS NOT NULL GROUP BY ALL
"""

ITEM_RANKING = f"""
SELECT row_number() OVER (ORDER BY n_buys DESC, n_views DESC, item_id) - 1 AS idx, item_id, n_buys, n_views
FROM ({_ITEM_COUNTS})
"""

PAIRED_ITEM_RANKINGS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY n_views DESC, item_id) - 1 AS by_views,
              row_number() OVER (ORDER BY n_buys DESC, item_id) - 1 AS by_buys
    FROM ({_ITEM_COUNTS})
)
SELECT v.by_views AS idx, v.item_id AS viewed_item, v.n_views, b.item_id AS bought_item, b.n_buys
FROM ranked v JOIN ranked b ON v.by_views = b.by_buys
"""

EXPORT_COUNTERS = """
WITH marked AS (
    SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AS complete FROM user_behavior
)
SELECT count(*) AS n_rows, count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND behavior = 'buy') AS n_exported, min(ts) AS first_ts, max(ts) AS last_ts,
       10 + n_exported AS folded_count
FROM marked
"""

SNAPSHOT_TOTALS = """
SELECT behavior, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS n_pairs
FROM (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_behavior) GROUP BY ALL
"""
