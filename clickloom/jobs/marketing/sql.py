"""DuckDB reference SQL for the marketing queries."""

from clickloom.jobs.sql_parts import floor_to, utc_date, window_ends

_EVENTS_IN_WINDOWS = f"""
SELECT channel, behavior, user_id, {window_ends("second", 3600, 10)} AS window_end
FROM (SELECT *, {floor_to("ts", 1000)} // 1000 AS second FROM marketing_events)
WHERE ts IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
"""

EVENT_TOTALS = f"""
SELECT window_end - 3600 AS window_start, window_end, count(*) AS n_events
FROM ({_EVENTS_IN_WINDOWS}) GROUP BY ALL
"""

EVENTS_BY_CHANNEL = f"""
SELECT window_end - 3600 AS window_start, window_end, channel, behavior, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users
FROM ({_EVENTS_IN_WINDOWS}) GROUP BY ALL
"""

_NUMBERED_CLICKS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, click_date ORDER BY ts, seq) AS click_no,
       count(*) OVER (PARTITION BY user_id, ad_id, click_date) AS day_clicks
FROM (SELECT *, {utc_date("ts")} AS click_date FROM ad_clicks)
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
"""

CLICK_BLACKLIST = f"""
SELECT user_id, ad_id, click_date, ts AS warned_ts, day_clicks - 100 AS n_dropped
FROM ({_NUMBERED_CLICKS}) WHERE click_no = 101
"""

CLICKS_BY_PROVINCE = f"""
SELECT window_end, province, count(*) AS n_clicks
FROM (SELECT province, {window_ends("ts", 3600, 5)} AS window_end FROM ({_NUMBERED_CLICKS}) WHERE click_no <= 100)
GROUP BY ALL
"""
