"""DuckDB reference SQL for the risk queries."""

from clickloom.jobs.marketing.sql import CLICK_BLACKLIST

FAILURE_ALERTS = """
SELECT seq AS last_seq, user_id, lag(ts) OVER by_time AS first_fail, ts AS last_fail
FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW by_time AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY event_type = 'fail' AND lag(event_type) OVER by_time = 'fail' AND ts - first_fail < 2
"""

FAILURE_BURSTS = """
WITH runs AS (
    SELECT *, sum((event_type IS DISTINCT FROM 'fail')::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS run
    FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), failed AS (
    SELECT *, min(ts) OVER (PARTITION BY user_id, run) AS first_fail FROM runs WHERE event_type = 'fail'
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, user_id, first_fail, max(ts) AS last_fail, count(*) AS failures
FROM failed WHERE ts - first_fail < 2 GROUP BY user_id, run, first_fail HAVING count(*) >= 2
"""

SUSPICIOUS_USERS = f"""
WITH alerts AS (SELECT user_id, count(*) AS n_alerts FROM ({FAILURE_ALERTS}) GROUP BY ALL),
warnings AS (
    SELECT user_id, count(*) AS n_warnings, sum(n_dropped) AS n_dropped FROM ({CLICK_BLACKLIST}) GROUP BY ALL
)
SELECT user_id, username, city, coalesce(n_alerts, 0) AS login_alerts, coalesce(n_warnings, 0) AS ad_warnings,
       coalesce(n_dropped, 0)::BIGINT AS dropped_clicks
FROM (SELECT * FROM alerts FULL JOIN warnings USING (user_id)) LEFT JOIN user_info USING (user_id)
"""

TRUSTED_BUYERS = f"""
SELECT user_id, username, city FROM user_info
WHERE user_id IN (SELECT user_id FROM user_behavior WHERE behavior = 'buy')
  AND user_id NOT IN (SELECT user_id FROM ({CLICK_BLACKLIST}))
"""
