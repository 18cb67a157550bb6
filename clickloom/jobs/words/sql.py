"""DuckDB reference SQL for the word count queries."""

from clickloom.jobs.sql_parts import parse_time_strict, window_ends

RECENT_SEARCH_WORDS = f"""
WITH searched AS (
    SELECT {parse_time_strict("action_time")} AS ts, unnest(string_split(search_keywords, ' ')) AS word FROM visit_actions
)
SELECT window_end, word, count(*) AS n
FROM (SELECT word, {window_ends("ts", 15, 5)} AS window_end FROM searched WHERE word <> '' AND ts IS NOT NULL)
GROUP BY ALL
"""
