"""DuckDB reference SQL for the log queries."""

from clickloom.jobs.sql_parts import parse_time_strict, window_ends


def _fields(feed: str, separator: str) -> str:
    return f"(SELECT seq, line, string_split(line, '{separator}') AS f FROM raw_lines WHERE feed = '{feed}')"


_REQUESTS = f"""(
    SELECT seq, f[1] AS ip, f[2] AS user_name, {parse_time_strict("f[4]", "%d/%m/%Y:%H:%M:%S")} AS ts,
           f[6] AS http_method, f[7] AS url
    FROM {_fields("web", " ")} WHERE len(f) >= 7 AND ts IS NOT NULL
)"""


def _hot_urls_sql(is_static: bool) -> str:
    return f"""
    WITH placed AS (
        SELECT url, {window_ends("ts", 600, 5)} AS window_end FROM {_REQUESTS}
        WHERE regexp_matches(url, '[.](css|js|ico|png)$') = {is_static}
    ), counted AS (SELECT window_end, url, count(*) AS hits FROM placed GROUP BY ALL)
    SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY hits DESC, url))::INT AS place, url, hits
    FROM counted QUALIFY place <= 5
    """


HOT_STATIC_FILES = _hot_urls_sql(is_static=True)

HOT_PAGES = _hot_urls_sql(is_static=False)

LINES_WITHOUT_BOTS = f"""
SELECT seq, line FROM {_fields("web", " ")} WHERE line IS NOT NULL AND coalesce(f[2], '') NOT IN ('crawler', 'probe')
"""

LINE_LATENESS = f"""
SELECT seq, CASE WHEN ts IS NULL THEN 'malformed' WHEN behind <= 1 THEN 'on_time' WHEN behind <= 61 THEN 'late'
                 ELSE 'too_late' END AS status, ip, user_name, ts, http_method, url, behind
FROM {_fields("web", " ")}
LEFT JOIN (SELECT *, max(ts) OVER (ORDER BY seq) - ts AS behind FROM {_REQUESTS}) USING (seq)
"""

_ACCESSES = f"""(
    SELECT seq, f[2] AS url, if(len(path) >= 2, path[1], '') AS cms_type,
           if(len(path) >= 2, TRY_CAST(path[2] AS BIGINT), 0) AS cms_id, TRY_CAST(f[3] AS BIGINT) AS traffic,
           f[4] AS ip, f[1] AS log_time, replace(f[1][:10], '-', '') AS log_day
    FROM (SELECT *, string_split(rtrim(f[2][24:], '/'), '/') AS path FROM {_fields("access", ",")})
    WHERE len(f) >= 4 AND {parse_time_strict("f[1]")} IS NOT NULL AND regexp_full_match(f[3], '[0-9]{{1,12}}')
      AND starts_with(f[2], 'http://courses.example/')
      AND (len(path) < 2 OR regexp_full_match(path[2], '[0-9]{{1,18}}'))
)"""

CLEAN_ACCESS_LOG = f"""
SELECT seq, url IS NOT NULL AS is_valid, url, cms_type, cms_id, traffic, ip, log_time, log_day
FROM {_fields("access", ",")} LEFT JOIN {_ACCESSES} USING (seq)
"""

VIDEOS_BY_DAY = f"""
SELECT *, row_number() OVER (PARTITION BY log_day ORDER BY visits DESC, cms_id) AS visits_place,
       row_number() OVER (PARTITION BY log_day ORDER BY traffic DESC, cms_id) AS traffic_place
FROM (
    SELECT log_day, cms_id, count(*) AS visits, sum(traffic)::BIGINT AS traffic
    FROM {_ACCESSES} WHERE cms_type = 'video' GROUP BY ALL
)
"""

VIDEOS_BY_CITY = f"""
SELECT log_day, city, (row_number() OVER (PARTITION BY log_day, city ORDER BY visits DESC, cms_id))::INT AS place,
       cms_id, visits
FROM (
    SELECT log_day, array_to_string(string_split(ip, '.')[:2], '.') AS city, cms_id, count(*) AS visits
    FROM {_ACCESSES} WHERE cms_type = 'video' GROUP BY ALL
) QUALIFY place <= 3
"""

_VISITS = f"""(
    SELECT nullif(f[2], '') AS ip, nullif(f[3], '') AS visitor, nullif(f[4], '') AS region, f[5] AS site
    FROM {_fields("visits", ",")} WHERE len(f) >= 6 AND f[5] <> ''
)"""

SITE_TRAFFIC = f"""
SELECT site, count(*) AS pv, count(DISTINCT ip) AS uv_ips, count(DISTINCT visitor) AS uv_users,
       count(DISTINCT ip) FILTER (region = 'velmark') AS uv_region_ips
FROM {_VISITS} GROUP BY site
"""


def _top_values_per_site_sql(field: str) -> str:
    return f"""
    SELECT site, (row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, {field}))::INT AS place, {field},
           count(*) AS visits
    FROM {_VISITS} WHERE {field} IS NOT NULL GROUP BY site, {field} QUALIFY place <= 3
    """


SITE_TOP_REGIONS = _top_values_per_site_sql("region")

SITE_TOP_USERS = _top_values_per_site_sql("visitor")

AIR_QUALITY_SHARES = f"""
WITH readings AS (
    SELECT TRY_CAST(f[2][:4] AS INT) AS reading_year,
           CASE WHEN regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS pm
    FROM {_fields("air", ",")} WHERE len(f) = 3 AND {parse_time_strict("f[2]")} IS NOT NULL
), counted AS (
    SELECT reading_year,
           CASE WHEN pm <= 50 THEN 'healthy' WHEN pm <= 100 THEN 'moderate'
                WHEN pm <= 150 THEN 'unhealthy_for_sensitive' WHEN pm <= 200 THEN 'unhealthy'
                WHEN pm <= 300 THEN 'very_unhealthy' WHEN pm <= 500 THEN 'hazardous'
                WHEN pm > 500 THEN 'off_scale' END AS grade,
           count(*) AS n_readings
    FROM readings GROUP BY ALL
)
SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY reading_year) AS share FROM counted
"""
