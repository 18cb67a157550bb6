"""DuckDB reference SQL for the sensor queries."""

from clickloom.jobs.sql_parts import floor_to, window_ends

_READINGS = """(
    SELECT *, lag(temperature) OVER by_time AS previous_temperature, row_number() OVER by_time AS reading_no
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature)
    WINDOW by_time AS (PARTITION BY sensor_id ORDER BY ts, seq)
)"""

JUMP_ALERTS = f"""
SELECT seq, sensor_id, ts, previous_temperature, temperature
FROM {_READINGS} WHERE abs(temperature - previous_temperature) > 10
"""

RISING_ALERTS = f"""
WITH RECURSIVE climbs AS (
    SELECT sensor_id, ts, coalesce(temperature > previous_temperature, false) AS is_rise,
           count(*) FILTER (NOT is_rise) OVER (PARTITION BY sensor_id ORDER BY reading_no) AS climb
    FROM {_READINGS}
), timers AS (
    SELECT sensor_id, climb, min(ts) + 10 AS due FROM climbs WHERE is_rise GROUP BY ALL
    UNION ALL
    SELECT sensor_id, climb, min(ts) + 10 FROM timers JOIN climbs USING (sensor_id, climb)
    WHERE is_rise AND ts >= due GROUP BY ALL
)
SELECT sensor_id, due AS alert_ts FROM timers t
WHERE NOT EXISTS (FROM climbs c WHERE c.sensor_id = t.sensor_id AND c.climb = t.climb + 1 AND c.ts < t.due)
"""

FREEZING_ROUTES = f"""
SELECT seq, sensor_id, ts, temperature, CASE WHEN temperature < 32 THEN 'alert' ELSE 'main' END AS route,
       CASE WHEN temperature < 32 THEN 'freezing alert for ' || sensor_id END AS message
FROM {_READINGS}
"""

STATUSES = f"""
SELECT seq, sensor_id, if(is_high, 'high', 'low') AS route, if(is_high, temperature, NULL) AS temperature,
       if(is_high, 'warning', 'healthy') AS status
FROM (SELECT *, temperature > 30 AS is_high FROM {_READINGS})
"""

MIN_TEMPERATURES = f"""
SELECT sensor_id, window_end, min(temperature) AS min_temperature
FROM (SELECT *, {window_ends("ts", 10, 5)} AS window_end FROM {_READINGS}) GROUP BY ALL
"""

RUNNING_STATES = f"""
SELECT seq, sensor_id, min(ts) OVER (PARTITION BY sensor_id) + reading_no - 1 AS state_ts,
       temperature + if(reading_no > 1, 10, 0) AS state_temperature
FROM {_READINGS}
"""

LATEST_READINGS = f"""
SELECT sensor_id, ts, temperature FROM {_READINGS}
QUALIFY reading_no = max(reading_no) OVER (PARTITION BY sensor_id)
"""

MEDIAN_TEMPERATURES = f"""
SELECT sensor_id, window_start, window_start + 60 AS window_end, count(*) AS n_readings,
       median(temperature) AS median_temperature
FROM (SELECT *, {floor_to("ts", 60)} AS window_start FROM {_READINGS}) GROUP BY ALL
"""

TEMPERATURE_TRENDS = f"""
WITH steps AS (
    SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id, window_end ORDER BY reading_no)) AS step
    FROM (SELECT *, {window_ends("ts", 10, 5)} AS window_end FROM {_READINGS})
)
SELECT sensor_id, window_end, count(*) AS n_readings,
       arg_min(temperature, reading_no) AS first_temperature, arg_max(temperature, reading_no) AS last_temperature,
       (last_temperature - first_temperature) / nullif(max(ts) - min(ts), 0) AS slope, max(step) AS largest_step
FROM steps GROUP BY sensor_id, window_end
"""
