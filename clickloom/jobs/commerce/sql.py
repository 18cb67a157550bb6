"""DuckDB SQL equivalents of the commerce queries."""

from clickloom.jobs.sql_parts import parse_time_strict, parse_id_list

_TIMED_ACTIONS_CTE = f"""
timed AS (
    SELECT * FROM (SELECT *, {parse_time_strict("action_time")} AS ts FROM visit_actions)
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
)"""

_SESSIONS_CTE = f"""{_TIMED_ACTIONS_CTE},
august AS (SELECT * FROM timed WHERE action_date BETWEEN '2018-08-01' AND '2018-08-30'),
sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time,
           max(ts) - min(ts) AS visit_length, count(*) AS step_length,
           list_sort(list(DISTINCT search_keywords) FILTER (search_keywords <> '')) AS keywords,
           list_sort(list(DISTINCT click_category_id) FILTER (click_category_id <> -1)) AS categories
    FROM august GROUP BY session_id
),
selected AS (SELECT * FROM sessions JOIN user_info USING (user_id) WHERE age BETWEEN 20 AND 50)"""

_TOP_CATEGORIES_CTE = f"""{_SESSIONS_CTE},
chosen AS (SELECT * FROM august WHERE session_id IN (SELECT session_id FROM selected)),
mentions AS (
    SELECT 'click' AS kind, session_id, click_category_id AS category_id FROM chosen WHERE click_category_id <> -1
    UNION ALL SELECT 'order', session_id, unnest({parse_id_list("order_category_ids")}) FROM chosen
    UNION ALL SELECT 'pay', session_id, unnest({parse_id_list("pay_category_ids")}) FROM chosen
),
totals AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS n_clicks,
           count(*) FILTER (kind = 'order') AS n_orders, count(*) FILTER (kind = 'pay') AS n_pays
    FROM mentions GROUP BY ALL
),
top_categories AS (
    SELECT (row_number() OVER (ORDER BY n_clicks DESC, n_orders DESC, n_pays DESC, category_id))::INT AS place, *
    FROM totals QUALIFY place <= 10
)"""

SESSION_SUMMARIES = f"""
WITH {_SESSIONS_CTE}
SELECT * REPLACE (coalesce(array_to_string(keywords, ','), '') AS keywords,
                  coalesce(array_to_string(categories, ','), '') AS categories)
FROM sessions
"""

HOMEWARE_SESSIONS = f"""
WITH {_SESSIONS_CTE}
SELECT session_id, user_id, age, professional, city, sex, step_length FROM selected
WHERE professional IN ('clerk', 'student', 'driver', 'nurse', 'teacher')
  AND list_has_any(keywords, ['kettle', 'lamp', 'mug']) AND list_has_any(categories, [0, 1, 23])
"""

LENGTH_DISTRIBUTION = f"""
WITH {_SESSIONS_CTE},
bands(measure, bucket, low, high) AS (VALUES
    ('seconds', '0', 0, 0), ('seconds', '1-3', 1, 3), ('seconds', '4-6', 4, 6), ('seconds', '7-9', 7, 9),
    ('seconds', '10-30', 10, 30), ('seconds', '31-60', 31, 60), ('seconds', '61-180', 61, 180),
    ('seconds', '181-600', 181, 600), ('seconds', '601-1800', 601, 1800), ('seconds', '1801+', 1801, 1e18),
    ('steps', '1-3', 1, 3), ('steps', '4-6', 4, 6), ('steps', '7-9', 7, 9), ('steps', '10-30', 10, 30),
    ('steps', '31-60', 31, 60), ('steps', '61+', 61, 1e18)
),
lengths AS (
    SELECT 'seconds' AS measure, visit_length AS amount FROM selected
    UNION ALL SELECT 'steps', step_length FROM selected
),
counted AS (
    SELECT b.measure, bucket, count(amount) AS n_sessions, (SELECT count(*) FROM selected) AS session_count
    FROM bands b LEFT JOIN lengths l ON l.measure = b.measure AND amount BETWEEN low AND high
    GROUP BY b.measure, bucket
)
SELECT *, ((200 * n_sessions + session_count) // greatest(2 * session_count, 1)) / 100 AS ratio FROM counted
"""

TOP_CATEGORIES = f"WITH {_TOP_CATEGORIES_CTE} SELECT * FROM top_categories"

TOP_CATEGORY_SESSIONS = f"""
WITH {_TOP_CATEGORIES_CTE}
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id))::INT AS place,
       session_id, count(*) AS n_clicks
FROM mentions WHERE kind = 'click' AND category_id IN (SELECT category_id FROM top_categories)
GROUP BY category_id, session_id QUALIFY place <= 10
"""

CONVERSION_RATES = f"""
WITH {_SESSIONS_CTE},
steps AS (
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page
    FROM august WHERE page_id IS NOT NULL
),
hops AS (
    SELECT hop, count(page_id) AS views, count(*) FILTER (next_page = hop + 1) AS n_moves
    FROM range(1, 7) flow(hop) LEFT JOIN steps ON page_id = hop GROUP BY hop
)
SELECT hop::INT AS hop, hop AS from_page, hop + 1 AS to_page, n_moves,
       n_moves / nullif(coalesce(lag(n_moves) OVER (ORDER BY hop), views), 0) AS rate
FROM hops
"""

PAGE_PATHS = f"""
WITH {_TIMED_ACTIONS_CTE},
paths AS (
    SELECT session_id, string_agg(page_id, '>' ORDER BY ts, page_id) AS page_path, count(*) AS n_steps
    FROM timed WHERE page_id IS NOT NULL GROUP BY session_id
)
SELECT *, count(*) OVER (PARTITION BY page_path) AS same_path FROM paths
"""

DURATION_TOTALS = f"""
WITH {_TIMED_ACTIONS_CTE},
visits AS (
    SELECT user_id, action_date, session_id, max(ts) - min(ts) AS duration
    FROM timed WHERE user_id IS NOT NULL AND action_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(duration) OVER (PARTITION BY user_id ORDER BY action_date))::BIGINT AS running_total,
       (sum(duration) OVER (PARTITION BY user_id))::BIGINT AS user_total,
       (sum(duration) OVER (PARTITION BY user_id ORDER BY action_date, session_id ROWS 1 PRECEDING))::BIGINT
           AS moving_total
FROM visits
"""

ORDER_LINES = """
SELECT session_id, line_no::INT AS line_no, TRY_CAST(piece AS BIGINT) AS product_id
FROM (
    SELECT session_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT session_id, string_split(order_product_ids, ',') AS pieces FROM visit_actions)
)
WHERE regexp_full_match(piece, ' *[0-9]{1,18} *')
"""

_PARSED_PRODUCTS = "(SELECT *, CASE WHEN json_valid(extend_info) THEN extend_info END AS info FROM product_info)"


def _json_integer_sql(json_col: str, path: str, sql_type: str) -> str:
    is_integer = f"json_type({json_col}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({json_col}, '{path}') AS {sql_type}) END"


def _json_string_sql(json_col: str, path: str) -> str:
    is_string = f"json_type({json_col}, '{path}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN json_extract_string({json_col}, '{path}') END"


PRODUCT_ATTRIBUTES = f"""
SELECT product_id,
       coalesce({_json_integer_sql("info", "$.product_status", "INT")},
                TRY_CAST(regexp_extract({_json_string_sql("info", "$.product_status")}, '^[0-9]+$') AS INT)) AS product_status,
       {_json_string_sql("info", "$.seller.shop")} AS shop, {_json_integer_sql("info", "$.seller.grade", "INT")} AS grade,
       CASE WHEN json_type(info, '$.offers') = 'ARRAY' THEN json_array_length(info, '$.offers')::INT END AS n_offers
FROM {_PARSED_PRODUCTS}
"""

PRODUCT_OFFERS = f"""
SELECT product_id, offer_no::INT AS offer_no, {_json_integer_sql("offer", "$.price", "BIGINT")} AS price,
       {_json_integer_sql("offer", "$.stock", "BIGINT")} AS stock, {_json_string_sql("offer", "$.coupon")} AS coupon
FROM (
    SELECT product_id, unnest(offers) AS offer, generate_subscripts(offers, 1) AS offer_no
    FROM (SELECT product_id, json_extract(info, '$.offers[*]') AS offers FROM {_PARSED_PRODUCTS})
)
"""

AREA_TOP_PRODUCTS = f"""
WITH cities(city_id, area, area_level) AS (VALUES
    (0, 'North', 'A_Level'), (1, 'East', 'A_Level'), (2, 'East', 'A_Level'), (3, 'South', 'B_Level'),
    (4, 'South', 'B_Level'), (5, 'Central', 'B_Level'), (6, 'Central', 'B_Level'), (7, 'Northwest', 'C_Level'),
    (8, 'Southwest', 'C_Level'), (9, 'Northeast', 'D_Level')
),
counted AS (
    SELECT area, area_level, click_product_id AS product_id, count(*) AS n_clicks,
           list_sort(list(DISTINCT city_id)) AS city_ids
    FROM visit_actions JOIN cities USING (city_id)
    WHERE action_date BETWEEN '2018-08-01' AND '2018-08-30' AND click_product_id <> -1 GROUP BY ALL
)
SELECT area, (row_number() OVER (PARTITION BY area ORDER BY n_clicks DESC, product_id))::INT AS place, area_level,
       product_id, n_clicks, array_to_string([id || ':city' || id FOR id IN city_ids], ',') AS city_infos,
       product_name,
       if({_json_integer_sql("info", "$.product_status", "BIGINT")} = 0 OR {_json_string_sql("info", "$.product_status")} = '0',
          'Self', 'Third Party') AS product_status
FROM counted JOIN {_PARSED_PRODUCTS} USING (product_id) QUALIFY place <= 3
"""
