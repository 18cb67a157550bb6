"""DuckDB reference SQL for the ML queries that have an exact expected result."""

from clickloom.jobs.sql_parts import parse_id_list, is_valid_vector

_ENTRIES = f"""(
    SELECT sample_id, row_no, unnest(features) AS x, (generate_subscripts(features, 1) - 1)::INT AS feature_no
    FROM (
        SELECT *, row_number() OVER (ORDER BY sample_id) - 1 AS row_no
        FROM labeled_points WHERE {is_valid_vector("features", 12)}
    )
)"""

SCALED_FEATURES = f"""
WITH spread AS (
    SELECT feature_no, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS low, max(x) AS high
    FROM {_ENTRIES} GROUP BY ALL
)
SELECT sample_id, feature_no, if(low = high, 0, (x - mean) / deviation) AS standardized,
       if(low = high, 0.5, (x - low) / (high - low)) AS rescaled
FROM {_ENTRIES} JOIN spread USING (feature_no)
"""

BALANCED_CLASSES = """
WITH sizes AS (
    SELECT label, 5 * max(count(*)) OVER () // count(*) AS copies
    FROM labeled_points WHERE label IN (0, 1) GROUP BY label
)
SELECT sample_id, unnest(generate_series(1, copies))::INT AS copy_no, label
FROM labeled_points JOIN sizes USING (label)
"""

EMBEDDING_FEATURES = f"""
SELECT vec_id, list_sum([v[i] * v[i + 32] FOR i IN range(1, 33)]) AS half_dot,
       list_sum([abs(v[i] - v[i + 32]) FOR i IN range(1, 33)]) AS half_distance,
       len([i FOR i IN range(1, 33) IF v[i] > 0 AND v[i + 32] > 0])::INT AS both_positive,
       list_sum(v) AS total, list_max(v) AS max_value, (list_position(v, list_max(v)) - 1)::INT AS max_at,
       list_max([list_sum(v[:i]) FOR i IN range(1, 65)]) AS max_prefix
FROM (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE {is_valid_vector("embedding", 64)})
"""

MATRIX_STATISTICS = f"""
WITH entries AS {_ENTRIES}
SELECT 'row_sum' AS kind, row_no AS idx, sum(x) AS amount FROM entries GROUP BY row_no
UNION ALL SELECT 'column_sum', feature_no, sum(x) FROM entries GROUP BY feature_no
UNION ALL SELECT 'diagonal', row_no, x FROM entries WHERE row_no = feature_no
UNION ALL SELECT 'trace', 0, sum(x) FROM entries WHERE row_no = feature_no HAVING count(*) > 0
"""

SUPPLIER_REGRESSIONS = """
WITH points AS (
    SELECT l_suppkey AS supplier_id, l_quantity AS x, l_extendedprice AS y
    FROM lineitem WHERE l_suppkey IS NOT NULL AND isfinite(l_quantity) AND isfinite(l_extendedprice)
), fits AS (
    SELECT supplier_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY supplier_id HAVING count(DISTINCT x) > 1
)
SELECT supplier_id, count(*) AS n_points, slope, intercept, avg(pow(y - slope * x - intercept, 2)) AS mse
FROM points LEFT JOIN fits USING (supplier_id) GROUP BY supplier_id, slope, intercept
"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE items AS MATERIALIZED (
    SELECT basket, unnest(list_distinct({parse_id_list("order_category_ids")})) AS item
    FROM (SELECT *, row_number() OVER () AS basket FROM visit_actions)
), held AS (
    SELECT DISTINCT basket, []::BIGINT[] AS chosen FROM items
    UNION ALL
    SELECT basket, list_append(chosen, item) FROM held JOIN items USING (basket)
    WHERE item > coalesce(chosen[-1], -1)
    QUALIFY 5 * count(*) OVER (PARTITION BY chosen, item) >= 2 * (SELECT count(DISTINCT basket) FROM items)
)
SELECT array_to_string(chosen, ',') AS itemset, len(chosen)::INT AS set_size, count(*) AS n_baskets
FROM held WHERE len(chosen) > 0 GROUP BY chosen
"""

TRANSPOSED_MATRIX = f"""
WITH entries AS (
    SELECT (generate_subscripts(vector, 1) - 1)::INT AS row_no, column_no, sample_id, unnest(vector) AS x
    FROM (
        SELECT sample_id, list_append(features, response) AS vector,
               row_number() OVER (ORDER BY sample_id) - 1 AS column_no
        FROM labeled_points WHERE {is_valid_vector("features", 12)} AND isfinite(response)
    )
), centred AS (
    SELECT * EXCLUDE x, x - (min(x) OVER by_row / 2 + max(x) OVER by_row / 2) AS centred
    FROM entries WINDOW by_row AS (PARTITION BY row_no)
)
SELECT *, if(centred >= floor(centred) + 0.5, ceil(centred), floor(centred)) AS rounded,
       floor(centred) AS floored, ceil(centred) AS ceiled, sign(centred)::INT AS signum
FROM centred
"""
