"""DuckDB reference SQL for the order reports."""

PERIOD_TOTALS = """
WITH periods AS (
    SELECT unnest(['today', 'yesterday', 'this_month', 'last_7_days', 'last_15_days', 'last_30_days'])
               AS period_name,
           unnest([d, d - 1, date_trunc('month', d)::DATE, d - 7, d - 15, d - 30]) AS from_date,
           unnest([d, d - 1, d, d, d, d]) AS to_date
    FROM (SELECT max(o_orderdate::DATE) AS d FROM orders) WHERE d IS NOT NULL
)
SELECT period_name, from_date, to_date, count(o_orderdate) AS n_orders,
       coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0) AS amount
FROM periods LEFT JOIN orders ON o_orderdate::DATE BETWEEN from_date AND to_date GROUP BY ALL
"""

LARGEST_ORDERS = """
SELECT o_orderpriority AS category,
       (row_number() OVER (PARTITION BY o_orderpriority ORDER BY o_totalprice DESC, o_orderkey))::INT AS place,
       o_orderkey AS order_id, o_orderdate::DATE AS order_date, o_totalprice AS amount
FROM orders WHERE isfinite(o_totalprice) QUALIFY place <= 3
"""
