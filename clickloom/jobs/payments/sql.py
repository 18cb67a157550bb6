"""DuckDB reference SQL for the payment queries."""

from clickloom.jobs.sql_parts import floor_to

ORDER_TIMEOUTS = """
SELECT c.seq AS create_seq, c.order_id, c.ts AS created_ts, min(p.ts) AS paid_ts,
       CASE WHEN min(p.ts) IS NULL THEN 'timeout' ELSE 'paid' END AS status
FROM order_events c
LEFT JOIN (SELECT * FROM order_events WHERE event_type = 'pay') p
       ON p.order_id = c.order_id AND p.ts >= c.ts AND p.ts < c.ts + 900
WHERE c.event_type = 'create' AND c.order_id IS NOT NULL AND c.ts IS NOT NULL
GROUP BY c.seq, c.order_id, c.ts
"""

ORDER_STATUSES = """
SELECT order_id, min(ts) FILTER (event_type = 'create') AS created_ts,
       min(ts) FILTER (event_type = 'pay') AS paid_ts,
       CASE WHEN created_ts IS NULL THEN 'pay_without_create' WHEN paid_ts IS NULL THEN 'timeout'
            WHEN paid_ts < created_ts + 900 THEN 'paid' ELSE 'paid_late' END AS status
FROM order_events WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
"""

RECONCILIATION = """
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, r.channel,
       p.ts AS pay_ts, r.ts AS receipt_ts,
       CASE WHEN r.ts IS NULL THEN 'unmatched_pay' WHEN p.ts IS NULL THEN 'unmatched_receipt'
            ELSE 'matched' END AS status
FROM (SELECT * FROM order_events WHERE tx_id <> '' AND ts IS NOT NULL) p
FULL JOIN (SELECT * FROM receipts WHERE tx_id <> '' AND ts IS NOT NULL) r
       ON p.tx_id = r.tx_id AND r.ts >= p.ts - 5 AND r.ts <= p.ts + 5
"""

MATCHED_PAYMENTS = (
    f"SELECT * EXCLUDE (status) FROM ({RECONCILIATION}) WHERE status = 'matched'"
)

SETTLEMENT_BY_HOUR = f"""
WITH confirmed AS (
    SELECT p.order_id FROM order_events p JOIN receipts r ON p.tx_id = r.tx_id AND abs(p.ts - r.ts) <= 5
    WHERE p.event_type = 'pay' AND p.tx_id <> ''
)
SELECT {floor_to("least(created_ts, paid_ts)", 3600)} AS hour_start, status, count(*) AS n_orders,
       count(*) FILTER (settled) AS n_settled
FROM (SELECT *, order_id IN (SELECT order_id FROM confirmed) AS settled FROM ({ORDER_STATUSES}))
GROUP BY ALL
"""
