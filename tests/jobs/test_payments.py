"""Tests for the payment jobs."""

from clickloom.jobs.payments import orders, queries, receipts, sql
from clickloom.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    parametrize_queries,
    append_to_table,
)

QUERIES = [
    (queries.order_timeouts_stream, sql.ORDER_TIMEOUTS),
    (queries.order_status_stream, sql.ORDER_STATUSES),
    (queries.payment_receipt_join_stream, sql.MATCHED_PAYMENTS),
    (queries.payment_reconciliation_stream, sql.RECONCILIATION),
    (queries.order_settlement_report, sql.SETTLEMENT_BY_HOUR),
]


def create(order_id, ts):
    return (ts * 10 + order_id, order_id, "create", "", ts)


def pay(order_id, ts):
    return (ts * 10 + order_id + 5, order_id, "pay", f"tx{order_id}", ts)


def receipt(order_id, ts):
    return (ts * 10 + order_id, f"tx{order_id}", None, ts)


@parametrize_queries(QUERIES)
def test_matches_sql(spark, query, expected):
    assert_matches_sql(query(spark, data_dir()), expected, data_dir())


def test_batch_transforms_match_sql(spark):
    events_df, receipts_df = read_tables(spark, data_dir(), "order_events", "receipts")
    assert_matches_sql(orders.order_timeouts(events_df), sql.ORDER_TIMEOUTS, data_dir())
    assert_matches_sql(orders.order_statuses(events_df), sql.ORDER_STATUSES, data_dir())
    assert_matches_sql(
        receipts.reconcile(events_df, receipts_df), sql.RECONCILIATION, data_dir()
    )


@parametrize_queries(QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_log, query, expected):
    span = 9000 if query.__name__.startswith("order") else 200
    tx_ids = ["", None, "A", *"aaaaaaaabcdefghijklmnop"]
    event_types = ["create", "create", "pay", "pay", "PAY", None]
    odd_log(
        "order_events",
        span,
        order_id=[None, *[0] * 50, *range(100)],
        event_type=event_types,
        tx_id=tx_ids,
    )
    input_dir = odd_log("receipts", span, tx_id=tx_ids, channel=["card", None])
    assert_matches_sql(query(spark, input_dir), expected, input_dir)


def test_payment_at_deadline_is_late_but_payment_before_create_is_not(table):
    payments = [pay(1, 1000), pay(2, 1899), pay(3, 1900), pay(4, 999)]
    events = table(
        "order_events",
        [*(create(order_id, 1000) for order_id in (1, 2, 3, 4)), *payments],
    )
    timeouts = orders.order_timeouts(events)
    statuses = orders.order_statuses(events)
    assert_rows(
        timeouts.select("order_id", "status"),
        [(1, "paid"), (2, "paid"), (3, "timeout"), (4, "timeout")],
    )
    assert_rows(
        statuses.select("order_id", "status"),
        [(1, "paid"), (2, "paid"), (3, "paid_late"), (4, "paid")],
    )


def test_timeout_is_emitted_when_event_time_reaches_deadline(live):
    stream = live(orders.start_order_timeouts, "order_events")
    stream.push([create(1, 1000), create(2, 1000), pay(1, 1010), pay(3, 1899)])
    assert (stream.delivered("paid", "order_id"), stream.delivered("timeouts")) == (
        [(1,)],
        [],
    )
    stream.push([pay(2, 1900)])
    assert (
        stream.delivered("paid", "order_id"),
        stream.delivered("timeouts", "order_id"),
    ) == ([(1,)], [(2,)])


def test_payment_two_days_late_supersedes_timeout_and_duplicate_create_is_ignored(live):
    stream = live(orders.start_order_statuses, "order_events")
    stream.push([create(1, 1000), create(2, 1899)])
    assert stream.delivered("problems") == []
    stream.push([pay(2, 1900)])
    assert stream.delivered("problems") == [(1, 1000, None, "timeout")]
    stream.push([pay(1, 180_000), create(2, 180_000)])
    stream.close()
    assert (
        stream.delivered("problems", "status") == [("paid_late",), ("timeout",)]
        and len(stream.delivered("paid")) == 1
    )
    assert_rows(
        orders.read_order_statuses(stream.job),
        [(1, 1000, 180_000, "paid_late"), (2, 1899, 1900, "paid")],
    )


def test_stream_join_avoids_comparing_hot_key_rows_outside_time_range(spark, tmp_path):
    append_to_table(
        tmp_path,
        "order_events",
        [(seq, 1, "pay", "hot", 1000) for seq in range(20_000)],
    )
    append_to_table(
        tmp_path,
        "receipts",
        [(seq, "hot", None, 1006 if seq else 1005) for seq in range(20_000)],
    )
    matched_df = queries.payment_receipt_join_stream(spark, tmp_path)
    assert_rows(matched_df.groupBy("receipt_seq").count(), [(0, 20_000)])


def test_stream_join_emits_matches_immediately_and_evicts_expired_state(live):
    stream = live(receipts.start_receipt_join, "order_events", "receipts")
    query = stream.push(
        [pay(1, 100), pay(2, 100), pay(3, 100)],
        [receipt(1, 95), receipt(2, 105), receipt(3, 106)],
    )
    num_state_rows = sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )
    assert stream.delivered("matched", "order_id") == [(1,), (2,)]
    query = stream.push([pay(4, 900)], [receipt(5, 900)])
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        == num_state_rows
        > 0
    )


def test_stream_join_stores_about_one_state_row_per_event(live):
    stream = live(receipts.start_receipt_join, "order_events", "receipts")
    order_ids = range(320)
    query = stream.push(
        [pay(n, 1000 + n) for n in order_ids], [receipt(n, 1003 + n) for n in order_ids]
    )
    assert stream.delivered("matched", "order_id") == [(n,) for n in order_ids]
    assert sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ) < 3 * len(order_ids)


def test_stream_join_handles_edge_cases_and_duplicates_across_batches_and_drops_late_rows(
    live,
):
    stream = live(receipts.start_receipt_join, "order_events", "receipts", delay=10)
    join_keys = [
        ("a", 1023),
        (None, 1023),
        ("", 1023),
        ("a", None),
        ("A", 1023),
        ("a", -(2**63)),
    ]
    payments = [
        (seq, None, "pay", tx_id, ts) for seq, (tx_id, ts) in enumerate(join_keys)
    ]
    stream.push(
        [*payments, payments[0]],
        [
            (1, None, None, 1023),
            (2, "", None, 1023),
            (3, "a", None, None),
            (4, "b", None, 1023),
        ],
    )
    stream.push([], [])
    late_payment = (9, 9, "pay", "c", 1012)
    stream.push(
        [late_payment],
        [
            (5, "a", None, 1028),
            (5, "a", None, 1028),
            (6, "a", None, 1029),
            (7, "c", None, 1015),
        ],
    )
    assert stream.delivered("matched") == [(0, 5, "a", None, None, 1023, 1028)] * 4


def test_reconciliation_waits_for_slower_stream(live):
    stream = live(receipts.start_reconciliation, "order_events", "receipts")
    stream.push([pay(1, 100), pay(2, 100), pay(4, 500)], [receipt(3, 105)])
    assert stream.delivered("unmatched_pay") == []
    stream.push([pay(5, 501)], [receipt(1, 105), receipt(4, 500)])
    assert [stream.delivered(status, "tx_id") for status in receipts.STATUSES] == [
        [("tx1",)],
        [("tx2",)],
        [("tx3",)],
    ]
