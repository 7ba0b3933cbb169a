"""Test history and feed audit jobs on a small synthetic dataset with hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from orderflow.catalog import discover_all_jobs
from orderflow.schema import TABLE_SCHEMAS
from orderflow.sources.tables import load_tables
from tests.support.tables import DEFAULT_TIMESTAMP, collect_sorted_rows, write_folder

JOBS = discover_all_jobs()
DAY_MS = 86_400_000


def jan(day):
    return datetime(2025, 1, day)


def make_change(change_id, op, day, row, days_late=0):
    timestamps = {"changed_at": jan(day), "captured_at": jan(day + days_late)}
    return {"change_id": change_id, "op": op, "job_seq": day, **timestamps, **row}


def make_message(change_id, table, op, **row):
    payload = json.dumps({"table": table, "op": op, "row": row})
    return {"change_id": change_id, "captured_at": jan(change_id), "payload": payload}


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    """Write the base tables and change feeds shared by these tests.

    Customer Ash gains a phone number, then is deleted and reinserted. Order 1 ships, order 2 is
    cancelled, and order 3 is inserted and deleted at the same timestamp.
    """
    customer = {"customer_id": 1, "last_name": "Ash"}
    with_phone = {**customer, "phone": "5"}
    with_title = {**customer, "phone": "5", "title": ""}
    base_order = {
        "sales_order_id": 1,
        "customer_id": 1,
        "status": 1,
        "sub_total": 10,
        "due_date": jan(3),
    }
    shipped_order = {
        **base_order,
        "status": 5,
        "ship_date": jan(4),
        "modified_date": jan(4),
    }
    new_order = {
        **base_order,
        "sales_order_id": 2,
        "sub_total": 7,
        "order_date": jan(2),
        "due_date": jan(14),
    }
    transient_order = {
        **new_order,
        "sales_order_id": 3,
        "status": 2,
        "order_date": jan(21),
    }
    line = {
        "sales_order_detail_id": 1,
        "sales_order_id": 1,
        "order_qty": 3,
        "unit_price": 2,
    }
    discounted_line = {**line, "sales_order_detail_id": 2, "unit_price_discount": 0.5}
    return write_folder(
        tmp_path_factory.mktemp("story"),
        customer_profiles=[customer],
        customer_feed=[
            make_change(1, "update_before", 2, customer, days_late=1),
            *[make_change(2, "update_after", 2, with_phone, days_late=2)] * 2,
            make_change(3, "update_before", 3, with_phone),
            make_change(4, "update_after", 3, with_title),
            make_change(5, "delete", 21, with_title),
            make_change(6, "insert", 22, customer),
            make_change(
                7, "update_after", 22, {"customer_id": 2, "last_name": "Birch"}
            ),
            make_change(8, "insert", 22, {"customer_id": 3, "last_name": "Cedar"}),
        ],
        order_headers=[base_order],
        order_header_feed=[
            *[make_change(1, "insert", 2, new_order)] * 2,
            make_change(2, "update_before", 4, base_order),
            make_change(3, "update_after", 4, shipped_order),
            make_change(4, "delete", 16, {**new_order, "sub_total": 8}),
            make_change(5, "insert", 21, transient_order),
            make_change(6, "delete", 21, transient_order),
            make_change(7, "update_after", 21, {**shipped_order, "sales_order_id": 4}),
        ],
        order_details=[line],
        order_detail_feed=[
            make_change(1, "insert", 2, discounted_line),
            make_change(2, "delete", 16, line),
        ],
        addresses=[{"address_id": 1, "city": "Old"}],
        customer_addresses=[{"customer_id": 1, "address_id": n} for n in (1, 2)],
        address_messages=[
            *[
                make_message(
                    2,
                    "addresses",
                    "update_after",
                    address_id=1,
                    city="É",
                    postal_code=7,
                )
            ]
            * 2,
            make_message(1, "addresses", "delete", address_id=1, geo={"lat": 1}),
            make_message(
                3, "customer_addresses", "delete", customer_id=1, address_id=2
            ),
            make_message(
                4, "customer_addresses", "insert", customer_id=2, address_id=9
            ),
            make_message(
                5, "customer_addresses", "delete", customer_id="1", address_id=1
            ),
            {"change_id": 6, "payload": '{"table": "addre'},
        ],
    )


@pytest.fixture
def run(spark, story):
    return lambda name, *output: collect_sorted_rows(JOBS[name](spark, story, *output))


def test_customer_history(spark, run, output):
    expected = [
        (1, 1, "Ash", None, None, None, None, DEFAULT_TIMESTAMP, jan(2), False),
        (1, 2, "Ash", None, None, None, "5", jan(2), jan(21), False),
        (1, 3, "Ash", None, None, None, None, jan(22), None, True),
        (2, 1, "Birch", None, None, None, None, jan(22), None, True),
        (3, 1, "Cedar", None, None, None, None, jan(22), None, True),
    ]
    assert run("customer_history", output) == expected
    assert (
        collect_sorted_rows(load_tables(spark, output)["customer_history"]) == expected
    )


def test_customer_column_changes(run):
    assert run("customer_column_changes") == [
        (2, "phone", 1, jan(2), None, "5"),
        (4, "title", 1, jan(3), None, ""),
    ]


def test_undo_customer_changes(spark, run, output):
    assert run("undo_customer_changes", output) == [
        (1, 5, "restore", "Ash", None, None, "5", DEFAULT_TIMESTAMP, 2),
        (2, 7, "unknown", None, None, None, None, None, 1),
        (3, 8, "remove", None, None, None, None, None, 1),
    ]
    repairs = load_tables(spark, output)["customer_repairs"]
    assert collect_sorted_rows(repairs, "customer_id", "title", "password_hash")[0] == (
        1,
        "",
        "x",
    )


def test_orders_as_of(spark, run, output):
    assert run("orders_as_of", output) == [
        (1, 1, 5, 0, jan(4), 2, 9),
        (2, 1, 1, 0, None, 0, 0),
    ]
    restored = load_tables(spark, output)
    assert collect_sorted_rows(
        restored["order_headers"], "sales_order_id", "sub_total"
    ) == [(1, 10), (2, 7)]
    assert collect_sorted_rows(restored["order_details"], "sales_order_detail_id") == [
        (1,),
        (2,),
    ]


def test_orders_with_customer_version(run):
    assert run("orders_with_customer_version") == [
        (1, 2, 1, "known", None, "5", 2, True),
        (5, 3, 1, "deleted", None, None, 5, False),
    ]


def test_order_lifecycle(run):
    assert run("order_lifecycle") == [
        (1, 1, "shipped", None, jan(4), None, 1, None),
        (2, 1, "cancelled", jan(2), None, jan(16), 0, 14 * 86_400),
        (3, 1, "cancelled", jan(21), None, jan(21), 0, 0),
        (4, 1, "shipped", None, jan(21), None, 1, None),
    ]


def test_pending_backlog_hourly(run):
    hours_by_state = {
        (1, 10, 0): 24,
        (2, 17, 0): 25,
        (2, 17, 1): 23,
        (1, 7, 0): 241,
        (1, 7, 1): 47,
    }
    states = [
        state
        for state, hours in {**hours_by_state, (0, 0, 0): 385}.items()
        for _ in range(hours)
    ]
    assert run("pending_backlog_hourly") == [
        (jan(1) + timedelta(hours=hour), *state) for hour, state in enumerate(states)
    ]


def test_net_order_changes(spark, run, output):
    assert run("net_order_changes", output) == [
        (1, date(2025, 1, 4), "update", 1, 3, 1, 5, 10, jan(4)),
        (2, date(2025, 1, 2), "insert", 1, 1, 1, 1, 7, DEFAULT_TIMESTAMP),
        (2, date(2025, 1, 16), "delete", 1, 4, 1, 1, 8, DEFAULT_TIMESTAMP),
        (4, date(2025, 1, 21), "update", 1, 7, 1, 5, 10, jan(4)),
    ]
    stored = load_tables(spark, output)["net_order_changes"]
    assert set(TABLE_SCHEMAS["order_headers"].names) < set(stored.columns)
    partition_dirs = {path.split("/")[-2] for path in stored.inputFiles()}
    assert partition_dirs == {f"change_day=2025-01-{day:02d}" for day in (2, 4, 16, 21)}


def test_audit_change_feed(run):
    assert run("audit_change_feed") == [
        (4, "stale_image", 2, "delete"),
        (7, "change_of_missing", 4, "update_after"),
        (7, "unpaired_after", 4, "update_after"),
    ]


def test_audit_order_transitions(run):
    assert run("audit_order_transitions") == [
        (3, "shipped_without_revision", 1, 5),
        (5, "created_not_pending", 3, 2),
        (6, "cancelled_not_pending", 3, 2),
    ]


def test_repair_change_feed(spark, story):
    repaired = JOBS["repair_change_feed"](spark, story)
    assert collect_sorted_rows(
        repaired, "source_change_id", "op", "sales_order_id", "status", "sub_total"
    ) == [
        (1, "insert", 2, 1, 7),
        (3, "update_after", 1, 5, 10),
        (3, "update_before", 1, 1, 10),
        (4, "delete", 2, 1, 7),
        (5, "insert", 3, 2, 7),
        (6, "delete", 3, 2, 7),
        (7, "insert", 4, 5, 10),
    ]


def test_feed_delivery_report(run):
    report = run("feed_delivery_report")
    assert report[0] == (
        "customer_feed",
        date(2025, 1, 2),
        3,
        2,
        2,
        1,
        DAY_MS,
        *[2 * DAY_MS] * 2,
    )
    assert {row[4:] for row in report[1:]} == {(0, 0, 0, 0, 0)}
    assert [
        (feed, day.day, rows, changes) for feed, day, rows, changes, *_ in report[1:]
    ] == [
        *[("customer_feed", day, n, n) for day, n in [(3, 2), (21, 1), (22, 3)]],
        *[("order_detail_feed", day, 1, 1) for day in (2, 16)],
        ("order_header_feed", 2, 2, 1),
        *[("order_header_feed", day, n, n) for day, n in [(4, 2), (16, 1), (21, 3)]],
    ]


def test_job_receipts(run):
    assert run("job_receipts") == [
        ("customer_profiles", 2, 0, 1, 0, 1, jan(2)),
        ("customer_profiles", 3, 0, 1, 0, 1, jan(3)),
        ("customer_profiles", 21, 0, 0, 1, 1, jan(21)),
        ("customer_profiles", 22, 2, 1, 0, 3, jan(22)),
        ("order_details", 2, 1, 0, 0, 1, jan(2)),
        ("order_details", 16, 0, 0, 1, 1, jan(16)),
        ("order_headers", 2, 1, 0, 0, 1, jan(2)),
        ("order_headers", 4, 0, 1, 0, 1, jan(4)),
        ("order_headers", 16, 0, 0, 1, 1, jan(16)),
        ("order_headers", 21, 1, 1, 1, 2, jan(21)),
    ]


def test_message_schema_drift(run):
    assert run("message_schema_drift") == [
        ("addresses", "address_id", "number", 2, jan(1), jan(2), True),
        ("addresses", "city", "string", 1, jan(2), jan(2), True),
        ("addresses", "geo", "object", 1, jan(1), jan(1), False),
        ("addresses", "postal_code", "number", 1, jan(2), jan(2), True),
        ("customer_addresses", "address_id", "number", 3, jan(3), jan(5), True),
        ("customer_addresses", "customer_id", "number", 2, jan(3), jan(4), True),
        ("customer_addresses", "customer_id", "string", 1, jan(5), jan(5), True),
    ]


def test_replicate_address_links(spark, run, output):
    assert run("replicate_address_links", output) == [
        (1, 1, "x", None, "É", None),
        (2, 9, None, None, None, None),
    ]
    stored = load_tables(spark, output)
    assert collect_sorted_rows(stored["addresses"], "address_id", "city") == [(1, "É")]
    rejected = collect_sorted_rows(
        stored["quarantined_messages"], "change_id", "verdict"
    )
    assert rejected == [(5, "bad_key"), (6, "unreadable")]
