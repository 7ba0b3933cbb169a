"""Tests for streaming jobs under failures, batch replays and late-arriving data."""

import threading
import time
from datetime import datetime

import pytest

from orderflow.crosscheck import load_reference_sql
from orderflow.operators.changes import apply_changes
from orderflow.plans.activity.cycle import run_change_cycle
from orderflow.plans.activity.new_orders import generate_orders
from orderflow.plans.activity.status import status_report
from orderflow.plans.replication.capture import capture_changes
from orderflow.schema import FEEDS, PRIMARY_KEYS
from orderflow.sources import publish
from orderflow.sources.messages import MESSAGE_TABLES, parse_messages, to_typed_feed
from orderflow.sources.tables import load_published, load_tables
from orderflow.streaming.alerts import stream_overdue_alerts
from orderflow.streaming.order_lines import stream_join_order_lines
from orderflow.streaming.order_requests import stream_orders
from orderflow.streaming.overview import order_overview, stream_order_overview
from orderflow.streaming.replicas import stream_apply_changes, stream_land_changes
from orderflow.streaming.runner import StreamOptions
from orderflow.streaming.salespeople import stream_customer_history
from orderflow.streaming.totals import (
    stream_category_sales,
    stream_order_activity,
    stream_status,
)
from tests.support.checks import (
    assert_matches_sql,
    assert_no_rows,
    assert_same_rows,
    column,
    stops_before_publishing,
)
from tests.support.tables import (
    connect_duckdb,
    append_table_file,
    collect_sorted_rows,
    write_folder,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def make_change(change_id, op, on=1, **row):
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": day(on),
        "captured_at": day(on),
        **row,
    }


@pytest.fixture
def inbox(tmp_path):
    return write_folder(tmp_path / "inbox")


@pytest.mark.parametrize(
    "job",
    [
        stream_apply_changes,
        stream_land_changes,
        stream_status,
        stream_order_activity,
        stream_category_sales,
        stream_join_order_lines,
        stream_overdue_alerts,
        stream_customer_history,
    ],
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, awkward, output, monkeypatch, job
):
    monkeypatch.setattr(publish, "MERGE_AFTER", 2)
    with stops_before_publishing(3):
        job(spark, awkward, output, intake=ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, awkward, output, intake=ONE_FILE_PER_BATCH),
        load_reference_sql(job),
        awkward,
    )


@pytest.mark.parametrize("job", [stream_status, stream_orders, stream_join_order_lines])
def test_replaying_batch_published_before_checkpoint_is_idempotent(
    spark, tiny, output, job
):
    original_publish = publish.StagedVersion.publish

    def publish_then_fail(staged):
        original_publish(staged)
        if staged.version == 2:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(publish.StagedVersion, "publish", publish_then_fail)
        job(spark, tiny, output)
    job(spark, tiny, output)
    original, replayed = (load_tables(spark, output, version=n) for n in (2, 3))
    for name in replayed.layouts:
        assert_same_rows(replayed[name], original[name])


def test_stream_rejects_output_directory_of_another_stream(spark, inbox, output):
    stream_land_changes(spark, inbox, output)
    with pytest.raises(ValueError, match="folder of its own"):
        stream_order_activity(spark, inbox, output)


def test_late_change_does_not_restore_deleted_line(spark, inbox, output):
    def process_changes(*changes):
        append_table_file(inbox, "order_detail_feed", changes)
        return collect_sorted_rows(
            stream_apply_changes(spark, inbox, output), "order_qty"
        )

    assert process_changes(make_change(3, "delete")) == []
    assert (
        process_changes(
            make_change(1, "insert", order_qty=1),
            make_change(2, "update_after", order_qty=2),
        )
        == []
    )
    assert process_changes(
        make_change(4, "insert", order_qty=4), make_change(3, "delete")
    ) == [(4,)]


def test_alert_is_raised_as_stream_time_advances_and_retracted_by_late_shipment(
    spark, inbox, output
):
    def process_change(change):
        append_table_file(inbox, "order_header_feed", [change])
        return collect_sorted_rows(
            stream_overdue_alerts(spark, inbox, output), "sales_order_id", "closed_at"
        )

    assert (
        process_change(
            make_change(1, "insert", sales_order_id=1, status=1, due_date=day(13))
        )
        == []
    )
    assert process_change(make_change(9, "update_before", on=14, sales_order_id=2)) == [
        (1, None)
    ]
    assert process_change(make_change(10, "delete", on=15, sales_order_id=1)) == [
        (1, day(15))
    ]
    assert (
        process_change(
            make_change(2, "update_after", on=13, sales_order_id=1, status=5)
        )
        == []
    )


def test_late_change_splits_existing_validity_interval(spark, inbox, output):
    def process_changes(*events):
        rows = [
            make_change(n, "update_after", on=n, sales_person=name)
            for n, name in events
        ]
        append_table_file(inbox, "customer_feed", rows)
        history_df = stream_customer_history(spark, inbox, output)
        return collect_sorted_rows(history_df, "valid_from", "valid_to", "sales_person")

    assert process_changes((1, "Ann"), (5, "ANN ")) == [(day(1), None, "ann")]
    assert process_changes((3, None)) == [
        (day(1), day(3), "ann"),
        (day(3), day(5), None),
        (day(5), None, "ann"),
    ]


def test_customer_address_and_line_changes_update_only_affected_orders(
    spark, tmp_path, output
):
    line = {"sales_order_detail_id": 1, "order_qty": 2, "unit_price": 5}
    inbox = write_folder(
        tmp_path / "inbox",
        order_headers=[
            {"sales_order_id": n, "customer_id": n, "ship_to_address_id": n}
            for n in range(1, 7)
        ],
        order_details=[{**line, "sales_order_id": 3}],
        customer_profiles=[{"customer_id": 1, "last_name": "Old"}],
    )
    stream_order_overview(spark, inbox, output)
    address_payload = '{"table": "addresses", "op": "insert", "row": {"address_id": 2, "city": "Ely"}}'
    append_table_file(
        inbox,
        "address_messages",
        [{"change_id": 1, "payload": address_payload}, {"payload": "{"}],
    )
    append_table_file(
        inbox,
        "customer_feed",
        [make_change(3, "update_after", customer_id=1, last_name="New")],
    )
    append_table_file(inbox, "customer_feed", [make_change(2, "delete", customer_id=1)])
    append_table_file(
        inbox,
        "order_detail_feed",
        [make_change(4, "update_after", sales_order_id=4, **line)],
    )
    append_table_file(
        inbox, "order_header_feed", [make_change(5, "delete", sales_order_id=5)]
    )
    with stops_before_publishing(4):
        stream_order_overview(spark, inbox, output, intake=ONE_FILE_PER_BATCH)

    overview_df = stream_order_overview(spark, inbox, output, intake=ONE_FILE_PER_BATCH)
    assert collect_sorted_rows(
        overview_df, "sales_order_id", "last_name", "ship_city", "line_total"
    ) == [
        (1, "New", None, 0),
        (2, None, "Ely", 0),
        (3, None, None, 0),
        (4, None, None, 10),
        (6, None, None, 0),
    ]
    patches_df = spark.read.parquet(
        *load_tables(spark, output).layouts["order_overview"].patches
    )
    assert patches_df.filter("sales_order_id = 6").isEmpty()


def test_streaming_overview_matches_batch_overview_of_merged_tables(spark, awkward):
    tables = load_tables(spark, awkward)
    feeds = {table: tables[feed] for feed, table in FEEDS.items()}
    feeds["addresses"] = to_typed_feed(
        parse_messages(tables["address_messages"]), "addresses"
    )
    merged_dfs = [
        apply_changes(tables[name], feeds[name], PRIMARY_KEYS[name])
        for name in ("order_headers", "order_details", "customer_profiles", "addresses")
    ]
    streamed_df = stream_order_overview(
        spark, awkward, intake=StreamOptions(files_per_batch=2)
    )
    assert_same_rows(streamed_df, order_overview(*merged_dfs))


def test_batches_clean_up_scratch_files_and_store_no_redundant_rows(
    spark, inbox, tmp_path
):
    for n in range(1, 6):
        header = make_change(
            n, "insert", on=n, sales_order_id=n, status=int(n == 1), due_date=day(1)
        )
        append_table_file(inbox, "order_header_feed", [header])
        line = make_change(n, "update_after", sales_order_detail_id=n % 2)
        append_table_file(inbox, "order_detail_feed", [line])
    scratch_dir, alerts_dir, lines_dir = (
        tmp_path / name for name in ("scratch", "alerts", "lines")
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(scratch_dir))
    stream_overdue_alerts(session, inbox, str(alerts_dir), intake=ONE_FILE_PER_BATCH)
    stream_apply_changes(session, inbox, str(lines_dir), intake=ONE_FILE_PER_BATCH)

    assert [*(scratch_dir / "orderflow").iterdir()] == []
    assert collect_sorted_rows(
        load_tables(spark, lines_dir)["order_details_applied"]
    ) == [(0, 4), (1, 5)]
    patches_df = spark.read.parquet(
        *load_tables(spark, alerts_dir).layouts["overdue_alerts"].patches
    )
    assert collect_sorted_rows(patches_df, "sales_order_id", "op") == [
        (1, "update_after")
    ]


def test_late_changes_are_stored_unmodified_in_side_output(spark, awkward, output):
    counts_df = stream_order_activity(spark, awkward, output)
    late_df = load_tables(spark, output)["late_changes"]
    assert (
        late_df.count()
        == sum(n for (n,) in collect_sorted_rows(counts_df, "late_changes"))
        > 0
    )
    feed_df = load_tables(spark, awkward)["order_header_feed"]
    assert late_df.select(feed_df.columns).subtract(feed_df).isEmpty()


def test_requested_orders_are_created_exactly_once_regardless_of_batching(
    spark, awkward, output
):
    with stops_before_publishing(3):
        stream_orders(spark, awkward, output, intake=ONE_FILE_PER_BATCH)
    orders_df = stream_orders(spark, awkward, output, intake=ONE_FILE_PER_BATCH)
    assert_same_rows(orders_df.drop("sales_order_id"), stream_orders(spark, awkward))

    stored = load_tables(spark, output)
    db = connect_duckdb(
        awkward,
        made=orders_df,
        lines=stored["order_details"],
        bad=stored["quarantined_requests"],
    )
    expected = db.execute(
        """SELECT DISTINCT request_id, unnest(range(1, coalesce(order_count, 100) + 1)),
                  requested_at
           FROM order_requests ORDER BY ALL"""
    )
    assert (
        collect_sorted_rows(orders_df, "request_id", "order_no", "order_date")
        == expected.fetchall()
    )
    assert column(db, "FROM bad ORDER BY 1") == column(
        db,
        "SELECT DISTINCT request_id FROM order_requests WHERE order_count < 0 ORDER BY 1",
    )
    for key, new_table, existing_table in (
        ("sales_order_id", "made", "order_headers"),
        ("sales_order_detail_id", "lines", "order_details"),
    ):
        all_keys_sql = f"SELECT {key} FROM {new_table} UNION ALL SELECT {key} FROM {existing_table}"
        assert_no_rows(db, f"FROM ({all_keys_sql}) GROUP BY ALL HAVING count(*) > 1")
    assert_no_rows(
        db,
        """SELECT sales_order_id, sub_total FROM made LEFT JOIN lines USING (sales_order_id)
           GROUP BY ALL HAVING count(order_qty) NOT BETWEEN 1 AND 5
               OR sub_total <> sum(round(order_qty * unit_price * (1 - unit_price_discount), 4))""",
    )


def test_request_for_zero_orders_does_not_require_customers(spark, inbox):
    append_table_file(inbox, "order_requests", [{"request_id": 1, "order_count": 0}])
    assert stream_orders(spark, inbox).isEmpty()


def test_cdc_consumers_stay_in_sync_with_source_database(spark, tiny, tmp_path):
    live_dir, inbox, lines_dir, counts_dir = (
        str(tmp_path / n) for n in ("live", "inbox", "lines", "counts")
    )
    for job, source in ((generate_orders, tiny), (run_change_cycle, live_dir)):
        job(spark, source, live_dir)
        capture_changes(spark, live_dir, inbox=inbox)
        replica_df = stream_apply_changes(
            spark, tiny, lines_dir, intake=StreamOptions(inbox)
        )
        assert_same_rows(replica_df, load_tables(spark, live_dir)["order_details"])
        status_df = stream_status(spark, tiny, counts_dir, intake=StreamOptions(inbox))
        assert_same_rows(status_df, status_report(spark, live_dir))
    assert set(capture_changes(spark, live_dir, inbox=inbox).first()) == {0}

    parsed_df = parse_messages(load_tables(spark, inbox)["address_messages"])
    for name in MESSAGE_TABLES:
        merged_df = apply_changes(
            load_tables(spark, tiny)[name],
            to_typed_feed(parsed_df, name),
            PRIMARY_KEYS[name],
        )
        assert_same_rows(merged_df, load_tables(spark, live_dir)[name])


def test_polling_stream_ingests_new_files_until_stopped(spark, inbox, output):
    def wait_for_row_count(expected_count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            stored = load_published(spark, output)
            if (
                stored.version > 1
                and stored["landed_changes"].count() == expected_count
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"{expected_count} rows never landed")

    options = {"intake": StreamOptions(every_seconds=1)}
    stream_thread = threading.Thread(
        target=stream_land_changes, args=(spark, inbox, output), kwargs=options
    )
    stream_thread.start()
    try:
        wait_for_row_count(0)
        append_table_file(
            inbox,
            "order_header_feed",
            [make_change(1, "insert"), make_change(1, "insert")],
        )
        wait_for_row_count(1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
