"""Check that chained jobs never lose changes or reuse IDs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from orderflow.operators.changes import apply_changes
from orderflow.plans.activity.customers import generate_customers, replace_phones
from orderflow.plans.activity.cycle import run_change_cycle
from orderflow.plans.recipes.edits import (
    apply_customer_changes,
    restate_lines_at_list_price,
)
from orderflow.plans.replication.capture import capture_changes, run_captured_cycles
from orderflow.plans.replication.merges import publish_table_version
from orderflow.plans.replication.validation import load_and_validate_tables
from orderflow.plans.upkeep.imports import append_orders_with_keys
from orderflow.plans.upkeep.merging import merge_duplicate_customers
from orderflow.plans.upkeep.pricing import price_orders
from orderflow.schema import FEEDS, PRIMARY_KEYS, MUTABLE_TABLES
from orderflow.sources.messages import MESSAGE_TABLES, parse_messages, to_typed_feed
from orderflow.sources.publish import StagedVersion, write_table
from orderflow.sources.tables import load_tables
from tests.support.checks import assert_same_rows
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    append_table_file,
    collect_sorted_rows,
    write_folder,
)


def assert_deliveries_replay(spark, source, inbox, output):
    before, delivered, after = (
        load_tables(spark, path) for path in (source, inbox, output)
    )
    messages = parse_messages(delivered["address_messages"])
    feeds = {table: delivered[feed] for feed, table in FEEDS.items()}
    feeds |= {table: to_typed_feed(messages, table) for table in MESSAGE_TABLES}
    for name in MUTABLE_TABLES:
        assert_same_rows(
            apply_changes(before[name], feeds[name], PRIMARY_KEYS[name]), after[name]
        )


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def test_captured_cycles_replay_after_interruption_and_later_run(
    spark, tiny, output, inbox
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        original_publish = StagedVersion.publish

        def interrupt_after_delivery(staged):
            if staged.state.get("unfinished") is False:
                raise InterruptedError
            return original_publish(staged)

        patch.setattr(StagedVersion, "publish", interrupt_after_delivery)
        run_captured_cycles(spark, tiny, output, inbox=inbox, cycles=1)
    first_run_files = set(Path(inbox).glob("*.parquet/part-*"))

    restart_time = datetime(2025, 1, 1, 0, 5)
    log = run_captured_cycles(
        spark, tiny, output, inbox=inbox, cycles=1, start=restart_time
    )
    change_ids, job_seqs, timestamps = zip(
        *collect_sorted_rows(log, "change_id", "job_seq", "changed_at")
    )
    assert len(set(change_ids)) == len(change_ids)
    assert list(job_seqs) == sorted(job_seqs) and set(job_seqs) == set(range(1, 11))
    assert all(ts.minute + 1 == job_seq for job_seq, ts in zip(job_seqs, timestamps))
    inserted = collect_sorted_rows(log.filter("op = 'insert'"), "table_name", "row_key")
    assert len(set(inserted)) == len(inserted)
    assert first_run_files < set(Path(inbox).glob("*.parquet/part-*"))
    assert_deliveries_replay(spark, tiny, inbox, output)
    with pytest.raises(ValueError, match="start later"):
        run_change_cycle(spark, tiny, output)


def test_capture_changes_includes_bulk_edits(spark, tiny, output, inbox):
    append_orders_with_keys(spark, tiny, output)
    for job in (restate_lines_at_list_price, price_orders, merge_duplicate_customers):
        job(spark, output, output)
    capture_changes(spark, output, inbox=inbox)
    assert_deliveries_replay(spark, tiny, inbox, output)

    for job in (price_orders, merge_duplicate_customers):
        job(spark, output, output)
    assert set(capture_changes(spark, output, inbox=inbox).first()) == {0}


def test_new_feed_files_are_published_as_a_new_version(spark, tmp_path, output):
    source = write_folder(tmp_path)
    publish_table_version(spark, source, output)
    append_table_file(source, "customer_feed", [{"op": "insert", "customer_id": 7}])
    report = publish_table_version(spark, source, output).filter("added > 0")
    assert collect_sorted_rows(report, "table_name", "added") == [
        ("customer_profiles", 1)
    ]
    assert load_tables(spark, output).version == 3


@pytest.mark.parametrize("merge", [apply_customer_changes, publish_table_version])
def test_ids_deleted_by_feed_are_not_reused(spark, tmp_path, output, merge):
    source = write_folder(
        tmp_path,
        customer_profiles=[{"customer_id": 1}, {"customer_id": 2}],
        customer_feed=[
            {"change_id": n, "op": "delete", "customer_id": n} for n in (2, 3)
        ],
    )
    merge(spark, source, output)
    new_customers = generate_customers(spark, output, min_count=1, max_count=1)
    assert collect_sorted_rows(new_customers, "customer_id") == [(4,)]


@pytest.mark.parametrize(
    "tables, marks",
    [
        ({}, (0, 0, 0)),
        (
            {
                "customer_profiles": [{"customer_id": None}],
                "order_headers": [{"sales_order_id": 3, "customer_id": 8}] * 2,
                "order_details": [{"sales_order_detail_id": -4, "sales_order_id": 9}],
                "order_detail_feed": [{"op": "insert", "sales_order_detail_id": None}],
            },
            (8, 9, -4),
        ),
        (
            {
                "customer_addresses": [{"customer_id": 6}],
                "order_header_feed": [
                    {"op": "other", "sales_order_id": 7, "customer_id": 50}
                ],
                "order_details": [{"sales_order_detail_id": 5}],
                "order_detail_feed": [{"op": "delete", "sales_order_detail_id": 5}] * 2,
            },
            (6, 7, 5),
        ),
    ],
)
@pytest.mark.parametrize("session", ["spark", "strained"])
def test_version_records_high_water_marks_for_edge_cases(
    request, session, tmp_path, tables, marks
):
    spark = request.getfixturevalue(session)
    output = str(tmp_path / "output")
    publish_table_version(spark, write_folder(tmp_path, **tables), output)
    assert load_tables(spark, output).state["high_water"] == dict(
        zip(FEEDS.values(), marks)
    )


def test_high_water_marks_include_quarantined_rows(spark, tmp_path, output):
    source = write_folder(
        tmp_path, order_headers=[{"sales_order_id": 9, "customer_id": 5}]
    )
    load_and_validate_tables(spark, source, output)
    high_water_marks = load_tables(spark, output).state["high_water"]
    assert (
        high_water_marks["order_headers"],
        high_water_marks["customer_profiles"],
    ) == (9, 5)


def test_new_customer_and_address_ids_skip_dangling_foreign_keys(spark, tmp_path):
    source = write_folder(
        tmp_path,
        customer_addresses=[{"customer_id": 30, "address_id": 5}],
        order_headers=[
            {"customer_id": 20, "ship_to_address_id": 6, "bill_to_address_id": 70}
        ],
    )
    new_customers = generate_customers(spark, source, min_count=1, max_count=1)
    assert collect_sorted_rows(new_customers, "customer_id", "address_id") == [(31, 71)]


def test_change_ids_continue_from_next_change_id_regardless_of_job_seq(
    spark, tiny, output
):
    staged = StagedVersion(spark, output, load_tables(spark, tiny))
    staged.state.update(job_seq=10**9, next_change_id=2**62)
    staged.publish()
    replace_phones(spark, output, output)
    after = load_tables(spark, output)
    for (change_id,) in collect_sorted_rows(
        after["customer_profiles_changes"], "change_id"
    ):
        assert 2**62 <= change_id < after.state["next_change_id"] < 2**62 + 10**7


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_direct_parquet_read_fails_instead_of_mixing_versions(
    spark, output, partition_by
):
    for _ in range(2):
        write_table(
            "facts", spark.range(3).selectExpr("id", "1 AS day"), output, partition_by
        )
    assert load_tables(spark, output)["facts"].count() == 3
    with pytest.raises(
        PySparkException, match="UNABLE_TO_INFER_SCHEMA|CONFLICTING_DIRECTORY"
    ):
        spark.read.parquet(f"{output}/facts").count()


def test_customer_merge_consolidates_attributes_orders_and_address_links(
    spark, tmp_path, output
):
    merged_at = datetime(2025, 6, 1)
    modified_at = datetime(2024, 6, 1)
    source = write_folder(
        tmp_path,
        customer_profiles=[
            {"customer_id": 1, "email_address": "a@example.com", "company_name": ""},
            {
                "customer_id": 2,
                "email_address": " A@example.com",
                "phone": "1-2",
                "sales_person": "Bo",
            },
            {
                "customer_id": 3,
                "phone": "12",
                "sales_person": "",
                "modified_date": modified_at,
            },
            *({"customer_id": n, "phone": "000"} for n in (4, 5)),
            *({"customer_id": n, "phone": "7"} for n in (6, 7)),
        ],
        customer_addresses=[
            {
                "customer_id": customer,
                "address_id": address,
                "address_type": f"of {customer}",
            }
            for customer, address in [(1, 10), (2, 10), (2, 11), (3, 11), (99, 11)]
        ],
        order_headers=[{"sales_order_id": n, "customer_id": n} for n in (1, 3, 99)],
    )
    assert collect_sorted_rows(
        merge_duplicate_customers(spark, source, output, at=merged_at)
    ) == [
        (1, "", "Bo", "a@example.com", "12", 3, 2, 2),
        (4, None, None, None, "000", 1, 0, 0),
        (5, None, None, None, "000", 1, 0, 0),
        (6, None, None, None, "7", 2, 0, 0),
    ]
    stored = load_tables(spark, output)
    columns = ("customer_id", "modified_date")
    assert collect_sorted_rows(stored["merged_customer_ids"]) == [
        (2, 1),
        (3, 1),
        (7, 6),
    ]
    assert collect_sorted_rows(stored["customer_profiles"], *columns)[::3] == [
        (1, merged_at),
        (6, DEFAULT_TIMESTAMP),
    ]
    assert collect_sorted_rows(stored["order_headers"], *columns) == [
        (1, DEFAULT_TIMESTAMP),
        (1, merged_at),
        (99, DEFAULT_TIMESTAMP),
    ]
    assert collect_sorted_rows(
        stored["customer_addresses"], *columns, "address_type"
    ) == [
        (1, DEFAULT_TIMESTAMP, "of 1"),
        (1, merged_at, "of 2"),
        (99, DEFAULT_TIMESTAMP, "of 99"),
    ]
