"""Tests for the stored outputs of load and maintenance jobs, including failures and reruns."""

import gzip
import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderflow.crosscheck import load_reference_sql
from orderflow.operators.changes import conform_to_schema
from orderflow.operators.skew import HOT_KEY_ROWS_SETTING
from orderflow.plans.quality.keys import audit_foreign_keys
from orderflow.plans.replication.address_messages import ingest_address_messages
from orderflow.plans.replication.incremental import (
    incremental_extract,
    load_increment,
    load_modified_rows,
    reconcile,
    reconcile_tables,
    initialize_replica,
    get_watermark,
)
from orderflow.plans.replication.merges import (
    apply_order_changes,
    derive_feed,
    write_snapshot_diff,
    publish_table_version,
)
from orderflow.plans.replication.validation import load_and_validate_tables
from orderflow.plans.upkeep.imports import append_orders_with_keys
from orderflow.plans.upkeep.listed_orders import purge_listed_orders, ship_listed_orders
from orderflow.plans.upkeep.pricing import price_orders
from orderflow.plans.warehouse.documents import export_order_documents
from orderflow.plans.warehouse.sales_fact import build_sales_fact
from orderflow.plans.warehouse.summaries import (
    maintain_customer_totals,
    maintain_product_sales,
    revise_customer_totals,
)
from orderflow.schema import MUTABLE_TABLES, TABLE_SCHEMAS
from orderflow.sources.tables import load_tables
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    stops_before_publishing,
)
from tests.support.tables import (
    append_table_file,
    collect_sorted_rows,
    settings,
    write_folder,
)


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


@pytest.mark.parametrize(
    "job", [apply_order_changes, price_orders, ship_listed_orders, purge_listed_orders]
)
def test_job_is_idempotent_on_its_own_output(spark, tiny, output, job):
    job(spark, tiny, output)
    job(spark, output, output)
    first_df, second_df = (
        load_tables(spark, output, version=n)["order_headers"] for n in (1, 2)
    )
    assert_same_rows(first_df, second_df)


def test_pricing_result_matches_stored_rows_for_null_and_duplicate_ids(
    strained, tmp_path, output
):
    lines = [(1, 100), (1, 145), (3, None), (None, 7), (9, 7)]
    source = write_folder(
        tmp_path,
        order_headers=[
            {"sales_order_id": n, "sub_total": 5} for n in (1, 1, 2, 3, None)
        ],
        order_details=[
            {"sales_order_id": n, "order_qty": 1, "unit_price": p} for n, p in lines
        ],
    )
    priced_df = price_orders(strained, source, output)
    expected = [(1, 2, 245), (1, 2, 245), (2, 0, 0), (3, 1, None), (None, 0, 0)]
    assert (
        collect_sorted_rows(priced_df, "sales_order_id", "line_count", "sub_total")
        == expected
    )
    assert_same_rows(
        priced_df.drop("line_count"), load_tables(strained, output)["order_headers"]
    )


def test_validated_load_quarantines_orphans_without_losing_rows(spark, awkward, output):
    for _ in range(2):
        load_and_validate_tables(spark, awkward, output)
    violations_df = audit_foreign_keys(spark, output).filter("orphan_rows > 0")
    assert collect_sorted_rows(violations_df, "child_table") == [
        ("product_categories",)
    ]
    source = load_tables(spark, awkward)
    stored = load_tables(spark, output)
    for name in TABLE_SCHEMAS:
        rejected_df = stored[f"{name}_quarantine"].drop("verdict")
        assert_same_rows(stored[name].unionByName(rejected_df), source[name])


def test_failure_before_publish_keeps_previous_version_current(spark, tiny, output):
    with stops_before_publishing(2):
        publish_table_version(spark, tiny, output)
    for name in MUTABLE_TABLES:
        assert_same_rows(
            load_tables(spark, output)[name], load_tables(spark, tiny)[name]
        )
    for _ in range(2):
        report_df = publish_table_version(spark, tiny, output)
        assert_matches_sql(report_df, load_reference_sql(publish_table_version), tiny)
        assert load_tables(spark, output).version == 2


def test_incremental_extract_resumes_from_watermark_without_duplicates(
    spark, tiny, output
):
    middle = datetime(2024, 3, 1)
    end = datetime(2024, 9, 1)
    incremental_extract(spark, tiny, output, since=None, until=middle)
    with stops_before_publishing(2):
        incremental_extract(spark, tiny, output, since=None, until=end)
    assert get_watermark(load_tables(spark, output), "order_headers") <= middle
    incremental_extract(spark, tiny, output, since=None, until=end)
    incremental_extract(
        spark, tiny, output, since=datetime(2024, 1, 1), until=datetime(2024, 5, 1)
    )
    assert incremental_extract(spark, tiny, output, since=None, until=end).count() == 0

    source = load_tables(spark, tiny)
    stored = load_tables(spark, output)
    for name in MUTABLE_TABLES:
        expected_df = source[name].filter(f"modified_date <= '{end}'")
        assert_same_rows(stored[name], expected_df)
        assert (
            get_watermark(stored, name)
            == expected_df.agg(F.max("modified_date")).first()[0]
        )


def test_incremental_load_resumes_and_reconcile_reports_missed_changes(spark, output):
    def make_source_df(*rows):
        return spark.createDataFrame(
            list(rows), "id long, v string, modified_date timestamp_ntz"
        )

    initial_df = make_source_df(
        (1, "deleted", day(1)), (2, "old", day(1)), (3, "old", day(2))
    )
    updated_df = make_source_df(
        (2, "unstamped", day(1)), (3, "new", day(3)), (4, "backdated", day(2))
    )
    initialize_replica("t", initial_df, output)
    with stops_before_publishing(2):
        load_increment("t", updated_df, ["id"], output, day(5))
    for _ in range(2):
        initialize_replica("t", initial_df, output)
        replica = load_increment("t", updated_df, ["id"], output, day(5))

    assert (replica.version, get_watermark(replica, "t")) == (2, day(3))
    assert collect_sorted_rows(replica["t"], "id", "loaded_at") == [
        (1, None),
        (2, None),
        (3, day(5)),
    ]
    assert collect_sorted_rows(
        reconcile(replica["t"].drop("loaded_at"), updated_df, ["id"])
    ) == [
        (1, "only_in_copy", None, day(1), None),
        (2, "differs", "v", day(1), day(1)),
        (4, "only_in_source", None, None, day(2)),
    ]


def test_rows_only_in_incremental_replica_match_source_deletes(spark, tiny, tmp_path):
    updated_dir = str(tmp_path / "later")
    replica_dir = str(tmp_path / "copy")
    apply_order_changes(spark, tiny, updated_dir)
    for day_of_month, source in enumerate((tiny, updated_dir), 1):
        load_modified_rows(
            spark, source, replica_dir, table="order_headers", at=day(day_of_month)
        )

    findings_df = reconcile_tables(
        spark, updated_dir, copy=replica_dir, table="order_headers"
    )
    changes_df = derive_feed(spark, tiny, newer=updated_dir, table="order_headers")
    replica_only_ids = collect_sorted_rows(
        findings_df.filter("finding = 'only_in_copy'"), "sales_order_id"
    )
    assert (
        replica_only_ids
        == collect_sorted_rows(changes_df.filter("op = 'delete'"), "sales_order_id")
        != []
    )


def test_snapshot_diff_distinguishes_null_from_empty_string(spark):
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a")], "id long, v string"
    )
    new_df = spark.createDataFrame([(1, None), (2, ""), (4, "b")], "id long, v string")
    assert collect_sorted_rows(
        write_snapshot_diff(old_df, new_df, ["id"], job_seq=1, at=day(1)),
        "id",
        "op",
        "v",
    ) == [
        (2, "update_after", ""),
        (2, "update_before", None),
        (3, "delete", "a"),
        (4, "insert", "b"),
    ]


def test_every_message_is_routed_or_quarantined(spark, awkward, output):
    results_df = ingest_address_messages(spark, awkward, output)
    stored = load_tables(spark, output)
    routes = {
        "addresses_feed": "addresses",
        "customer_addresses_feed": "customer_addresses",
    }
    actual = [
        (change_id, table)
        for name, table in {**routes, "quarantined_messages": None}.items()
        for (change_id,) in collect_sorted_rows(stored[name], "change_id")
    ]
    assert sorted(actual) == collect_sorted_rows(results_df, "change_id", "table_name")


def test_import_remaps_line_keys_and_quarantines_orphan_lines(spark, tmp_path, output):
    def make_inserts(*rows):
        return [{"op": "insert", "change_id": n, **row} for n, row in enumerate(rows)]

    source = write_folder(
        tmp_path,
        order_headers=[{"sales_order_id": 7}],
        order_details=[{"sales_order_detail_id": 30, "sales_order_id": 9}],
        order_header_feed=make_inserts(
            {"sales_order_id": 7, "status": 1}, {"sales_order_id": 7, "status": 5}
        ),
        order_detail_feed=make_inserts(
            {"sales_order_detail_id": 1, "sales_order_id": 8},
            {"sales_order_detail_id": 2, "sales_order_id": 7},
        ),
    )
    append_orders_with_keys(spark, source, output)
    stored = load_tables(spark, output)
    id_columns = ("sales_order_detail_id", "sales_order_id")
    assert collect_sorted_rows(stored["order_headers"], "sales_order_id", "status") == [
        (7, 0),
        (10, 5),
    ]
    assert collect_sorted_rows(stored["order_details"], *id_columns) == [
        (30, 9),
        (31, 10),
    ]
    assert collect_sorted_rows(stored["quarantined_lines"], *id_columns) == [(1, 8)]
    assert stored.state["high_water"] == {"order_headers": 10, "order_details": 31}


def test_reloading_a_month_replaces_only_that_month(spark, awkward, tmp_path, output):
    before_df = build_sales_fact(spark, awkward, output)
    order = {"sales_order_id": 1, "order_date": datetime(2024, 11, 30, 23, 59)}
    corrected_dir = write_folder(
        tmp_path, order_headers=[order], order_details=[{"sales_order_id": 1}]
    )
    for month in (date(2024, 11, 5), date(2024, 11, 1), date(2024, 12, 1)):
        after_df = build_sales_fact(spark, corrected_dir, output, month=month)

    unchanged_filter = "order_day < '2024-11-01'"
    assert_same_rows(
        after_df.filter(unchanged_filter), before_df.filter(unchanged_filter)
    )
    assert collect_sorted_rows(
        after_df.filter(f"NOT {unchanged_filter}"), "order_day"
    ) == [(date(2024, 11, 30),)]
    assert {path for path in before_df.inputFiles() if "=2024-03-01" in path} < set(
        after_df.inputFiles()
    )


def test_exports_one_document_per_order_regardless_of_line_count(
    spark, tmp_path, output
):
    source = write_folder(
        tmp_path, order_headers=[{"sales_order_id": 1}, {"sales_order_id": 2}]
    )
    lines_df = spark.range(300_000).selectExpr(
        "-id AS sales_order_detail_id", "1 AS sales_order_id", "id AS product_id"
    )
    lines_df = conform_to_schema(lines_df, TABLE_SCHEMAS["order_details"]).fillna(0)
    lines_df.write.parquet(f"{source}/order_details.parquet", mode="append")
    with settings(spark, {HOT_KEY_ROWS_SETTING: "5000"}):
        summary_df = export_order_documents(spark, source, output)

    files = Path(output).glob("part-*")
    json_lines = [line for path in files for line in path.read_bytes().splitlines()]
    products_by_order = {
        document["sales_order_id"]: [line["product_id"] for line in document["lines"]]
        for document in map(json.loads, json_lines)
    }
    assert len(json_lines) == 2
    assert products_by_order == {1: [*reversed(range(300_000))], 2: []}
    assert collect_sorted_rows(summary_df, "sales_order_id", "line_count") == [
        (1, 300_000),
        (2, 0),
    ]


@pytest.mark.parametrize("named", [False, True])
def test_compressed_export_is_smaller_and_has_same_content(
    strained, awkward, tmp_path, output, named
):
    export_order_documents(strained, awkward, output)
    options = (
        {"output": str(tmp_path / "packed"), "compression": "gzip"} if named else {}
    )
    summary_df = export_order_documents(strained, awkward, **options)

    uncompressed = b"".join(path.read_bytes() for path in Path(output).glob("part-*"))
    compressed = b"".join(
        Path(urlparse(uri).path).read_bytes() for uri in summary_df.inputFiles()
    )
    assert 4 * len(compressed) < len(uncompressed)
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert_matches_sql(summary_df, load_reference_sql(export_order_documents), awkward)


@pytest.mark.parametrize("job", [maintain_customer_totals, maintain_product_sales])
def test_summary_is_correct_after_failure_and_batch_replay(spark, awkward, output, job):
    with stops_before_publishing(3):
        job(spark, awkward, output, cuts=[day(18)])
    assert_matches_sql(
        job(spark, awkward, output, cuts=[day(18)]), load_reference_sql(job), awkward
    )


def test_batch_updates_only_affected_customers(spark, tmp_path, output):
    orders = [
        {"sales_order_id": n, "customer_id": n // 2, "sub_total": n} for n in range(10)
    ]
    source = write_folder(tmp_path, order_headers=orders)
    maintain_customer_totals(spark, source, output, cuts=[])
    append_table_file(
        source,
        "order_header_feed",
        [{**orders[3], "customer_id": 9, "op": "update_after"}],
    )

    stored = revise_customer_totals(
        output, load_tables(spark, source)["order_header_feed"]
    )
    patch_df = spark.read.parquet(stored.layouts["customer_totals"].patches[-1])
    assert collect_sorted_rows(
        patch_df, "customer_id", "order_count", "largest_order"
    ) == [(1, 1, 2), (9, 1, 3)]
