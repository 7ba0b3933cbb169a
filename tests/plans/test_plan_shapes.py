"""Test the physical plan properties that determine job performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from orderflow.defaults import EXTRACT_TIME
from orderflow.operators.changes import latest_changes, modified_between
from orderflow.operators.skipping import prune_by_key_ranges
from orderflow.plans.activity.customers import add_customers, renumber_phones
from orderflow.plans.activity.new_orders import add_orders
from orderflow.plans.activity.pending_orders import (
    plan_pending_cancellations,
    ship_pending,
)
from orderflow.plans.activity.status import status_report
from orderflow.plans.privacy.samples import sample_customers, sample_pending_orders
from orderflow.plans.replication.merges import publish_table_version
from orderflow.plans.reports.products import product_pairs
from orderflow.plans.upkeep.pricing import line_amounts, price_orders
from orderflow.plans.warehouse.documents import order_documents
from orderflow.sources.tables import load_tables
from tests.support.tables import STRESS_SETTINGS, collect_sorted_rows, settings


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def tables(spark, small):
    return load_tables(spark, small)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_updates_samples_and_line_amounts_need_no_shuffle(spark, small, tables):
    dfs = [
        ship_pending(tables, 1, EXTRACT_TIME).changes["order_headers"].table,
        plan_pending_cancellations(tables, 1).changes["order_headers"].table,
        renumber_phones(tables, 1, EXTRACT_TIME, 500)
        .changes["customer_profiles"]
        .table,
        sample_customers(spark, small),
        line_amounts(spark, small),
    ]
    assert not any("Exchange" in get_query_plan(df) for df in dfs)


@pytest.mark.parametrize("job", [add_orders, add_customers])
def test_row_generation_avoids_cross_joins_single_partitions_and_python_udfs(
    tables, job
):
    for change in job(tables, 1, EXTRACT_TIME).changes.values():
        assert not re.search(
            "Cartesian|NestedLoop|SinglePartition|Python", get_query_plan(change.table)
        )


@pytest.mark.parametrize("count", [0, 60])
def test_small_order_batch_skips_full_table_ranking_with_same_result(
    spark, awkward, count
):
    def generate_headers():
        result = add_orders(load_tables(spark, awkward), 1, EXTRACT_TIME, count)
        return result.changes["order_headers"].inserted

    expected = collect_sorted_rows(generate_headers())
    with settings(spark, STRESS_SETTINGS):
        headers = generate_headers()
        assert not re.search("customer_profiles|addresses", get_query_plan(headers))
        assert collect_sorted_rows(headers) == expected


def test_status_report_reads_only_status_column(spark, small):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(status_report(spark, small))
    )
    assert sorted(read_schemas) == ["", "", "", "status:int"]


def test_filters_are_pushed_down(spark, small, tables):
    assert "EqualTo(status,1)" in get_query_plan(sample_pending_orders(spark, small))
    recent = modified_between(tables["order_details"], EXTRACT_TIME, None)
    assert "GreaterThan(modified_date," in get_query_plan(recent)


def test_latest_changes_deduplicates_within_partitions_before_shuffle(tables):
    latest = latest_changes(tables["order_header_feed"], ["sales_order_id"])
    assert "row_number(), 1, Partial" in get_query_plan(latest)


def test_batch_key_ranges_are_pushed_down_to_large_table_scan(strained, tables):
    ids = [
        row[0]
        for row in tables["order_details"].select("sales_order_detail_id").collect()
    ]
    key_rows = [(min(ids),), (max(ids),), (None,)]
    keys = strained.createDataFrame(key_rows, "sales_order_detail_id long")
    pruned = prune_by_key_ranges(tables["order_details"], keys, "sales_order_detail_id")
    assert "Or(And(GreaterThanOrEqual(sales_order_detail_id," in get_query_plan(pruned)
    assert pruned.count() == 2


def test_pricing_and_product_pairs_scan_order_lines_once(strained, tiny):
    for result in (price_orders(strained, tiny), product_pairs(strained, tiny)):
        assert not re.search("order_details|Aggregate", get_query_plan(result))


def test_pricing_shuffles_and_sorts_headers_once(strained, tiny, written_plans):
    result = price_orders(strained, tiny)
    nodes = re.split(r"\n\(\d+\) ", "".join([*written_plans, get_query_plan(result)]))
    header_operators = [node.split()[0] for node in nodes if "revision_number" in node]
    assert (header_operators.count("Exchange"), header_operators.count("Sort")) == (
        1,
        1,
    )


def test_merged_tables_and_feeds_are_not_rescanned_for_max_ids(
    spark, tiny, monkeypatch
):
    df_class = type(spark.range(0))
    scanned_files = []
    original_collect = df_class.collect

    def capture_files_and_collect(df):
        scanned_files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", capture_files_and_collect)
    publish_table_version(spark, tiny)
    assert scanned_files and all(
        "/customer_addresses/" in path for path in scanned_files
    )


def test_headers_are_serialized_to_json_after_last_shuffle(strained, tiny):
    nodes = re.split(
        r"\n\(\d+\) ", get_query_plan(order_documents(load_tables(strained, tiny)))
    )
    shuffle_indices = [n for n, node in enumerate(nodes) if node.startswith("Exchange")]
    json_indices = [
        n for n, node in enumerate(nodes) if re.search("(?i)to_?json.*order_date", node)
    ]
    assert max(shuffle_indices) < min(json_indices)
