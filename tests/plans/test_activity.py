"""Tests for the five table mutation jobs and the change cycle that runs them."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.functions.synthetic import (
    AREA_CODES,
    FIRST_NAMES,
    LAST_NAMES,
    STREETS,
    TOWNS,
)
from orderflow.operators.changes import apply_changes
from orderflow.plans.activity.customers import (
    generate_customers,
    generate_customers_to_scale,
    replace_phones,
)
from orderflow.plans.activity.cycle import run_change_cycle
from orderflow.plans.activity.new_orders import (
    SHIP_METHODS,
    generate_orders,
    generate_orders_to_scale,
)
from orderflow.plans.activity.pending_orders import cancel_orders, ship_orders
from orderflow.plans.activity.status import STATUS_COLUMNS, status_report
from orderflow.schema import PRIMARY_KEYS, MUTABLE_TABLES, changes_of
from orderflow.sources.tables import load_tables
from tests.support.awkward import make_edge_case_tables
from tests.support.checks import (
    assert_binomial,
    assert_no_rows,
    assert_same_rows,
    assert_proportions,
    assert_uniform,
    column,
    stops_before_publishing,
)
from tests.support.tables import (
    DEFAULT_TIMESTAMP,
    connect_duckdb,
    collect_sorted_rows,
    write_folder,
)

RUN_TIME = datetime(2025, 3, 1, 9, 30)


def assert_feeds_replay(spark, source, output):
    before = load_tables(spark, source)
    after = load_tables(spark, output)
    for name in MUTABLE_TABLES:
        if changes_of(name) in after:
            replayed = apply_changes(
                before[name], after[changes_of(name)], PRIMARY_KEYS[name]
            )
            assert_same_rows(replayed, after[name])
            change_ids = collect_sorted_rows(after[changes_of(name)], "change_id")
            assert len(set(change_ids)) == len(change_ids)


def receipts(spark, output):
    return collect_sorted_rows(load_tables(spark, output)["receipts"])


@pytest.fixture
def shop(tmp_path):
    """Write three customers, one sellable product and orders in three states (highest ID pending)."""
    return write_folder(
        tmp_path / "shop",
        customer_profiles=[{"customer_id": n} for n in (1, 2, 3)],
        products=[
            {"product_id": 1, "list_price": 0},
            {"product_id": 2, "list_price": "9.99"},
        ],
        order_headers=[
            {"sales_order_id": n, "status": s} for n, s in ((1, 5), (2, 2), (3, 1))
        ],
        order_details=[
            {"sales_order_detail_id": n, "sales_order_id": order_id}
            for n, order_id in enumerate((0, 1, 1, 3, 3, 3))
        ],
    )


def test_generated_orders_have_valid_keys_prices_and_distributions(
    spark, small, output
):
    new_orders = generate_orders(spark, small, output, count=20_000, at=RUN_TIME)
    after = load_tables(spark, output)
    db = connect_duckdb(
        small, made=new_orders, new_headers=after["order_headers_changes"]
    )

    (max_order_id,) = column(db, "SELECT max(sales_order_id) FROM order_headers")
    assert column(db, "SELECT sales_order_id FROM new_headers ORDER BY 1") == [
        *range(max_order_id + 1, max_order_id + 20_001)
    ]
    assert (
        after["order_details"]
        .groupBy("sales_order_detail_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert_no_rows(db, "FROM made ANTI JOIN customer_profiles USING (customer_id)")
    assert_no_rows(
        db, "FROM made ANTI JOIN addresses ON address_id = ship_to_address_id"
    )
    assert_no_rows(
        db,
        """FROM made m ANTI JOIN products p
           ON p.product_id = m.product_id AND list_price = unit_price AND list_price > 0""",
    )
    assert_no_rows(
        db,
        """SELECT sales_order_id FROM new_headers
           JOIN (FROM customer_addresses SEMI JOIN addresses USING (address_id)) USING (customer_id)
           GROUP BY ALL HAVING NOT bool_or(address_id = ship_to_address_id)""",
    )
    assert_no_rows(
        db,
        """SELECT sales_order_id, sub_total, tax_amt, freight FROM made GROUP BY ALL
           HAVING sub_total <> sum(round(order_qty * unit_price * (1 - unit_price_discount), 4))
               OR tax_amt <> round(sub_total * 0.08, 2)
               OR freight <> round(sub_total * 0.025, 2)""",
    )
    fixed_fields = db.execute(
        """SELECT DISTINCT status, revision_number, online_order_flag, order_date, due_date,
                  ship_date, modified_date, order_comment, bill_to_address_id = ship_to_address_id,
                  regexp_full_match(purchase_order_number || account_number, 'PO\\d+10-4030-\\d{6}')
           FROM new_headers"""
    )
    due_date = RUN_TIME + timedelta(days=12)
    assert fixed_fields.fetchall() == [
        (1, 0, True, RUN_TIME, due_date, None, RUN_TIME, "Simulated order", True, True)
    ]

    assert_uniform(column(db, "SELECT ship_method FROM new_headers"), SHIP_METHODS)
    assert_uniform(
        column(db, "SELECT (customer_id - 1) // 10 FROM new_headers"), range(100)
    )
    assert_uniform(
        column(db, "SELECT count(*) FROM made GROUP BY sales_order_id"), range(1, 6)
    )
    assert_uniform(column(db, "SELECT order_qty FROM made"), range(1, 11))
    assert_proportions(
        column(db, "SELECT unit_price_discount FROM made"),
        {0: 0.8, Decimal("0.1"): 0.2},
    )
    assert receipts(spark, output) == [(1, "generate_orders", RUN_TIME, 20_000)]
    assert_feeds_replay(spark, small, output)


def test_batch_size_scales_with_customer_count(spark, tiny):
    assert (
        generate_orders_to_scale(spark, tiny)
        .select("sales_order_id")
        .distinct()
        .count()
        == 100
    )
    assert 10 <= generate_customers_to_scale(spark, tiny).count() <= 20


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ({"products": [{"list_price": 1}]}, "customer"),
        ({"customer_profiles": [{}], "products": [{"list_price": 0}]}, "product"),
    ],
)
def test_generate_orders_requires_customer_and_sellable_product(
    spark, tmp_path, tables, complaint
):
    with pytest.raises(ValueError, match=complaint):
        generate_orders(spark, write_folder(tmp_path, **tables))


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (generate_orders, {"count": -1}),
        (generate_customers, {"min_count": -1}),
        (generate_customers, {"min_count": 5, "max_count": 4}),
        (replace_phones, {"count": -1}),
        (ship_orders, {"percent": 101}),
        (cancel_orders, {"percent": -1}),
        (run_change_cycle, {"cycles": 0}),
    ],
)
def test_rejects_invalid_counts_and_percentages(spark, shop, job, options):
    with pytest.raises(ValueError):
        job(spark, shop, **options)


def test_ship_orders_updates_only_pending_orders(spark, shop, output):
    assert collect_sorted_rows(
        ship_orders(spark, shop, output, percent=100, at=RUN_TIME)
    ) == [
        (1, 0, 5, 0, 5, 0, None, DEFAULT_TIMESTAMP),
        (2, 0, 2, 0, 2, 0, None, DEFAULT_TIMESTAMP),
        (3, 0, 1, 0, 5, 1, RUN_TIME, RUN_TIME),
    ]
    feed = load_tables(spark, output)["order_headers_changes"]
    assert [
        row[1:] for row in collect_sorted_rows(feed, "change_id", "op", "status")
    ] == [
        ("update_before", 1),
        ("update_after", 5),
    ]
    assert receipts(spark, output) == [(1, "ship_orders", RUN_TIME, 1)]


def test_order_sampling_is_independent_across_jobs_and_runs(spark, data, output):
    source = str(data / "sf0.1")
    pending = ship_orders(spark, source, output).filter("old_status = 1")
    outcomes = pending.join(
        cancel_orders(spark, source).drop("status"), "sales_order_id"
    )
    proportions = {(1, False): 0.45, (5, False): 0.45, (1, True): 0.05, (5, True): 0.05}
    assert_proportions(
        collect_sorted_rows(outcomes, "status", "cancelled"), proportions
    )

    second_run = ship_orders(spark, output, output).filter("old_status = 1")
    assert_uniform(collect_sorted_rows(second_run, "status"), [(1,), (5,)])


def test_cancel_orders_deletes_lines_and_ids_are_not_reused(spark, shop, output):
    assert collect_sorted_rows(
        cancel_orders(spark, shop, output, percent=100, at=RUN_TIME)
    ) == [
        (1, 5, 2, False, 2),
        (2, 2, 0, False, 0),
        (3, 1, 3, True, 0),
    ]
    assert collect_sorted_rows(
        load_tables(spark, output)["order_details"], "sales_order_id"
    ) == [(0,), (1,), (1,)]

    new_orders = generate_orders(spark, output, output, count=1, at=RUN_TIME)
    first_line = min(
        collect_sorted_rows(
            new_orders, "sales_order_detail_id", "sales_order_id", "ship_to_address_id"
        )
    )
    assert first_line == (6, 4, None)
    assert receipts(spark, output) == [
        (1, "cancel_orders", RUN_TIME, 1),
        (2, "generate_orders", RUN_TIME, 1),
    ]
    assert_feeds_replay(spark, shop, output)


def test_update_preserves_undeclared_columns(spark, tiny, tmp_path, output):
    headers = load_tables(spark, tiny)["order_headers"].withColumn(
        "row guid", F.expr("uuid()")
    )
    headers.write.parquet(str(tmp_path / "order_headers.parquet"))
    ship_orders(spark, str(tmp_path), output)
    before, after = (
        load_tables(spark, str(path), verify=True) for path in (tmp_path, output)
    )
    columns = ("sales_order_id", "row guid")
    assert collect_sorted_rows(after["order_headers"], *columns) == collect_sorted_rows(
        before["order_headers"], *columns
    )


def test_replace_phones_updates_only_sampled_customers(spark, small, output):
    db = connect_duckdb(small, result=replace_phones(spark, small, output, at=RUN_TIME))
    phones = column(
        db, f"SELECT phone FROM result WHERE replaced AND modified_date = '{RUN_TIME}'"
    )
    assert len(phones) == 20
    assert all(
        re.fullmatch(rf"({'|'.join(AREA_CODES)})-\d{{3}}-\d{{4}}", phone)
        for phone in phones
    )
    unchanged_sql = """SELECT customer_id, last_name, email_address, phone, modified_date FROM result
                   INTERSECT SELECT customer_id, last_name, email_address, phone, modified_date
                   FROM customer_profiles"""
    assert len(column(db, unchanged_sql)) == 980
    assert_feeds_replay(spark, small, output)


@pytest.mark.parametrize(("count", "affected"), [(0, 0), (20, 3), (None, 3)])
def test_replace_phones_receipt_reports_rows_affected(
    spark, shop, output, count, affected
):
    replace_phones(spark, shop, output, count=count, at=RUN_TIME)
    assert receipts(spark, output) == [(1, "replace_phones", RUN_TIME, affected)]


def test_generated_customers_have_consistent_profiles_and_addresses(
    spark, tmp_path, output
):
    salespeople = ["Ann"] * 50 + ["ann ", "Bo", None]
    source = write_folder(
        tmp_path / "source",
        customer_profiles=[
            {"customer_id": n, "sales_person": s} for n, s in enumerate(salespeople)
        ],
        addresses=[{"address_id": 900}],
    )
    new_customers = generate_customers(
        spark, source, output, min_count=6000, max_count=6000, at=RUN_TIME
    ).collect()

    ids = sorted((row.customer_id, row.address_id) for row in new_customers)
    assert ids == [(53 + n, 901 + n) for n in range(6000)]
    for row in new_customers:
        name = f"{row.first_name}.{row.last_name}".lower()
        assert re.fullmatch(rf"{name}\d{{1,4}}@example\.com", row.email_address)
        assert re.fullmatch(r"415-\d{3}-\d{4}", row.phone)
        assert re.fullmatch(r"[0-9A-F]{64}", row.password_hash)
        assert re.fullmatch(r"[0-9A-F]{8}-[0-9A-F]", row.password_salt)
        assert 100 <= int(row.address_line1.split()[0]) <= 9999
        assert row.company_name in (None, f"{row.last_name} Inc.")
        fixed_fields = (
            row.name_style,
            row.middle_name,
            row.country_region,
            row.address_type,
        )
        assert (*fixed_fields, row.modified_date) == (
            False,
            None,
            "United States",
            "Main Office",
            RUN_TIME,
        )
    assert_uniform((row.sales_person for row in new_customers), ["Ann", "Bo"])
    assert_uniform((row.first_name for row in new_customers), FIRST_NAMES)
    assert_uniform((row.last_name for row in new_customers), LAST_NAMES)
    assert_uniform((row.title for row in new_customers), ["Mr.", "Ms.", None])
    assert_uniform((row.company_name is None for row in new_customers), [True, False])
    assert_uniform(
        (row.address_line1.split(" ", 1)[1] for row in new_customers), STREETS
    )
    assert_uniform(
        ((row.city, row.state_province, row.postal_code) for row in new_customers),
        TOWNS,
    )
    assert_feeds_replay(spark, source, output)


def test_first_customers_start_at_id_one_with_null_salesperson(spark, empty):
    new_customers = generate_customers(spark, empty, min_count=2, max_count=2)
    assert collect_sorted_rows(
        new_customers, "customer_id", "address_id", "sales_person"
    ) == [(1, 1, None), (2, 2, None)]


def test_cycle_status_deltas_match_rows_affected(spark, small, output):
    log = sorted(
        run_change_cycle(spark, small, output, cycles=2, start=RUN_TIME).collect()
    )
    assert [(row.job_seq, row.executed_at) for row in log] == [
        (n + 1, RUN_TIME + timedelta(minutes=n)) for n in range(10)
    ]
    before = status_report(spark, small).first()
    for row in log:
        n, line_delta = (
            row.rows_affected,
            row.total_order_lines - before.total_order_lines,
        )
        expected_deltas, is_in_range = {
            "generate_orders": (
                (0, 0, n, n, 0, line_delta),
                n == 100 and n <= line_delta <= 5 * n,
            ),
            "ship_orders": ((0, 0, 0, -n, n, 0), True),
            "replace_phones": ((0, 0, 0, 0, 0, 0), n == 20),
            "generate_customers": ((n, n, 0, 0, 0, 0), 10 <= n <= 20),
            "cancel_orders": ((0, 0, -n, -n, 0, line_delta), line_delta < 0),
        }[row.job_name]
        assert is_in_range
        assert (
            tuple(row[name] - before[name] for name in STATUS_COLUMNS)
            == expected_deltas
        )
        if probability := {"ship_orders": 0.5, "cancel_orders": 0.1}.get(row.job_name):
            assert_binomial(n, before.pending_orders, probability)
        before = row
    assert_feeds_replay(spark, small, output)


def test_resumed_cycle_matches_uninterrupted_run_across_partitionings(
    spark, awkward, tmp_path
):
    baseline_dir = str(tmp_path / "straight")
    resumed_dir = str(tmp_path / "resumed")
    expected = run_change_cycle(
        spark, write_folder(tmp_path, **make_edge_case_tables(seed=1)), baseline_dir
    )
    with stops_before_publishing(3):
        run_change_cycle(spark, awkward, resumed_dir)
    assert len(receipts(spark, resumed_dir)) == 2

    for _ in range(2):
        assert_same_rows(run_change_cycle(spark, awkward, resumed_dir), expected)
    baseline = load_tables(spark, baseline_dir)
    resumed = load_tables(spark, resumed_dir)
    assert resumed.version == 5
    for name in (*MUTABLE_TABLES, *map(changes_of, MUTABLE_TABLES)):
        assert_same_rows(baseline[name], resumed[name])
