"""Test audits and reports against hand-calculated results for five sample orders."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderflow.catalog import discover_all_jobs
from orderflow.sources.tables import load_tables
from tests.support.tables import collect_sorted_rows, write_folder

JOBS = discover_all_jobs()
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
FIRST = datetime(2024, 3, 30)
SECOND = datetime(2024, 3, 31)
LAST = datetime(2024, 4, 6)
# Half of 20.0001, rounded away from zero.
PRICE_TO_HALVE = Decimal("10.0001")


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    headers = table(
        "sales_order_id customer_id ship_to_address_id order_date status ship_date sub_total"
        " ship_method account_number",
        (1, 1, 1, FIRST, 5, FIRST + timedelta(seconds=119), 30, "Air", "K1"),
        (2, 2, 1, FIRST, 5, FIRST + timedelta(days=13), 0, "AIR ", "k1 "),
        (5, 1, 2, SECOND, 5, None, 9, "air", " k1"),
        (6, 3, 2, LAST, 1, None, 1, "Sea", ""),
        (10**10, 1, 9, LAST, 5, LAST, 5, "Sea", ""),
    )
    return write_folder(
        tmp_path_factory.mktemp("shop"),
        order_headers=[
            {**row, "due_date": row["order_date"] + timedelta(12)} for row in headers
        ],
        order_details=table(
            "sales_order_detail_id sales_order_id product_id order_qty unit_price"
            " unit_price_discount",
            (1, 1, 1, 2, 10, 0),
            (2, 1, 2, 1, 10, 0),
            (3, 2, 3, 1, "20.0001", 0.5),
            (4, 5, 2, 2, 2, 0),
            (5, 6, 1, 1, 10, 0.1),
            (6, 3, 1, 11, 1, 0),
        ),
        customer_profiles=table(
            "customer_id email_address phone",
            (1, "É@example.com ", "(1) 2-3"),
            (2, "é@example.com", "unknown"),
            (3, " ", None),
        ),
        addresses=table(
            "address_id country_region state_province city postal_code",
            (1, "US", "WA", "Elm ", "001"),
            (2, "us ", "wa", "Élm", "002"),
            (3, "US", "OR", "Fir", "003"),
        ),
        customer_addresses=table(
            "customer_id address_id address_type",
            (1, 1, "Shipping"),
            (1, 3, "main office "),
            (2, 8, "Main Office"),
        ),
        product_categories=table(
            "product_category_id parent_product_category_id",
            (1, None),
            (2, 1),
            (3, 1),
            (4, 4),
        ),
        products=table(
            "product_id product_category_id", (1, 2), (2, 3), (3, 3), (4, None)
        ),
    )


@pytest.fixture
def run(spark, shop):
    return lambda job_name, *args: collect_sorted_rows(
        JOBS[job_name](spark, shop, *args)
    )


def test_audit_order_totals(run):
    assert run("audit_order_totals") == [
        (MARCH, 3, 0, 1, 1, 1, 0, 39, 34 + PRICE_TO_HALVE, PRICE_TO_HALVE),
        (APRIL, 2, 1, 0, 0, 0, 1, 6, 9, 8),
    ]


def test_audit_order_addresses(run):
    assert run("audit_order_addresses") == [
        (2, 2, 1, "not_own_address", True, 1),
        (5, 1, 2, "not_own_address", False, 0),
        (6, 3, 2, "customer_without_address", True, 0),
        (10**10, 1, 9, "unknown_address", False, 0),
    ]


def test_find_code_collisions(run):
    assert run("find_code_collisions") == [
        ("account_number", "k1", 2, 2, 1, 2),
        ("email_address", "é@example.com", 2, 2, 1, 2),
    ]


def test_find_order_key_gaps(run):
    assert run("find_order_key_gaps") == [
        (3, 4, 2, FIRST, SECOND, 1),
        (7, 10**10 - 1, 10**10 - 7, LAST, LAST, 0),
    ]


def test_profile_order_columns(run):
    profile = {name: stats for name, *stats in run("profile_order_columns")}
    assert len(profile) == 19
    assert profile["customer_id"] == [5, 0, 3, 3, None, None]
    assert profile["ship_date"] == [5, 2, 3, 1, None, None]
    assert profile["account_number"] == [5, 0, 4, 2, 2, 3]
    assert profile["order_comment"] == [5, 5, 0, 0, 0, None]


def test_check_order_distributions(run):
    buckets = {row[:2]: row[2:] for row in run("check_order_distributions")}
    assert len(buckets) == 20
    assert buckets["lines", "1"] == pytest.approx((3, 0.8, 2.75))
    assert buckets["lines", "5"] == pytest.approx((0, 0.8, -1))
    assert buckets["quantity", "2"] == pytest.approx((2, 0.5, 5**0.5))
    assert buckets["discount", "0.00"] == pytest.approx((4, 4, 0))
    for measure in ("lines", "quantity", "discount"):
        assert buckets[measure, "other"] == (1, None, None)


def test_build_customer_dimension(spark, run, output):
    expected = [
        (1, "é@example.com", "123", 2, 3, "Fir", "003", 3, FIRST, LAST),
        (2, "é@example.com", None, 0, None, None, None, 1, FIRST, FIRST),
        (3, None, None, 0, None, None, None, 1, LAST, LAST),
    ]
    assert run("build_customer_dimension", output) == expected
    assert (
        collect_sorted_rows(load_tables(spark, output)["customer_dimension"])
        == expected
    )


def test_regional_sales_rollup(run):
    unknown = "(unknown)"
    assert run("regional_sales_rollup") == [
        ("city", unknown, unknown, unknown, 1, 1, 0),
        ("city", "us", "wa", "elm", 2, 2, 30 + PRICE_TO_HALVE),
        ("city", "us", "wa", "élm", 1, 1, 4),
        ("country", unknown, None, None, 1, 1, 0),
        ("country", "us", None, None, 3, 2, 34 + PRICE_TO_HALVE),
        ("state", unknown, unknown, None, 1, 1, 0),
        ("state", "us", "wa", None, 3, 2, 34 + PRICE_TO_HALVE),
        ("total", None, None, None, 4, 2, 34 + PRICE_TO_HALVE),
    ]


def test_daily_revenue_trend(run):
    assert run("daily_revenue_trend") == [
        (
            FIRST.date(),
            2,
            30 + PRICE_TO_HALVE,
            30 + PRICE_TO_HALVE,
            2,
            30 + PRICE_TO_HALVE,
        ),
        (SECOND.date(), 1, 4, 34 + PRICE_TO_HALVE, 2, 34 + PRICE_TO_HALVE),
        *[(date(2024, 4, day), 0, 0, 34 + PRICE_TO_HALVE, 2, 0) for day in range(1, 6)],
        (LAST.date(), 2, 9, 13, 2, 9),
    ]


def test_top_products_per_category(run):
    assert run("top_products_per_category") == [
        (date(2024, 1, 1), 2, 1, 1, "x", 2, 20),
        (date(2024, 1, 1), 3, 1, 2, "x", 3, 14),
        (date(2024, 1, 1), 3, 2, 3, "x", 1, PRICE_TO_HALVE),
    ]


def test_shipping_performance(run):
    assert run("shipping_performance") == [
        (MARCH, "air", 3, 2, 1, 1, 0, 1, 13 * 24 * 60),
        (APRIL, "sea", 2, 1, 0, 0, 1, 0, 0),
    ]


def test_category_revenue_rollup(run):
    assert run("category_revenue_rollup") == [
        (1, 3, 3, 5, 0, 54 + PRICE_TO_HALVE),
        (2, 1, 1, 3, 40, 40),
        (3, 1, 2, 3, 14 + PRICE_TO_HALVE, 14 + PRICE_TO_HALVE),
        (4, 1, 0, 0, 0, 0),
    ]
