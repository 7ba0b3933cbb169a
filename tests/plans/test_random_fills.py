"""Test the small jobs that randomly assign, regenerate or sample data."""

from decimal import Decimal

import pytest

from orderflow.plans.activity.new_orders import generate_orders
from orderflow.plans.activity.pending_orders import ship_orders
from orderflow.plans.privacy.masking import mask_customers, mask_order_codes
from orderflow.plans.recipes import edits, fill_ins, redraws, spot_checks
from orderflow.plans.upkeep.assignments import (
    assign_order_addresses,
    assign_salespeople,
)
from orderflow.sources.tables import load_tables
from tests.support.checks import (
    assert_binomial,
    assert_no_rows,
    assert_same_rows,
    assert_proportions,
    assert_uniform,
    column,
)
from tests.support.tables import connect_duckdb, collect_sorted_rows, write_folder


def test_salespeople_are_assigned_uniformly_over_distinct_names(spark, tmp_path):
    names = ["Bo"] * 500 + ["ann ", "Ann", ""] + [None] * 3000
    customers = [
        {"customer_id": n, "sales_person": name} for n, name in enumerate(names)
    ]
    result = collect_sorted_rows(
        assign_salespeople(spark, write_folder(tmp_path, customer_profiles=customers))
    )
    assert result[:503] == [(n, False, name) for n, name in enumerate(names[:503])]
    assert_uniform(
        (row[1:] for row in result[503:]), [(True, "Bo"), (True, "Ann"), (True, "")]
    )


def test_salesperson_stays_null_when_no_salespeople_exist(spark, tmp_path):
    source = write_folder(tmp_path, customer_profiles=[{"customer_id": 1}])
    assert collect_sorted_rows(assign_salespeople(spark, source)) == [(1, False, None)]


def test_orders_use_customer_address_when_available(strained, awkward):
    db = connect_duckdb(awkward, picked=assign_order_addresses(strained, awkward))
    db.execute(
        "CREATE TABLE own AS FROM customer_addresses SEMI JOIN addresses USING (address_id)"
    )
    ids_sql = "SELECT sales_order_id FROM {} ORDER BY 1"
    assert column(db, ids_sql.format("picked")) == column(
        db, ids_sql.format("order_headers")
    )
    assert_no_rows(db, "FROM picked ANTI JOIN addresses USING (address_id)")
    assert_no_rows(
        db,
        "FROM picked ANTI JOIN own USING (customer_id, address_id) WHERE picked_from <> 'any'",
    )
    assert_no_rows(
        db, "FROM picked SEMI JOIN own USING (customer_id) WHERE picked_from <> 'own'"
    )


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (redraws.redraw_quantities, "order_details", ["order_qty"]),
        (redraws.redraw_discounts, "order_details", ["unit_price_discount"]),
        (redraws.redraw_phones, "customer_profiles", ["phone"]),
        (
            redraws.reset_credentials,
            "customer_profiles",
            ["password_hash", "password_salt"],
        ),
    ],
)
def test_redraw_changes_only_target_columns(spark, tiny, job, table, columns):
    before = load_tables(spark, tiny)[table]
    after = job(spark, tiny)
    assert after.dtypes == before.dtypes
    assert_same_rows(after.drop(*columns), before.drop(*columns))
    assert all(
        collect_sorted_rows(after, name) != collect_sorted_rows(before, name)
        for name in columns
    )


def test_redrawn_quantities_and_discounts_match_default_distributions(spark, small):
    quantities = collect_sorted_rows(
        redraws.redraw_quantities(spark, small), "order_qty"
    )
    assert_uniform(quantities, ((n,) for n in range(1, 11)))
    discounts = collect_sorted_rows(
        redraws.redraw_discounts(spark, small), "unit_price_discount"
    )
    assert_proportions(discounts, {(0,): 0.8, (Decimal("0.1"),): 0.2})


@pytest.mark.parametrize(
    ("feed_job", "table_job", "columns"),
    [
        (
            redraws.mask_feed_names,
            mask_customers,
            ["customer_id", "last_name", "email_address"],
        ),
        (
            redraws.mask_feed_order_codes,
            mask_order_codes,
            ["sales_order_id", "account_number"],
        ),
    ],
)
def test_masked_feed_matches_masked_table(spark, tiny, feed_job, table_job, columns):
    feed = feed_job(spark, tiny)
    table = table_job(spark, tiny)
    matched_rows = set(
        collect_sorted_rows(feed.join(table, columns[0], "semi"), *columns)
    )
    assert matched_rows and matched_rows <= set(collect_sorted_rows(table, *columns))


def test_spot_checks_sample_existing_rows(spark, small):
    db = connect_duckdb(
        small,
        lines=spot_checks.sample_order_lines(spark, small),
        held=spot_checks.hold_out_orders(spark, small),
        picked=spot_checks.pick_order_per_customer(spark, small),
    )
    assert_no_rows(
        db,
        "FROM order_details SEMI JOIN lines USING (sales_order_id) EXCEPT FROM lines",
    )
    assert_binomial(
        len(column(db, "SELECT DISTINCT sales_order_id FROM lines")), 6958, 0.1
    )
    assert len(column(db, "FROM held INTERSECT FROM order_headers")) == 6990 // 4
    assert sorted(column(db, "FROM picked")) == sorted(
        column(db, "FROM customer_profiles")
    )
    assert_no_rows(
        db,
        """FROM (FROM picked SEMI JOIN order_headers USING (customer_id))
           ANTI JOIN order_headers USING (customer_id, sales_order_id)""",
    )


def test_fill_ins_repair_exactly_the_missing_or_invalid_data(strained, awkward):
    db = connect_duckdb(
        awkward,
        adopted=fill_ins.adopt_orphan_orders(strained, awkward),
        swapped=fill_ins.substitute_unsellable_products(strained, awkward),
        stocked=fill_ins.stock_empty_orders(strained, awkward),
        invented=fill_ins.invent_missing_addresses(strained, awkward),
        linked=fill_ins.link_missing_addresses(strained, awkward),
    )
    db.execute("CREATE TABLE on_sale AS FROM products WHERE list_price > 0")
    query_pairs = {
        "FROM adopted SEMI JOIN customer_profiles USING (customer_id)": (
            "FROM order_headers ANTI JOIN customer_profiles USING (customer_id)"
        ),
        "FROM swapped SEMI JOIN on_sale USING (product_id)": (
            "FROM order_details ANTI JOIN on_sale USING (product_id)"
        ),
        "FROM stocked SEMI JOIN on_sale USING (product_id) WHERE line_no = 1": (
            "FROM order_headers ANTI JOIN order_details USING (sales_order_id)"
        ),
        "FROM invented WHERE city IS NOT NULL": "SELECT address_id FROM linked",
    }
    for repaired_sql, expected_sql in query_pairs.items():
        assert (
            sorted(column(db, repaired_sql)) == sorted(column(db, expected_sql)) != []
        )


def test_shipping_previews_match_job_output(spark, tiny, output):
    ship_orders(spark, tiny, output)
    output_tables = load_tables(spark, output)
    assert_same_rows(
        edits.preview_shipping_changes(spark, tiny),
        output_tables["order_headers_changes"],
    )
    assert_same_rows(
        edits.preview_shipping_receipt(spark, tiny), output_tables["receipts"]
    )


def test_reserved_ids_are_skipped_by_later_orders(spark, tiny, output):
    (max_id,) = column(
        connect_duckdb(tiny), "SELECT max(sales_order_id) FROM order_headers"
    )
    assert collect_sorted_rows(
        edits.reserve_order_ids(spark, tiny, output, count=2)
    ) == [(max_id + 1,), (max_id + 2,)]
    assert generate_orders(spark, output, count=1).first().sales_order_id == max_id + 3
