"""Test data masking, sampling, subsetting and customer erasure."""

import re
from itertools import product

import pytest

from orderflow.functions.draws import Draws
from orderflow.functions.synthetic import (
    AREA_CODES,
    FIRST_NAMES,
    STREETS,
    TOWNS,
    generate_credentials,
)
from orderflow.operators.changes import apply_changes
from orderflow.plans.privacy.cascades import erase_customers_cascade, subset_database
from orderflow.plans.privacy.masking import (
    MASK_SECRET_SETTING,
    mask_addresses,
    mask_customers,
    mask_feed_phones,
    mask_order_codes,
    with_masked_phone,
)
from orderflow.plans.privacy.samples import sample_customers, sample_pending_orders
from orderflow.plans.quality.keys import audit_foreign_keys
from orderflow.schema import MUTABLE_TABLES
from orderflow.sources.tables import load_tables
from tests.support.checks import (
    assert_binomial,
    assert_matches_sql,
    assert_no_rows,
    assert_same_rows,
    assert_uniform,
    column,
)
from tests.support.tables import (
    connect_duckdb,
    read_rows,
    collect_sorted_rows,
    settings,
    write_folder,
)


def test_masked_customers_depend_only_on_id_and_salesperson(
    spark, small, tmp_path, output
):
    unmasked_columns = ("customer_id", "sales_person")
    minimal_rows = [
        {name: row[name] for name in unmasked_columns}
        for row in read_rows(small, "customer_profiles")
    ]
    masked = mask_customers(spark, small, output)
    assert_same_rows(
        masked,
        mask_customers(
            spark, write_folder(tmp_path, 3, customer_profiles=minimal_rows)
        ),
    )
    assert collect_sorted_rows(masked, *unmasked_columns) == collect_sorted_rows(
        load_tables(spark, small)["customer_profiles"], *unmasked_columns
    )
    assert_uniform(
        (name for (name,) in collect_sorted_rows(masked, "first_name")), FIRST_NAMES
    )
    assert_uniform(
        (phone[:3] for (phone,) in collect_sorted_rows(masked, "phone")), AREA_CODES
    )
    assert list(load_tables(spark, output).layouts) == ["customer_profiles"]


def test_masked_addresses_are_uniform_over_streets_and_towns(spark, data):
    masked = mask_addresses(spark, str(data / "sf0.1")).collect()
    assert len({row.address_id for row in masked}) == 14_000
    street_town_pairs = [
        (
            row.address_line1.split(" ", 1)[1],
            (row.city, row.state_province, row.postal_code),
        )
        for row in masked
    ]
    assert_uniform(street_town_pairs, product(STREETS, TOWNS))


def test_masked_order_codes_are_well_formed_and_uniform(spark, small):
    numbers = []
    for row in mask_order_codes(spark, small).collect():
        codes = " ".join(row[2:])
        numbers.append(
            re.fullmatch(r"PO(0|[1-9]\d*) 10-4030-(\d{6}) (0|[1-9]\d*)", codes).groups()
        )
    assert len(numbers) == 6990
    buckets = [
        (int(a) // 25_000, int(b) // 250_000, int(c) // 250_000) for a, b, c in numbers
    ]
    assert_uniform(buckets, product(range(4), repeat=3))


def test_phone_masking_requires_secret(spark, awkward):
    with pytest.raises(ValueError, match="needs a secret"):
        mask_feed_phones(spark, awkward)


def test_placeholder_hash_is_random_hex_not_a_digest(spark):
    draws = Draws(1, "id")
    hash_parts = [draws.bits(f"password_hash_{n}") for n in range(4)]
    rows = collect_sorted_rows(
        spark.range(50), generate_credentials(draws)["password_hash"], *hash_parts
    )
    for placeholder, *parts in rows:
        assert placeholder == "".join(f"{part % 2**64:016X}" for part in parts)


def test_phones_with_same_digits_get_same_masked_value(spark, awkward):
    db = connect_duckdb(
        awkward, masks=mask_feed_phones(spark, awkward, secret="made up for the test")
    )
    db.execute("""CREATE TABLE pairs AS
           SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS digits, masked_phone,
                  m.row_id, r.row_id AS id
           FROM masks m FULL JOIN (
               SELECT 'customer_profiles' AS source_table, customer_id AS row_id, phone
               FROM customer_profiles
               UNION SELECT 'customer_feed', change_id, phone FROM customer_feed
           ) r ON r.source_table = m.source_table AND r.row_id = m.row_id""")
    assert_no_rows(
        db, "SELECT source_table, row_id FROM masks GROUP BY ALL HAVING count(*) > 1"
    )
    assert_no_rows(db, "FROM pairs WHERE row_id IS DISTINCT FROM id")
    assert_no_rows(db, "FROM pairs WHERE (digits IS NULL) <> (masked_phone IS NULL)")
    assert_no_rows(
        db,
        "SELECT digits FROM pairs GROUP BY 1 HAVING count(DISTINCT masked_phone) > 1",
    )
    assert_no_rows(
        db,
        "SELECT masked_phone FROM pairs GROUP BY 1 HAVING count(DISTINCT digits) > 1",
    )


def test_masked_feed_replays_consistently_with_configured_secret(spark, small, output):
    secret = "made up for the test"
    with settings(spark, {MASK_SECRET_SETTING: secret}):
        mask_feed_phones(spark, small, output)
    unmasked, masked = (
        apply_changes(
            tables["customer_profiles"], tables["customer_feed"], ["customer_id"]
        )
        for tables in (load_tables(spark, small), load_tables(spark, output))
    )
    assert_same_rows(masked, with_masked_phone(unmasked, secret))
    assert collect_sorted_rows(masked, "phone") != collect_sorted_rows(
        with_masked_phone(unmasked, "another"), "phone"
    )


def test_pending_order_samples_are_independent_across_seeds(spark, data):
    source = str(data / "sf0.1")
    sample_a, sample_b = (
        set(collect_sorted_rows(sample_pending_orders(spark, source, seed=seed)))
        for seed in (1, 2)
    )
    pending = set(
        collect_sorted_rows(sample_pending_orders(spark, source, percent=100))
    )
    assert [len(pending)] == column(
        connect_duckdb(source), "SELECT count_if(status = 1) FROM order_headers"
    )
    assert sample_a <= pending
    assert_binomial(len(sample_a), len(pending), 0.1)
    assert_binomial(len(sample_a & sample_b), len(pending), 0.01)


@pytest.mark.parametrize(("customers", "expected"), [(0, 0), (1, 1), (35, 7), (36, 8)])
def test_customer_sample_size_is_20_percent_rounded_up(
    spark, tmp_path, customers, expected
):
    source = write_folder(
        tmp_path, customer_profiles=[{"customer_id": n} for n in range(customers)]
    )
    assert len(set(collect_sorted_rows(sample_customers(spark, source)))) == expected


def test_subset_contains_exactly_sampled_customers_and_related_rows(
    strained, awkward, output
):
    subset_keys = subset_database(strained, awkward, output, percent=50)
    customer_ids = [
        key
        for (key,) in collect_sorted_rows(
            load_tables(strained, output)["customer_profiles"], "customer_id"
        )
    ]
    assert 0 < len(customer_ids) < len(read_rows(awkward, "customer_profiles"))
    expected_sql = f"""
        WITH l AS (FROM customer_addresses WHERE customer_id IN {customer_ids}),
             h AS (FROM order_headers WHERE customer_id IN {customer_ids}),
             d AS (FROM order_details SEMI JOIN h USING (sales_order_id))
        SELECT 'customer_profiles' AS table_name, unnest({customer_ids})::VARCHAR AS row_key
        UNION ALL SELECT 'customer_addresses', customer_id || '/' || address_id FROM l
        UNION ALL SELECT 'order_headers', sales_order_id::VARCHAR FROM h
        UNION ALL SELECT 'order_details', sales_order_detail_id::VARCHAR FROM d
        UNION ALL
        SELECT 'products', product_id::VARCHAR FROM products SEMI JOIN d USING (product_id)
        UNION ALL SELECT 'addresses', address_id::VARCHAR FROM addresses WHERE address_id IN (
            SELECT address_id FROM l
            UNION SELECT unnest([ship_to_address_id, bill_to_address_id]) FROM h
        )"""
    assert_matches_sql(subset_keys, expected_sql, awkward)


def test_erasure_writes_remaining_rows_and_preserves_referential_integrity(
    spark, small, output
):
    deleted_counts = dict(
        erase_customers_cascade(spark, small, output)
        .groupBy("table_name")
        .count()
        .collect()
    )
    before = load_tables(spark, small)
    after = load_tables(spark, output)
    assert deleted_counts == {
        name: before[name].count() - after[name].count() for name in MUTABLE_TABLES
    }
    assert "customer_feed" not in after
    audits = [
        collect_sorted_rows(audit_foreign_keys(spark, path)) for path in (small, output)
    ]
    assert all(new[4] <= old[4] for old, new in zip(*audits))
