"""Tests for random draws, pricing, text, timestamps and synthetic data generation."""

import hmac
import re
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderflow.functions import synthetic
from orderflow.functions.draws import Draws
from orderflow.functions.rows import fingerprint
from orderflow.functions.times import (
    HOUR,
    SECOND,
    elapsed,
    moment,
    period_start,
    period_index,
)
from orderflow.operators.counts import distinct_values
from orderflow.operators.pricing import order_prices
from tests.support.checks import assert_proportions, assert_uniform
from tests.support.tables import collect_sorted_rows

DRAWS = Draws(7, "id")


def collect_draws(spark, expression, num_rows=20_000):
    return [row[0] for row in spark.range(num_rows).select(expression).collect()]


def test_draws_are_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(500).repartition(n).select("id", DRAWS.bits("a")) for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_between_is_uniform_with_inclusive_bounds(spark):
    assert_uniform(collect_draws(spark, DRAWS.between("a", -2, 7)), range(-2, 8))


@pytest.mark.parametrize("other", [(7, "b"), (8, "a")], ids=["tag", "seed"])
def test_draws_with_different_tag_or_seed_are_independent(spark, other):
    seed, tag = other
    pairs = collect_draws(
        spark, F.struct(DRAWS.below("a", 8), Draws(seed, "id").below(tag, 8))
    )
    assert_uniform(map(tuple, pairs), product(range(8), repeat=2))


def test_choice_follows_weights_and_excludes_zero_weight_values(spark):
    values = collect_draws(
        spark, DRAWS.choice("a", ["x", "never", "y", None], [3, 0, 2, 4])
    )
    assert_proportions(values, {"x": 3 / 9, "y": 2 / 9, None: 4 / 9})


def test_fingerprint_distinguishes_null_position_empty_strings_and_case(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("A", None),
        (None, None),
        ("", ""),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert len(set(fingerprints_df.collect())) == len(pairs)


@pytest.mark.parametrize(
    "misuse",
    [
        lambda: DRAWS.chance("a", 101),
        lambda: DRAWS.between("a", 2, 1),
        lambda: DRAWS.choice("a", []),
        lambda: DRAWS.choice("a", ["x"], [0]),
        lambda: moment(datetime(2025, 1, 1, tzinfo=UTC)),
    ],
)
def test_rejects_invalid_arguments(spark, misuse):
    with pytest.raises(ValueError):
        misuse()


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([(2, "100", "0"), (1, "50", "0.1")], ("245", "19.60", "6.13")),
        ([(3, "33.99", "0.1")], ("91.773", "7.34", "2.29")),
        ([(1, "0.0625", "0")], ("0.0625", "0.01", "0")),
        ([(1, "1.0005", "0.1")] * 2, ("1.801", "0.14", "0.05")),
        ([(-1, "1.0005", "0.1"), (-1, "244.0995", "0")], ("-245", "-19.60", "-6.13")),
        ([(1, "99999999999999.9999", "0.5")], ("5e13", "4e12", "1.25e12")),
    ],
)
def test_order_prices_round_per_line_half_away_from_zero(spark, lines, expected):
    details_df = spark.createDataFrame(
        [
            (1, quantity, Decimal(price), Decimal(discount))
            for quantity, price, discount in lines
        ],
        "sales_order_id long, order_qty short, unit_price decimal(19,4),"
        " unit_price_discount decimal(5,4)",
    )
    prices = collect_sorted_rows(
        order_prices(details_df), "sub_total", "tax_amt", "freight"
    )
    assert prices == [tuple(map(Decimal, expected))]


def test_distinct_values_ignore_case_and_trailing_spaces_only(spark):
    names = ["Ann", "ann", "ann", "ann ", "änn", " ann", "ann\t", None]
    distinct_df = distinct_values(
        spark.createDataFrame([(n,) for n in names], "name string"), "name"
    )
    assert collect_sorted_rows(distinct_df) == [
        (" ann", 1, 1),
        ("Ann", 3, 4),
        ("ann\t", 1, 1),
        ("änn", 1, 1),
    ]


def test_time_functions_ignore_dst_and_elapsed_truncates_toward_zero(strained):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    pre_epoch = datetime(1960, 5, 5, 7, 59, 59, 500000)
    result_df = strained.range(1).select(
        period_start(period_index(moment(in_dst_gap), HOUR), HOUR),
        period_start(period_index(moment(pre_epoch), HOUR), HOUR),
        elapsed(moment(in_dst_gap - HOUR), moment(in_dst_gap + HOUR), HOUR),
        elapsed(moment(pre_epoch), moment(pre_epoch - 1.9 * SECOND), SECOND),
    )
    assert collect_sorted_rows(result_df) == [
        (datetime(2024, 3, 10, 2), datetime(1960, 5, 5, 7), 2, -1)
    ]


def test_phone_numbers_use_every_area_code_and_digit(spark):
    phones = collect_draws(spark, synthetic.phone_number(DRAWS.bits("phone")))
    assert all(re.fullmatch(r"\d{3}-\d{3}-\d{4}", phone) for phone in phones)
    assert_uniform((phone[:3] for phone in phones), synthetic.AREA_CODES)
    for position in (4, 5, 6, 8, 9, 10, 11):
        assert_uniform((phone[position] for phone in phones), "0123456789")


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", ["short", "longer than one block " * 4])
def test_hmac_bits_matches_stdlib_hmac(spark, secret):
    expected = int(
        hmac.new(secret.encode(), b"4155550100", "sha256").hexdigest()[:15], 16
    )
    assert collect_draws(
        spark, synthetic.hmac_bits(F.lit("4155550100"), secret), 1
    ) == [expected]


def test_custom_vocabulary_overrides_defaults(spark):
    vocabulary = synthetic.Vocabulary(
        ["Al"], ["Bo"], title_weights=[3, 2, 4], email_domain="x.example"
    )
    person = synthetic.generate_person(DRAWS, vocabulary)
    assert_proportions(
        collect_draws(spark, person["title"]), {"Mr.": 3 / 9, "Ms.": 2 / 9, None: 4 / 9}
    )
    emails = collect_draws(spark, person["email_address"], 50)
    assert all(re.fullmatch(r"al\.bo\d{1,4}@x\.example", email) for email in emails)
