"""Check that estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from orderflow.plans.estimates.sampled import estimate_revenue_from_sample
from orderflow.plans.estimates.sketches import (
    PERCENTILES,
    approx_distinct_buyers,
    approx_order_value_quantiles,
    heavy_hitters,
)
from tests.support.checks import assert_binomial
from tests.support.tables import connect_duckdb, collect_sorted_rows

ORDER_VALUES_SQL = """
    SELECT order_date, sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)) AS value
    FROM order_headers LEFT JOIN order_details USING (sales_order_id)
    GROUP BY sales_order_id, order_date"""


@pytest.fixture(params=["realistic", "tiny", "awkward", "empty"])
def source(request, data):
    if request.param == "realistic":
        return str(data / "sf0.1")
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_tolerance(spark, source):
    exact = connect_duckdb(source).execute("""WITH sold AS (
               SELECT product_category_id AS category, customer_id,
                      date_trunc('month', order_date)::DATE AS placed
               FROM order_details JOIN order_headers USING (sales_order_id)
               JOIN products USING (product_id))
           SELECT g.category, g.placed, count(*) FILTER (s.placed = g.placed),
                  count(DISTINCT customer_id) FILTER (s.placed = g.placed),
                  count(DISTINCT customer_id)
           FROM (SELECT DISTINCT category, placed FROM sold) g
           JOIN sold s ON s.category = g.category
            AND s.placed BETWEEN date_trunc('year', g.placed) AND g.placed
           GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted_rows(approx_distinct_buyers(spark, source))
    for actual, expected in zip(estimates, exact.fetchall(), strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_order_value_quantiles_within_rank_error(spark, source):
    monthly_values = connect_duckdb(source).execute(
        f"""SELECT date_trunc('month', order_date)::DATE, list(value ORDER BY value)
            FROM ({ORDER_VALUES_SQL}) WHERE value IS NOT NULL GROUP BY ALL"""
    )
    values = dict(monthly_values.fetchall())
    estimates = collect_sorted_rows(approx_order_value_quantiles(spark, source))
    assert [row[:2] for row in estimates] == [
        (m, p) for m in sorted(values) for p in PERCENTILES
    ]
    for month, percentile, count, value in estimates:
        lower_rank = bisect_left(values[month], value)
        upper_rank = bisect_right(values[month], value)
        assert count == len(values[month])
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (percentile + 0.5) / 100 * count
            and upper_rank >= (percentile - 0.5) / 100 * count
        )


def test_sampled_revenue_within_error_bounds(spark, source):
    exact = (
        connect_duckdb(source)
        .execute(
            f"""SELECT date_trunc('quarter', order_date)::DATE, count(*), coalesce(sum(value), 0),
                   coalesce(sum(value::DOUBLE ** 2), 0)
            FROM ({ORDER_VALUES_SQL}) GROUP BY ALL ORDER BY ALL"""
        )
        .fetchall()
    )
    estimates = collect_sorted_rows(estimate_revenue_from_sample(spark, source))
    for actual, (quarter, count, revenue, sum_of_squares) in zip(
        estimates, exact, strict=True
    ):
        assert actual[:2] == (quarter, count)
        assert_binomial(actual[2], count, 0.1)
        assert abs(actual[3] - revenue) <= 15 * sqrt(sum_of_squares)
        assert actual[4] <= sqrt(90 * sum_of_squares) * (1 + 1e-9)
    full_sample = collect_sorted_rows(
        estimate_revenue_from_sample(spark, source, one_in=1)
    )
    assert full_sample == [
        (quarter, count, count, revenue, 0) for quarter, count, revenue, _ in exact
    ]


@pytest.mark.parametrize("heavy", ["id < 500", "id >= 99500", "id % 200 = 0"])
def test_heavy_hitter_at_threshold_is_found_regardless_of_row_distribution(
    spark, heavy
):
    df = spark.range(0, 100_000, 1, 7).selectExpr(f"IF({heavy}, -1, id) AS key")
    assert collect_sorted_rows(heavy_hitters(df, "key", per_mille=5)) == [
        ("key", -1, 500, 100_000)
    ]
