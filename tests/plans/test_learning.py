"""Test that models beat baselines on holdout periods, avoid data leakage and handle edge cases."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from orderflow.plans.learning.cancellations import predict_cancellations
from orderflow.plans.learning.demand import forecast_category_demand, forecast_totals
from orderflow.plans.learning.feed_anomalies import detect_feed_anomalies
from orderflow.plans.learning.lookalikes import synthesize_lookalike_orders
from orderflow.plans.learning.recommendations import recommend_products
from orderflow.plans.learning.reporting import load_model
from orderflow.plans.learning.segments import (
    RFM_MEASURES,
    Segmentation,
    segment_customers,
)
from orderflow.plans.learning.shipping_time import (
    predict_shipping_time,
    with_predicted_hours,
    with_shipping_features,
)
from orderflow.schema import SCHEMAS
from orderflow.sources.tables import load_tables
from tests.support.checks import assert_no_rows, assert_same_rows, column
from tests.support.tables import (
    connect_duckdb,
    read_rows,
    collect_sorted_rows,
    write_folder,
)

PURCHASES_SQL = """
    CREATE TABLE bought AS
    SELECT customer_id, product_id, min(order_date) < '2024-10-01' AS early
    FROM order_details JOIN order_headers USING (sales_order_id) JOIN products USING (product_id)
    SEMI JOIN customer_profiles USING (customer_id) WHERE list_price > 0 GROUP BY ALL"""


def load_metrics(spark, output, name):
    return load_tables(spark, output)[f"{name}_metrics"].first()


def write_modified_copy(source, folder, **transforms):
    tables = {name: read_rows(source, name) for name in SCHEMAS}
    return write_folder(
        folder, **{**tables, **{n: f(tables[n]) for n, f in transforms.items()}}
    )


@pytest.mark.parametrize(
    "job",
    [
        predict_cancellations,
        predict_shipping_time,
        recommend_products,
        segment_customers,
        forecast_category_demand,
        detect_feed_anomalies,
        synthesize_lookalike_orders,
    ],
)
def test_output_is_finite_for_edge_cases_and_empty_for_empty_input(
    spark, awkward, empty, job
):
    result = job(spark, awkward)
    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    assert all(
        0 <= row[name] < math.inf for row in result.collect() for name in double_columns
    )
    assert job(spark, empty).collect() == []


def test_cancelled_orders_score_higher(spark, small, output):
    scored = collect_sorted_rows(
        predict_cancellations(spark, small, output),
        "was_cancelled",
        "cancel_probability",
    )
    negatives, positives = (
        np.array([p for y, p in scored if y is label]) for label in (False, True)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.65
    assert load_metrics(
        spark, output, "cancellation_scores"
    ).area_under_roc == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize("cancelled", [False, True])
def test_single_class_training_data_predicts_that_class(spark, tmp_path, cancelled):
    early = datetime(2025, 1, 2)
    late = datetime(2025, 1, 20)
    changes = [
        (1, "insert", early),
        (2, "insert", late),
        (1, "delete", early if cancelled else late),
    ]
    feed = [
        {"change_id": n, "sales_order_id": order_id, "op": op, "changed_at": changed_at}
        for n, (order_id, op, changed_at) in enumerate(changes)
    ]
    (prediction,) = predict_cancellations(
        spark, write_folder(tmp_path, order_header_feed=feed)
    ).collect()
    assert (prediction.cancel_probability > 0.5) is cancelled


def test_shipping_predictions_beat_median_baseline_and_match_saved_model(
    spark, small, output
):
    predictions = predict_shipping_time(spark, small, output)
    errors = (
        connect_duckdb(small, predicted=predictions)
        .execute(
            """SELECT avg(abs(predicted_hours - actual_hours)), avg(abs(actual_hours - (
               SELECT median(epoch(ship_date - order_date)) / 3600 FROM order_headers
               WHERE status = 5 AND ship_date >= order_date AND ship_date < '2024-10-01')))
           FROM predicted"""
        )
        .fetchall()[0]
    )
    assert errors[0] <= 0.8 * errors[1]
    assert load_metrics(spark, output, "shipping_predictions")[1:] == pytest.approx(
        errors, rel=0.01
    )

    tables = load_tables(spark, small)
    headers_at_order_time = tables["order_headers"].drop(
        "ship_date", "status", "revision_number", "modified_date"
    )
    features = with_shipping_features(
        headers_at_order_time, tables["order_details"].drop("modified_date")
    )
    rescored = with_predicted_hours(
        features, load_model(spark, output, "shipping_predictions")
    )
    assert_same_rows(
        predictions.drop("actual_hours"),
        rescored.join(predictions, "sales_order_id", "semi"),
    )


def assert_recommendations_valid(db):
    db.execute(PURCHASES_SQL)
    assert_no_rows(
        db,
        "FROM lists SEMI JOIN (FROM bought WHERE early) USING (customer_id, product_id)",
    )
    assert_no_rows(
        db, "FROM lists ANTI JOIN (FROM bought WHERE early) USING (product_id)"
    )
    assert_no_rows(
        db,
        "FROM lists QUALIFY score > lag(score) OVER (PARTITION BY customer_id ORDER BY list_rank)",
    )
    assert_no_rows(
        db,
        """FROM (SELECT customer_id, count(DISTINCT product_id) AS size,
                        list(list_rank ORDER BY list_rank) AS ranks FROM lists GROUP BY 1)
           FULL JOIN (SELECT customer_id, least(10, (SELECT count(DISTINCT product_id) FROM bought
                                                     WHERE early) - count(*)) AS due
                      FROM bought WHERE early GROUP BY 1) USING (customer_id)
           WHERE coalesce(size, 0) IS DISTINCT FROM due OR ranks <> range(1, due + 1)""",
    )


def test_recommendations_beat_bestseller_baseline(spark, small, output):
    db = connect_duckdb(small, lists=recommend_products(spark, small, output))
    assert_recommendations_valid(db)
    db.execute("""CREATE TABLE bestsellers AS
           FROM (SELECT DISTINCT customer_id FROM lists)
           JOIN (SELECT product_id, count(*) AS buyers FROM bought WHERE early GROUP BY 1) ON true
           ANTI JOIN (FROM bought WHERE early) USING (customer_id, product_id)
           QUALIFY row_number() OVER (
               PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 10""")
    hits_sql = """SELECT DISTINCT customer_id FROM {} JOIN bought USING (customer_id, product_id)
              WHERE NOT early"""
    model_hits, baseline_hits = (
        len(column(db, hits_sql.format(name))) for name in ("lists", "bestsellers")
    )
    assert model_hits >= 1.2 * baseline_hits
    num_evaluated, *hit_rates = load_metrics(spark, output, "recommendations")
    assert [rate * num_evaluated for rate in hit_rates] == pytest.approx(
        [model_hits, baseline_hits], abs=1
    )


def test_recommendation_lists_are_short_only_with_too_few_candidates(strained, awkward):
    assert_recommendations_valid(
        connect_duckdb(awkward, lists=recommend_products(strained, awkward))
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_match_saved_model(spark, data, output, scale):
    source = str(data / scale)
    segmented = segment_customers(spark, source, output)
    expected = connect_duckdb(source).execute(
        """SELECT customer_id, DATE '2025-01-01' - max(order_date)::DATE,
                  count(DISTINCT sales_order_id),
                  coalesce(sum(round(order_qty * unit_price * (1 - unit_price_discount), 4)), 0)
           FROM order_headers LEFT JOIN order_details USING (sales_order_id)
           GROUP BY 1 ORDER BY 1"""
    )
    assert collect_sorted_rows(segmented.drop("segment")) == expected.fetchall()

    matrix = np.array(
        collect_sorted_rows(segmented, *RFM_MEASURES, "segment"), dtype=float
    )
    points, labels = np.log1p(matrix[:, :3].clip(min=0)), matrix[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert_same_rows(
        Segmentation.load(spark, output).place(segmented.drop("segment")), segmented
    )


@pytest.mark.parametrize(("kinds", "segments"), [(1, 1), (3, 3), (5, 5)])
def test_segment_count_matches_distinct_feature_vectors(
    spark, tmp_path, kinds, segments
):
    ages = [400] * 300 + [0, 401, 402, 403][: kinds - 1]
    orders = [
        {
            "sales_order_id": n,
            "customer_id": n,
            "order_date": datetime(2025, 1, 1) - timedelta(age),
        }
        for n, age in enumerate(ages)
    ]
    segmented = segment_customers(spark, write_folder(tmp_path, order_headers=orders))
    assert sorted(set(collect_sorted_rows(segmented, "segment"))) == [
        (n,) for n in range(segments)
    ]


def test_forecasts_beat_seasonal_naive_baseline_without_leakage(
    spark, small, tmp_path, output
):
    forecasts = forecast_category_demand(spark, small, output)
    db = connect_duckdb(small, forecasts=forecasts)
    db.execute(
        """CREATE TABLE sold AS SELECT product_category_id AS category, order_date::DATE AS sold_on,
                  sum(order_qty) AS units
           FROM order_details JOIN order_headers USING (sales_order_id)
           JOIN products USING (product_id)
           WHERE order_qty > 0 AND category IS NOT NULL GROUP BY ALL"""
    )
    row_count, mismatched_actuals, *errors = db.execute(
        """SELECT count(*), count_if(actual_units <> coalesce(a.units, 0)),
                  sqrt(avg((forecast_units - actual_units) ** 2)),
                  sqrt(avg((coalesce(b.units, 0) - actual_units) ** 2))
           FROM forecasts
           LEFT JOIN sold a ON a.category = product_category_id AND a.sold_on = forecast_day
           LEFT JOIN sold b ON b.category = product_category_id
            AND b.sold_on = DATE '2024-11-26' + ((forecast_day - DATE '2024-12-03') % 7)::INT"""
    ).fetchall()[0]
    categories = column(
        db, "SELECT DISTINCT category FROM sold WHERE sold_on < '2024-12-03'"
    )
    assert (row_count, mismatched_actuals) == (28 * len(categories), 0)
    assert errors[0] < errors[1]
    assert list(load_metrics(spark, output, "demand_forecasts")[1:]) == pytest.approx(
        errors
    )

    def filter_before_cutoff(headers):
        return [row for row in headers if row["order_date"] < datetime(2024, 12, 3)]

    train_only_forecasts = forecast_category_demand(
        spark, write_modified_copy(small, tmp_path, order_headers=filter_before_cutoff)
    )
    assert_same_rows(forecasts.drop("actual_units"), train_only_forecasts)


def test_forecasts_from_recent_and_stale_history(spark, tiny):
    near_total, far_total = (
        forecast_category_demand(spark, tiny, start=start)
        .agg({"forecast_units": "sum"})
        .first()[0]
        for start in (date(2025, 1, 1), date(2028, 1, 5))
    )
    assert 0 < near_total / 2 < far_total < 2 * near_total


def test_forecast_totals_fit_trend_and_seasonality_and_ignore_outliers():
    days = np.arange(-700, 28)
    weekday_factors = np.array([1.2, 1.2, 1.1, 1.0, 0.5, 0.4, 1.2])[days % 7]
    actuals = (
        1e5
        * (1 + days / 1500)
        * (1 + 0.2 * np.sin(days / 365.25 * 2 * np.pi + 1))
        * weekday_factors
    )
    history = {
        **dict(zip(days[:700], actuals.round())),
        -343: 0,
        -342: 0,
        -3: 0,
        -9: 900_000,
    }
    assert forecast_totals(history) == pytest.approx(actuals[700:], rel=0.01)


@pytest.mark.parametrize(
    "history", [{-1: 5}, {-1000: 1}, {-900: 10**12, -1: 1}, {-20: 3, -2: 9}]
)
def test_forecast_totals_are_bounded_on_sparse_history(history):
    assert all(
        0 <= units <= 2 * max(history.values()) for units in forecast_totals(history)
    )


def test_detects_outage_recovery_burst_and_injected_delete_spike(spark, data, tmp_path):
    spike_start = datetime(2025, 1, 9, 14)

    def inject_delete_spike(feed):
        mask = [
            spike_start <= row["changed_at"] < spike_start + timedelta(hours=1)
            for row in feed
        ]
        return [
            (
                {**row, "op": "delete"}
                if in_spike and row["op"] != "update_before"
                else row
            )
            for row, in_spike in zip(feed, mask)
        ]

    feed = inject_delete_spike(read_rows(data / "sf0.1", "order_header_feed"))
    anomalies = detect_feed_anomalies(
        spark, write_folder(tmp_path, order_header_feed=feed)
    )
    assert collect_sorted_rows(anomalies, "starts_at", "ends_at", "anomaly") == [
        # The feed starts by replaying 20 inserts that are already in the extract.
        (datetime(2025, 1, 1, 0), datetime(2025, 1, 1, 1), "unusual_mix"),
        (spike_start, spike_start + timedelta(hours=1), "unusual_mix"),
        (datetime(2025, 1, 17, 7), datetime(2025, 1, 17, 13), "stall"),
        (datetime(2025, 1, 17, 13), datetime(2025, 1, 17, 14), "burst"),
    ]


def test_stopped_feed_stall_extends_to_latest_change_across_feeds(
    spark, data, tmp_path
):
    feed = read_rows(data / "sf0.1", "order_header_feed")
    stopped_at = datetime(2025, 1, 22, 12)
    source = write_folder(
        tmp_path,
        order_header_feed=[row for row in feed if row["changed_at"] < stopped_at],
        customer_feed=[{"op": "insert", "changed_at": datetime(2025, 1, 31, 23, 30)}],
    )
    for until, expected_end in (
        (None, datetime(2025, 1, 31, 23)),
        (datetime(9000, 1, 1),) * 2,
    ):
        stalls = detect_feed_anomalies(spark, source, until=until).filter(
            "anomaly = 'stall'"
        )
        assert collect_sorted_rows(
            stalls.filter("feed_name LIKE 'order%'"), "starts_at", "ends_at"
        ) == [
            (datetime(2025, 1, 17, 7), datetime(2025, 1, 17, 13)),
            (stopped_at, expected_end),
        ]


def test_old_outlier_timestamp_does_not_hide_later_anomalies(spark, data, tmp_path):
    outlier = {"change_id": -1, "op": "insert", "changed_at": datetime(2024, 1, 1)}
    feed = [outlier, *read_rows(data / "sf0.1", "order_header_feed")]
    anomalies = detect_feed_anomalies(
        spark, write_folder(tmp_path, order_header_feed=feed)
    )
    assert collect_sorted_rows(
        anomalies.filter("starts_at > '2025-01-02'"), "starts_at", "ends_at", "anomaly"
    ) == [
        (datetime(2025, 1, 17, 7), datetime(2025, 1, 17, 13), "stall"),
        (datetime(2025, 1, 17, 13), datetime(2025, 1, 17, 14), "burst"),
    ]


def test_synthetic_orders_have_valid_keys_and_match_source_distributions(
    spark, small, output
):
    synthetic_orders = synthesize_lookalike_orders(spark, small, output, count=20_000)
    db = connect_duckdb(small, made=synthetic_orders)
    assert column(db, "SELECT count(DISTINCT sales_order_id) FROM made") == [20_000]
    assert_no_rows(
        db, "SELECT sales_order_detail_id FROM made GROUP BY 1 HAVING count(*) > 1"
    )
    assert_no_rows(
        db, "FROM made SEMI JOIN order_details USING (sales_order_detail_id)"
    )
    assert_no_rows(db, "FROM made SEMI JOIN order_headers USING (sales_order_id)")
    assert_no_rows(db, "FROM made ANTI JOIN customer_profiles USING (customer_id)")
    assert_no_rows(
        db,
        "FROM made ANTI JOIN (FROM products WHERE list_price > 0) USING (product_id)",
    )
    assert_no_rows(
        db,
        """FROM (SELECT customer_id, ship_to_address_id AS address_id FROM made
                 WHERE address_id IS NOT NULL)
           ANTI JOIN (FROM customer_addresses JOIN addresses USING (address_id))
           USING (customer_id, address_id)""",
    )

    db.execute(
        "CREATE TABLE sold AS FROM order_details JOIN order_headers USING (sales_order_id)"
    )
    tolerances = {
        "SELECT [isodow(order_date), hour(order_date) // 6] FROM {0}": 0.05,
        "SELECT date_trunc('month', order_date) FROM {0}": 0.05,
        "SELECT ship_method || online_order_flag FROM {0}": 0.05,
        "SELECT [order_qty, unit_price_discount] FROM {0}": 0.05,
        "SELECT count(*) FROM {0} GROUP BY sales_order_id": 0.05,
        "SELECT customer_id FROM {0}": 0.15,
        "SELECT product_id FROM {0}": 0.15,
        """SELECT [a.product_id, b.product_id] FROM {0} a JOIN {0} b USING (sales_order_id)
           WHERE a.product_id < b.product_id""": 0.6,
    }
    for feature_sql, tolerance in tolerances.items():
        shares_sql = "(SELECT v, count(*) / sum(count(*)) OVER () AS share FROM ({}) t(v) GROUP BY v)"
        real_sql, synthetic_sql = (
            shares_sql.format(feature_sql.format(name)) for name in ("sold", "made")
        )
        total_variation_sql = (
            "sum(abs(coalesce(r.share, 0) - coalesce(f.share, 0))) / 2"
        )
        (distance,) = column(
            db,
            f"SELECT {total_variation_sql} FROM {real_sql} r FULL JOIN {synthetic_sql} f USING (v)",
        )
        assert distance <= tolerance, feature_sql
