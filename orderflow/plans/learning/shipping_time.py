"""Predict the time from order placement to shipment."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import HOUR, MICROSECOND, elapsed, moment
from orderflow.operators.eligibility import has_valid_shipment
from orderflow.operators.pricing import with_line_totals
from orderflow.plans.learning.features import (
    HEADER_FEATURES,
    build_feature_hasher,
    with_header_features,
)
from orderflow.plans.learning.reporting import publish_predictions, save_model
from orderflow.session import materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables

# Weekends and extra lines delay fast shipping methods by a larger factor than slow ones.
_INTERACTIONS = {
    "method_by_weekday": "concat(method, '/', weekday(order_date))",
    "method_by_size": "concat(method, '/', least(line_count, 6))",
    "log_lines": "log1p(line_count)",
}
FEATURES = [*HEADER_FEATURES, *_INTERACTIONS]

# Upper bound on log-scale predictions; exp(13) hours is about 50 years.
_MAX_LOG_HOURS = 13.0


def with_shipping_features(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns to order headers, including those with no lines."""
    orders = with_header_features(with_line_totals(headers, details))
    return orders.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in _INTERACTIONS.items()]
    )


def fit_shipping_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on log-transformed `actual_hours` in a single pass.

    Delays are multiplicative, and the mean on the log scale estimates the median, which minimises
    absolute error.
    """
    ridge = LinearRegression(solver="normal", regParam=0.002)
    labelled_df = train_df.withColumn("label", F.log1p("actual_hours"))
    return Pipeline(stages=[build_feature_hasher(FEATURES), ridge]).fit(labelled_df)


def with_predicted_hours(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_hours` to orders that already have the feature columns."""
    clipped_log_hours = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_HOURS)
    )
    predicted_hours = F.expm1(clipped_log_hours).alias("predicted_hours")
    return model.transform(orders).select(*orders.columns, predicted_hours)


def predict_shipping_time(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Train on orders shipped before `cutoff` and predict hours to ship for orders placed since.

    The baseline always predicts the training median. Without training data, both predict 0.
    """
    tables = load_tables(spark, source)
    shipped_orders = tables["order_headers"].filter(has_valid_shipment())
    hours_to_ship = elapsed("order_date", "ship_date", MICROSECOND) / (
        HOUR / MICROSECOND
    )
    orders, metrics = materialize_with_metrics(
        with_shipping_features(shipped_orders, tables["order_details"]).select(
            "sales_order_id",
            *FEATURES,
            hours_to_ship.alias("actual_hours"),
            (F.col("ship_date") < moment(cutoff)).alias("is_example"),
            (F.col("order_date") >= moment(cutoff)).alias("is_scored"),
        ),
        median=F.percentile_approx(
            F.when(F.col("is_example"), F.col("actual_hours")), 0.5
        ),
    )
    staged = StagedVersion(spark, output)
    test_df = orders.filter("is_scored")
    if metrics["median"] is None:
        scored = test_df.withColumn("predicted_hours", F.lit(0.0))
    else:
        model = fit_shipping_model(orders.filter("is_example"))
        scored = with_predicted_hours(
            test_df, save_model(staged, "shipping_predictions", model)
        )

    def compute_error_metrics(predictions: DataFrame) -> DataFrame:
        actual = F.col("actual_hours")
        median = metrics["median"] or 0.0
        return predictions.agg(
            F.count("*").alias("scored_orders"),
            F.avg(F.abs(actual - F.col("predicted_hours"))).alias(
                "model_mean_absolute_error"
            ),
            F.avg(F.abs(actual - median)).alias("baseline_mean_absolute_error"),
        )

    scored = scored.select("sales_order_id", "predicted_hours", "actual_hours")
    return publish_predictions(
        staged, "shipping_predictions", scored, compute_error_metrics
    )
