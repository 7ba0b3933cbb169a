"""Cancellation prediction for new orders."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import moment
from orderflow.operators.changes import earliest_changes, is_delete
from orderflow.plans.learning.features import (
    HEADER_FEATURES,
    build_feature_hasher,
    with_header_features,
)
from orderflow.plans.learning.reporting import publish_predictions, save_model
from orderflow.schema import INSERT
from orderflow.session import materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables


def fit_cancellation_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on order headers with feature columns and a binary `label`."""
    hasher = build_feature_hasher(HEADER_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.01, tol=1e-4)]).fit(
        train_df
    )


def with_cancel_probability(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `cancel_probability` to order headers that already have the feature columns."""
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return model.transform(orders).select(
        *orders.columns, probability.alias("cancel_probability")
    )


def _compute_roc_auc(scored: DataFrame) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability")
    auc = evaluator.evaluate(
        scored.withColumn("label", F.col("was_cancelled").cast("double"))
    )
    has_both_classes = F.bool_or("was_cancelled") & ~F.bool_and("was_cancelled")
    return scored.agg(
        F.count("*").alias("scored_orders"),
        F.count_if("was_cancelled").alias("cancelled_orders"),
        F.when(has_both_classes, auc).alias("area_under_roc"),
    )


def predict_cancellations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: datetime = datetime(2025, 1, 18),
) -> DataFrame:
    """Train a cancellation model on changes before `cutoff` and score orders created since.

    A delete counts as a cancellation, and features come only from each order's first insert.
    Without training data, every score is 0.5.
    """
    feed = load_tables(spark, source)["order_header_feed"]
    first_inserts = earliest_changes(
        feed.filter(F.col("op") == INSERT), ["sales_order_id"]
    )
    deletes = feed.filter(is_delete())
    first_deletes = deletes.groupBy("sales_order_id").agg(
        F.min("changed_at").alias("deleted_at")
    )
    orders, metrics = materialize_with_metrics(
        with_header_features(
            first_inserts.join(first_deletes, "sales_order_id", "left")
        ).select(
            "sales_order_id",
            *HEADER_FEATURES,
            (F.col("changed_at") < moment(cutoff)).alias("is_example"),
            F.when(F.col("deleted_at") < moment(cutoff), 1.0)
            .otherwise(0.0)
            .alias("label"),
            F.isnotnull("deleted_at").alias("was_cancelled"),
        ),
        examples=F.count_if("is_example"),
    )
    staged = StagedVersion(spark, output)
    test_df = orders.filter("NOT is_example")
    if metrics["examples"]:
        model = fit_cancellation_model(orders.filter("is_example"))
        scored = with_cancel_probability(
            test_df, save_model(staged, "cancellation_scores", model)
        )
    else:
        scored = test_df.withColumn("cancel_probability", F.lit(0.5))
    scored = scored.select("sales_order_id", "cancel_probability", "was_cancelled")
    return publish_predictions(staged, "cancellation_scores", scored, _compute_roc_auc)
