"""Recommend the products each customer is likely to buy next.

A product's score is the customer's affinity for its category times its share of that category's
buyers. The ranking within a category is therefore the same for every customer, and the best
candidates are at the top of a few popularity rankings. Only those candidates are scored, so the
cost scales with the number of purchases rather than with customers times products.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.times import moment
from orderflow.operators.changes import union_all
from orderflow.operators.eligibility import is_sellable
from orderflow.operators.generate import repeat_rows
from orderflow.operators.lines import with_header, with_product
from orderflow.operators.running import with_position
from orderflow.operators.skew import salted_join
from orderflow.plans.learning.reporting import publish_predictions
from orderflow.session import run_in_parallel, materialize, materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_tables

# Weight, in purchases, of the prior that smooths category affinity towards the global distribution.
PRIOR_PURCHASES = 15

_ALL_CATEGORIES = "all"
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def _get_purchases(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return one row per customer and sellable product purchased.

    `is_known` is true if the first purchase was before `cutoff`.
    """
    orders = salted_join(
        tables["order_headers"].select("sales_order_id", "customer_id", "order_date"),
        tables["customer_profiles"].select("customer_id"),
        "customer_id",
        "semi",
        spread_by="sales_order_id",
    )
    products = (
        tables["products"]
        .filter(is_sellable())
        .selectExpr(
            "product_id", "coalesce(string(product_category_id), 'none') AS category"
        )
    )
    lines = tables["order_details"]
    return (
        with_header(with_product(lines, products), orders, keys_like=lines)
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "category")
        .agg((F.min("order_date") < moment(cutoff)).alias("is_known"))
    )


def _explode_ranking_groups(df: DataFrame) -> DataFrame:
    """Explode each row into two ranking groups (`shelf`): its own category and all categories."""
    return df.withColumn(
        "shelf", F.explode(F.array("category", F.lit(_ALL_CATEGORIES)))
    )


def _rank_products_by_popularity(train_df: DataFrame) -> DataFrame:
    """Rank products by buyer count within each ranking group; `place` is the 1-based rank."""
    products = train_df.groupBy("product_id", "category").agg(
        F.count("*").alias("buyers")
    )
    products = materialize(products)
    category_totals = products.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    products = salted_join(
        products, category_totals, "category", "inner", spread_by="product_id"
    )
    # Hash-based jitter in [0, 1) breaks the many ties in the long tail.
    sort_key = F.expr("pmod(xxhash64(product_id), 1000000) / 1e6 - buyers")
    exploded = _explode_ranking_groups(products.withColumn("standing", sort_key))
    ranked = with_position(exploded, ["shelf"], ["standing", "product_id"])
    return ranked.withColumn("place", F.col("position") + 1).drop(
        "standing", "position"
    )


def _generate_candidates(
    affinities: DataFrame,
    rankings: DataFrame,
    train_df: DataFrame,
    purchase_count: int,
    list_size: int,
) -> DataFrame:
    """Score the top products in each customer's ranking groups, excluding past purchases.

    Taking the customer's purchase count in a group plus `list_size` products guarantees `list_size`
    unpurchased candidates, if the group has that many. The all-categories group covers categories
    the customer has not bought from.
    """
    candidate_ranks = repeat_rows(affinities, F.col("count") + list_size, "place")
    candidates = salted_join(
        candidate_ranks, rankings, ["shelf", "place"], "inner", spread_by="customer_id"
    )
    affinity = F.when(F.col("shelf") == _ALL_CATEGORIES, 0).otherwise(F.col("count"))
    score = F.col("buyers") * (
        affinity / F.col("category_buyers") + PRIOR_PURCHASES / max(purchase_count, 1)
    )
    return (
        candidates.groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg(F.max(score).alias("score"))
        .join(train_df, _CUSTOMER_PRODUCT_KEY, "anti")
    )


def _select_top_candidates(candidates: DataFrame, list_size: int) -> DataFrame:
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    rank = F.row_number().over(score_window).alias("list_rank")
    ranked = candidates.select("customer_id", rank, "product_id", "score")
    return ranked.filter(F.col("list_rank") <= list_size)


def _compute_hit_rates(
    later: DataFrame, baseline: DataFrame, recommended: DataFrame
) -> DataFrame:
    """Compute the share of customers who buy a recommended product, for the model and baseline.

    Only customers who have recommendations and later buy a product new to them are evaluated.
    """
    all_recommendations = union_all(
        [
            recommended.selectExpr(*_CUSTOMER_PRODUCT_KEY, "true AS by_model"),
            baseline.selectExpr(*_CUSTOMER_PRODUCT_KEY, "false AS by_model"),
        ]
    )
    test_df = later.join(recommended.filter("list_rank = 1"), "customer_id", "semi")
    customer_hits = (
        test_df.join(all_recommendations, _CUSTOMER_PRODUCT_KEY, "left")
        .groupBy("customer_id")
        .agg(
            F.bool_or("by_model").alias("model"),
            F.bool_or(~F.col("by_model")).alias("baseline"),
        )
    )
    hit_rates = [
        f"avg(int({column} IS TRUE)) AS {column}_hit_rate"
        for column in ("model", "baseline")
    ]
    return customer_hits.selectExpr("count(*) AS judged_customers", *hit_rates)


def recommend_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 10, 1),
    list_size: int = 10,
) -> DataFrame:
    """Recommend unpurchased products to each customer with a purchase before `cutoff`.

    Recommendations are evaluated on later purchases against a popularity baseline.
    """
    purchases, metrics = materialize_with_metrics(
        _get_purchases(load_tables(spark, source), cutoff), known=F.count_if("is_known")
    )
    train_df = purchases.filter("is_known")
    model_tables = _explode_ranking_groups(train_df).groupBy(
        "customer_id", "shelf"
    ).count(), _rank_products_by_popularity(train_df)
    affinities, rankings = run_in_parallel(
        spark, [partial(materialize, table) for table in model_tables]
    )
    recommendations, baseline = (
        _select_top_candidates(
            _generate_candidates(
                affinity_df, rankings, train_df, metrics["known"], list_size
            ),
            list_size,
        )
        for affinity_df in (
            affinities,
            affinities.filter(F.col("shelf") == _ALL_CATEGORIES),
        )
    )
    evaluate = partial(_compute_hit_rates, purchases.filter("NOT is_known"), baseline)
    return publish_predictions(
        StagedVersion(spark, output), "recommendations", recommendations, evaluate
    )
