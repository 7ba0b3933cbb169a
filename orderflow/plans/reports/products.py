"""Product sales reports: rankings, market basket analysis and category rollups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.money import line_amount, total
from orderflow.functions.times import quarter_of
from orderflow.operators.changes import union_all
from orderflow.operators.cooccurrence import frequent_pairs
from orderflow.operators.eligibility import is_shipped
from orderflow.operators.hierarchy import (
    build_ancestor_closure,
    distinct_count_contributions,
)
from orderflow.operators.lines import with_category, with_header
from orderflow.operators.skew import salted_join
from orderflow.plans.warehouse.dimensions import get_category_nodes
from orderflow.session import run_in_parallel, materialize
from orderflow.sources.tables import load_tables


def top_products_per_category(
    spark: SparkSession, source: str, *, top: int = 3
) -> DataFrame:
    """Return the top products by shipped revenue in each category and quarter."""
    tables = load_tables(spark, source)
    shipped = tables["order_headers"].filter(is_shipped())
    order_quarters = shipped.select(
        "sales_order_id", quarter_of("order_date").alias("order_quarter")
    )
    sales = (
        with_header(tables["order_details"], order_quarters)
        .groupBy("order_quarter", "product_id")
        .agg(F.sum("order_qty").alias("units"), total(line_amount()).alias("revenue"))
        .join(
            tables["products"].filter("product_category_id IS NOT NULL"), "product_id"
        )
    )
    group_columns = ("order_quarter", "product_category_id")
    rank = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(F.desc("revenue"), "product_id")
    )
    ranked = sales.select(
        *group_columns,
        rank.alias("sales_rank"),
        "product_id",
        "product_name",
        "units",
        "revenue",
    )
    return ranked.filter(F.col("sales_rank") <= top)


def product_pairs(
    spark: SparkSession, source: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with their lift."""
    details = load_tables(spark, source)["order_details"]
    basket_items = details.selectExpr(
        "sales_order_id AS basket", "product_id AS item"
    ).distinct()
    count_baskets = details.select("sales_order_id").distinct().count
    basket_items, num_baskets = run_in_parallel(
        spark, [partial(materialize, basket_items), count_baskets]
    )
    aggregates = basket_items.groupBy("item").count(), frequent_pairs(
        basket_items, min_orders
    )
    item_counts, pair_counts = run_in_parallel(
        spark, [partial(materialize, df) for df in aggregates]
    )
    join_counts = partial(salted_join, keys_like=pair_counts)
    pairs = join_counts(
        pair_counts,
        item_counts.toDF("item_a", "orders_a"),
        "item_a",
        spread_by="item_b",
    )
    pairs = join_counts(
        pairs, item_counts.toDF("item_b", "orders_b"), "item_b", spread_by="item_a"
    )
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS both_orders",
        "orders_a",
        "orders_b",
        f"double(baskets) * {num_baskets} / (double(orders_a) * orders_b) AS lift",
    )


def category_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll products, orders and revenue up the category tree, counting each order once per subtree.

    All metrics, including distinct order counts, are pre-aggregated to sums per category before
    the join to their ancestors.
    """
    tables = load_tables(spark, source)
    category_key = "product_category_id"
    ancestors = build_ancestor_closure(get_category_nodes(tables))
    lines = with_category(tables["order_details"], tables["products"])
    sales = materialize(
        lines.groupBy(
            F.col(category_key).alias("node"), F.col("sales_order_id").alias("item")
        ).agg(F.sum(line_amount()).alias("revenue"))
    )
    node_metrics = union_all(
        [
            tables["product_categories"].selectExpr(
                f"{category_key} AS node", "1 AS members"
            ),
            tables["products"].selectExpr(f"{category_key} AS node", "1 AS products"),
            sales.drop("item"),
            distinct_count_contributions(sales.drop("revenue"), ancestors),
        ]
    )
    node_metrics = node_metrics.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in node_metrics.columns[1:]]
    )
    return (
        node_metrics.join(ancestors, "node")
        .groupBy(F.col("ancestor").alias(category_key))
        .agg(
            F.sum("members").alias("subtree_size"),
            F.coalesce(F.sum("products"), F.lit(0)).alias("product_count"),
            F.coalesce(F.sum("share"), F.lit(0)).alias("order_count"),
            total(F.expr("IF(node = ancestor, revenue, NULL)")).alias("own_revenue"),
            total("revenue").alias("revenue"),
        )
    )
