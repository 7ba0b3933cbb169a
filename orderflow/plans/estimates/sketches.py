"""Estimates from mergeable sketches, whose size does not grow with the data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import month_of
from orderflow.operators.changes import union_all
from orderflow.operators.lines import with_category, with_header
from orderflow.operators.pricing import order_subtotals
from orderflow.session import run_in_parallel, materialize
from orderflow.sources.publish import write_table
from orderflow.sources.tables import load_tables

# 2**14 registers take 16 KiB and give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 90, 99)

_KEY_COLUMNS = {
    "order_details": ["product_id"],
    "order_headers": ["customer_id", "ship_to_address_id"],
}


def estimate_year_to_date_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and year-to-date distinct buyers using only the stored monthly sketches."""
    is_report_month = F.col("order_month") == F.col("through")
    december = "make_date(year(order_month), 12, 1)"
    remaining_months = F.expr(
        f"explode(sequence(order_month, {december}, INTERVAL 1 MONTH))"
    )
    return (
        sketches.withColumn("through", remaining_months)
        .groupBy("product_category_id", "through")
        .agg(
            F.max(F.when(is_report_month, F.col("line_count"))).alias("line_count"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("buyers"))).alias(
                "buyers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_ytd"),
        )
        .filter("line_count IS NOT NULL")
        .withColumnRenamed("through", "order_month")
    )


def approx_distinct_buyers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category, by month and year to date, with HyperLogLog."""
    tables = load_tables(spark, source)
    orders = tables["order_headers"].select(
        "sales_order_id", "customer_id", month_of("order_date").alias("order_month")
    )
    lines = tables["order_details"]
    sketches = (
        with_header(with_category(lines, tables["products"]), orders, keys_like=lines)
        .groupBy("product_category_id", "order_month")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
        )
    )
    return estimate_year_to_date_buyers(
        write_table("monthly_buyer_sketches", sketches, output)
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order value percentiles for each month.

    The sketch operates on doubles, so each estimate is joined back to an order's exact value.
    """
    tables = load_tables(spark, source)
    order_values = materialize(
        tables["order_headers"]
        .join(order_subtotals(tables["order_details"]), "sales_order_id")
        .select(month_of("order_date").alias("order_month"), "line_total")
    ).withColumn("nearly", F.col("line_total").cast("double"))
    probabilities = [percent / 100 for percent in PERCENTILES]
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "found")
    estimates = (
        order_values.groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("nearly", probabilities, QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
        .select("*", F.explode(percentile_map).alias("pct", "nearly"))
    )
    # With five rows per calendar month, the estimates are always small enough to broadcast.
    return (
        order_values.join(F.broadcast(estimates), ["order_month", "nearly"])
        .groupBy("order_month", "pct", "order_count")
        .agg(F.max("line_total").alias("order_value"))
    )


def heavy_hitters(rows: DataFrame, column: str, per_mille: int) -> DataFrame:
    """Return the values that occur in at least `per_mille` / 1000 of a column's non-null rows.

    A Misra-Gries summary yields a bounded candidate set with no false negatives, and a second
    scan counts only those candidates. Unlike a full GROUP BY, neither pass shuffles the long tail.
    """
    values = rows.selectExpr(f"{column} AS key_value").dropna()
    candidates = values.freqItems(["key_value"], per_mille / 2000).first()[0]
    is_candidate = F.expr(f"key_value IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = values.groupBy(
        F.when(is_candidate, F.col("key_value")).alias("key_value")
    ).count()
    summary = counts.selectExpr(
        "collect_list(struct(*)) AS counts", "sum(count) AS total_rows"
    )
    return summary.selectExpr(
        f"'{column}' AS column_name",
        "inline(counts) AS (key_value, estimated_rows)",
        "total_rows",
    ).filter(
        f"key_value IS NOT NULL AND estimated_rows * 1000 >= total_rows * {per_mille}"
    )


def approx_hot_keys(
    spark: SparkSession, source: str, *, per_mille: int = 5
) -> DataFrame:
    """Find the hot product, customer and ship-to address keys in the order tables."""
    tables = load_tables(spark, source)
    tasks = [
        partial(heavy_hitters, tables[name], column, per_mille)
        for name, columns in _KEY_COLUMNS.items()
        for column in columns
    ]
    return union_all(run_in_parallel(spark, tasks))
