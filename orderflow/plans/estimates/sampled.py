"""Estimates from a random sample of the orders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.functions.money import zero_if_null
from orderflow.functions.times import quarter_of
from orderflow.operators.changes import union_all
from orderflow.operators.pricing import with_line_totals
from orderflow.operators.sampling import sample_percent
from orderflow.sources.tables import load_tables


def estimate_revenue_from_sample(
    spark: SparkSession, source: str, *, one_in: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate quarterly revenue and its standard error by sampling one order in `one_in`.

    Headers and lines are both sampled by order id, so unsampled lines are never priced or shuffled.
    Uses the Horvitz-Thompson estimator for Bernoulli sampling.
    """
    if one_in < 1:
        raise ValueError(f"cannot sample one order in {one_in}")
    tables = load_tables(spark, source)
    draws = Draws(seed, "sales_order_id")
    headers = tables["order_headers"].select("sales_order_id", "order_date")
    lines = tables["order_details"]
    sampled_dfs = [sample_percent(df, draws, 100 / one_in) for df in (headers, lines)]
    order_value = F.col("line_total").cast("decimal(25, 4)")
    sum_of_squares = F.coalesce(F.sum(F.pow(order_value.cast("double"), 2)), F.lit(0.0))
    return (
        union_all([with_line_totals(*sampled_dfs), headers])
        .groupBy(quarter_of("order_date").alias("order_quarter"))
        .agg(
            F.count_if(order_value.isNull()).alias("order_count"),
            F.count(order_value).alias("sampled_orders"),
            zero_if_null(F.sum(order_value * Decimal(one_in))).alias(
                "estimated_revenue"
            ),
            F.sqrt(sum_of_squares * (one_in * (one_in - 1))).alias("standard_error"),
        )
    )
