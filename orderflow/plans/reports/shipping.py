"""Shipping performance report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME
from orderflow.functions.text import collation_key
from orderflow.functions.times import MINUTE, elapsed, moment, month_of
from orderflow.operators.eligibility import has_valid_shipment, is_pending, is_shipped
from orderflow.operators.quantiles import exact_percentiles
from orderflow.sources.tables import load_tables


def shipping_performance(
    spark: SparkSession, source: str, *, at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report shipping times, late shipments and orders overdue as of `at`, by month and method."""
    headers = load_tables(spark, source)["order_headers"].withColumns(
        {
            "order_month": month_of("order_date"),
            "ship_method": collation_key("ship_method"),
        }
    )
    group_columns = ["order_month", "ship_method"]
    is_valid_shipment = has_valid_shipment()
    counts = headers.groupBy(group_columns).agg(
        F.count("*").alias("order_count"),
        F.count_if(is_valid_shipment).alias("shipped_orders"),
        F.count_if(is_shipped() & ~is_valid_shipment).alias("bad_ship_dates"),
        F.count_if(is_valid_shipment & (F.col("ship_date") > F.col("due_date"))).alias(
            "late_orders"
        ),
        F.count_if(is_pending() & (F.col("due_date") < moment(at))).alias(
            "overdue_pending"
        ),
    )
    minutes_to_ship = elapsed("order_date", "ship_date", MINUTE).alias("minutes")
    histogram = (
        headers.filter(is_valid_shipment)
        .groupBy(*group_columns, minutes_to_ship)
        .count()
    )
    percentiles = {"median_minutes": 50, "p90_minutes": 90}
    return counts.join(
        exact_percentiles(histogram, group_columns, "minutes", "count", percentiles),
        group_columns,
        "left",
    )
