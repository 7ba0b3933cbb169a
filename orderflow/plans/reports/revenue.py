"""Revenue reports by region and by day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.money import zero_if_null, total
from orderflow.functions.text import collation_key
from orderflow.functions.times import day_of
from orderflow.operators.changes import union_all
from orderflow.operators.eligibility import is_shipped
from orderflow.operators.pricing import with_line_totals
from orderflow.operators.skew import salted_join
from orderflow.sources.tables import load_tables

UNKNOWN_LOCATION = "(unknown)"
_LOCATION_COLUMNS = ("country_region", "state_province", "city")
_DAYS_PER_WEEK = 7


def regional_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report shipped orders, distinct customers and revenue by city, state, country and in total."""
    tables = load_tables(spark, source)
    shipped = tables["order_headers"].filter(is_shipped())
    locations = tables["addresses"].select(
        F.col("address_id").alias("ship_to_address_id"),
        *[collation_key(c).alias(c) for c in _LOCATION_COLUMNS]
    )
    sales = (
        with_line_totals(shipped, tables["order_details"])
        .groupBy("ship_to_address_id", "customer_id")
        .agg(F.count("*").alias("orders"), F.sum("line_total").alias("revenue"))
    )
    sales_with_location = salted_join(
        sales,
        locations,
        "ship_to_address_id",
        spread_by="customer_id",
        keys_like=shipped,
    )
    regional_totals = (
        sales_with_location.fillna(UNKNOWN_LOCATION, list(_LOCATION_COLUMNS))
        .rollup(*_LOCATION_COLUMNS)
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # A rollup over empty input has no grand total row, so union in a row of zeros.
    zero_total = spark.sql("SELECT 0L AS orders, 0L AS customers")
    grain = F.expr(
        """CASE WHEN city IS NOT NULL THEN 'city' WHEN state_province IS NOT NULL THEN 'state'
                WHEN country_region IS NOT NULL THEN 'country' ELSE 'total' END"""
    )
    return (
        union_all([regional_totals, zero_total])
        .groupBy(grain.alias("grain"), *_LOCATION_COLUMNS)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("customers").alias("customers"),
            total("revenue").alias("revenue"),
        )
    )


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily orders and revenue, with rolling seven-day and month-to-date metrics.

    A customer is active from an order's date for a week or until their next order, if sooner. These
    intervals never overlap, so a running sum of +1 per start and -1 per end gives the exact
    distinct count. Every window partition holds at most one row per calendar day.
    """
    tables = load_tables(spark, source)
    headers = tables["order_headers"].withColumn("order_day", day_of("order_date"))
    orders = with_line_totals(headers, tables["order_details"]).select(
        "order_day", "line_total"
    )

    next_order_day = F.lead("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    active_customer_deltas = (
        headers.select("customer_id", "order_day")
        .distinct()
        .withColumn(
            "until", F.least(next_order_day, F.date_add("order_day", _DAYS_PER_WEEK))
        )
        .selectExpr("stack(2, order_day, 1, until, -1) AS (order_day, newly_recent)")
    )
    date_spine = headers.selectExpr(
        "sequence(min(order_day), max(order_day)) AS days"
    ).selectExpr("explode(days) AS order_day", "true AS in_range")
    daily_totals = (
        union_all([orders, active_customer_deltas, date_spine])
        .groupBy("order_day")
        .agg(
            F.count("line_total").alias("order_count"),
            total("line_total").alias("revenue"),
            F.sum("newly_recent").alias("newly_recent"),
            F.bool_or("in_range").alias("in_range"),
        )
        .filter("in_range")
    )
    running_window = Window.orderBy("order_day")
    mtd_window = Window.partitionBy(F.trunc("order_day", "month")).orderBy("order_day")
    return daily_totals.select(
        "order_day",
        "order_count",
        "revenue",
        zero_if_null(
            F.sum("revenue").over(running_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
        ).alias("revenue_7d"),
        F.sum("newly_recent").over(running_window).alias("customers_7d"),
        zero_if_null(F.sum("revenue").over(mtd_window)).alias("revenue_mtd"),
    )
