"""Order history: point-in-time snapshots, lifecycle summaries and hourly backlog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, FEED_END
from orderflow.functions.money import zero_if_null
from orderflow.functions.times import HOUR, MICROSECOND, SECOND, elapsed, moment
from orderflow.operators.changes import (
    deduplicate_changes,
    is_state_change,
    is_delete,
    latest_changes,
    table_as_of,
    union_all,
)
from orderflow.operators.eligibility import is_pending, is_shipped
from orderflow.operators.pricing import with_line_totals
from orderflow.schema import FEEDS, INSERT, PRIMARY_KEYS, UPDATE_AFTER
from orderflow.sources.publish import write_tables
from orderflow.sources.tables import load_tables


def orders_as_of(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = datetime(2025, 1, 15, 12),
) -> DataFrame:
    """Reconstruct a consistent snapshot of order headers and lines as of `at`.

    Returns each order in the snapshot with its line count and line total.
    """
    tables = load_tables(spark, source, verify=True)
    feeds = {
        FEEDS[feed]: tables[feed] for feed in ("order_header_feed", "order_detail_feed")
    }
    snapshots = {
        name: table_as_of(tables[name], feed, PRIMARY_KEYS[name], at)
        for name, feed in feeds.items()
    }
    restored = write_tables(snapshots, output)
    return with_line_totals(
        restored["order_headers"], restored["order_details"]
    ).select(
        "sales_order_id",
        "customer_id",
        "status",
        "revision_number",
        "ship_date",
        "line_count",
        "line_total",
    )


def order_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each order's lifecycle up to shipment or cancellation.

    This history is only available in the change feed.
    """
    feed = load_tables(spark, source)["order_header_feed"].filter(is_state_change())
    changes = deduplicate_changes(
        feed.select(
            "change_id", "op", "changed_at", "sales_order_id", "customer_id", "status"
        )
    )
    op, changed_at = F.col("op"), F.col("changed_at")
    outcome = (
        F.when(is_delete(), "cancelled")
        .when(is_pending(), "pending")
        .when(is_shipped(), "shipped")
        .otherwise("other")
    )
    orders = changes.groupBy("sales_order_id").agg(
        F.max_by("customer_id", "change_id").alias("customer_id"),
        F.max_by(outcome, "change_id").alias("outcome"),
        F.min(F.when(op == INSERT, changed_at)).alias("created_at"),
        F.min(F.when(~is_delete() & is_shipped(), changed_at)).alias("shipped_at"),
        F.max(F.when(is_delete(), changed_at)).alias("cancelled_at"),
        F.count_if(op == UPDATE_AFTER).alias("updates"),
    )
    closed_at = F.expr(
        "CASE outcome WHEN 'cancelled' THEN cancelled_at WHEN 'shipped' THEN shipped_at END"
    )
    return orders.withColumn("seconds_open", elapsed("created_at", closed_at, SECOND))


def pending_backlog_hourly(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = EXTRACT_TIME,
    end: datetime = FEED_END,
) -> DataFrame:
    """Return the count, value and overdue count of pending orders at each hour of a period.

    Each pending state is valid for a range of hours. It emits a positive delta at the start and a
    negative delta at the end, and a running sum of the deltas gives the backlog. This avoids
    exploding states into hourly rows and does not rely on before images, which may be missing.
    """
    num_hours = (end - start) // HOUR + 1
    if num_hours < 1:
        raise ValueError(f"the period ends at {end}, before it starts")

    def first_hour_after(timestamp: Column) -> Column:
        return F.when(
            timestamp >= moment(start), elapsed(moment(start), timestamp, HOUR) + 1
        ).otherwise(0)

    tables = load_tables(spark, source)
    state_columns = ("sales_order_id", "status", "sub_total", "due_date")
    feed = tables["order_header_feed"].filter(F.col("changed_at") <= moment(end))
    first_hour = first_hour_after(F.col("changed_at") - MICROSECOND)
    feed = feed.select(*state_columns, "change_id", "op", first_hour.alias("first"))
    pending_orders = tables["order_headers"].filter(is_pending())
    initial_states = pending_orders.selectExpr(
        *state_columns, f"'{INSERT}' AS op", "0L AS first"
    )

    # Keeping one change per order and hour limits each window partition to `num_hours` + 1 rows.
    states = union_all(
        [latest_changes(feed, ["sales_order_id", "first"]), initial_states]
    )
    newer_states_window = (
        Window.partitionBy("sales_order_id")
        .orderBy(F.desc_nulls_last("change_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pending_intervals = (
        states.withColumn(
            "until", F.least(F.min("first").over(newer_states_window), F.lit(num_hours))
        )
        .filter(is_pending() & ~is_delete() & (F.col("first") < F.col("until")))
        .withColumn("due", F.greatest("first", first_hour_after(F.col("due_date"))))
        .withColumn("due", F.least("due", "until"))
    )
    deltas = pending_intervals.selectExpr(
        "sub_total",
        "stack(3, first, 1, 0, due, 0, 1, until, -1, -1) AS (hour, pending, overdue)",
    )
    hourly_deltas = (
        union_all(
            [
                deltas.filter(F.col("hour") < num_hours),
                spark.range(num_hours).toDF("hour"),
            ]
        )
        .groupBy("hour")
        .agg(
            F.sum("pending").alias("pending"),
            F.sum(F.col("pending") * F.col("sub_total")).alias("value"),
            F.sum("overdue").alias("overdue"),
        )
    )
    cumulative_window = Window.orderBy("hour")
    return hourly_deltas.select(
        (moment(start) + F.lit(HOUR) * F.col("hour")).alias("at_time"),
        F.coalesce(F.sum("pending").over(cumulative_window), F.lit(0)).alias(
            "pending_orders"
        ),
        zero_if_null(F.sum("value").over(cumulative_window)).alias("pending_value"),
        F.coalesce(F.sum("overdue").over(cumulative_window), F.lit(0)).alias(
            "overdue_orders"
        ),
    )
