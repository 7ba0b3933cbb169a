"""Ship or delete orders from an explicit list of order IDs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import FEED_END
from orderflow.operators.changes import is_state_change, is_delete, union_all
from orderflow.operators.eligibility import is_pending, is_shipped
from orderflow.operators.mutate import delete_cascade, update_by_keys
from orderflow.plans.activity.calls import Call, JobResult, commit, high_water_marks
from orderflow.plans.activity.pending_orders import build_shipment_assignments
from orderflow.schema import PRIMARY_KEYS, UPDATE_AFTER
from orderflow.sources.tables import Tables, load_tables


def plan_listed_shipments(
    tables: Tables, listed_orders: DataFrame, at: datetime
) -> JobResult:
    """Plan the shipment of the `listed_orders` that are still pending."""
    headers = tables["order_headers"]
    key = PRIMARY_KEYS["order_headers"]
    change = update_by_keys(
        headers,
        listed_orders,
        key,
        build_shipment_assignments(at),
        at,
        guard=is_pending(),
    )
    return JobResult({"order_headers": change})


def plan_listed_deletions(tables: Tables, listed_orders: DataFrame) -> JobResult:
    """Plan a cascading delete of `listed_orders`, including lines whose header is missing."""
    headers = tables["order_headers"]
    details = tables["order_details"]
    changes = delete_cascade(
        headers, details, listed_orders, "sales_order_id", PRIMARY_KEYS["order_details"]
    )
    table_names = ("order_headers", "order_details")
    return JobResult(
        dict(zip(table_names, changes)), high_water_marks(tables, *table_names)
    )


def ship_listed_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = FEED_END
) -> DataFrame:
    """Ship the pending orders that the header feed reports as shipped.

    Returns every header in the resulting table with an `updated` flag.
    """
    tables = load_tables(spark, source, verify=True)
    listed_orders = tables["order_header_feed"].filter(
        (F.col("op") == UPDATE_AFTER) & is_shipped()
    )
    call = Call.following(tables, "ship_listed_orders", at)
    updated_tables, feeds = commit(
        tables, output, call, plan_listed_shipments(tables, listed_orders, at)
    )
    shipped = (
        feeds["order_headers"].filter(is_state_change()).select("sales_order_id", "op")
    )
    return (
        updated_tables["order_headers"]
        .join(shipped, "sales_order_id", "left")
        .selectExpr(
            "sales_order_id",
            "op IS NOT NULL AS updated",
            "status",
            "revision_number",
            "ship_date",
            "modified_date",
        )
    )


def purge_listed_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = FEED_END
) -> DataFrame:
    """Delete from both order tables every order that the header feed reports as deleted.

    Returns each order ID remaining in either table with its status, if any, and its line count.
    """
    tables = load_tables(spark, source, verify=True)
    listed_orders = tables["order_header_feed"].filter(is_delete())
    call = Call.following(tables, "purge_listed_orders", at)
    updated_tables, _ = commit(
        tables, output, call, plan_listed_deletions(tables, listed_orders)
    )
    headers = updated_tables["order_headers"].select("sales_order_id", "status")
    lines = updated_tables["order_details"].selectExpr(
        "sales_order_id", "true AS is_line"
    )
    return (
        union_all([headers, lines])
        .groupBy("sales_order_id")
        .agg(F.max("status").alias("status"), F.count("is_line").alias("line_count"))
    )
