"""Jobs that ship or cancel pending orders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.draws import Draws, Seed
from orderflow.functions.times import moment
from orderflow.operators.changes import TableChange, union_all
from orderflow.operators.eligibility import is_pending
from orderflow.operators.mutate import delete_by_keys, delete_where, update_where
from orderflow.plans.activity.calls import Call, JobResult, commit, high_water_marks
from orderflow.schema import PRIMARY_KEYS, SHIPPED, UPDATE_BEFORE
from orderflow.sources.tables import Tables, load_tables

SHIP_PERCENT = 50.0
CANCEL_PERCENT = 10.0


def build_shipment_assignments(at: datetime) -> dict[str, Column]:
    """Return the column assignments that mark an order as shipped."""
    return {
        "status": F.lit(SHIPPED),
        "revision_number": F.col("revision_number") + 1,
        "ship_date": moment(at),
    }


def ship_pending(
    tables: Tables, seed: Seed, at: datetime, percent: float = SHIP_PERCENT
) -> JobResult:
    """Plan the shipment of each pending order with probability `percent`. Requires no shuffle."""
    should_ship = is_pending() & Draws(seed, "sales_order_id").chance("ship", percent)
    change = update_where(
        tables["order_headers"], should_ship, build_shipment_assignments(at), at
    )
    return JobResult({"order_headers": change})


def plan_pending_cancellations(
    tables: Tables, seed: Seed, percent: float = CANCEL_PERCENT
) -> JobResult:
    """Plan the deletion of each pending order and its lines with probability `percent`.

    Sampling depends only on the order id, so the same predicate applies directly to the lines.
    Only lines of sampled orders are checked against the deleted headers; the rest skip the join.
    """
    is_sampled = Draws(seed, "sales_order_id").chance("cancel", percent)
    details = tables["order_details"]
    header_change = delete_where(tables["order_headers"], is_pending() & is_sampled)
    sampled_change = delete_by_keys(
        details.filter(is_sampled),
        header_change.deleted,
        "sales_order_id",
        PRIMARY_KEYS["order_details"],
    )
    line_change = TableChange(
        details.filter(~is_sampled).union(sampled_change.table),
        deleted=sampled_change.deleted,
    )
    max_ids = high_water_marks(tables, "order_headers", "order_details")
    return JobResult(
        {"order_headers": header_change, "order_details": line_change}, max_ids
    )


def ship_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    percent: float = SHIP_PERCENT,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Ship a random sample of the pending orders.

    Returns every header in the updated table, along with its previous status and revision.
    """
    tables = load_tables(spark, source, verify=True)
    job_run = Call.following(tables, "ship_orders", at)
    after, feeds = commit(
        tables, output, job_run, ship_pending(tables, job_run.seed(seed), at, percent)
    )
    before_images = (
        feeds["order_headers"]
        .filter(F.col("op") == UPDATE_BEFORE)
        .selectExpr(
            "sales_order_id", "status AS old_status", "revision_number AS old_revision"
        )
    )
    return (
        after["order_headers"]
        .join(before_images, "sales_order_id", "left")
        .selectExpr(
            "sales_order_id",
            "customer_id",
            "coalesce(old_status, status) AS old_status",
            "coalesce(old_revision, revision_number) AS old_revision_number",
            "status",
            "revision_number",
            "ship_date",
            "modified_date",
        )
    )


def cancel_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    percent: float = CANCEL_PERCENT,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Cancel a random sample of the pending orders by deleting them and their lines.

    Returns every original header with a `cancelled` flag and its line counts before and after.
    """
    before = load_tables(spark, source, verify=True)
    job_run = Call.following(before, "cancel_orders", at)
    after, _ = commit(
        before,
        output,
        job_run,
        plan_pending_cancellations(before, job_run.seed(seed), percent),
    )
    tagged_rows = union_all(
        [
            before["order_headers"].selectExpr("sales_order_id", "status"),
            before["order_details"].selectExpr("sales_order_id", "true AS old_line"),
            after["order_headers"].selectExpr("sales_order_id", "true AS new_header"),
            after["order_details"].selectExpr("sales_order_id", "true AS new_line"),
        ]
    )
    return (
        tagged_rows.groupBy("sales_order_id")
        .agg(
            F.max("status").alias("status"),
            F.count("old_line").alias("lines_before"),
            (F.count("new_header") == 0).alias("cancelled"),
            F.count("new_line").alias("lines_after"),
        )
        .filter("status IS NOT NULL")
    )
