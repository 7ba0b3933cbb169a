"""Alerts for new orders that stay pending past their due date."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import day_of, moment
from orderflow.operators.changes import as_upserts, is_delete
from orderflow.operators.eligibility import is_pending
from orderflow.schema import DELETE, INSERT, PENDING, UPDATE_AFTER
from orderflow.session import run_in_parallel, materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import lookup_stored_rows

_ORDER_KEY = ["sales_order_id"]
_ALERT_SCHEMA = "sales_order_id bigint, customer_id bigint, due_date timestamp_ntz, closed_at timestamp_ntz"
_DUE_DATE_SCHEMA = "sales_order_id bigint, due_date timestamp_ntz, due_day date"


def _update_alerts(draft: StagedVersion, batch: DataFrame) -> None:
    """Merge the batch into the per-order state, then re-evaluate alerts for the affected orders.

    The state holds only min/max aggregates, so duplicates and arrival order cannot affect it.
    `due_orders` is partitioned by due day, so only the days that event time advances over are read.
    """
    merged, metrics = materialize_with_metrics(
        batch.unionByName(
            lookup_stored_rows(draft, "watched_orders", batch, _ORDER_KEY)
        )
        .groupBy(_ORDER_KEY)
        .agg(
            F.min("opening").alias("opening"),
            F.min("closed_at").alias("closed_at"),
            F.max("changed_at").alias("changed_at"),
        ),
        clock=F.max("changed_at").cast("string"),
    )
    if not metrics["clock"]:
        return
    previous_clock = datetime.fromisoformat(draft.state["clock"])
    clock = max(previous_clock, datetime.fromisoformat(metrics["clock"]))
    draft.state["clock"] = clock.isoformat()

    due_date = F.col("opening.due_date")
    closed_at = F.col("closed_at")
    newly_due = draft["due_orders"].filter(
        F.col("due_day").between(
            moment(previous_clock).cast("date"), moment(clock).cast("date")
        )
        & F.col("due_date").between(moment(previous_clock), moment(clock))
    )
    unchanged_due = lookup_stored_rows(
        draft, "watched_orders", newly_due, _ORDER_KEY
    ).join(merged, _ORDER_KEY, "anti")
    is_overdue = (F.col("opening.status") == PENDING) & (due_date < moment(clock))
    is_overdue &= closed_at.isNull() | (closed_at > due_date)
    alert_changes = merged.unionByName(unchanged_due).select(
        *_ORDER_KEY,
        "opening.customer_id",
        "opening.due_date",
        "closed_at",
        F.when(is_overdue, UPDATE_AFTER).otherwise(DELETE).alias("op"),
    )
    existing_alerts = lookup_stored_rows(
        draft, "overdue_alerts", merged, _ORDER_KEY
    ).selectExpr(*_ORDER_KEY, "true AS alerted")
    alert_changes = alert_changes.join(existing_alerts, _ORDER_KEY, "left").filter(
        F.col("alerted") | ~is_delete()
    )
    upcoming = batch.filter(due_date >= moment(clock)).select(
        *_ORDER_KEY, due_date.alias("due_date")
    )
    writes = [
        partial(draft.patch, "watched_orders", as_upserts(merged), _ORDER_KEY),
        partial(draft.patch, "overdue_alerts", alert_changes, _ORDER_KEY),
        partial(
            draft.append,
            "due_orders",
            upcoming.withColumn("due_day", day_of("due_date")),
        ),
    ]
    run_in_parallel(draft.spark, writes)


def stream_overdue_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of orders that were created pending and still pending at their due date.

    The clock is the maximum event time seen, so an order can become overdue without a change of its
    own. A late-arriving event for an on-time shipment or cancellation retracts the alert.
    """
    op = F.col("op")
    closes_order = is_delete() | ((op == UPDATE_AFTER) & ~is_pending())
    initial_state = F.struct("change_id", "status", "customer_id", "due_date")
    stream = intake.read(spark, source, "order_header_feed").select(
        *_ORDER_KEY,
        F.when(op == INSERT, initial_state).alias("opening"),
        F.when(closes_order, F.col("changed_at")).alias("closed_at"),
        "changed_at",
    )

    def initialize(draft: StagedVersion) -> None:
        draft.declare("watched_orders", stream.schema)
        draft.declare("overdue_alerts", _ALERT_SCHEMA)
        draft.declare("due_orders", _DUE_DATE_SCHEMA, partition_by="due_day")
        draft.state["clock"] = datetime.min.isoformat()

    return run_stream(stream, output, intake, initialize, _update_alerts)[
        "overdue_alerts"
    ]
