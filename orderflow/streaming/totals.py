"""Streaming jobs that incrementally maintain counts and sums."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import line_amount
from orderflow.functions.times import HOUR, MINUTE, period_start, period_index
from orderflow.operators.changes import is_state_change, is_delete, sign, union_all
from orderflow.operators.counts import merge_counts
from orderflow.operators.eligibility import is_pending, is_shipped
from orderflow.operators.skew import salted_join
from orderflow.plans.activity.status import compute_status_counts
from orderflow.schema import INSERT, TEXT, UPDATE_AFTER
from orderflow.session import run_in_parallel
from orderflow.sources.messages import extract_json_field, with_parsed_document
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import add_to_totals, first_seen

CYCLE_DURATION = 5 * MINUTE
CYCLE_GRACE_PERIOD = HOUR
NO_CATEGORY = -1

# The total column that each change feed updates.
_TOTAL_COLUMN_BY_FEED = {
    "customer_feed": "total_customers",
    "address_messages": "total_addresses",
    "order_header_feed": "total_orders",
    "order_detail_feed": "total_order_lines",
}


def stream_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the status counts from the four change feeds.

    The tables are counted once at initialization and never reconciled, so lost changes cause drift.
    """

    def read_signed_changes(name: str) -> DataFrame:
        changes = intake.read(spark, source, name)
        if name == "address_messages":
            is_address = extract_json_field("document", "$.table", TEXT) == "addresses"
            op = F.when(is_address, extract_json_field("document", "$.op", TEXT))
            changes = with_parsed_document(changes).withColumn("op", op)
        status = (
            "status" if name == "order_header_feed" else F.lit(None).alias("status")
        )
        labelled = changes.withColumns({"stream": F.lit(name), "sign": sign()})
        return labelled.select("change_id", "stream", "sign", status)

    def init_tables(draft: StagedVersion) -> None:
        draft.replace("status", compute_status_counts(load_tables(spark, source)))

    def process_batch(draft: StagedVersion, batch: DataFrame) -> None:
        new_changes = first_seen(
            draft, "counted_changes", batch, ["change_id", "stream"]
        )
        conditions = {
            total: F.col("stream") == name
            for name, total in _TOTAL_COLUMN_BY_FEED.items()
        }
        conditions.update(pending_orders=is_pending(), shipped_orders=is_shipped())
        deltas = new_changes.agg(
            *[
                F.sum(F.when(c, F.col("sign"))).alias(name)
                for name, c in conditions.items()
            ]
        )
        draft.replace("status", merge_counts([draft["status"], deltas]))

    stream = union_all([read_signed_changes(name) for name in _TOTAL_COLUMN_BY_FEED])
    return run_stream(stream, output, intake, init_tables, process_batch)["status"]


def stream_order_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Count the orders created, shipped, edited and cancelled per five-minute tumbling window.

    A change captured over an hour after its window ended is counted only as late, and its full
    record is stored in `late_changes`. Lateness is derived from the row's timestamps, so it does
    not depend on batch boundaries.
    """
    op = F.col("op")
    activity_type = (
        F.when(
            F.col("captured_at")
            > F.col("window_start") + (CYCLE_DURATION + CYCLE_GRACE_PERIOD),
            "late_changes",
        )
        .when(op == INSERT, "created")
        .when(is_delete(), "cancelled")
        .when(is_shipped() & (F.col("ship_date") == F.col("changed_at")), "shipped")
        .when(op == UPDATE_AFTER, "edited")
    )
    activity_types = ("created", "shipped", "edited", "cancelled", "late_changes")
    stream = (
        intake.read(spark, source, "order_header_feed")
        .filter(is_state_change())
        .withColumn(
            "window_start",
            period_start(period_index("changed_at", CYCLE_DURATION), CYCLE_DURATION),
        )
        .withColumn("kind", activity_type)
    )

    def init_tables(draft: StagedVersion) -> None:
        count_fields = ", ".join(f"{name} bigint" for name in activity_types)
        draft.declare("order_activity", f"window_start timestamp_ntz, {count_fields}")

    def update_counts(draft: StagedVersion, batch: DataFrame) -> None:
        changes = batch.select("change_id", "window_start", "kind")
        new_changes = first_seen(draft, "counted_changes", changes)
        increments = new_changes.selectExpr(
            "window_start", *[f"int(kind = '{k}') AS {k}" for k in activity_types]
        )
        add_to_totals(draft, "order_activity", increments, ["window_start"])

    def process_batch(draft: StagedVersion, batch: DataFrame) -> None:
        late_changes = batch.filter("kind = 'late_changes'").drop("kind")
        store_late_changes = partial(first_seen, draft, "late_changes", late_changes)
        run_in_parallel(
            draft.spark, [partial(update_counts, draft, batch), store_late_changes]
        )

    return run_stream(stream, output, intake, init_tables, process_batch)[
        "order_activity"
    ]


def stream_category_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Track net units and revenue per category in 24-hour windows that slide every six hours.

    Before-images and deletes count negatively, retracting their rows' earlier contributions.
    """

    def init_tables(draft: StagedVersion) -> None:
        draft.adopt(
            "products",
            load_tables(spark, source),
            ["product_id", "product_category_id"],
        )
        draft.declare(
            "category_sales",
            "window_start timestamp_ntz, product_category_id bigint, changes bigint,"
            " net_units bigint, net_revenue decimal(38, 4)",
        )

    def process_batch(draft: StagedVersion, batch: DataFrame) -> None:
        new_changes = first_seen(draft, "counted_changes", batch)
        amounts = salted_join(
            new_changes, draft["products"], "product_id", spread_by="change_id"
        ).select(
            F.window("changed_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            ),
            F.coalesce("product_category_id", F.lit(NO_CATEGORY)).alias(
                "product_category_id"
            ),
            F.lit(1).alias("changes"),
            "net_units",
            "net_revenue",
        )
        add_to_totals(
            draft, "category_sales", amounts, ["window_start", "product_category_id"]
        )

    stream = (
        intake.read(spark, source, "order_detail_feed")
        .filter(sign().isNotNull())
        .select(
            "change_id",
            "changed_at",
            "product_id",
            (sign() * F.col("order_qty")).alias("net_units"),
            (sign().cast("decimal(1, 0)") * line_amount()).alias("net_revenue"),
        )
    )
    return run_stream(stream, output, intake, init_tables, process_batch)[
        "category_sales"
    ]
