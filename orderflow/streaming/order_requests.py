"""Generate orders from a stream of order requests."""

from contextvars import copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.operators.generate import repeat_rows
from orderflow.operators.pricing import with_line_totals
from orderflow.operators.running import sum_before, with_running
from orderflow.plans.activity.calls import high_water_marks, save_high_water_marks
from orderflow.plans.activity.new_orders import (
    DEFAULT_ORDER_COUNT,
    OrderPools,
    build_orders,
    advance_high_water_marks,
)
from orderflow.schema import ID, INT, TABLE_SCHEMAS
from orderflow.session import run_in_parallel, materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import first_seen

_REQUESTED_HEADER_SCHEMA = (
    StructType(list(TABLE_SCHEMAS["order_headers"]))
    .add("request_id", ID)
    .add("order_no", INT)
)


def _expand_order_requests(requests: DataFrame) -> tuple[DataFrame, int]:
    """Expand requests into one row per requested order; return the rows and their count."""
    nonempty_requests = requests.fillna({"order_count": DEFAULT_ORDER_COUNT}).filter(
        "order_count > 0"
    )
    requests_with_offsets, metrics = materialize_with_metrics(
        with_running(
            nonempty_requests, [], ["request_id"], earlier=sum_before("order_count")
        ),
        orders=F.sum("order_count"),
    )
    requested_orders = repeat_rows(
        requests_with_offsets, F.col("order_count"), "order_no"
    ).selectExpr(
        "request_id",
        "order_no",
        "coalesce(earlier, 0) + order_no - 1 AS position",
        "requested_at AS order_date",
    )
    return requested_orders, metrics["orders"] or 0


def stream_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = SEED,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Create orders with IDs and prices exactly once per request; quarantine negative counts.

    An order's content depends only on the seed, its request and its number within that request, so
    it is independent of batching. IDs are assigned in arrival order. `output` holds only the new
    headers and lines, not the source's. Returns the new orders.
    """
    tables = load_tables(spark, source)
    draws = Draws(seed, "request_id", "order_no")
    # Every batch reuses the pools, so materialize them outside the calling batch's scratch scope.
    get_pools = cache(
        partial(copy_context().run, lambda: OrderPools.of(tables).materialized())
    )

    def initialize(draft: StagedVersion) -> None:
        draft.declare("order_headers", _REQUESTED_HEADER_SCHEMA)
        draft.declare("order_details", TABLE_SCHEMAS["order_details"])
        save_high_water_marks(
            draft, high_water_marks(tables, "order_headers", "order_details")
        )

    def process_batch(draft: StagedVersion, batch: DataFrame) -> None:
        requests = first_seen(draft, "served_requests", batch, ["request_id"])
        appends = {"quarantined_requests": requests.filter("order_count < 0")}
        requested_orders, order_count = _expand_order_requests(requests)
        if order_count:
            high_water = draft.state["high_water"]
            headers, lines = build_orders(
                requested_orders, draws, get_pools(), high_water
            )
            appends.update(order_headers=headers, order_details=lines)
            save_high_water_marks(
                draft, advance_high_water_marks(high_water, order_count)
            )
        run_in_parallel(
            draft.spark, [partial(draft.append, *item) for item in appends.items()]
        )

    published = run_stream(
        intake.read(spark, source, "order_requests"),
        output,
        intake,
        initialize,
        process_batch,
    )
    return with_line_totals(
        published["order_headers"], published["order_details"]
    ).select(
        "request_id",
        "order_no",
        "sales_order_id",
        "customer_id",
        "ship_to_address_id",
        "status",
        "order_date",
        "due_date",
        "line_count",
        "sub_total",
        "tax_amt",
        "freight",
    )
