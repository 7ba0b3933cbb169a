"""Summary tables that are built once and then updated incrementally from change batches.

Each summary is stored with a narrow replica of its source tables. Deltas are computed against that
replica rather than the feed's before images, so missing, late and duplicate rows are tolerated.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import line_amount, total
from orderflow.functions.times import moment, month_of
from orderflow.operators.changes import apply_patch, union_all
from orderflow.operators.eligibility import is_pending, is_shipped
from orderflow.operators.lines import with_header
from orderflow.operators.mutate import delete_by_keys, filter_by_keys
from orderflow.operators.skipping import prune_by_key_ranges
from orderflow.schema import DELETE, PRIMARY_KEYS, UPDATE_AFTER
from orderflow.session import (
    run_in_parallel,
    materialize,
    scratch_folder,
    scratch_scope,
)
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_tables
from orderflow.streaming.state import (
    compute_updated_totals,
    follow_feed,
    replace_by_keys,
)

BATCH_BOUNDARIES = (datetime(2025, 1, 11), datetime(2025, 1, 21))

_ORDER_KEY = PRIMARY_KEYS["order_headers"]
_LINE_KEY = PRIMARY_KEYS["order_details"]
_SALES_KEY = ["product_id", "order_month"]


def _build_capture_period_filters(cuts: Sequence[datetime]) -> Iterator[Column]:
    """Yield predicates that split a feed into batches at the given capture times."""
    captured_at = F.col("captured_at")
    for start, end in pairwise([datetime.min, *sorted(cuts), None]):
        yield (captured_at >= moment(start)) & (
            captured_at < moment(end) if end else F.lit(True)
        )


def customer_totals(headers: DataFrame) -> DataFrame:
    """Aggregate order counts, total and maximum value, and latest date per customer with orders."""
    return headers.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(is_pending()).alias("pending_orders"),
        F.count_if(is_shipped()).alias("shipped_orders"),
        total("sub_total").alias("total_value"),
        F.max("sub_total").alias("largest_order"),
        F.max("order_date").alias("last_order_date"),
    )


@scratch_scope()
def revise_customer_totals(output: str, batch: DataFrame) -> Tables:
    """Apply a batch of header changes and publish the updated customer totals.

    A maximum cannot be retracted incrementally, so totals are recomputed for customers who gain,
    lose or change an order. Only those customers' rows are written.
    """
    staged = StagedVersion(batch.sparkSession, output)
    old_headers = staged["order_headers"]
    header_patch = follow_feed(staged, "order_headers", batch, "sales_order_id")
    old_headers = prune_by_key_ranges(old_headers, header_patch, "sales_order_id")
    old_customer_ids = old_headers.join(header_patch, "sales_order_id", "semi").select(
        "customer_id"
    )
    affected_ids = materialize(
        old_customer_ids.union(header_patch.select("customer_id")).distinct()
    )
    orders = filter_by_keys(
        staged["order_headers"], affected_ids, "customer_id", _ORDER_KEY
    )
    replace_by_keys(
        staged,
        "customer_totals",
        customer_totals(orders),
        affected_ids,
        ["customer_id"],
    )
    return staged.publish()


def maintain_customer_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cuts: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Aggregate orders per customer, then apply the header feed in batches split at `cuts`."""
    tables = load_tables(spark, source)
    output = output or scratch_folder(spark, "customer-totals")
    staged = StagedVersion(spark, output)
    if "customer_totals" not in staged:
        columns = ["sales_order_id", "customer_id", "status", "sub_total", "order_date"]
        staged.adopt("order_headers", tables, columns)
        staged.replace("customer_totals", customer_totals(staged["order_headers"]))
        staged.publish()
    for period_filter in _build_capture_period_filters(cuts):
        published = revise_customer_totals(
            output, tables["order_header_feed"].filter(period_filter)
        )
    return published["customer_totals"]


def _compute_sales_deltas(
    headers: DataFrame, lines: DataFrame, sign: int = 1
) -> DataFrame:
    """Return each shipped order line's signed contribution to its product's monthly sales."""
    order_months = headers.filter(is_shipped()).select(
        "sales_order_id", month_of("order_date").alias("order_month")
    )
    return with_header(lines, order_months).select(
        *_SALES_KEY,
        F.lit(sign).alias("line_count"),
        (F.col("order_qty") * sign).alias("units"),
        (line_amount() * sign).alias("revenue"),
    )


def _listed(
    table: DataFrame, keys: DataFrame, on: str, row_key: Sequence[str]
) -> DataFrame:
    return filter_by_keys(prune_by_key_ranges(table, keys, on), keys, on, row_key)


def _find_affected_lines(
    lines: DataFrame, header_patch: DataFrame, line_patch: DataFrame
) -> DataFrame:
    """Return the lines affected by a line or header change, without duplicates."""
    changed_lines = _listed(lines, line_patch, "sales_order_detail_id", _LINE_KEY)
    line_only_changes = delete_by_keys(
        changed_lines, header_patch, "sales_order_id", _LINE_KEY
    ).table
    return _listed(lines, header_patch, "sales_order_id", _LINE_KEY).union(
        line_only_changes
    )


@scratch_scope()
def revise_product_sales(
    output: str, header_batch: DataFrame, line_batch: DataFrame
) -> Tables:
    """Apply a batch of header and line changes and publish the updated monthly sales.

    For each affected line, the old contribution is retracted and the new one is added.
    """
    staged = StagedVersion(header_batch.sparkSession, output)
    headers = staged["order_headers"]
    lines = staged["order_details"]
    header_patch, line_patch = run_in_parallel(
        staged.spark,
        [
            partial(
                follow_feed, staged, "order_headers", header_batch, "sales_order_id"
            ),
            partial(
                follow_feed,
                staged,
                "order_details",
                line_batch,
                "sales_order_detail_id",
            ),
        ],
    )
    old_lines = materialize(_find_affected_lines(lines, header_patch, line_patch))
    affected_lines = union_all([old_lines, line_patch])
    old_headers = materialize(
        _listed(headers, affected_lines, "sales_order_id", _ORDER_KEY)
    )
    new_headers = apply_patch(old_headers, header_patch, _ORDER_KEY)
    new_lines = apply_patch(old_lines, line_patch, _LINE_KEY)

    retractions = _compute_sales_deltas(old_headers, old_lines, sign=-1)
    deltas = retractions.union(_compute_sales_deltas(new_headers, new_lines))
    op = F.when(F.col("line_count") > 0, UPDATE_AFTER).otherwise(DELETE)
    sales_patch = compute_updated_totals(
        staged, "product_sales", deltas, _SALES_KEY
    ).withColumn("op", op)
    staged.patch("product_sales", sales_patch, _SALES_KEY)
    return staged.publish()


def maintain_product_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cuts: Sequence[datetime] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Aggregate shipped sales per product and month, then apply both order feeds in batches."""
    tables = load_tables(spark, source)
    output = output or scratch_folder(spark, "product-sales")
    staged = StagedVersion(spark, output)
    if "product_sales" not in staged:
        staged.adopt(
            "order_headers", tables, ["sales_order_id", "status", "order_date"]
        )
        staged.adopt("order_details", tables)
        sales = _compute_sales_deltas(staged["order_headers"], staged["order_details"])
        sums = [F.sum(name).alias(name) for name in ("line_count", "units", "revenue")]
        staged.replace("product_sales", sales.groupBy(_SALES_KEY).agg(*sums))
        staged.publish()
    feeds = tables["order_header_feed"], tables["order_detail_feed"]
    for period_filter in _build_capture_period_filters(cuts):
        batches = (feed.filter(period_filter) for feed in feeds)
        published = revise_product_sales(output, *batches)
    return published["product_sales"]
