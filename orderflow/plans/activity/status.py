"""Report the current row counts of the database."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME
from orderflow.functions.times import moment
from orderflow.operators.counts import conditional_counts, merge_counts
from orderflow.operators.eligibility import is_pending, is_shipped
from orderflow.schema import MUTABLE_TABLES
from orderflow.sources.tables import Tables, load_tables

STATUS_COLUMNS = (
    "total_customers",
    "total_addresses",
    "total_orders",
    "pending_orders",
    "shipped_orders",
    "total_order_lines",
)


def compute_status_counts(
    tables: Tables, table_names: Collection[str] = MUTABLE_TABLES
) -> DataFrame:
    """Return one row of `STATUS_COLUMNS` for the given tables. Reads only the order status column."""
    all_rows = F.lit(True)
    conditions = {
        "customer_profiles": {"total_customers": all_rows},
        "addresses": {"total_addresses": all_rows},
        "order_headers": {
            "total_orders": all_rows,
            "pending_orders": is_pending(),
            "shipped_orders": is_shipped(),
        },
        "order_details": {"total_order_lines": all_rows},
    }
    selected = [name for name in conditions if name in table_names]
    return merge_counts(
        [conditional_counts(tables[name], conditions[name]) for name in selected]
    )


def status_report(
    spark: SparkSession, source: str, *, at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count customers, addresses, orders (all, pending and shipped) and order lines in one row."""
    return compute_status_counts(load_tables(spark, source)).withColumn(
        "reported_at", moment(at)
    )
