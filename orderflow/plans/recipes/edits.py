"""Single-step table edits and dry-run previews of mutation jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.times import moment
from orderflow.operators.changes import summarize_changes, is_state_change, union_all
from orderflow.operators.eligibility import is_pending, is_sellable
from orderflow.operators.generate import generate_rows
from orderflow.operators.mutate import (
    delete_cascade,
    update_by_keys,
    update_from,
    update_where,
)
from orderflow.plans.activity.calls import (
    Call,
    JobResult,
    commit,
    high_water_marks,
    save_high_water_marks,
)
from orderflow.plans.activity.pending_orders import SHIP_PERCENT, ship_pending
from orderflow.plans.replication.merges import merge_feed
from orderflow.schema import PRIMARY_KEYS, TABLE_SCHEMAS
from orderflow.sources.publish import StagedVersion, write_tables
from orderflow.sources.tables import Tables, load_tables


def _commit_edit(
    tables: Tables, output: str | None, job_name: str, at: datetime, result: JobResult
) -> DataFrame:
    """Publish an edit with its feeds and receipt, and return the changed rows of its main table."""
    _, feeds = commit(tables, output, Call.following(tables, job_name, at), result)
    name, feed = next(iter(feeds.items()))
    return feed.filter(is_state_change()).select(TABLE_SCHEMAS[name].names)


def extend_overdue_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 12,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Set the due date of overdue pending orders to `days` after `at`; return the updated rows."""
    tables = load_tables(spark, source, verify=True)
    is_overdue = is_pending() & (F.col("due_date") < moment(at))
    assignments = {
        "due_date": moment(at + timedelta(days)),
        "revision_number": F.col("revision_number") + 1,
    }
    result = JobResult(
        {
            "order_headers": update_where(
                tables["order_headers"], is_overdue, assignments, at
            )
        }
    )
    return _commit_edit(tables, output, "extend_overdue_orders", at, result)


def release_dormant_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 365,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Unassign the salesperson from customers whose last order is over `days` old; return them."""
    tables = load_tables(spark, source, verify=True)
    last_order_dates = (
        tables["order_headers"]
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last"))
    )
    change = update_by_keys(
        tables["customer_profiles"],
        last_order_dates.filter(F.col("last") < moment(at - timedelta(days))),
        ["customer_id"],
        {"sales_person": F.lit(None)},
        at,
        guard=F.isnotnull("sales_person"),
    )
    result = JobResult({"customer_profiles": change})
    return _commit_edit(tables, output, "release_dormant_customers", at, result)


def restate_lines_at_list_price(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Set every line's unit price to its product's list price, if it has one; return all lines."""
    tables = load_tables(spark, source, verify=True)
    prices = (
        tables["products"]
        .filter(is_sellable())
        .withColumnRenamed("list_price", "unit_price")
    )
    details = tables["order_details"]
    primary_key = PRIMARY_KEYS["order_details"]
    change = update_from(
        details, prices, ["product_id"], ["unit_price"], at, row_key=primary_key
    )
    call = Call.following(tables, "restate_lines_at_list_price", at)
    updated_tables, _ = commit(
        tables, output, call, JobResult({"order_details": change})
    )
    return updated_tables["order_details"]


def purge_abandoned_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    days: int = 365,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Delete orders pending for over `days`, cascading to their lines; return the deleted orders."""
    tables = load_tables(spark, source, verify=True)
    table_names = ("order_headers", "order_details")
    headers, details = (tables[name] for name in table_names)
    abandoned = headers.filter(
        is_pending() & (F.col("order_date") < moment(at - timedelta(days)))
    )
    changes = delete_cascade(
        headers, details, abandoned, "sales_order_id", PRIMARY_KEYS["order_details"]
    )
    result = JobResult(
        dict(zip(table_names, changes)), high_water_marks(tables, *table_names)
    )
    return _commit_edit(tables, output, "purge_abandoned_orders", at, result)


def apply_customer_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the customer feed into the customer table and return the merged table."""
    return merge_feed(
        spark, source, output, table="customer_profiles", feed="customer_feed"
    )


def snapshot_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Copy the seven tables into a self-contained version and return their row counts."""
    tables = load_tables(spark, source, verify=True)
    snapshot = write_tables(
        {name: tables[name] for name in TABLE_SCHEMAS}, output, tables.only()
    )
    count_expr = "count(*) AS row_count"
    return union_all(
        [
            snapshot[name].selectExpr(f"'{name}' AS table_name", count_expr)
            for name in TABLE_SCHEMAS
        ]
    )


def reserve_order_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int | None = None,
) -> DataFrame:
    """Reserve and return order ids for another system; `count` defaults to the number of orders."""
    tables = load_tables(spark, source)
    count = tables["order_headers"].count() if count is None else count
    high_water_mark = high_water_marks(tables, "order_headers")["order_headers"]
    reserved_ids = generate_rows(spark, count).selectExpr(
        f"position + {high_water_mark + 1} AS sales_order_id"
    )
    staged = StagedVersion(spark, output, tables)
    save_high_water_marks(staged, {"order_headers": high_water_mark + count})
    staged.publish()
    return reserved_ids


def preview_shipping_changes(
    spark: SparkSession,
    source: str,
    *,
    percent: float = SHIP_PERCENT,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Return the change feed that `ship_orders` would write, without modifying any data."""
    tables = load_tables(spark, source)
    call = Call.following(tables, "ship_orders", at)
    change = ship_pending(tables, call.seed(seed), at, percent).changes["order_headers"]
    return call.feed("order_headers", change)


def preview_shipping_receipt(
    spark: SparkSession,
    source: str,
    *,
    percent: float = SHIP_PERCENT,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Report how many orders `ship_orders` would ship, without modifying any data."""
    feed = preview_shipping_changes(spark, source, percent=percent, seed=seed, at=at)
    return summarize_changes(feed, at)
