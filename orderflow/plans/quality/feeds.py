"""Completeness, consistency and latency checks for the change feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.rows import fingerprint, matching_condition_names
from orderflow.functions.times import MILLISECOND, elapsed
from orderflow.operators.changes import (
    deduplicate_changes,
    is_state_change,
    is_delete,
    build_event_log,
    union_all,
)
from orderflow.operators.eligibility import is_pending, is_shipped
from orderflow.operators.quantiles import exact_percentiles
from orderflow.operators.running import (
    following,
    min_after,
    previous_non_null,
    with_running,
)
from orderflow.schema import (
    DELETE,
    FEEDS,
    INSERT,
    PRIMARY_KEYS,
    SHIPPED,
    UPDATE_AFTER,
    UPDATE_BEFORE,
)
from orderflow.session import materialize
from orderflow.sources.tables import Tables, load_tables

# A change is late if its capture lag exceeds one scheduling interval of the source's jobs.
LATE_ARRIVAL_THRESHOLD = timedelta(minutes=5)


def union_feed_envelopes(tables: Tables) -> DataFrame:
    """Union the CDC metadata of all feeds, adding `feed_name`, `table_name` and `row_id`."""
    return union_all(
        [
            tables[feed].selectExpr(
                f"'{feed}' AS feed_name",
                f"'{table}' AS table_name",
                f"{PRIMARY_KEYS[table][0]} AS row_id",
                "change_id",
                "op",
                "job_seq",
                "changed_at",
                "captured_at",
            )
            for feed, table in FEEDS.items()
        ]
    )


def job_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Derive each job run's insert, update and delete counts and its timestamp from the feeds."""
    ops = {"inserted": INSERT, "updated": UPDATE_AFTER, "deleted": DELETE}
    row_changes = (
        union_feed_envelopes(load_tables(spark, source))
        .filter(is_state_change())
        .groupBy("table_name", "job_seq", "row_id")
        .agg(
            *[F.bool_or(F.col("op") == op).alias(name) for name, op in ops.items()],
            F.max("changed_at").alias("changed_at"),
        )
    )
    return row_changes.groupBy("table_name", "job_seq").agg(
        *[F.count_if(name).alias(name) for name in ops],
        F.count("*").alias("rows_affected"),
        F.max("changed_at").alias("executed_at"),
    )


def audit_feed(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Validate each change against its key's prior state; return a row per change and `finding`."""
    image_hash = fingerprint(table.columns)
    changed_rows = table.withColumn("image", image_hash).join(
        feed.select(key).distinct(), key, "semi"
    )
    events = build_event_log(
        changed_rows, feed.withColumn("image", image_hash), [key, "job_seq", "image"]
    )
    image_hash = F.col("image")
    metadata = F.struct("op", "job_seq")
    state = F.when(
        is_state_change(), F.struct(F.when(~is_delete(), image_hash).alias("image"))
    )
    events_with_context = with_running(
        events,
        [key],
        ["change_id", "from_feed"],
        keys_like=feed,
        _state=previous_non_null(state),
        _last=previous_non_null(metadata),
        _next=following(metadata),
    )

    def is_paired_with(neighbour: str, op: str) -> Column:
        return F.expr(
            f"({neighbour}.op = '{op}' AND {neighbour}.job_seq = job_seq) IS TRUE"
        )

    op = F.col("op")
    prior_hash = F.col("_state.image")
    checks = {
        "insert_of_existing": (op == INSERT) & prior_hash.isNotNull(),
        "change_of_missing": op.isin(UPDATE_BEFORE, UPDATE_AFTER, DELETE)
        & prior_hash.isNull(),
        "stale_image": op.isin(UPDATE_BEFORE, DELETE) & (prior_hash != image_hash),
        "unpaired_before": (op == UPDATE_BEFORE)
        & ~is_paired_with("_next", UPDATE_AFTER),
        "unpaired_after": (op == UPDATE_AFTER)
        & ~is_paired_with("_last", UPDATE_BEFORE),
    }
    finding = F.explode(matching_condition_names(checks)).alias("finding")
    return events_with_context.filter("from_feed").select(
        "change_id", finding, key, "op"
    )


def audit_change_feed(spark: SparkSession, source: str) -> DataFrame:
    """Find missing and inconsistent changes in the header feed. Returns no rows if it is valid."""
    tables = load_tables(spark, source)
    return audit_feed(
        tables["order_headers"], tables["order_header_feed"], "sales_order_id"
    )


def audit_order_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Find header changes that violate the state transition rules the mutation jobs follow.

    Orders start as pending and only pending orders can be cancelled. Shipping is final, sets the
    ship date and increments the revision, and every update advances `modified_date`. An update
    with a missing before image cannot be validated.
    """
    feed = load_tables(spark, source)["order_header_feed"]
    image_columns = ("op", "job_seq", "status", "revision_number", "modified_date")
    changes = with_running(
        deduplicate_changes(
            feed.select("change_id", "sales_order_id", "ship_date", *image_columns)
        ),
        ["sales_order_id"],
        ["change_id"],
        keys_like=feed,
        old=previous_non_null(F.struct(*image_columns)),
    )
    is_update = F.expr(f"op = '{UPDATE_AFTER}' AND old.op = '{UPDATE_BEFORE}'")
    is_update &= F.expr("old.job_seq = job_seq")
    was_shipped = F.col("old.status") == SHIPPED
    is_shipment = is_update & is_shipped() & ~was_shipped
    checks = {
        "created_not_pending": (F.col("op") == INSERT) & ~is_pending(),
        "cancelled_not_pending": is_delete() & ~is_pending(),
        "shipment_undone": is_update & was_shipped & ~is_shipped(),
        "shipped_without_date": is_shipment & F.isnull("ship_date"),
        "shipped_without_revision": is_shipment
        & F.expr("revision_number <> old.revision_number + 1L"),
        "update_not_stamped": is_update & F.expr("modified_date <= old.modified_date"),
    }
    finding = F.explode(matching_condition_names(checks)).alias("finding")
    return changes.select("change_id", finding, "sales_order_id", "status")


def feed_delivery_report(spark: SparkSession, source: str) -> DataFrame:
    """Report redeliveries, late and out-of-order changes, and capture lag per feed and day.

    `overtaken_changes` counts changes captured after a later change to the same row.
    """
    feeds = union_feed_envelopes(load_tables(spark, source))
    row_key = ["feed_name", "row_id"]
    changes = feeds.groupBy(*row_key, "change_id", "changed_at", "captured_at").agg(
        F.count("*").alias("deliveries")
    )
    ordered = with_running(
        changes,
        row_key,
        ["change_id"],
        keys_like=feeds,
        successor=min_after("captured_at"),
    )
    group_keys = ["feed_name", "change_day"]
    lag_histogram = materialize(
        ordered.groupBy(
            "feed_name",
            F.to_date("changed_at").alias("change_day"),
            elapsed("changed_at", "captured_at", MILLISECOND).alias("lag_ms"),
        ).agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("changes"),
            F.count_if(F.col("successor") < F.col("captured_at")).alias("overtaken"),
        )
    )
    is_late = F.col("lag_ms") > LATE_ARRIVAL_THRESHOLD // MILLISECOND
    counts = lag_histogram.groupBy(group_keys).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("changes").alias("changes"),
        F.sum(F.when(is_late, F.col("changes")).otherwise(0)).alias("late_changes"),
        F.sum("overtaken").alias("overtaken_changes"),
    )
    percentiles = {"median_lag_ms": 50, "p99_lag_ms": 99, "max_lag_ms": 100}
    return counts.join(
        exact_percentiles(lag_histogram, group_keys, "lag_ms", "changes", percentiles),
        group_keys,
    )
