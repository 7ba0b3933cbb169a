"""Customer history: SCD Type 2 versions, column-level changes, rollbacks and as-of joins."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.times import MICROSECOND, moment, period_index
from orderflow.operators.changes import (
    deduplicate_changes,
    is_state_change,
    is_delete,
    latest_changes,
    build_event_log,
    union_all,
)
from orderflow.operators.running import (
    following,
    previous_non_null,
    sum_before,
    with_running,
)
from orderflow.operators.skew import salted_join
from orderflow.schema import INSERT, OPS, TABLE_SCHEMAS, UPDATE_AFTER, UPDATE_BEFORE
from orderflow.sources.publish import write_table
from orderflow.sources.tables import load_tables

VERSIONED_COLUMNS = (
    "last_name",
    "company_name",
    "sales_person",
    "email_address",
    "phone",
)
AUDITED_COLUMNS = ("title", "first_name", "middle_name", *VERSIONED_COLUMNS)


def build_scd2_dimension(
    table: DataFrame,
    feed: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version whenever a key's `tracked_columns` change."""
    events = build_event_log(
        table, feed.filter(is_state_change()), [*key, *tracked_columns]
    )
    with_log_window = partial(
        with_running, key=key, order=["change_id", "from_feed"], keys_like=feed
    )
    is_active = ~is_delete()
    values = F.when(is_active, F.struct(*tracked_columns))
    events = with_log_window(
        events, prior=previous_non_null(F.struct(values.alias("values")))
    )
    transitions = events.filter(~values.eqNullSafe(F.col("prior.values")))
    intervals = with_log_window(
        transitions,
        earlier=sum_before(is_active.cast("int")),
        valid_to=following("changed_at"),
    )
    return intervals.filter(is_active).selectExpr(
        *key,
        "int(coalesce(earlier, 0) + 1) AS version_no",
        *tracked_columns,
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def customer_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity interval."""
    tables = load_tables(spark, source)
    versions = build_scd2_dimension(
        tables["customer_profiles"],
        tables["customer_feed"],
        ["customer_id"],
        VERSIONED_COLUMNS,
    )
    return write_table("customer_history", versions, output)


def customer_column_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the old and new value of each customer column changed by an update.

    Updates with a missing before-image are skipped, and the password columns are never read.
    """
    feed = load_tables(spark, source)["customer_feed"]
    image_columns = ("op", "job_seq", *AUDITED_COLUMNS)
    changes = deduplicate_changes(
        feed.select("change_id", "customer_id", "changed_at", *image_columns)
    )
    updates = with_running(
        changes,
        ["customer_id"],
        ["change_id"],
        keys_like=feed,
        old=previous_non_null(F.struct(*image_columns)),
    ).filter(
        f"op = '{UPDATE_AFTER}' AND old.op = '{UPDATE_BEFORE}' AND old.job_seq = job_seq"
    )
    stack_args = ", ".join(f"'{name}', old.{name}, {name}" for name in AUDITED_COLUMNS)
    unpivot_expr = f"stack({len(AUDITED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)"
    return (
        updates.selectExpr("change_id", "customer_id", "changed_at", unpivot_expr)
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "change_id",
            "column_name",
            "customer_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def undo_customer_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    back_to: datetime = datetime(2025, 1, 20),
) -> DataFrame:
    """Write the rollback action for each customer changed after `back_to`.

    The earliest such change determines the action: 'remove' for an insert, 'restore' if it
    contains the previous row, or 'unknown' if an update's before-image is missing.
    """
    feed = load_tables(spark, source)["customer_feed"]
    changes_to_undo = feed.filter(
        (F.col("changed_at") > moment(back_to)) & F.col("op").isin(*OPS)
    )
    value_columns = [
        name
        for name in TABLE_SCHEMAS["customer_profiles"].names
        if name != "customer_id"
    ]
    action = F.expr(
        f"CASE op WHEN '{INSERT}' THEN 'remove' WHEN '{UPDATE_AFTER}' THEN 'unknown'"
        " ELSE 'restore' END"
    )
    rollbacks = (
        deduplicate_changes(changes_to_undo)
        .groupBy("customer_id")
        .agg(
            F.min("change_id").alias("first_change_id"),
            F.min_by(action, "change_id").alias("repair"),
            F.min_by(
                F.when(action == "restore", F.struct(value_columns)), "change_id"
            ).alias("image"),
            F.count_if(is_state_change()).alias("changes_undone"),
        )
        .select("customer_id", "first_change_id", "repair", "image.*", "changes_undone")
    )
    return write_table("customer_repairs", rollbacks, output).select(
        "customer_id",
        "first_change_id",
        "repair",
        "last_name",
        "sales_person",
        "email_address",
        "phone",
        "modified_date",
        "changes_undone",
    )


def join_version_as_of(
    df: DataFrame,
    time_column: str,
    feed: DataFrame,
    key: str,
    columns: Sequence[str],
    row_key: str,
) -> DataFrame:
    """As-of join: add `version`, the `columns` of the key's last change at or before `time_column`.

    Changes and lookup timestamps are unioned into one timeline per key, so cost scales with the
    sum of their row counts rather than the product. Timestamp ties go to the highest `change_id`.
    """
    versions = latest_changes(feed, [key, "changed_at"]).select(
        key,
        period_index("changed_at", MICROSECOND).alias("_tick"),
        F.lit(False).alias("_asked"),
        F.struct(*columns).alias("version"),
    )
    timestamped_df = df.withColumn("_tick", period_index(time_column, MICROSECOND))
    lookups = (
        timestamped_df.select(key, "_tick").distinct().withColumn("_asked", F.lit(True))
    )
    timeline = with_running(
        union_all([versions, lookups]),
        [key],
        ["_tick", "_asked"],
        _found=previous_non_null("version"),
    )
    matches = timeline.filter("_asked").selectExpr(key, "_tick", "_found AS version")
    return salted_join(timestamped_df, matches, [key, "_tick"], spread_by=row_key).drop(
        "_tick"
    )


def orders_with_customer_version(spark: SparkSession, source: str) -> DataFrame:
    """Join each new order to the customer version that was valid when the order was placed.

    `version_came_late` flags late-arriving versions, which a join at ingestion would have missed.
    """
    tables = load_tables(spark, source)
    inserts = tables["order_header_feed"].filter(F.col("op") == INSERT)
    orders = deduplicate_changes(
        inserts.select(
            "change_id", "sales_order_id", "customer_id", "order_date", "captured_at"
        )
    )
    version_columns = ("change_id", "op", "captured_at", "sales_person", "phone")
    versioned_orders = join_version_as_of(
        orders,
        "order_date",
        tables["customer_feed"],
        "customer_id",
        version_columns,
        "change_id",
    )
    profiles = tables["customer_profiles"].selectExpr(
        "customer_id", "struct(sales_person, phone) AS profile"
    )

    def build_as_of_expr(column: str) -> str:
        return (
            f"CASE WHEN version IS NULL THEN profile.{column}"
            f" WHEN version.op <> 'delete' THEN version.{column} END AS {column}"
        )

    joined = salted_join(
        versioned_orders,
        profiles,
        "customer_id",
        spread_by="change_id",
        keys_like=inserts,
    )
    return joined.selectExpr(
        "change_id",
        "sales_order_id",
        "customer_id",
        """CASE WHEN version IS NULL AND profile IS NULL THEN 'unknown'
                WHEN version.op = 'delete' THEN 'deleted'
                ELSE 'known' END AS customer_state""",
        build_as_of_expr("sales_person"),
        build_as_of_expr("phone"),
        "version.change_id AS version_change_id",
        "(version.captured_at > captured_at) IS TRUE AS version_came_late",
    )
