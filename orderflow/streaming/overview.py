"""Maintain one denormalized row per order from all four change streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.changes import is_state_change, union_all
from orderflow.operators.mutate import filter_by_keys
from orderflow.operators.pricing import with_line_totals
from orderflow.operators.skew import salted_join
from orderflow.operators.skipping import prune_by_key_ranges
from orderflow.schema import FEEDS, PRIMARY_KEYS, MONEY_TOTAL
from orderflow.session import run_in_parallel, materialize
from orderflow.sources.messages import parse_messages, to_typed_feed
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import follow_feed, replace_by_keys

# The stream replicates only the source columns that the overview needs.
_REPLICA_COLUMNS = {
    "order_headers": ["sales_order_id", "status", "customer_id", "ship_to_address_id"],
    "order_details": [
        "sales_order_detail_id",
        "sales_order_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
    ],
    "customer_profiles": ["customer_id", "last_name", "sales_person"],
    "addresses": ["address_id", "city"],
}
_ORDER_ID_COLUMN = "sales_order_id"


def order_overview(
    headers: DataFrame, lines: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Enrich each header with its customer's name and salesperson, ship-to city and line totals."""
    join = partial(salted_join, spread_by=_ORDER_ID_COLUMN, keys_like=headers)
    cities = addresses.selectExpr(
        "address_id AS ship_to_address_id", "city AS ship_city"
    )
    orders_with_customers = join(
        with_line_totals(headers, lines), customers, "customer_id"
    )
    return join(orders_with_customers, cities, "ship_to_address_id").select(
        _ORDER_ID_COLUMN,
        "status",
        "customer_id",
        "last_name",
        "sales_person",
        "ship_city",
        "line_count",
        F.col("line_total").cast(MONEY_TOTAL),
    )


def _update_overview(draft: StagedVersion, batch: DataFrame) -> None:
    """Patch the replicas, then recompute the orders affected by the applied changes."""
    batch, previous_lines = materialize(batch), draft["order_details"]

    def update_replica(table: str) -> DataFrame:
        changes = batch.filter(F.col("table_name") == table)
        return follow_feed(draft, table, changes, *PRIMARY_KEYS[table])

    def lookup_rows(table: str, keys: DataFrame, join_key: str) -> DataFrame:
        return filter_by_keys(
            prune_by_key_ranges(draft[table], keys, join_key),
            keys,
            join_key,
            PRIMARY_KEYS[table],
        )

    applied_changes = run_in_parallel(
        draft.spark, [partial(update_replica, table) for table in _REPLICA_COLUMNS]
    )
    headers, lines, customers, addresses = applied_changes
    (line_key,), ship_to_key = PRIMARY_KEYS["order_details"], "ship_to_address_id"
    affected_rows = [
        headers,
        lines,
        prune_by_key_ranges(previous_lines, lines, line_key).join(
            lines, line_key, "semi"
        ),
        lookup_rows("order_headers", customers, "customer_id"),
        lookup_rows(
            "order_headers",
            addresses.withColumnRenamed("address_id", ship_to_key),
            ship_to_key,
        ),
    ]
    affected_ids = materialize(
        union_all([rows.select(_ORDER_ID_COLUMN) for rows in affected_rows]).distinct()
    )
    headers_and_lines = [
        lookup_rows(table, affected_ids, _ORDER_ID_COLUMN)
        for table in ("order_headers", "order_details")
    ]
    rows = order_overview(
        *headers_and_lines, draft["customer_profiles"], draft["addresses"]
    )
    replace_by_keys(draft, "order_overview", rows, affected_ids, [_ORDER_ID_COLUMN])


def stream_order_overview(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a denormalized order table as orders, lines, customers and addresses change.

    An unmatched foreign key yields nulls until the referenced row arrives, so the streams can
    progress independently. Invalid address messages are skipped.
    """
    feeds = {table: intake.read(spark, source, feed) for feed, table in FEEDS.items()}
    messages = parse_messages(intake.read(spark, source, "address_messages"))
    feeds["addresses"] = to_typed_feed(messages, "addresses")
    tagged_feeds = [
        feeds[table].selectExpr(f"'{table}' AS table_name", "change_id", "op", *columns)
        for table, columns in _REPLICA_COLUMNS.items()
    ]

    def initialize(draft: StagedVersion) -> None:
        tables = load_tables(spark, source)
        for table, columns in _REPLICA_COLUMNS.items():
            draft.adopt(table, tables, columns)
        draft.replace(
            "order_overview",
            order_overview(*[draft[table] for table in _REPLICA_COLUMNS]),
        )

    stream = union_all(tagged_feeds).filter(is_state_change())
    return run_stream(stream, output, intake, initialize, _update_overview)[
        "order_overview"
    ]
