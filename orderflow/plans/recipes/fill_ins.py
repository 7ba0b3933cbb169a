"""Jobs that propose rows and values to backfill a test database. Nothing is written."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.draws import Draws
from orderflow.functions.times import moment
from orderflow.operators.changes import conform_to_schema
from orderflow.operators.eligibility import is_sellable, valid_address_links
from orderflow.operators.generate import (
    fan_out,
    generate_addresses,
    link_rows,
    with_order_defaults,
)
from orderflow.operators.mutate import append_with_keys, delete_by_keys
from orderflow.operators.picks import (
    assign_random_fk,
    build_grouped_pool,
    pick_with_fallback,
    pool_of,
)
from orderflow.operators.running import with_position
from orderflow.operators.skew import salted_join
from orderflow.plans.activity.calls import high_water_marks
from orderflow.plans.activity.new_orders import MAX_LINES
from orderflow.schema import PRIMARY_KEYS, TABLE_SCHEMAS
from orderflow.sources.tables import Tables, load_tables


def _find_unmatched_rows(
    tables: Tables, name: str, keys: DataFrame, on: str
) -> DataFrame:
    return delete_by_keys(tables[name], keys, on, PRIMARY_KEYS[name]).table


def allot_missing_address_ids(spark: SparkSession, source: str) -> DataFrame:
    """Allocate a new address id to each customer with no valid address, in `customer_id` order."""
    tables = load_tables(spark, source)
    links = valid_address_links(tables["customer_addresses"], tables["addresses"])
    customers_without_address = _find_unmatched_rows(
        tables, "customer_profiles", links, "customer_id"
    ).select("customer_id")
    indexed = with_position(customers_without_address, [], ["customer_id"])
    high_water_mark = high_water_marks(tables, "addresses")["addresses"]
    _, allocated_ids = append_with_keys(
        tables["addresses"], indexed, "address_id", high_water_mark
    )
    return allocated_ids.select("customer_id", "address_id")


def invent_missing_addresses(
    spark: SparkSession, source: str, *, seed: int = SEED, at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Generate synthetic `addresses` rows for the ids from `allot_missing_address_ids`."""
    allocated_ids = allot_missing_address_ids(spark, source).withColumn(
        "modified_date", moment(at)
    )
    return conform_to_schema(
        generate_addresses(allocated_ids, Draws(seed, "customer_id")),
        TABLE_SCHEMAS["addresses"],
    )


def link_missing_addresses(
    spark: SparkSession, source: str, *, at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build `customer_addresses` rows for the ids from `allot_missing_address_ids`."""
    allocated_ids = allot_missing_address_ids(spark, source)
    return link_rows(allocated_ids.withColumn("modified_date", moment(at)))


def adopt_orphan_orders(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Assign a random existing customer to each order that references a missing customer."""
    tables = load_tables(spark, source)
    customers = tables["customer_profiles"].select("customer_id")
    orphans = _find_unmatched_rows(tables, "order_headers", customers, "customer_id")
    orphans = orphans.selectExpr("sales_order_id", "customer_id AS missing_customer_id")
    pool = pool_of(customers, "customer_id")
    return assign_random_fk(orphans, Draws(seed, "sales_order_id"), "customer", pool)


def substitute_unsellable_products(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Pick a sellable substitute for each line with a retired or unpriced product.

    Prefers a product in the same category and falls back to any sellable product.
    """
    tables = load_tables(spark, source)
    category_column = "product_category_id"
    sellable = (
        tables["products"].filter(is_sellable()).select(category_column, "product_id")
    )
    unsellable_lines = _find_unmatched_rows(
        tables, "order_details", sellable, "product_id"
    )
    lines = salted_join(
        unsellable_lines,
        tables["products"],
        "product_id",
        spread_by=PRIMARY_KEYS["order_details"],
    )
    return pick_with_fallback(
        lines.selectExpr(
            "sales_order_detail_id", "product_id AS old_product_id", category_column
        ),
        Draws(seed, "sales_order_detail_id"),
        "product_id",
        build_grouped_pool(sellable.dropna(), category_column, "product_id"),
        pool_of(sellable.select("product_id"), "product_id"),
    ).select("sales_order_detail_id", "old_product_id", "picked_from", "product_id")


def stock_empty_orders(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Assign one to five random sellable products to each order that has no lines."""
    tables = load_tables(spark, source)
    draws = Draws(seed, "sales_order_id")
    empty_orders = _find_unmatched_rows(
        tables, "order_headers", tables["order_details"], "sales_order_id"
    )
    lines = fan_out(empty_orders.select("sales_order_id"), draws, 1, MAX_LINES)
    pool = pool_of(
        tables["products"].filter(is_sellable()).select("product_id"), "product_id"
    )
    return assign_random_fk(lines, draws.within("line_no"), "product", pool)


def draft_repeat_orders(
    spark: SparkSession, source: str, *, at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build a pending header per customer from their latest order's shipping address and method."""
    headers = load_tables(spark, source)["order_headers"]
    latest_order = F.max(
        F.struct("order_date", "sales_order_id", "ship_to_address_id", "ship_method")
    )
    draft_orders = (
        headers.groupBy("customer_id")
        .agg(latest_order.alias("last"))
        .select(
            "customer_id",
            "last.ship_to_address_id",
            "last.ship_method",
            moment(at).alias("order_date"),
        )
    )
    return with_order_defaults(draft_orders)
