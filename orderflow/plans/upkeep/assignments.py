"""Random assignment of salespeople and delivery addresses."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.operators.counts import distinct_values
from orderflow.operators.eligibility import valid_address_links
from orderflow.operators.picks import (
    assign_random_fk,
    build_grouped_pool,
    pick_with_fallback,
    pool_of,
)
from orderflow.plans.activity.customers import salesperson_pool
from orderflow.sources.tables import load_tables


def distinct_salespeople(spark: SparkSession, source: str) -> DataFrame:
    """List the salespeople, ignoring case and trailing spaces, and count their customers."""
    customers = load_tables(spark, source)["customer_profiles"]
    return distinct_values(customers, "sales_person").withColumnRenamed(
        "row_count", "customers"
    )


def assign_salespeople(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Assign an existing salesperson, chosen uniformly at random, to each customer without one."""
    customers = load_tables(spark, source)["customer_profiles"]
    assignments = customers.selectExpr("customer_id", "sales_person AS current")
    pool = salesperson_pool(customers)
    return assign_random_fk(
        assignments, Draws(seed, "customer_id"), "sales_person", pool
    ).selectExpr(
        "customer_id",
        "current IS NULL AND sales_person IS NOT NULL AS assigned",
        "coalesce(current, sales_person) AS sales_person",
    )


def assign_order_addresses(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Randomly assign each order one of its customer's addresses, falling back to any address."""
    tables = load_tables(spark, source)
    links = valid_address_links(tables["customer_addresses"], tables["addresses"])
    per_customer_pool = build_grouped_pool(links, "customer_id", "address_id")
    fallback_pool = pool_of(tables["addresses"].select("address_id"), "address_id")
    orders = tables["order_headers"].select("sales_order_id", "customer_id")
    assignments = pick_with_fallback(
        orders,
        Draws(seed, "sales_order_id"),
        "address_id",
        per_customer_pool,
        fallback_pool,
    )
    return assignments.select(
        "sales_order_id", "customer_id", "picked_from", "address_id"
    )
