"""Random samples for manual spot checks."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.operators.picks import build_grouped_pool, pick_from_group
from orderflow.operators.sampling import sample_n, sample_percent
from orderflow.sources.tables import load_tables


def sample_order_lines(
    spark: SparkSession, source: str, *, percent: float = 10.0, seed: int = SEED
) -> DataFrame:
    """Return all lines for a random sample of orders, without reading the headers."""
    details = load_tables(spark, source)["order_details"]
    return sample_percent(details, Draws(seed, "sales_order_id"), percent)


def hold_out_orders(
    spark: SparkSession, source: str, *, one_in: int = 4, seed: int = SEED
) -> DataFrame:
    """Sample exactly one in `one_in` orders, rounded down, for example as a holdout set."""
    headers = load_tables(spark, source)["order_headers"]
    return sample_n(headers, Draws(seed, "sales_order_id"), headers.count() // one_in)


def pick_order_per_customer(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Pick one random order per customer, or null for customers with no orders."""
    tables = load_tables(spark, source)
    orders = tables["order_headers"].select("customer_id", "sales_order_id")
    pool = build_grouped_pool(orders, "customer_id", "sales_order_id")
    customers = tables["customer_profiles"].select("customer_id")
    return pick_from_group(customers, Draws(seed, "customer_id"), "order", pool)
