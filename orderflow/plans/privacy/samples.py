"""Reproducible samples of individual tables."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.operators.eligibility import is_pending
from orderflow.operators.sampling import sample_n, sample_percent
from orderflow.sources.tables import load_tables


def sample_pending_orders(
    spark: SparkSession, source: str, *, percent: float = 10.0, seed: int = SEED
) -> DataFrame:
    """Return a Bernoulli sample of pending orders, each included with a `percent`% probability."""
    headers = load_tables(spark, source)["order_headers"]
    sample = sample_percent(
        headers, Draws(seed, "sales_order_id"), percent, where=is_pending()
    )
    return sample.select("sales_order_id", "customer_id", "order_date", "status")


def sample_customers(
    spark: SparkSession,
    source: str,
    *,
    percent: float = 20.0,
    size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly `size` customers, defaulting to `percent`% of the table, rounded up."""
    customers = load_tables(spark, source)["customer_profiles"]
    if size is None:
        size = ceil(customers.count() * Fraction(str(percent)) / 100)
    sample = sample_n(customers, Draws(seed, "customer_id"), size)
    return sample.select("customer_id", "last_name", "email_address")
