"""Column-level masking with synthetic values, for when a table does not need full masking."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.operators.changes import conform_to_schema
from orderflow.operators.generate import (
    with_choice,
    with_credentials,
    with_order_codes,
    with_person_profile,
    with_phone,
    with_uniform_int,
)
from orderflow.plans.activity.new_orders import DISCOUNT_PROBABILITIES, MAX_QUANTITY
from orderflow.sources.tables import load_tables


def redraw_quantities(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Mask sales volumes by assigning a random quantity to every order line."""
    details = load_tables(spark, source)["order_details"]
    draws = Draws(seed, "sales_order_detail_id")
    return conform_to_schema(
        with_uniform_int(details, draws, "order_qty", 1, MAX_QUANTITY), details.schema
    )


def redraw_discounts(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Mask negotiated terms by assigning a random standard discount to every order line."""
    details = load_tables(spark, source)["order_details"]
    draws = Draws(seed, "sales_order_detail_id")
    discounts, probabilities = zip(*DISCOUNT_PROBABILITIES.items())
    masked = with_choice(
        details, draws, "unit_price_discount", discounts, probabilities
    )
    return conform_to_schema(masked, details.schema)


def redraw_phones(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Replace phone numbers with synthetic ones, so test systems do not call real customers."""
    return with_phone(
        load_tables(spark, source)["customer_profiles"], Draws(seed, "customer_id")
    )


def reset_credentials(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Replace every password hash and salt with a placeholder that no password matches."""
    customers = load_tables(spark, source)["customer_profiles"]
    return with_credentials(customers, Draws(seed, "customer_id"))


def mask_feed_names(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Mask names and emails in the customer feed with the same values as `mask_customers`."""
    feed = load_tables(spark, source)["customer_feed"]
    return with_person_profile(feed, Draws(seed, "customer_id"))


def mask_feed_order_codes(
    spark: SparkSession, source: str, *, seed: int = SEED
) -> DataFrame:
    """Mask order codes in the header feed with the same values as `mask_order_codes`."""
    feed = load_tables(spark, source)["order_header_feed"]
    return with_order_codes(feed, Draws(seed, "sales_order_id"))
