"""PII masking jobs that preserve keys, so all joins still work.

These jobs publish only the masked tables. No other source data is copied to the output.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.draws import Draws
from orderflow.functions.synthetic import hmac_bits, phone_number
from orderflow.functions.text import extract_digits
from orderflow.functions.times import moment
from orderflow.operators.generate import (
    generate_addresses,
    with_credentials,
    with_order_codes,
    with_person_profile,
    with_phone,
)
from orderflow.sources.publish import write_table, write_tables
from orderflow.sources.tables import load_tables

MASK_SECRET_SETTING = "spark.orderflow.maskSecret"


def mask_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Replace customer PII columns with synthetic values that are independent of the originals.

    Only the id and the salesperson are read. Undeclared columns may contain PII and are dropped.
    """
    draws = Draws(seed, "customer_id")
    masked = (
        with_person_profile(load_tables(spark, source)["customer_profiles"], draws)
        .transform(with_phone, draws)
        .transform(with_credentials, draws)
        .withColumn("modified_date", moment(at))
    )
    return write_table("customer_profiles", masked, output)


def mask_addresses(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Replace every address with a synthetic one, preserving its id."""
    masked = generate_addresses(
        load_tables(spark, source)["addresses"], Draws(seed, "address_id")
    )
    return write_table(
        "addresses", masked.withColumn("modified_date", moment(at)), output
    )


def mask_order_codes(
    spark: SparkSession, source: str, output: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Mask every order's purchase order number, account number and card approval code."""
    headers = load_tables(spark, source)["order_headers"]
    masked = with_order_codes(headers, Draws(seed, "sales_order_id"))
    return write_table("order_headers", masked, output).select(
        "sales_order_id",
        "customer_id",
        "purchase_order_number",
        "account_number",
        "credit_card_approval_code",
    )


def with_masked_phone(df: DataFrame, secret: str) -> DataFrame:
    """Mask `phone` using an HMAC of its digits, so equal numbers match without a lookup table."""
    hashed = df.withColumn("phone", hmac_bits(extract_digits("phone"), secret))
    return hashed.withColumn("phone", phone_number(F.col("phone")))


def mask_feed_phones(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Mask phones consistently in the customer table and its feed, so the feed stays replayable.

    The HMAC key is `secret`, falling back to the `spark.orderflow.maskSecret` setting. Raises
    `ValueError` if neither is set. Anyone who knows the key or can see this job's query plan (for
    example in an event log) can test a guessed number against a masked value. Returns the masked
    phone of every row.
    """
    secret = secret or spark.conf.get(MASK_SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"masking needs a secret: set {MASK_SECRET_SETTING}")
    tables = load_tables(spark, source)
    id_columns = {"customer_profiles": "customer_id", "customer_feed": "change_id"}
    masked = {name: with_masked_phone(tables[name], secret) for name in id_columns}
    published = write_tables(masked, output)
    profiles, feed = (
        published[name].selectExpr(
            f"'{name}' AS source_table",
            f"{id_column} AS row_id",
            "customer_id",
            "phone AS masked_phone",
        )
        for name, id_column in id_columns.items()
    )
    return profiles.union(feed.distinct())
