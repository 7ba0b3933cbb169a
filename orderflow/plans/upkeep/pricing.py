"""Compute line amounts and totals for stored orders."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME
from orderflow.functions.money import FREIGHT_RATE, TAX_RATE
from orderflow.operators.mutate import update_from
from orderflow.operators.pricing import order_prices, with_line_amounts
from orderflow.plans.activity.calls import Call, JobResult, commit
from orderflow.sources.tables import load_tables

_AMOUNT_COLUMNS = ("sub_total", "tax_amt", "freight")


def line_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact gross, discount and net amount of every order line."""
    return with_line_amounts(load_tables(spark, source)["order_details"]).select(
        "sales_order_detail_id",
        "sales_order_id",
        "gross_amount",
        "discount_amount",
        "line_amount",
    )


def price_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tax_rate: Decimal = TAX_RATE,
    freight_rate: Decimal = FREIGHT_RATE,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Recompute and update every header's subtotal, tax and freight from its lines.

    A header without lines gets zeros. Returns the stored amounts with each order's line count.
    """
    tables = load_tables(spark, source, verify=True)
    headers = tables["order_headers"]
    key = ["sales_order_id"]
    prices = order_prices(tables["order_details"], tax_rate, freight_rate)
    change = update_from(
        headers,
        prices,
        key,
        _AMOUNT_COLUMNS,
        at,
        otherwise=F.lit(0),
        carry=["line_count"],
        in_bulk=True,
    )
    call = Call.following(tables, "price_orders", at)
    commit(tables, output, call, JobResult({"order_headers": change}))
    return change.extended.fillna({"line_count": 0}).select(
        *key, "revision_number", "line_count", *_AMOUNT_COLUMNS, "modified_date"
    )
