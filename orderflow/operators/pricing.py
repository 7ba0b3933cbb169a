"""Calculate line amounts, order subtotals, tax and freight."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.money import (
    FREIGHT_RATE,
    TAX_RATE,
    apply_rate,
    line_amount,
    zero_if_null,
)
from orderflow.schema import MONEY


def with_line_amounts(details: DataFrame) -> DataFrame:
    """Add `gross_amount`, `discount_amount` and the net `line_amount` to each line."""
    gross = F.col("order_qty") * F.col("unit_price")
    return details.withColumns(
        {
            "gross_amount": gross.cast(MONEY),
            "discount_amount": (gross - line_amount()).cast(MONEY),
            "line_amount": line_amount().cast(MONEY),
        }
    )


def order_subtotals(details: DataFrame) -> DataFrame:
    """Aggregate lines by order into `line_count` and `line_total`, the sum of rounded amounts."""
    return details.groupBy("sales_order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_amount()).alias("line_total")
    )


def with_line_totals(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Add `line_count` and `line_total` to every header, defaulting to 0 for orders without lines.

    Lines are aggregated before the join, so an order of any size joins as one row.
    """
    return headers.join(order_subtotals(details), "sales_order_id", "left").withColumns(
        {
            "line_count": F.coalesce("line_count", F.lit(0)),
            "line_total": zero_if_null("line_total"),
        }
    )


def order_charges(
    orders: DataFrame,
    tax_rate: Decimal = TAX_RATE,
    freight_rate: Decimal = FREIGHT_RATE,
) -> DataFrame:
    """Calculate `tax_amt` and `freight` from `sub_total`, each rounded to cents."""
    return orders.withColumns(
        {
            "tax_amt": apply_rate("sub_total", tax_rate),
            "freight": apply_rate("sub_total", freight_rate),
        }
    )


def order_prices(
    details: DataFrame,
    tax_rate: Decimal = TAX_RATE,
    freight_rate: Decimal = FREIGHT_RATE,
) -> DataFrame:
    """Calculate `line_count`, `sub_total`, `tax_amt` and `freight` for each order with lines."""
    subtotals = order_subtotals(details).withColumn(
        "sub_total", F.col("line_total").cast(MONEY)
    )
    return order_charges(subtotals.drop("line_total"), tax_rate, freight_rate)
