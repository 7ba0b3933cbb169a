"""Exact decimal arithmetic for monetary amounts, with half-up rounding (ties away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.schema import MONEY, MONEY_TOTAL

# Rates applied to an order's subtotal.
TAX_RATE = Decimal("0.08")
FREIGHT_RATE = Decimal("0.025")


def line_amount(line: Column | None = None) -> Column:
    """Return the discounted amount of an order line, rounded once to four decimal places.

    Fields are read from the `line` struct if provided, otherwise from the current row.
    """
    field = F.col if line is None else line.getField
    return F.round(
        field("order_qty") * field("unit_price") * (1 - field("unit_price_discount")), 4
    )


def apply_rate(amount: str, rate: Decimal | str | float) -> Column:
    """Multiply a monetary column by `rate` and round to cents."""
    return F.round(F.col(amount).cast(MONEY) * F.lit(Decimal(str(rate))), 2).cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `MONEY_TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum `amount` across rows, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount))
