"""Row eligibility filters for jobs. All predicates are pushed down to the Parquet scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.skew import salted_join
from orderflow.schema import PENDING, SHIPPED


def is_pending() -> Column:
    """Match pending orders, which can still be shipped or cancelled."""
    return F.expr(f"status = {PENDING}")


def is_shipped() -> Column:
    """Match orders with shipped status, regardless of `ship_date`."""
    return F.expr(f"status = {SHIPPED}")


def has_valid_shipment() -> Column:
    """Match shipped orders with a non-null `ship_date` on or after `order_date`."""
    return F.expr(
        f"status = {SHIPPED} AND ship_date IS NOT NULL AND ship_date >= order_date"
    )


def is_sellable() -> Column:
    """Match products with a positive `list_price`."""
    return F.expr("list_price > 0")


def valid_address_links(links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the (`customer_id`, `address_id`) pairs that reference an existing address."""
    pairs = links.select("customer_id", "address_id")
    address_ids = addresses.select("address_id")
    return salted_join(
        pairs, address_ids, "address_id", "semi", spread_by="customer_id"
    )
