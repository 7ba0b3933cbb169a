"""Skew-tolerant joins from order lines to their headers and products."""

from pyspark.sql import DataFrame

from orderflow.operators.skew import salted_join


def with_header(
    lines: DataFrame, headers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Inner join order lines to `headers` on `sales_order_id`.

    If `lines` is the result of another join, pass the stored lines table as `keys_like` so that
    hot key detection does not recompute that join.
    """
    join_key = "sales_order_id"
    spread_by = "sales_order_detail_id"
    return salted_join(
        lines, headers, join_key, "inner", spread_by=spread_by, keys_like=keys_like
    )


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join order lines to `products` on `product_id`."""
    return salted_join(
        lines, products, "product_id", "inner", spread_by="sales_order_detail_id"
    )


def with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines whose product has a category, with its `product_category_id`."""
    return with_product(
        lines, products.select("product_id", "product_category_id").dropna()
    )
