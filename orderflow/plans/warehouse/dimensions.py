"""The customer and category dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import (
    normalize_email,
    extract_digits,
    collation_key,
    null_if_empty,
)
from orderflow.functions.times import MICROSECOND, period_index
from orderflow.operators.generate import MAIN_OFFICE
from orderflow.operators.hierarchy import resolve_root_paths
from orderflow.operators.skew import salted_join
from orderflow.sources.publish import write_table
from orderflow.sources.tables import Tables, load_tables


def build_customer_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load one cleaned row per customer, with a main address and order counts but no passwords.

    The main address is chosen by preferring main offices, then the most recently modified link.
    """
    tables = load_tables(spark, source)
    addresses = tables["addresses"].select("address_id", "city", "postal_code")
    links = salted_join(
        tables["customer_addresses"],
        addresses,
        "address_id",
        "inner",
        spread_by="customer_id",
    )
    address_sort_key = F.struct(
        collation_key("address_type") != MAIN_OFFICE.lower(),
        -period_index("modified_date", MICROSECOND),
        *addresses.columns,
    )
    address_summary = links.groupBy("customer_id").agg(
        F.count("*").alias("address_count"), F.min(address_sort_key).alias("main")
    )
    order_summary = (
        tables["order_headers"]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dimension = (
        tables["customer_profiles"]
        .join(address_summary, "customer_id", "left")
        .join(order_summary, "customer_id", "left")
        .select(
            "customer_id",
            normalize_email("email_address").alias("email"),
            null_if_empty(extract_digits("phone")).alias("phone_digits"),
            F.coalesce("address_count", F.lit(0)).alias("address_count"),
            F.col("main.address_id").alias("main_address_id"),
            "main.city",
            "main.postal_code",
            F.coalesce("order_count", F.lit(0)).alias("order_count"),
            "first_order_date",
            "last_order_date",
        )
    )
    return write_table("customer_dimension", dimension, output)


def get_category_nodes(tables: Tables) -> DataFrame:
    """Return categories with the `node`, `parent` and `name` columns hierarchy operators expect."""
    return tables["product_categories"].selectExpr(
        "product_category_id AS node",
        "parent_product_category_id AS parent",
        "category_name AS name",
    )


def category_paths(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the category tree to root, depth and path, flagging cycles and missing parents."""
    paths = resolve_root_paths(get_category_nodes(load_tables(spark, source)))
    return paths.toDF(
        "product_category_id", "tree_state", "root_id", "depth", "category_path"
    )
