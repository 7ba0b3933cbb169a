"""Exploratory checks and summaries for a directory of tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME
from orderflow.functions.rows import row_identifier_columns
from orderflow.functions.times import moment
from orderflow.operators.changes import union_all
from orderflow.operators.counts import conditional_counts, distinct_values, table_counts
from orderflow.operators.eligibility import (
    has_valid_shipment,
    is_pending,
    is_sellable,
    is_shipped,
)
from orderflow.operators.pricing import order_charges, order_subtotals
from orderflow.schema import PRIMARY_KEYS, TABLE_SCHEMAS
from orderflow.session import run_in_parallel
from orderflow.sources.tables import load_tables


def check_tables(spark: SparkSession, source: str) -> DataFrame:
    """Validate the seven tables against their schemas and count their rows and distinct keys."""
    tables = load_tables(spark, source, verify=True)
    run_in_parallel(spark, [partial(tables.schema, name) for name in TABLE_SCHEMAS])
    return union_all(
        [
            tables[name].selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"count(DISTINCT {', '.join(key_columns)}) AS distinct_keys",
            )
            for name, key_columns in PRIMARY_KEYS.items()
        ]
    )


def count_all_tables(spark: SparkSession, source: str) -> DataFrame:
    """Return a single row with the row count of every table and feed in `source`."""
    tables = load_tables(spark, source)
    return table_counts({name: tables[name] for name in tables.layouts})


def count_order_states(
    spark: SparkSession, source: str, *, at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count pending, overdue and shipped orders, and those with invalid ship dates, in one pass."""
    conditions = {
        "pending": is_pending(),
        "overdue": is_pending() & (F.col("due_date") < moment(at)),
        "shipped": is_shipped(),
        "wrongly_dated": is_shipped() & ~has_valid_shipment(),
    }
    return conditional_counts(load_tables(spark, source)["order_headers"], conditions)


def list_eligible_rows(spark: SparkSession, source: str) -> DataFrame:
    """List the rows eligible for the mutation jobs.

    These are pending orders, sellable products and customers with a salesperson.
    """
    tables = load_tables(spark, source)
    filters = {
        "order_headers": is_pending(),
        "products": is_sellable(),
        "customer_profiles": F.isnotnull("sales_person"),
    }
    return union_all(
        [
            tables[name].filter(filters[name]).select(row_identifier_columns(name))
            for name in filters
        ]
    )


def distinct_cities(spark: SparkSession, source: str) -> DataFrame:
    """List distinct cities with the number of spelling variants and addresses for each."""
    return distinct_values(load_tables(spark, source)["addresses"], "city")


def sum_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the line count and subtotal per order id, including ids that have no header."""
    return order_subtotals(load_tables(spark, source)["order_details"])


def charges_on_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Calculate tax and freight from each header's stored subtotal."""
    headers = load_tables(spark, source)["order_headers"]
    return order_charges(headers.select("sales_order_id", "sub_total"))
