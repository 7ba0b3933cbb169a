"""The sales fact table: one denormalized row per order line."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import line_amount
from orderflow.functions.times import day_of, moment, month_of
from orderflow.operators.mutate import delete_by_keys
from orderflow.operators.skew import salted_join
from orderflow.schema import PRIMARY_KEYS, MONEY
from orderflow.session import run_in_parallel
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_tables


def sales_fact(tables: Tables, headers: DataFrame) -> DataFrame:
    """Build the fact rows for `headers`. An unmatched customer, address or product yields nulls.

    Customers and addresses are joined to the headers first, as there are fewer headers than lines.
    """
    salespeople = tables["customer_profiles"].select("customer_id", "sales_person")
    ship_addresses = tables["addresses"].selectExpr(
        "address_id AS ship_to_address_id",
        "city AS ship_city",
        "country_region AS ship_country",
    )
    enrich_orders = partial(salted_join, spread_by="sales_order_id", keys_like=headers)
    orders = enrich_orders(
        enrich_orders(headers, salespeople, "customer_id"),
        ship_addresses,
        "ship_to_address_id",
    )
    products = tables["products"]
    categories = tables["product_categories"]
    products = salted_join(
        products, categories, "product_category_id", spread_by="product_id"
    )
    details = tables["order_details"]
    enrich_lines = partial(
        salted_join, spread_by="sales_order_detail_id", keys_like=details
    )
    lines = enrich_lines(details, orders, "sales_order_id", "inner")
    return enrich_lines(lines, products, "product_id").select(
        "sales_order_detail_id",
        "sales_order_id",
        day_of("order_date").alias("order_day"),
        "status",
        "customer_id",
        "sales_person",
        "product_id",
        "product_name",
        "category_name",
        "ship_city",
        "ship_country",
        "order_qty",
        line_amount().cast(MONEY).alias("line_amount"),
        month_of("order_date").alias("order_month"),
    )


def build_sales_fact(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    month: date | None = None
) -> DataFrame:
    """Load the sales fact partitioned by order month; lines without a header are quarantined.

    With `month`, only that partition is overwritten and the others are left untouched.
    """
    tables = load_tables(spark, source)
    staged = StagedVersion(spark, output)
    headers = tables["order_headers"]
    if month is None:
        write_fact = partial(
            staged.replace, "sales_fact", sales_fact(tables, headers), "order_month"
        )
    else:
        start = datetime(month.year, month.month, 1)
        end = (start + timedelta(days=31)).replace(day=1)
        order_date = F.col("order_date")
        fact_rows = sales_fact(
            tables,
            headers.filter((order_date >= moment(start)) & (order_date < moment(end))),
        )
        write_fact = partial(
            staged.replace_partition,
            "sales_fact",
            fact_rows,
            "order_month",
            start.date(),
        )
    details = tables["order_details"]
    orphan_lines = delete_by_keys(
        details, headers, "sales_order_id", PRIMARY_KEYS["order_details"]
    )
    run_in_parallel(
        spark,
        [write_fact, partial(staged.replace, "quarantined_lines", orphan_lines.table)],
    )
    return staged.publish()["sales_fact"].drop("order_month")
