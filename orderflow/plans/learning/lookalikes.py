"""Generate synthetic orders that follow the distribution of real orders.

The model consists of four frequency tables, sampled in sequence to preserve the important
correlations without copying any real order:

    timing      order hour
    buyers      customer, channel and product category
    baskets     first line and line count, conditioned on the category
    companions  each additional line, conditioned on the first line's product
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.functions.times import HOUR, MILLISECOND, period_start, period_index
from orderflow.operators.changes import conform_to_schema
from orderflow.operators.eligibility import is_sellable, valid_address_links
from orderflow.operators.generate import (
    generate_rows,
    repeat_rows,
    with_order_codes,
    with_order_defaults,
)
from orderflow.operators.lines import with_header, with_product
from orderflow.operators.mutate import filter_by_keys
from orderflow.operators.picks import (
    build_grouped_pool,
    pick_from_group,
    pick_weighted,
    weighted_pool_of,
)
from orderflow.operators.pricing import order_prices
from orderflow.operators.running import sum_before, with_running
from orderflow.plans.activity.calls import high_water_marks
from orderflow.schema import PRIMARY_KEYS, TABLE_SCHEMAS
from orderflow.session import run_in_parallel, materialize, materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_tables

_LINE_COLUMNS = ("product_id", "order_qty", "unit_price_discount")

# Previously sampled columns that each frequency table is conditioned on.
_CONDITIONING_COLUMNS = {
    "timing": [],
    "buyers": [],
    "baskets": ["category"],
    "companions": ["lead"],
}


def learn_order_shapes(tables: Tables) -> tuple[dict[str, DataFrame], int]:
    """Return the frequency tables and the number of orders used to build them.

    Uses only data that is valid for a new order: known customers, sellable products and lines with
    a valid quantity and discount.
    """
    products = (
        tables["products"]
        .filter(is_sellable())
        .selectExpr(
            "product_id", "coalesce(string(product_category_id), 'none') AS category"
        )
    )
    valid_lines = tables["order_details"].filter(
        "order_qty > 0 AND unit_price_discount BETWEEN 0 AND 1"
    )
    lines = with_product(valid_lines, products)
    first_line = F.min(
        F.struct("sales_order_detail_id", "category", *_LINE_COLUMNS)
    ).alias("first")
    baskets = lines.groupBy("sales_order_id").agg(
        first_line, F.count("*").alias("line_count")
    )
    headers = filter_by_keys(
        tables["order_headers"],
        tables["customer_profiles"],
        "customer_id",
        PRIMARY_KEYS["order_headers"],
    )
    hour = period_index("order_date", HOUR).alias("hour")
    buyer_columns = ("customer_id", "online_order_flag", "ship_method")
    orders, metrics = materialize_with_metrics(
        headers.join(baskets, "sales_order_id").select(
            "sales_order_id", hour, *buyer_columns, "first.*", "line_count"
        ),
        orders=F.count("*"),
    )
    first_products = orders.selectExpr(
        "sales_order_id", "sales_order_detail_id AS first_id", "product_id AS lead"
    )
    additional_lines = with_header(lines, first_products).filter(
        "sales_order_detail_id <> first_id"
    )

    def count_frequencies(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy(*columns).agg(F.count("*").alias("weight"))

    distributions = {
        "timing": count_frequencies(orders, "hour"),
        "buyers": count_frequencies(orders, *buyer_columns, "category"),
        "baskets": count_frequencies(orders, "category", *_LINE_COLUMNS, "line_count"),
        "companions": count_frequencies(additional_lines, "lead", *_LINE_COLUMNS),
    }
    return distributions, metrics["orders"]


def generate_synthetic_orders(
    distributions: Mapping[str, DataFrame],
    tables: Tables,
    count: int,
    seed: int,
    max_ids: Mapping[str, int],
) -> dict[str, DataFrame]:
    """Sample `count` pending orders from `distributions`, at list prices and with IDs above `max_ids`."""
    pool_tasks = [
        partial(weighted_pool_of, distributions[name], columns)
        for name, columns in _CONDITIONING_COLUMNS.items()
    ]
    timing_pool, buyer_pool, basket_pool, companion_pool = run_in_parallel(
        tables.spark, pool_tasks
    )
    draws = Draws(seed, "position")
    offset_in_hour = F.lit(MILLISECOND) * draws.below("moment", HOUR // MILLISECOND)
    orders = materialize(
        generate_rows(tables.spark, count)
        .transform(pick_weighted, draws, "timing", timing_pool)
        .transform(pick_weighted, draws, "buyer", buyer_pool)
        .transform(pick_weighted, draws, "basket", basket_pool)
        .withColumn("order_date", period_start("hour", HOUR) + offset_in_hour)
        .withColumn(
            "sales_order_id", F.col("position") + (max_ids["order_headers"] + 1)
        )
    )

    order_columns = ("position", "sales_order_id", "order_date", "earlier_lines")
    first_lines = with_running(
        orders, [], ["position"], earlier_lines=sum_before("line_count")
    )
    first_products = first_lines.selectExpr(
        *order_columns, "line_count", "product_id AS lead"
    )
    additional_lines = repeat_rows(
        first_products, F.col("line_count") - 1, "line_no"
    ).transform(pick_weighted, draws.within("line_no"), "companion", companion_pool)
    line_id = F.expr("coalesce(earlier_lines, 0) + line_no") + (
        max_ids["order_details"] + 1
    )
    lines = (
        first_lines.selectExpr(*order_columns, *_LINE_COLUMNS, "0L AS line_no")
        .union(additional_lines.select(*order_columns, *_LINE_COLUMNS, "line_no"))
        .withColumns(
            {"sales_order_detail_id": line_id, "modified_date": F.col("order_date")}
        )
    )
    prices = tables["products"].selectExpr("product_id", "list_price AS unit_price")
    details = materialize(
        conform_to_schema(with_product(lines, prices), TABLE_SCHEMAS["order_details"])
    )

    address_links = valid_address_links(
        tables["customer_addresses"], tables["addresses"]
    )
    headers = (
        pick_from_group(
            orders,
            draws,
            "address",
            build_grouped_pool(address_links, "customer_id", "address_id"),
        )
        .withColumnRenamed("address_id", "ship_to_address_id")
        .transform(with_order_codes, draws)
        .transform(with_order_defaults)
        .join(order_prices(details), "sales_order_id")
    )
    return {
        "order_headers": conform_to_schema(headers, TABLE_SCHEMAS["order_headers"]),
        "order_details": details,
    }


def synthesize_lookalike_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Fit distributions to the source orders and generate `count` synthetic orders.

    `count` defaults to the number of training orders. The model and the new headers and lines are
    published to `output`, with IDs continuing from the source. Orders for customers without an
    address have a null address. Returns the new lines joined to their headers.
    """
    tables = load_tables(spark, source)
    staged = StagedVersion(spark, output)
    (distributions, train_count), max_ids = run_in_parallel(
        spark,
        [
            partial(learn_order_shapes, tables),
            partial(high_water_marks, tables, "order_headers", "order_details"),
        ],
    )
    if count and not train_count:
        raise ValueError("there are no sound orders to learn from")
    staged.replace_all({f"shape_{name}": df for name, df in distributions.items()})
    staged_distributions = {name: staged[f"shape_{name}"] for name in distributions}
    count = train_count if count is None else count
    staged.replace_all(
        generate_synthetic_orders(staged_distributions, tables, count, seed, max_ids)
    )
    published = staged.publish()
    return with_header(published["order_details"], published["order_headers"]).select(
        "sales_order_detail_id",
        "sales_order_id",
        "customer_id",
        "ship_to_address_id",
        "order_date",
        "online_order_flag",
        "ship_method",
        "sub_total",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
    )
