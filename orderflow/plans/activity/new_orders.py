"""Generate pending orders that reference valid customers, addresses and products."""

from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.draws import Draws, Seed
from orderflow.functions.times import moment
from orderflow.operators.eligibility import is_sellable, valid_address_links
from orderflow.operators.generate import (
    fan_out,
    generate_rows,
    with_choice,
    with_order_codes,
    with_order_defaults,
    with_uniform_int,
)
from orderflow.operators.mutate import insert_rows
from orderflow.operators.picks import (
    SMALL_DRAW_THRESHOLD,
    GroupedPool,
    CandidatePool,
    assign_random_fk,
    drawn_part,
    fallback_tag,
    build_grouped_pool,
    pick_with_fallback,
    pool_of,
)
from orderflow.operators.pricing import order_prices
from orderflow.operators.skew import is_small_input
from orderflow.plans.activity.calls import Call, JobResult, commit, high_water_marks
from orderflow.schema import PRIMARY_KEYS
from orderflow.session import run_in_parallel, materialize
from orderflow.sources.tables import Tables, load_tables

DEFAULT_ORDER_COUNT = 100

# Order generation settings: ship methods, maximum lines per order, maximum quantity per line, and
# the probability of each line discount.
SHIP_METHODS = (
    "CARGO TRANSPORT 5",
    "STANDARD SHIPPING",
    "EXPRESS DELIVERY",
    "OVERNIGHT",
)
MAX_LINES = 5
MAX_QUANTITY = 10
DISCOUNT_PROBABILITIES = {Decimal("0.00"): 0.8, Decimal("0.10"): 0.2}


def _build_candidate_pools(tables: Tables) -> list[CandidatePool]:
    """Build the customer, product and address pools.

    Raises ValueError if there are no customers or no sellable products.
    """
    sellable = tables["products"].filter(is_sellable())
    prices = sellable.selectExpr("product_id", "list_price AS unit_price")
    pool_tasks = [
        partial(
            pool_of, tables["customer_profiles"].select("customer_id"), "customer_id"
        ),
        partial(pool_of, prices, "product_id"),
        partial(pool_of, tables["addresses"].select("address_id"), "address_id"),
    ]
    customers, products, addresses = run_in_parallel(tables.spark, pool_tasks)
    if not customers.size:
        raise ValueError("orders need at least one customer")
    if not products.size:
        raise ValueError("orders need at least one product with a positive list price")
    return [customers, products, addresses]


def _build_customer_address_pool(links: DataFrame, addresses: DataFrame) -> GroupedPool:
    return build_grouped_pool(
        valid_address_links(links, addresses), "customer_id", "address_id"
    )


@dataclass(frozen=True)
class OrderPools:
    """Candidate pools for the foreign keys of a new order."""

    customers: CandidatePool
    products: CandidatePool
    addresses: CandidatePool
    own_addresses: GroupedPool

    @classmethod
    def of(cls, tables: Tables) -> "OrderPools":
        """Build indexed pools of all candidates."""
        customer_addresses = partial(
            _build_customer_address_pool,
            tables["customer_addresses"],
            tables["addresses"],
        )
        flat_pools, customer_addresses = run_in_parallel(
            tables.spark, [partial(_build_candidate_pools, tables), customer_addresses]
        )
        return cls(*flat_pools, customer_addresses)

    @classmethod
    def drawn_by(
        cls, tables: Tables, base_rows: DataFrame, draws: Draws
    ) -> "OrderPools":
        """Build pools pruned to the customers and addresses sampled by a small set of `base_rows`.

        The generated orders are the same as with the full pools.
        """
        customers, products, addresses = _build_candidate_pools(tables)
        customers, addresses = run_in_parallel(
            tables.spark,
            [
                partial(drawn_part, customers, base_rows, draws, "customer"),
                partial(
                    drawn_part, addresses, base_rows, draws, fallback_tag("address_id")
                ),
            ],
        )
        sampled_customers = F.broadcast(customers.rows)
        links = materialize(
            tables["customer_addresses"].join(sampled_customers, "customer_id", "semi")
        )
        linked_addresses = (
            tables["addresses"].select("address_id").join(links, "address_id", "semi")
        )
        return cls(
            customers,
            products,
            addresses,
            _build_customer_address_pool(links, materialize(linked_addresses)),
        )

    def materialized(self) -> "OrderPools":
        """Return a materialized copy of the pools for reuse across batches."""
        grouped_pool, flat_pools = self.own_addresses, (
            self.customers,
            self.products,
            self.addresses,
        )
        dfs = [
            grouped_pool.rows,
            grouped_pool.sizes,
            *(pool.rows for pool in flat_pools),
        ]
        rows, sizes, *flat_pool_dfs = run_in_parallel(
            grouped_pool.rows.sparkSession, [partial(materialize, df) for df in dfs]
        )
        flat_pools = [
            replace(pool, rows=df) for pool, df in zip(flat_pools, flat_pool_dfs)
        ]
        return OrderPools(*flat_pools, replace(grouped_pool, rows=rows, sizes=sizes))


def build_orders(
    base_rows: DataFrame, draws: Draws, pools: OrderPools, max_ids: dict[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Build priced order headers and their lines, one order per row of `base_rows`.

    Each row needs a zero-based `position`, an `order_date` and the key columns of `draws`. Orders
    get consecutive ids above the high-water marks in `max_ids`. Each order reserves `MAX_LINES`
    line ids, used or not, which avoids a running count of lines across orders.
    """
    orders = base_rows.withColumn(
        "sales_order_id", F.col("position") + (max_ids["order_headers"] + 1)
    )
    line_id = (
        F.col("position") * MAX_LINES + F.col("line_no") + max_ids["order_details"]
    )
    line_draws = draws.within("line_no")
    discounts, probabilities = zip(*DISCOUNT_PROBABILITIES.items())
    lines = (
        fan_out(orders, draws, 1, MAX_LINES)
        .transform(assign_random_fk, line_draws, "product", pools.products)
        .transform(with_uniform_int, line_draws, "order_qty", 1, MAX_QUANTITY)
        .transform(
            with_choice, line_draws, "unit_price_discount", discounts, probabilities
        )
        .withColumns(
            {"sales_order_detail_id": line_id, "modified_date": F.col("order_date")}
        )
    )
    headers = (
        assign_random_fk(orders, draws, "customer", pools.customers)
        .transform(
            pick_with_fallback,
            draws,
            "address_id",
            pools.own_addresses,
            pools.addresses,
        )
        .withColumnRenamed("address_id", "ship_to_address_id")
        .join(order_prices(lines), "sales_order_id")
        .transform(with_choice, draws, "ship_method", SHIP_METHODS)
        .transform(with_order_codes, draws)
        .transform(with_order_defaults)
    )
    return headers, lines


def advance_high_water_marks(
    max_ids: dict[str, int], order_count: int
) -> dict[str, int]:
    """Return the high-water marks after `build_orders` has generated `order_count` orders."""
    return {
        "order_headers": max_ids["order_headers"] + order_count,
        "order_details": max_ids["order_details"] + order_count * MAX_LINES,
    }


def add_orders(
    tables: Tables, seed: Seed, at: datetime, count: int = DEFAULT_ORDER_COUNT
) -> JobResult:
    """Plan the insertion of `count` orders with `at` as their order date."""
    base_rows = generate_rows(tables.spark, count).withColumn("order_date", moment(at))
    draws = Draws(seed, "position")
    build_pools = partial(OrderPools.of, tables)
    if count <= SMALL_DRAW_THRESHOLD and not is_small_input(
        tables["customer_profiles"]
    ):
        build_pools = partial(OrderPools.drawn_by, tables, base_rows, draws)
    get_max_ids = partial(high_water_marks, tables, "order_headers", "order_details")
    pools, max_ids = run_in_parallel(tables.spark, [build_pools, get_max_ids])
    headers, lines = build_orders(base_rows, draws, pools, max_ids)
    changes = {
        name: insert_rows(
            tables[name], df, serial=F.col(*PRIMARY_KEYS[name]) - (max_ids[name] + 1)
        )
        for name, df in (("order_headers", headers), ("order_details", lines))
    }
    return JobResult(changes, advance_high_water_marks(max_ids, count))


def generate_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int = DEFAULT_ORDER_COUNT,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Add pending orders for random customers, with priced lines and totals.

    Each order ships to one of its customer's addresses, falling back to any address if they have
    none, and has one to five lines at list price. Returns the new lines joined to their headers.
    """
    tables = load_tables(spark, source, verify=True)
    job_run = Call.following(tables, "generate_orders", at)
    _, feeds = commit(
        tables, output, job_run, add_orders(tables, job_run.seed(seed), at, count)
    )
    return (
        feeds["order_details"]
        .join(feeds["order_headers"], "sales_order_id")
        .select(
            "sales_order_detail_id",
            "sales_order_id",
            "customer_id",
            "ship_to_address_id",
            "bill_to_address_id",
            "ship_method",
            "status",
            "revision_number",
            "order_date",
            "due_date",
            "sub_total",
            "tax_amt",
            "freight",
            "product_id",
            "order_qty",
            "unit_price",
            "unit_price_discount",
        )
    )


def generate_orders_to_scale(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    orders_per_customer: float = 1.0,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Add a batch of orders proportional to the number of customers."""
    count = round(
        load_tables(spark, source)["customer_profiles"].count() * orders_per_customer
    )
    return generate_orders(spark, source, output, count=count, seed=seed, at=at)
