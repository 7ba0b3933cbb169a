"""Generate rows and populate their columns with synthetic data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import synthetic
from orderflow.functions.draws import Draws, Seed, derive_seed
from orderflow.functions.synthetic import AREA_CODES, VOCABULARY, Vocabulary
from orderflow.operators.skew import skew_split_count
from orderflow.schema import PENDING, TIME

# Defaults for new orders and customer-address links.
DAYS_UNTIL_DUE = 12
NEW_ORDER_COMMENT = "Simulated order"
MAIN_OFFICE = "Main Office"

_ROWS_PER_BLOCK = 10_000


def draw_count(min_count: int, max_count: int, seed: Seed) -> int:
    """Draw a row count uniformly from `min_count` to `max_count`, inclusive."""
    if min_count < 0:
        raise ValueError(f"cannot make {min_count} rows")
    if min_count > max_count:
        raise ValueError(
            f"the least count, {min_count}, is above the greatest, {max_count}"
        )
    return min_count + derive_seed(seed, "row_count") % (max_count - min_count + 1)


def generate_rows(
    spark: SparkSession, min_count: int, max_count: int | None = None, seed: Seed = 0
) -> DataFrame:
    """Generate `min_count` rows, or a random count up to `max_count`, with a 0-based `position`."""
    row_count = draw_count(
        min_count, min_count if max_count is None else max_count, seed
    )
    num_partitions = min(row_count // _ROWS_PER_BLOCK + 1, skew_split_count(spark))
    return spark.range(row_count, numPartitions=num_partitions).toDF("position")


def fan_out(
    parents: DataFrame, draws: Draws, low: int, high: int, name: str = "line_no"
) -> DataFrame:
    """Explode each parent into `low` to `high` child rows, numbered from 1 in column `name`."""
    child_count = draws.between(name, low, high).cast("int")
    return parents.withColumn(
        name, F.explode(F.when(child_count > 0, F.sequence(F.lit(1), child_count)))
    )


def repeat_rows(rows: DataFrame, num_copies: Column, name: str) -> DataFrame:
    """Replicate each row `num_copies` times, numbering the copies from 1 in column `name`.

    Copies are generated in blocks that are repartitioned across the cluster, so a single row can
    expand to billions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (
        rows.withColumn("_times", num_copies.cast("long"))
        .filter("_times > 0")
        .withColumn(
            "_first", F.expr(f"explode(sequence(1L, _times, {_ROWS_PER_BLOCK}L))")
        )
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {_ROWS_PER_BLOCK - 1}, _times)))"
    )
    repartitioned = blocks.repartition(num_partitions, *blocks.columns)
    return repartitioned.withColumn(name, copy_index).drop("_times", "_first")


def with_uniform_int(
    rows: DataFrame, draws: Draws, name: str, low: int, high: int
) -> DataFrame:
    """Set `name` to a uniform random integer from `low` to `high`, inclusive."""
    return rows.withColumn(name, draws.between(name, low, high))


def with_choice(
    rows: DataFrame,
    draws: Draws,
    name: str,
    values: Sequence,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Set `name` to one of `values`, sampled uniformly or in proportion to `weights`."""
    return rows.withColumn(name, draws.choice(name, values, weights))


def with_order_defaults(orders: DataFrame, due_days: int = DAYS_UNTIL_DUE) -> DataFrame:
    """Complete rows that have `order_date` and `ship_to_address_id` as new, pending orders.

    Columns that the rows already have are left alone.
    """
    defaults = {
        "revision_number": F.lit(0),
        "due_date": F.col("order_date") + timedelta(days=due_days),
        "ship_date": F.lit(None).cast(TIME),
        "status": F.lit(PENDING),
        "online_order_flag": F.lit(True),
        "bill_to_address_id": F.col("ship_to_address_id"),
        "order_comment": F.lit(NEW_ORDER_COMMENT),
        "modified_date": F.col("order_date"),
    }
    missing_cols = {
        name: value for name, value in defaults.items() if name not in orders.columns
    }
    return orders.withColumns(missing_cols)


def with_order_codes(orders: DataFrame, draws: Draws) -> DataFrame:
    """Set the purchase order number, account number and card approval code."""
    return orders.withColumns(synthetic.generate_order_codes(draws))


def with_phone(
    rows: DataFrame, draws: Draws, area_codes: Sequence[str] = AREA_CODES
) -> DataFrame:
    """Set `phone` to a synthetic number in one of `area_codes`."""
    return rows.withColumn(
        "phone", synthetic.phone_number(draws.bits("phone"), area_codes)
    )


def with_person_profile(
    rows: DataFrame, draws: Draws, vocab: Vocabulary = VOCABULARY
) -> DataFrame:
    """Set the name, title, company and email columns of a customer."""
    return rows.withColumns(synthetic.generate_person(draws, vocab))


def with_credentials(rows: DataFrame, draws: Draws) -> DataFrame:
    """Set placeholder values for `password_hash` and `password_salt`."""
    return rows.withColumns(synthetic.generate_credentials(draws))


def generate_addresses(
    rows: DataFrame, draws: Draws, vocab: Vocabulary = VOCABULARY
) -> DataFrame:
    """Add synthetic address columns with a consistent city, state and postal code."""
    return rows.withColumns(synthetic.address(draws, vocab))


def link_rows(pairs: DataFrame, address_type: str = MAIN_OFFICE) -> DataFrame:
    """Build `customer_addresses` rows from pairs of `customer_id` and `address_id`."""
    address_type_col = F.lit(address_type).alias("address_type")
    return pairs.select("customer_id", "address_id", address_type_col, "modified_date")
