"""Data quality audits for orders: totals, addresses, distributions and column profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.money import total
from orderflow.functions.times import month_of
from orderflow.operators.changes import union_all
from orderflow.operators.pricing import with_line_totals
from orderflow.operators.running import previous_non_null, with_running
from orderflow.operators.skew import salted_join
from orderflow.plans.activity.new_orders import (
    DISCOUNT_PROBABILITIES,
    MAX_LINES,
    MAX_QUANTITY,
)
from orderflow.schema import MONEY_TOTAL
from orderflow.sources.tables import load_tables

# Expected probability of each value in generated orders, per measure.
EXPECTED_DISTRIBUTIONS = {
    "lines": {n: 1 / MAX_LINES for n in range(1, MAX_LINES + 1)},
    "quantity": {n: 1 / MAX_QUANTITY for n in range(1, MAX_QUANTITY + 1)},
    "discount": DISCOUNT_PROBABILITIES,
}


def audit_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile stored header subtotals against the sum of their lines, by month."""
    tables = load_tables(spark, source)
    categories = {
        "without_lines": "line_count = 0",
        "matching": "sub_total = line_total",
        "unpriced": "sub_total = 0",
        "overstated": "sub_total > line_total",
        "understated": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(categories.values())
    )
    # Subtraction needs one extra digit of precision; without the cast Spark would reduce the scale.
    abs_diff = F.abs(F.col("sub_total") - F.col("line_total").cast("decimal(37, 4)"))
    return (
        with_line_totals(tables["order_headers"], tables["order_details"])
        .withColumn("class_no", F.expr(f"CASE {when_clauses} END"))
        .groupBy(month_of("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            *[
                F.count_if(F.col("class_no") == i).alias(name)
                for i, name in enumerate(categories)
            ],
            total("sub_total").alias("stored_total"),
            total("line_total").alias("computed_total"),
            F.max(abs_diff).cast(MONEY_TOTAL).alias("largest_gap"),
        )
    )


def audit_order_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose shipping address is not linked to their customer.

    `same_as_previous` flags a common bug in row-by-row order entry, where a customer without an
    address inherits the address of the previous order.
    """
    tables = load_tables(spark, source)
    address_column = "ship_to_address_id"
    headers = tables["order_headers"].select(
        "sales_order_id", "customer_id", address_column
    )
    links = tables["customer_addresses"].selectExpr(
        "customer_id", f"address_id AS {address_column}"
    )
    ordered = with_running(
        headers,
        [],
        ["sales_order_id"],
        before=previous_non_null(F.struct(address_column)),
    )
    flagged = salted_join(
        ordered.filter(F.isnotnull(address_column)),
        links,
        links.columns,
        "anti",
        spread_by="sales_order_id",
        keys_like=headers,
    )
    lookups = [
        (
            address_column,
            tables["addresses"].selectExpr(
                f"address_id AS {address_column}", "true AS is_known"
            ),
        ),
        (
            address_column,
            links.groupBy(address_column).agg(F.count("*").alias("links")),
        ),
        (
            "customer_id",
            links.selectExpr("customer_id", "true AS has_address").distinct(),
        ),
    ]
    for join_key, lookup in lookups:
        flagged = salted_join(
            flagged, lookup, join_key, spread_by="sales_order_id", keys_like=headers
        )
    return flagged.selectExpr(
        *headers.columns,
        """CASE WHEN is_known IS NULL THEN 'unknown_address'
                WHEN has_address IS NULL THEN 'customer_without_address'
                ELSE 'not_own_address' END AS reason""",
        f"before.{address_column} <=> {address_column} AS same_as_previous",
        "coalesce(links, 0) AS linked_customers",
    )


def check_order_distributions(spark: SparkSession, source: str) -> DataFrame:
    """Compute z-scores of observed vs. expected line count, quantity and discount frequencies."""
    tables = load_tables(spark, source)
    details = tables["order_details"]
    observations = {
        "lines": with_line_totals(tables["order_headers"], details).select(
            "line_count"
        ),
        "quantity": details.select("order_qty"),
        "discount": details.select("unit_price_discount"),
    }

    def assign_buckets(measure: str) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN {value} THEN '{value}'" for value in EXPECTED_DISTRIBUTIONS[measure]
        )
        return (
            observations[measure]
            .toDF("value")
            .selectExpr(
                f"'{measure}' AS measure_name",
                f"CASE value {when_clauses} ELSE 'other' END AS bucket_name",
                "true AS is_case",
            )
        )

    buckets_sql = ", ".join(
        f"('{measure}', '{bucket}', double({probability}))"
        for measure, probabilities in EXPECTED_DISTRIBUTIONS.items()
        for bucket, probability in {**probabilities, "other": "NULL"}.items()
    )
    buckets = spark.sql(
        f"VALUES {buckets_sql} AS buckets(measure_name, bucket_name, share)"
    )
    counts = (
        union_all([buckets, *map(assign_buckets, observations)])
        .groupBy("measure_name", "bucket_name")
        .agg(F.count("is_case").alias("observed"), F.max("share").alias("share"))
    )
    observed = F.col("observed")
    probability = F.col("share")
    valid_count = F.sum(F.when(probability.isNotNull(), observed)).over(
        Window.partitionBy("measure_name")
    )
    expected = probability * valid_count
    z_score = F.try_divide(observed - expected, F.sqrt(expected * (1 - probability)))
    return counts.withColumns(
        {
            "expected": expected,
            "z_score": F.when(F.abs(z_score) <= 1e-9, 0.0).otherwise(z_score),
        }
    ).drop("share")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's null count, distinct count, top value frequency and string lengths.

    All metrics are derived from a single scan and one count per column and value.
    """
    columns = df.columns
    is_string = f"array({', '.join(str(dtype == 'string') for _, dtype in df.dtypes)})[column_no]"
    exploded = F.posexplode(
        F.array([F.col(column_name).cast("string") for column_name in columns])
    )
    value_counts = (
        df.select(exploded.alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
    )
    column_indices = df.sparkSession.range(len(columns))
    zero_counts = column_indices.selectExpr("int(id) AS column_no", "0L AS count")
    agg_exprs = [
        "sum(count) AS row_count",
        "sum(count) FILTER (WHERE value IS NULL) AS null_count",
        "count(value) AS distinct_count",
        "max(IF(value IS NULL, 0, count)) AS top_count",
        f"sum(IF(value = '', count, 0)) FILTER (WHERE {is_string}) AS empty_count",
        f"max(length(value)) FILTER (WHERE {is_string}) AS max_length",
    ]
    column_name = F.lit(columns)[F.col("column_no")].alias("column_name")
    return (
        union_all([value_counts, zero_counts])
        .groupBy(column_name)
        .agg(*map(F.expr, agg_exprs))
    )


def profile_order_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every column of the order headers for nulls, cardinality, skew and length."""
    return profile_columns(load_tables(spark, source)["order_headers"])
