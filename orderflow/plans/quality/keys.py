"""Audits of primary keys, foreign keys and candidate business keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import collation_key
from orderflow.operators.changes import union_all
from orderflow.operators.running import previous_non_null, with_running
from orderflow.schema import FOREIGN_KEYS, PRIMARY_KEYS
from orderflow.session import materialize
from orderflow.sources.tables import load_tables

_CODE_COLUMNS = {
    "customer_profiles": ["email_address"],
    "order_headers": [
        "purchase_order_number",
        "account_number",
        "credit_card_approval_code",
    ],
}


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the orphan rows for every foreign key in the schema.

    All keys are checked in a single join, after pre-aggregating rows to counts per value.
    """
    tables = load_tables(spark, source)
    parents = sorted({fk.parent for fk in FOREIGN_KEYS})
    parent_keys = union_all(
        [
            tables[name].selectExpr(
                f"{i} AS parent_no",
                f"{PRIMARY_KEYS[name][0]} AS value",
                "true AS found",
            )
            for i, name in enumerate(parents)
        ]
    )
    child_keys = union_all(
        [
            tables[child].selectExpr(
                f"{i} AS key_no",
                f"{parents.index(parent)} AS parent_no",
                f"{column} AS value",
            )
            for i, (child, column, parent) in enumerate(FOREIGN_KEYS)
        ]
    )
    joined = (
        child_keys.groupBy(child_keys.columns)
        .count()
        .join(parent_keys, ["parent_no", "value"], "left")
    )
    labels_sql = ", ".join(
        f"({i}, '{fk.child}', '{fk.column}')" for i, fk in enumerate(FOREIGN_KEYS)
    )
    fk_labels = spark.sql(
        f"VALUES {labels_sql} AS keys(key_no, child_table, child_column)"
    )
    orphan_filter = "FILTER (WHERE value IS NOT NULL AND found IS NULL)"
    agg_exprs = [
        "max(child_table) AS child_table",
        "max(child_column) AS child_column",
        "coalesce(sum(count), 0) AS child_rows",
        "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows",
        f"coalesce(sum(count) {orphan_filter}, 0) AS orphan_rows",
        f"count(value) {orphan_filter} AS missing_keys",
        f"min(value) {orphan_filter} AS first_missing_key",
    ]
    grouped_by_fk = union_all([joined, fk_labels]).groupBy("key_no")
    return grouped_by_fk.agg(*map(F.expr, agg_exprs)).drop("key_no")


def find_code_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate emails and order codes, ignoring case and trailing spaces."""
    tables = load_tables(spark, source)
    codes = union_all(
        [
            tables[name]
            .withColumn("row_id", F.col(PRIMARY_KEYS[name][0]))
            .unpivot(["row_id", "customer_id"], columns, "column_name", "code_value")
            for name, columns in _CODE_COLUMNS.items()
        ]
    )
    return (
        codes.withColumn("code_value", collation_key("code_value"))
        .filter("code_value <> ''")
        .groupBy("column_name", "code_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
        )
        .filter("row_count > 1")
    )


def find_order_key_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in the order id sequence and count the orphan lines in each.

    Each gap is derived from the headers on either side of it; its ids are never enumerated.
    """
    tables = load_tables(spark, source)
    headers = tables["order_headers"].selectExpr("sales_order_id AS id", "order_date")
    line_counts = (
        tables["order_details"].groupBy(F.col("sales_order_id").alias("id")).count()
    )
    orphan_counts = materialize(line_counts.join(headers, "id", "anti"))
    header = F.when(F.isnotnull("order_date"), F.struct("id", "order_date"))
    gaps = (
        with_running(
            union_all([headers, orphan_counts]),
            [],
            ["id"],
            below=previous_non_null(header),
        )
        .filter("below IS NOT NULL AND (order_date IS NULL OR id > below.id + 1)")
        .groupBy(
            (F.col("below.id") + 1).alias("gap_start"),
            F.col("below.order_date").alias("previous_order_date"),
        )
        .agg(
            (F.max("id") - 1).alias("gap_end"),
            F.max("order_date").alias("next_order_date"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("stranded_lines"),
        )
    )
    return gaps.filter("next_order_date IS NOT NULL").selectExpr(
        "gap_start",
        "gap_end",
        "gap_end - gap_start + 1 AS missing_ids",
        "previous_order_date",
        "next_order_date",
        "stranded_lines",
    )
