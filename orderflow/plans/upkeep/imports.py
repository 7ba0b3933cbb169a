"""Import orders whose IDs were assigned by an external system."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME
from orderflow.operators.changes import latest_changes
from orderflow.operators.mutate import append_with_keys, insert_rows
from orderflow.operators.running import with_position
from orderflow.operators.skew import salted_join
from orderflow.plans.activity.calls import Call, JobResult, commit, high_water_marks
from orderflow.schema import INSERT, PRIMARY_KEYS
from orderflow.session import run_in_parallel, materialize_with_metrics
from orderflow.sources.tables import Tables, load_tables


def _assign_new_keys(
    tables: Tables, name: str, rows: DataFrame, mark: int
) -> tuple[DataFrame, int]:
    """Return `rows` with new keys (old keys in `source_id`) and the table's new high-water mark."""
    (key,) = PRIMARY_KEYS[name]
    ordered = with_position(rows.withColumnRenamed(key, "source_id"), [], ["source_id"])
    _, rekeyed = append_with_keys(tables[name], ordered, key, mark)
    materialized, metrics = materialize_with_metrics(rekeyed, count=F.count("*"))
    return materialized, mark + metrics["count"]


def import_orders(
    tables: Tables,
    headers: DataFrame,
    lines: DataFrame,
    output: str | None,
    at: datetime,
) -> Tables:
    """Append external `headers` and `lines` with new IDs. Each must be unique on its primary key.

    New IDs are consecutive and preserve source ID order; `imported_ids` holds the mapping.
    Lines with no matching order in `headers` go to `quarantined_lines`.
    """
    marks = high_water_marks(tables, "order_headers", "order_details")
    order_ids = headers.select("sales_order_id")
    join_on_order = partial(
        salted_join, on="sales_order_id", spread_by=PRIMARY_KEYS["order_details"]
    )
    (new_headers, header_mark), (new_lines, line_mark) = run_in_parallel(
        tables.spark,
        [
            partial(_assign_new_keys, tables, name, df, marks[name])
            for name, df in zip(
                marks, (headers, join_on_order(lines, order_ids, how="semi"))
            )
        ],
    )
    order_id_map = new_headers.selectExpr(
        "source_id AS sales_order_id", "sales_order_id AS new_order_id"
    )
    new_lines = join_on_order(new_lines, order_id_map).withColumn(
        "sales_order_id", F.col("new_order_id")
    )

    def build_id_map(name: str, rows: DataFrame) -> DataFrame:
        id_exprs = (
            f"{PRIMARY_KEYS[name][0]} AS new_id",
            "sales_order_id AS new_order_id",
        )
        return rows.selectExpr(f"'{name}' AS table_name", "source_id", *id_exprs)

    imported_ids = build_id_map("order_headers", new_headers).union(
        build_id_map("order_details", new_lines)
    )
    changes = {
        name: insert_rows(
            tables[name], df, serial=F.col(*PRIMARY_KEYS[name]) - (marks[name] + 1)
        )
        for name, df in zip(marks, (new_headers, new_lines))
    }
    reports = {
        "quarantined_lines": join_on_order(lines, order_ids, how="anti"),
        "imported_ids": imported_ids,
    }
    result = JobResult(changes, dict(zip(marks, (header_mark, line_mark))), reports)
    return commit(tables, output, Call.following(tables, "import_orders", at), result)[
        0
    ]


def append_orders_with_keys(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Append the orders inserted in the change feeds, treating their IDs as external.

    Returns the source and new ID of every appended header and line.
    """
    tables = load_tables(spark, source, verify=True)
    is_insert = F.col("op") == INSERT
    headers = latest_changes(
        tables["order_header_feed"].filter(is_insert), PRIMARY_KEYS["order_headers"]
    )
    lines = latest_changes(
        tables["order_detail_feed"].filter(is_insert), PRIMARY_KEYS["order_details"]
    )
    return import_orders(tables, headers, lines, output, at)["imported_ids"]
