"""Initial table load that accepts only rows passing value and foreign key checks."""

from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.changes import union_all
from orderflow.operators.skew import salted_join
from orderflow.plans.activity.calls import high_water_marks, save_high_water_marks
from orderflow.schema import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SHIPPED,
    TABLE_SCHEMAS,
    ForeignKey,
)
from orderflow.session import run_in_parallel
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_tables

_BAD_VALUE_CONDITIONS = {
    "products": "list_price < 0",
    "order_headers": f"ship_date < order_date OR (status = {SHIPPED} AND ship_date IS NULL)",
    "order_details": "order_qty < 1 OR unit_price < 0 OR unit_price_discount NOT BETWEEN 0 AND 1",
}


def _get_foreign_keys(name: str) -> list[ForeignKey]:
    """Return foreign keys to other tables; the category tree's self-reference is not validated."""
    return [fk for fk in FOREIGN_KEYS if fk.child == name != fk.parent]


def with_verdict(name: str, df: DataFrame, accepted: Tables) -> DataFrame:
    """Add `verdict`: the first that applies of 'bad_value', 'missing_parent' and 'accepted'.

    Foreign keys are checked against the parent tables in `accepted`.
    """
    joined, is_orphan = df, F.lit(False)
    for _, column, parent in _get_foreign_keys(name):
        (parent_key,) = PRIMARY_KEYS[parent]
        parent_ids = accepted[parent].selectExpr(
            f"{parent_key} AS {column}", f"true AS _has_{column}"
        )
        joined = salted_join(
            joined, parent_ids, column, spread_by=PRIMARY_KEYS[name], keys_like=df
        )
        is_orphan |= F.expr(f"{column} IS NOT NULL AND _has_{column} IS NULL")
    verdict = (
        F.when(F.expr(_BAD_VALUE_CONDITIONS.get(name, "false")), "bad_value")
        .when(is_orphan, "missing_parent")
        .otherwise("accepted")
    )
    return joined.select(*df.columns, verdict.alias("verdict"))


def _count_verdicts(tables: Tables, name: str) -> DataFrame:
    rejected = tables[f"{name}_quarantine"].select("verdict")
    return rejected.union(tables[name].selectExpr("'accepted'")).selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS rows_read",
        *[
            f"count_if(verdict = '{v}') AS {v}"
            for v in ("accepted", "bad_value", "missing_parent")
        ],
    )


def load_and_validate_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the seven tables, routing invalid rows with all their columns to `<table>_quarantine`.

    Parent tables are loaded first, so rejections cascade to child rows. A missing column or type
    mismatch fails the job before anything is written. Returns the verdict counts per table.
    """
    tables = load_tables(spark, source, verify=True)
    staged = StagedVersion(spark, output)
    run_in_parallel(spark, [partial(tables.schema, name) for name in TABLE_SCHEMAS])

    def validate_and_stage(name: str) -> None:
        validated = with_verdict(name, tables[name], staged)
        staged.split(name, validated, "verdict", "accepted", rest=f"{name}_quarantine")

    sorter = TopologicalSorter(
        {n: {fk.parent for fk in _get_foreign_keys(n)} for n in TABLE_SCHEMAS}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_in_parallel(spark, [partial(validate_and_stage, name) for name in ready])
        sorter.done(*ready)
    save_high_water_marks(staged, high_water_marks(tables, *TABLE_SCHEMAS))
    published = staged.publish()
    return union_all([_count_verdicts(published, name) for name in TABLE_SCHEMAS])
