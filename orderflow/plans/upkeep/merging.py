"""Deduplicate customers by merging their records."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME
from orderflow.functions.times import moment
from orderflow.operators.changes import TableChange, union_all
from orderflow.operators.components import connected_components
from orderflow.operators.mutate import (
    delete_by_keys,
    insert_rows,
    remap_foreign_keys,
    update_from,
)
from orderflow.operators.skew import salted_join
from orderflow.plans.activity.calls import Call, JobResult, commit, high_water_marks
from orderflow.plans.quality.duplicates import build_contact_edges
from orderflow.schema import PRIMARY_KEYS
from orderflow.session import materialize
from orderflow.sources.tables import Tables, load_tables

COALESCED_COLUMNS = ("company_name", "sales_person", "email_address", "phone")

_CUSTOMER_KEY = ["customer_id"]


def _latest_non_blank(column: str) -> Column:
    recency = F.struct("modified_date", F.bitwise_not("customer_id"))
    latest_value = F.max_by(column, F.when(F.col(column) != "", recency))
    return F.coalesce(latest_value, F.min_by(column, "customer_id")).alias(column)


def _merge_profiles(
    profiles: DataFrame, survivor_map: DataFrame, duplicates: DataFrame, at: datetime
) -> TableChange:
    coalesced = (
        profiles.join(survivor_map, "customer_id")
        .groupBy("survivor_id")
        .agg(
            F.min_by(F.struct(*COALESCED_COLUMNS), "customer_id").alias("own"),
            F.struct(*map(_latest_non_blank, COALESCED_COLUMNS)).alias("pooled"),
        )
        .filter("own <> pooled")
        .selectExpr("survivor_id AS customer_id", "pooled.*")
    )
    deletion = delete_by_keys(profiles, duplicates, "customer_id", _CUSTOMER_KEY)
    update = update_from(
        deletion.table, materialize(coalesced), _CUSTOMER_KEY, COALESCED_COLUMNS, at
    )
    return replace(update, deleted=deletion.deleted)


def _reassign_address_links(
    links: DataFrame, survivor_map: DataFrame, duplicates: DataFrame, at: datetime
) -> TableChange:
    reassigned_links = (
        salted_join(links, survivor_map, "customer_id", "inner", spread_by="address_id")
        .groupBy("survivor_id", "address_id")
        .agg(F.min_by(F.struct(links.columns), "customer_id").alias("link"))
        .select("survivor_id", "link.*")
        .filter("customer_id <> survivor_id")
        .withColumns({"customer_id": F.col("survivor_id"), "modified_date": moment(at)})
    )
    deletion = delete_by_keys(
        links, duplicates, "customer_id", PRIMARY_KEYS["customer_addresses"]
    )
    return replace(
        insert_rows(deletion.table, reassigned_links), deleted=deletion.deleted
    )


def plan_customer_merge(tables: Tables, at: datetime) -> JobResult:
    """Plan merging each group of customers connected by email or phone into its lowest ID."""
    profiles = tables["customer_profiles"]
    survivor_map = connected_components(build_contact_edges(profiles)).toDF(
        "customer_id", "survivor_id"
    )
    survivor_map = materialize(survivor_map)
    duplicates = survivor_map.filter("customer_id <> survivor_id")
    changes = {
        "customer_profiles": _merge_profiles(profiles, survivor_map, duplicates, at),
        "customer_addresses": _reassign_address_links(
            tables["customer_addresses"], survivor_map, duplicates, at
        ),
        "order_headers": remap_foreign_keys(
            tables["order_headers"], duplicates, PRIMARY_KEYS["order_headers"], at
        ),
    }
    marks = high_water_marks(tables, "customer_profiles")
    return JobResult(
        changes,
        marks,
        reports={"merged_customer_ids": _resolve_merge_history(tables, duplicates)},
    )


def _resolve_merge_history(tables: Tables, duplicates: DataFrame) -> DataFrame:
    """Map every ID merged in this or an earlier run to its current survivor."""
    if "merged_customer_ids" not in tables:
        return duplicates
    survivor_updates = duplicates.toDF("survivor_id", "next_id")
    history = salted_join(
        tables["merged_customer_ids"],
        survivor_updates,
        "survivor_id",
        spread_by=_CUSTOMER_KEY,
    )
    return duplicates.union(
        history.select("customer_id", F.coalesce("next_id", "survivor_id"))
    )


def merge_duplicate_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Merge duplicate customers and reassign their orders and address links to the survivor.

    The survivor gets the group's latest non-blank value for each of `COALESCED_COLUMNS`. Links to
    the same address are deduplicated, keeping the one with the lowest customer ID. Changed rows are
    timestamped and recorded in the change feeds, and `merged_customer_ids` maps every removed ID to
    its survivor. Returns the remaining customers with their merged record, order and link counts.
    """
    tables = load_tables(spark, source, verify=True)
    call = Call.following(tables, "merge_duplicate_customers", at)
    updated_tables, feeds = commit(
        tables, output, call, plan_customer_merge(tables, at)
    )
    newly_merged = updated_tables["merged_customer_ids"].join(
        feeds["customer_profiles"], _CUSTOMER_KEY, "semi"
    )
    count_inputs = [
        newly_merged.selectExpr("survivor_id AS customer_id", "1 AS members"),
        updated_tables["customer_profiles"].selectExpr("customer_id", "1 AS members"),
        updated_tables["order_headers"].selectExpr("customer_id", "1 AS order_count"),
        updated_tables["customer_addresses"].selectExpr(
            "customer_id", "1 AS link_count"
        ),
    ]
    counts = [
        F.count(name).alias(name) for name in ("members", "order_count", "link_count")
    ]
    profiles = updated_tables["customer_profiles"].select(
        "customer_id", *COALESCED_COLUMNS
    )
    return profiles.join(
        union_all(count_inputs).groupBy("customer_id").agg(*counts), "customer_id"
    )
