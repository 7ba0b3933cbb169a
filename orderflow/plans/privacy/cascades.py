"""Jobs that cascade through foreign keys to erase customers or build a subset of the database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import SEED
from orderflow.functions.draws import Draws
from orderflow.functions.rows import row_identifier_columns
from orderflow.operators.changes import is_delete, latest_changes, union_all
from orderflow.operators.mutate import delete_by_keys, filter_by_keys
from orderflow.operators.sampling import sample_percent
from orderflow.plans.activity.calls import high_water_marks, save_high_water_marks
from orderflow.schema import PRIMARY_KEYS, TABLE_SCHEMAS
from orderflow.session import materialize
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_tables

_CUSTOMER_OWNED_TABLES = ("customer_profiles", "customer_addresses", "order_headers")


def _get_referenced_address_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct `address_id`s referenced by the address links and headers in `tables`."""
    order_address_id = F.explode(F.array("ship_to_address_id", "bill_to_address_id"))
    linked_ids = tables["customer_addresses"].select("address_id")
    return linked_ids.union(tables["order_headers"].select(order_address_id)).distinct()


def _get_row_labels(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.select(row_identifier_columns(name)) for name, df in tables.items()]
    )


def erase_customers(tables: Tables, customers: DataFrame, output: str | None) -> Tables:
    """Cascade-delete the `customer_id`s in `customers` and publish the seven tables.

    Also deletes their address links, orders and order lines, and any addresses only they used.
    `erased_rows` lists the deleted keys. Feeds still contain the customers, so they are excluded.
    """

    def delete_rows(name: str, keys: DataFrame, join_key: str) -> None:
        change = delete_by_keys(tables[name], keys, join_key, PRIMARY_KEYS[name])
        retained[name], deleted[name] = change.table, change.deleted

    retained, deleted = {}, {}
    customers = materialize(customers.select("customer_id"))
    for name in _CUSTOMER_OWNED_TABLES:
        delete_rows(name, customers, "customer_id")
    delete_rows("order_details", deleted["order_headers"], "sales_order_id")
    orphan_ids = _get_referenced_address_ids(deleted).join(
        _get_referenced_address_ids(retained), "address_id", "anti"
    )
    delete_rows("addresses", materialize(orphan_ids), "address_id")

    staged = StagedVersion(tables.spark, output, tables.only(*TABLE_SCHEMAS))
    staged.replace_all({**retained, "erased_rows": _get_row_labels(deleted)})
    single_key_tables = [name for name in retained if len(PRIMARY_KEYS[name]) == 1]
    save_high_water_marks(staged, high_water_marks(tables, *single_key_tables))
    return staged.publish()


def erase_customers_cascade(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Erase customers whose latest change is a delete, along with all their dependent rows.

    Returns the table name and key of every deleted row.
    """
    tables = load_tables(spark, source, verify=True)
    deleted_customers = latest_changes(tables["customer_feed"], ["customer_id"]).filter(
        is_delete()
    )
    return erase_customers(tables, deleted_customers, output)["erased_rows"]


def subset_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    percent: float = 10.0,
    seed: int = SEED,
) -> DataFrame:
    """Build a test database from a random sample of customers and all their related rows.

    Address links and orders are sampled on `customer_id` with the same seed, so most are filtered
    out before any join. Returns the table name and key of every retained row.
    """

    def filter_rows(
        name: str, df: DataFrame, keys: DataFrame, join_key: str
    ) -> DataFrame:
        return filter_by_keys(df, keys, join_key, PRIMARY_KEYS[name])

    tables = load_tables(spark, source, verify=True)
    draws = Draws(seed, "customer_id")
    sampled = {
        name: sample_percent(tables[name], draws, percent)
        for name in _CUSTOMER_OWNED_TABLES
    }
    customers = sampled.pop("customer_profiles")
    retained = {
        name: filter_rows(name, df, customers, "customer_id")
        for name, df in sampled.items()
    }
    retained["customer_profiles"] = customers
    lines = filter_rows(
        "order_details",
        tables["order_details"],
        retained["order_headers"],
        "sales_order_id",
    )
    retained["order_details"] = lines
    retained["addresses"] = filter_rows(
        "addresses",
        tables["addresses"],
        _get_referenced_address_ids(retained),
        "address_id",
    )

    staged = StagedVersion(spark, output)
    staged.replace_all(retained)
    products = filter_rows(
        "products", tables["products"], staged["order_details"], "product_id"
    )
    staged.replace("products", products)
    subset = staged.publish()
    return _get_row_labels({name: subset[name] for name in (*retained, "products")})
