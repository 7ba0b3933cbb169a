"""Jobs that insert new customers and update existing ones."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.draws import Draws, Seed
from orderflow.functions.synthetic import (
    NEW_CUSTOMER_AREA_CODES,
    VOCABULARY,
    Vocabulary,
    phone_number,
)
from orderflow.functions.times import moment
from orderflow.operators.changes import is_state_change
from orderflow.operators.counts import distinct_values
from orderflow.operators.generate import (
    draw_count,
    generate_addresses,
    generate_rows,
    link_rows,
    with_credentials,
    with_person_profile,
    with_phone,
)
from orderflow.operators.mutate import append_with_keys, insert_rows, update_where
from orderflow.operators.picks import CandidatePool, assign_random_fk, pool_of
from orderflow.operators.sampling import in_exact_sample
from orderflow.plans.activity.calls import Call, JobResult, commit, high_water_marks
from orderflow.schema import TABLE_SCHEMAS
from orderflow.session import run_in_parallel
from orderflow.sources.tables import Tables, load_tables

PHONE_COUNT = 20
MIN_NEW_CUSTOMERS = 10
MAX_NEW_CUSTOMERS = 20


def salesperson_pool(customers: DataFrame) -> CandidatePool:
    """Build a pool of distinct salespeople so that sampling is not weighted by customer count."""
    names = distinct_values(customers, "sales_person").select("sales_person")
    return pool_of(names, "sales_person")


def renumber_phones(
    tables: Tables, seed: Seed, at: datetime, count: int | None = PHONE_COUNT
) -> JobResult:
    """Plan a phone number update for exactly `count` customers, or for all if `count` is None."""
    customers = tables["customer_profiles"]
    draws = Draws(seed, "customer_id")
    is_sampled = (
        F.lit(True) if count is None else in_exact_sample(customers, draws, count)
    )
    change = update_where(
        customers, is_sampled, {"phone": phone_number(draws.bits("phone"))}, at
    )
    return JobResult({"customer_profiles": change})


def add_customers(
    tables: Tables,
    seed: Seed,
    at: datetime,
    min_count: int = MIN_NEW_CUSTOMERS,
    max_count: int = MAX_NEW_CUSTOMERS,
    words: Vocabulary = VOCABULARY,
) -> JobResult:
    """Plan the insertion of a random number of customers, each with an address and a link row."""
    count = draw_count(min_count, max_count, seed)
    draws = Draws(seed, "position")
    profiles = tables["customer_profiles"]
    get_max_ids = partial(high_water_marks, tables, "customer_profiles", "addresses")
    max_ids, salespeople = run_in_parallel(
        tables.spark, [get_max_ids, partial(salesperson_pool, profiles)]
    )
    base_rows = generate_rows(tables.spark, count).withColumn(
        "modified_date", moment(at)
    )

    new_addresses = generate_addresses(base_rows, draws, words)
    address_change, new_addresses = append_with_keys(
        tables["addresses"], new_addresses, "address_id", max_ids["addresses"]
    )
    new_customers = (
        with_person_profile(new_addresses, draws, words)
        .transform(with_phone, draws, NEW_CUSTOMER_AREA_CODES)
        .transform(with_credentials, draws)
        .transform(assign_random_fk, draws, "sales_person", salespeople)
    )
    customer_change, new_customers = append_with_keys(
        profiles, new_customers, "customer_id", max_ids["customer_profiles"]
    )
    link_change = insert_rows(
        tables["customer_addresses"], link_rows(new_customers), customer_change.serial
    )
    return JobResult(
        {
            "customer_profiles": customer_change,
            "addresses": address_change,
            "customer_addresses": link_change,
        },
        {table: max_id + count for table, max_id in max_ids.items()},
    )


def replace_phones(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count: int | None = PHONE_COUNT,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Assign a synthetic phone number to an exact number of randomly sampled customers.

    Returns every customer in the updated table, with a `replaced` flag for the sampled ones.
    """
    tables = load_tables(spark, source, verify=True)
    job_run = Call.following(tables, "replace_phones", at)
    after, feeds = commit(
        tables, output, job_run, renumber_phones(tables, job_run.seed(seed), at, count)
    )
    updates = (
        feeds["customer_profiles"].filter(is_state_change()).select("customer_id", "op")
    )
    return (
        after["customer_profiles"]
        .join(updates, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "last_name",
            "email_address",
            "op IS NOT NULL AS replaced",
            "phone",
            "modified_date",
        )
    )


def generate_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_count: int = MIN_NEW_CUSTOMERS,
    max_count: int = MAX_NEW_CUSTOMERS,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Add synthetic customers, each with an existing salesperson and a new main office address.

    Returns the new customers with their addresses.
    """
    tables = load_tables(spark, source, verify=True)
    job_run = Call.following(tables, "generate_customers", at)
    result = add_customers(tables, job_run.seed(seed), at, min_count, max_count)
    _, feeds = commit(tables, output, job_run, result)
    profile_columns = TABLE_SCHEMAS["customer_profiles"].names
    address_columns = [
        name for name in TABLE_SCHEMAS["addresses"].names if name != "modified_date"
    ]
    return (
        feeds["customer_profiles"]
        .join(feeds["customer_addresses"].drop("modified_date"), "customer_id")
        .join(feeds["addresses"].select(address_columns), "address_id")
        .select(*profile_columns, *address_columns, "address_type")
    )


def generate_customers_to_scale(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Add 10 to 20 customers per 100 existing customers, rounding up to the next hundred."""
    scale_factor = (load_tables(spark, source)["customer_profiles"].count() + 99) // 100
    min_count = MIN_NEW_CUSTOMERS * scale_factor
    max_count = MAX_NEW_CUSTOMERS * scale_factor
    return generate_customers(
        spark,
        source,
        output,
        min_count=min_count,
        max_count=max_count,
        seed=seed,
        at=at,
    )
