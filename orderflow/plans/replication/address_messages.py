"""Jobs that process raw CDC messages for addresses and customer-address links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.changes import deduplicate_changes
from orderflow.operators.skew import salted_join
from orderflow.plans.replication.merges import merge_feeds
from orderflow.schema import TABLE_SCHEMAS, TEXT
from orderflow.session import materialize
from orderflow.sources.messages import (
    MESSAGE_TABLES,
    VERDICT_OK,
    extract_json_field,
    parse_messages,
    get_rejected_messages,
    to_typed_feed,
    with_parsed_document,
)
from orderflow.sources.publish import StagedVersion, write_tables
from orderflow.sources.tables import Tables, load_tables

_ADDRESS_COLUMNS = ("address_line1", "city", "postal_code")


def _materialize_parsed_messages(tables: Tables) -> DataFrame:
    """Deduplicate, parse and materialize the messages so that routing does not reparse them."""
    return materialize(parse_messages(deduplicate_changes(tables["address_messages"])))


def ingest_address_messages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Route raw CDC messages to a typed feed per table and quarantine invalid messages.

    Returns each message's validation verdict, with its parsed values if it is valid.
    """
    parsed = _materialize_parsed_messages(load_tables(spark, source))
    feeds = {f"{name}_feed": to_typed_feed(parsed, name) for name in MESSAGE_TABLES}
    write_tables(
        {**feeds, "quarantined_messages": get_rejected_messages(parsed)}, output
    )
    value_columns = ("table_name", "op", "changed_at", "address_id", "customer_id")
    return parsed.selectExpr(
        "change_id",
        "verdict",
        *[
            f"IF(verdict = '{VERDICT_OK}', {column}, NULL) AS {column}"
            for column in (*value_columns, *_ADDRESS_COLUMNS, "address_type")
        ],
    )


def replicate_address_links(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge raw CDC messages into the address and customer-address tables.

    Returns every link in the updated table, with its address if one exists.
    """
    tables = load_tables(spark, source, verify=True)
    parsed = _materialize_parsed_messages(tables)
    staged = StagedVersion(spark, output, tables)
    merge_feeds(staged, {name: to_typed_feed(parsed, name) for name in MESSAGE_TABLES})
    staged.replace("quarantined_messages", get_rejected_messages(parsed))
    published = staged.publish()
    links = published["customer_addresses"]
    addresses = published["addresses"]
    return salted_join(links, addresses, "address_id", spread_by="customer_id").select(
        "customer_id", "address_id", "address_type", *_ADDRESS_COLUMNS
    )


def message_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report each payload field and JSON type, when it was seen and whether it is in the schema."""
    messages = with_parsed_document(
        deduplicate_changes(load_tables(spark, source)["address_messages"])
    )
    payload = F.expr("try_variant_get(document, '$.row', 'map<string, variant>')")
    fields = F.explode(F.when(F.col("table_name").isin(*MESSAGE_TABLES), payload))
    json_type = F.expr("""CASE left(schema_of_variant(value), 4)
               WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'OBJE' THEN 'object'
               WHEN 'ARRA' THEN 'array' WHEN 'VOID' THEN 'null' ELSE 'number' END""")
    declared_fields = [
        f"{name}.{column}"
        for name in MESSAGE_TABLES
        for column in TABLE_SCHEMAS[name].names
    ]
    return (
        messages.withColumn(
            "table_name", extract_json_field("document", "$.table", TEXT)
        )
        .select("table_name", "captured_at", fields.alias("field_name", "value"))
        .groupBy("table_name", "field_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            F.concat_ws(".", "table_name", "field_name").isin(declared_fields),
        )
    )
