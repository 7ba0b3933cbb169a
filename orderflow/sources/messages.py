"""Parse, validate and serialize raw JSON change messages.

A valid payload is `{"table": ..., "op": ..., "changed_at": ..., "row": {...}}`. Payloads are parsed
once into variants, which unlike `from_json` preserve each value's JSON type: the string "7" is not
an ID, and the number 7 is not a postal code. These expressions never raise on malformed payloads.
"""

import json
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderflow.operators.changes import union_all
from orderflow.schema import ID, PRIMARY_KEYS, OPS, TABLE_SCHEMAS, TEXT, TIME

MESSAGE_TABLES = ("addresses", "customer_addresses")
VERDICT_OK = "ok"

# Spark reads fractional seconds of any precision from JSON, but writes milliseconds by default.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)


def extract_json_field(variant_col: str, path: str, data_type: DataType) -> Column:
    """Extract the ID, string or timestamp at `path` in a variant; null if missing or mistyped."""
    value_expr = f"try_variant_get({variant_col}, '{path}')"
    json_type = "BIGINT" if data_type == ID else "STRING"
    type_matches = f"schema_of_variant({value_expr}) = '{json_type}'"
    value = F.expr(f"IF({type_matches}, try_cast({value_expr} AS {json_type}), NULL)")
    return (
        F.when(value.rlike(_ISO_TIMESTAMP_PATTERN), value.try_cast(TIME))
        if data_type == TIME
        else value
    )


def is_json_object(variant_expr: str) -> Column:
    """Check whether a variant expression holds a JSON object."""
    return F.expr(f"try_cast({variant_expr} AS map<string, variant>) IS NOT NULL")


def _normalize_json(payload: Column) -> Column:
    """Rewrite a JSON object to fit the limits of Spark's parser; return null for invalid JSON.

    Spark rejects duplicate keys, numbers of over 1,000 digits and very deep nesting. This keeps the
    last value of a duplicate key. Numbers that cannot be IDs, and objects and arrays nested inside
    a row, are replaced with placeholders of the same JSON type.
    """

    def truncate_nesting(value: object, depth: int) -> object:
        if isinstance(value, dict) and depth:
            return {
                key: truncate_nesting(child, depth - 1) for key, child in value.items()
            }
        return type(value)() if isinstance(value, dict | list) else value

    def parse_number(token: str) -> int | float:
        return int(token) if len(token) <= 20 and token.lstrip("-").isdigit() else 0.5

    def normalize_payload(text: str) -> str | None:
        try:
            # `int` raises on NaN and Infinity, which are not valid JSON.
            value = json.loads(
                text,
                parse_int=parse_number,
                parse_float=parse_number,
                parse_constant=int,
            )
        except (ValueError, RecursionError):
            return None
        return json.dumps(truncate_nesting(value, 2))

    def normalize_batch(payloads: pa.Array) -> pa.Array:
        normalized = [
            normalize_payload(text) for text in payloads.drop_null().to_pylist()
        ]
        return pc.replace_with_mask(
            payloads, payloads.is_valid(), pa.array(normalized, payloads.type)
        )

    return F.arrow_udf(normalize_batch, "string")(payload)


def with_parsed_document(messages: DataFrame) -> DataFrame:
    """Add `document`: the payload as a variant if it is one complete JSON object, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    parsed as the first element of an array whose second element must be the payload's own hash.
    The few payloads that fail but are enclosed in braces are retried with a more lenient parser.
    """
    is_complete_object = (
        extract_json_field("_list", "$[1]", ID) == F.col("_seal")
    ) & is_json_object("document")
    needs_retry = F.isnull("document") & F.col("payload").rlike(r"(?s)^\s*\{.*\}\s*$")
    return (
        messages.withColumn("_seal", F.xxhash64("payload"))
        .withColumn(
            "_list", F.expr("try_parse_json(concat('[', payload, ',', _seal, ']'))")
        )
        .withColumn("document", F.expr("try_variant_get(_list, '$[0]')"))
        .withColumn("document", F.when(is_complete_object, F.col("document")))
        .withColumn("_retried", _normalize_json(F.when(needs_retry, F.col("payload"))))
        .withColumn("document", F.coalesce("document", F.try_parse_json("_retried")))
        .drop("_seal", "_list", "_retried")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the envelope fields, the declared columns of both tables, and a validation `verdict`.

    The verdict is the first of 'unreadable', 'unknown_table', 'unknown_op' and 'bad_key' that
    applies, else 'ok'.
    """
    column_types = {
        field.name: field.dataType
        for table in MESSAGE_TABLES
        for field in TABLE_SCHEMAS[table]
    }
    parsed = with_parsed_document(messages).withColumns(
        {
            "table_name": extract_json_field("document", "$.table", TEXT),
            "op": extract_json_field("document", "$.op", TEXT),
            "job_seq": extract_json_field("document", "$.job_seq", ID),
            "changed_at": extract_json_field("document", "$.changed_at", TIME),
            **{
                c: extract_json_field("document", f"$.row.{c}", data_type)
                for c, data_type in column_types.items()
            },
        }
    )
    has_primary_key = " OR ".join(
        f"(table_name = '{table}' AND {' AND '.join(f'{c} IS NOT NULL' for c in PRIMARY_KEYS[table])})"
        for table in MESSAGE_TABLES
    )
    verdict = F.expr(f"""CASE WHEN document IS NULL THEN 'unreadable'
                 WHEN (table_name IN {MESSAGE_TABLES}) IS NOT TRUE THEN 'unknown_table'
                 WHEN (op IN {OPS}) IS NOT TRUE THEN 'unknown_op'
                 WHEN NOT ({has_primary_key}) THEN 'bad_key'
                 ELSE '{VERDICT_OK}' END""")
    return parsed.withColumn("verdict", verdict).drop("document")


def to_typed_feed(parsed: DataFrame, table: str) -> DataFrame:
    """Return the valid messages for one table as a typed change feed."""
    valid = parsed.filter(
        (F.col("verdict") == VERDICT_OK) & (F.col("table_name") == table)
    )
    return valid.select(
        "change_id", "op", "changed_at", "captured_at", *TABLE_SCHEMAS[table].names
    )


def feeds_to_messages(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize the message tables' feeds, which share a change log, into one message stream."""

    def serialize_feed(table: str) -> DataFrame:
        row = F.struct(TABLE_SCHEMAS[table].names).alias("row")
        envelope = F.struct(
            F.lit(table).alias("table"), "op", "job_seq", "changed_at", row
        )
        payload = F.to_json(envelope, JSON_TIMESTAMP_OPTIONS).alias("payload")
        return feeds[table].select("change_id", "captured_at", payload)

    return union_all([serialize_feed(table) for table in feeds])


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their payload and verdict."""
    rejected = parsed.filter(F.col("verdict") != VERDICT_OK)
    return rejected.select("change_id", "captured_at", "payload", "verdict")
