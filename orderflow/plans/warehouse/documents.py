"""Export and read orders as nested documents in JSON Lines format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderflow.functions.money import line_amount
from orderflow.operators.changes import conform_to_schema
from orderflow.operators.running import with_position
from orderflow.operators.skew import salted_join
from orderflow.schema import PRIMARY_KEYS, MONEY_TOTAL, TABLE_SCHEMAS
from orderflow.session import scratch_folder
from orderflow.sources.messages import JSON_TIMESTAMP_OPTIONS
from orderflow.sources.tables import Tables, load_tables

# The lines of a large order are serialized in parallel, in blocks of this size.
LINES_PER_BLOCK = 10_000

_LINE_SCHEMA = StructType(
    [
        field
        for field in TABLE_SCHEMAS["order_details"]
        if field.name != "sales_order_id"
    ]
)
DOCUMENT_SCHEMA = (
    StructType(list(TABLE_SCHEMAS["order_headers"]))
    .add("ship_to", TABLE_SCHEMAS["addresses"])
    .add("lines", ArrayType(_LINE_SCHEMA))
)

# Decimal addition needs one spare digit of precision, or Spark may reduce the scale.
_RUNNING_TOTAL_TYPE = "decimal(37, 4)"


def _concat_in_order(order_by: str, text: Column) -> Column:
    ordered = F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))
    return F.array_join(ordered["text"], ",")


def order_documents(tables: Tables) -> DataFrame:
    """Serialize each header to JSON with its `ship_to` address, if any, and `lines` in ID order."""
    headers = conform_to_schema(tables["order_headers"], TABLE_SCHEMAS["order_headers"])
    addresses = conform_to_schema(tables["addresses"], TABLE_SCHEMAS["addresses"])
    ship_addresses = addresses.selectExpr(
        "address_id AS ship_to_address_id", "struct(*) AS ship_to"
    )
    line_json = F.to_json(F.struct(_LINE_SCHEMA.names), JSON_TIMESTAMP_OPTIONS)
    lines = (
        with_position(
            tables["order_details"], ["sales_order_id"], PRIMARY_KEYS["order_details"]
        )
        .groupBy(
            "sales_order_id", F.expr(f"position div {LINES_PER_BLOCK}").alias("block")
        )
        .agg(_concat_in_order("position", line_json).alias("lines"))
        .groupBy("sales_order_id")
        .agg(_concat_in_order("block", F.col("lines")).alias("lines"))
    )
    # JSON repeats every field name, so serialize headers after the joins to reduce shuffle size.
    header_json = F.to_json(
        F.struct(*headers.columns, "ship_to"), JSON_TIMESTAMP_OPTIONS
    )
    return (
        salted_join(
            headers, ship_addresses, "ship_to_address_id", spread_by="sales_order_id"
        )
        .join(lines.hint("merge"), "sales_order_id", "left")
        .select(header_json.alias("head"), "lines")
        .selectExpr(
            """concat_ws('', left(head, length(head) - 1), ',"lines":[', lines, ']}')"""
        )
        .toDF("document")
    )


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents with their declared schema, failing on malformed records."""
    return spark.read.schema(DOCUMENT_SCHEMA).json(path, mode="FAILFAST")


def export_order_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    compression: str = "auto",
) -> DataFrame:
    """Export every order with its address and lines as JSON into the new directory `output`.

    Returns a summary of each order, read back from the files, for verifying the export is complete.

    Uncompressed JSON is many times the size of the tables, so use a `compression` codec such as
    `gzip` for large exports. With `auto`, files in `output` are uncompressed (`none`) so any program
    can read them; without an `output` they are gzipped, as they share scratch space with other jobs.
    """
    if compression == "auto":
        compression = "none" if output else "gzip"
    output = output or scratch_folder(spark, "order-documents")
    order_documents(load_tables(spark, source)).write.text(
        output, compression=compression
    )

    amounts = F.transform(
        "lines", lambda line: line_amount(line).cast(_RUNNING_TOTAL_TYPE)
    )
    line_total = F.aggregate(
        amounts,
        F.lit(0).cast(_RUNNING_TOTAL_TYPE),
        lambda acc, x: (acc + x).cast(_RUNNING_TOTAL_TYPE),
    )
    return read_order_documents(spark, output).select(
        "sales_order_id",
        "order_date",
        "order_comment",
        F.col("ship_to.postal_code").alias("ship_postal_code"),
        F.size("lines").cast("long").alias("line_count"),
        F.expr("array_join(lines.product_id, ',')").alias("product_ids"),
        line_total.cast(MONEY_TOTAL).alias("line_total"),
    )
