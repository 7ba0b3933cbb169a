"""Stream-stream join of new order headers and new order lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.money import line_amount
from orderflow.functions.times import MINUTE, period_index
from orderflow.operators.changes import as_upserts, union_all
from orderflow.operators.skew import salted_join
from orderflow.schema import DELETE, INSERT, MONEY
from orderflow.session import run_in_parallel
from orderflow.sources.publish import StagedVersion
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import first_seen

# A line matches a header of the same order inserted at most this long before or after it.
MATCH_WINDOW = 5 * MINUTE

_HEADER_COLUMNS = (
    "header_change_id",
    "sales_order_id",
    "slot",
    "header_at",
    "customer_id",
    "order_date",
)
_LINE_COLUMNS = (
    "line_change_id",
    "sales_order_id",
    "slot",
    "line_at",
    "sales_order_detail_id",
    "product_id",
    "line_amount",
)
_JOINED_SCHEMA = (
    "line_change_id bigint, header_change_id bigint, sales_order_id bigint,"
    " sales_order_detail_id bigint, customer_id bigint, order_date timestamp_ntz,"
    " product_id bigint, line_amount decimal(19, 4)"
)


def _join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Range-join lines to their order's headers, checking only the same and adjacent time slots."""
    exploded_headers = headers.withColumn(
        "slot", F.expr("explode(sequence(slot - 1, slot + 1))")
    )
    join_keys = ["sales_order_id", "slot"]
    candidates = salted_join(
        lines, exploded_headers, join_keys, "inner", spread_by="line_change_id"
    )
    return candidates.filter(
        F.abs(F.col("line_at") - F.col("header_at")) <= MATCH_WINDOW
    )


def _join_batch(draft: StagedVersion, batch: DataFrame) -> None:
    """Join new lines to all headers, and new headers to the lines from previous batches."""
    previous_lines = draft["new_lines"] if draft.has_files("new_lines") else None

    def deduplicate_and_store(state_table: str, columns: tuple[str, ...]) -> DataFrame:
        rows = batch.filter(F.isnotnull(columns[0])).select(*columns)
        return first_seen(draft, state_table, rows, columns[:1])

    headers, lines, (min_slot, max_slot) = run_in_parallel(
        draft.spark,
        [
            partial(deduplicate_and_store, "new_headers", _HEADER_COLUMNS),
            partial(deduplicate_and_store, "new_lines", _LINE_COLUMNS),
            batch.selectExpr("min(slot) - 1", "max(slot) + 1").first,
        ],
    )
    in_slot_range = F.col("slot").between(min_slot, max_slot)
    matched = _join_lines_to_headers(lines, draft["new_headers"].filter(in_slot_range))
    unmatched = lines.join(matched, "line_change_id", "anti")
    changes = [as_upserts(matched), as_upserts(unmatched)]
    if previous_lines is not None:
        late_matches = _join_lines_to_headers(
            previous_lines.filter(in_slot_range), headers
        )
        retractions = (
            late_matches.select("line_change_id")
            .distinct()
            .withColumn("op", F.lit(DELETE))
        )
        changes += [as_upserts(late_matches), retractions]
    draft.patch(
        "order_lines", union_all(changes), ["line_change_id", "header_change_id"]
    )


def stream_join_order_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Left-join new lines to their new headers, regardless of arrival order or lateness.

    An unmatched line is emitted immediately with null header columns, and that row is replaced if
    a matching header arrives.
    """

    def read_inserts(feed: str, prefix: str) -> DataFrame:
        return (
            intake.read(spark, source, feed)
            .filter(F.col("op") == INSERT)
            .withColumn("slot", period_index("changed_at", MATCH_WINDOW))
            .withColumnsRenamed(
                {"change_id": f"{prefix}_change_id", "changed_at": f"{prefix}_at"}
            )
        )

    headers = read_inserts("order_header_feed", "header")
    amount = line_amount().cast(MONEY)
    lines = read_inserts("order_detail_feed", "line").withColumn("line_amount", amount)
    stream = union_all([headers.select(*_HEADER_COLUMNS), lines.select(*_LINE_COLUMNS)])
    initialize = partial(
        StagedVersion.declare, name="order_lines", schema=_JOINED_SCHEMA
    )
    return run_stream(stream, output, intake, initialize, _join_batch)["order_lines"]
