"""SCD Type 2 history of customer-salesperson assignments, maintained from the customer feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import collation_key
from orderflow.operators.changes import (
    is_state_change,
    is_delete,
    compute_patch,
    union_all,
)
from orderflow.operators.running import following, previous_non_null, with_running
from orderflow.operators.skew import salted_join
from orderflow.operators.skipping import prune_by_key_ranges
from orderflow.session import materialize, materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import first_seen

_ASSIGNMENT_PERIOD_SCHEMA = (
    "first_change_id bigint, customer_id bigint, sales_person string,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def build_assignment_periods(events: DataFrame) -> DataFrame:
    """Collapse each customer's deduplicated events into contiguous periods with one salesperson."""
    key, order = ["customer_id"], ["change_id"]
    state = F.struct("deleted", "sales_person")
    transitions = with_running(
        events, key, order, prior=previous_non_null(state)
    ).filter(~state.eqNullSafe(F.col("prior")))
    return (
        with_running(transitions, key, order, valid_to=following("changed_at"))
        .filter("NOT deleted")
        .selectExpr(
            "change_id AS first_change_id",
            "customer_id",
            "sales_person",
            "changed_at AS valid_from",
            "valid_to",
        )
    )


def _filter_from_start(
    df: DataFrame, start_ids: DataFrame, position_col: str
) -> DataFrame:
    """Return rows for the customers in `start_ids` with `position_col` at or after their `start`."""
    joined = salted_join(df, start_ids, "customer_id", "inner", spread_by=position_col)
    return joined.filter(F.col(position_col) >= F.col("start")).select(df.columns)


def _recompute_history(draft: StagedVersion, batch: DataFrame) -> None:
    """Recompute each customer's history from the period containing their earliest new event.

    All events are stored alongside the periods, because a late-arriving event can make any of them
    the start of a new period. Only periods that changed are written.
    """
    new_events = first_seen(draft, "customer_events", batch)
    key = ["customer_id", "first_change_id"]
    if not draft.has_files("salesperson_history"):
        draft.replace("salesperson_history", build_assignment_periods(new_events))
        return
    earliest = new_events.groupBy("customer_id").agg(F.min("change_id").alias("start"))
    history = prune_by_key_ranges(
        draft["salesperson_history"], new_events, "customer_id"
    )
    history = materialize(
        salted_join(history, earliest, "customer_id", "inner", spread_by=key)
    )
    start_ids, metrics = materialize_with_metrics(
        union_all([earliest, history.filter("first_change_id < start")])
        .groupBy("customer_id")
        .agg(F.coalesce(F.max("first_change_id"), F.max("start")).alias("start")),
        first=F.min("start"),
    )
    stored_periods = _filter_from_start(
        history.drop("start"), start_ids, "first_change_id"
    )
    events = prune_by_key_ranges(draft["customer_events"], new_events, "customer_id")
    events = events.filter(F.col("change_id") >= F.lit(metrics["first"]))
    periods = build_assignment_periods(
        materialize(_filter_from_start(events, start_ids, "change_id"))
    )
    draft.patch("salesperson_history", compute_patch(stored_periods, periods, key), key)


def stream_customer_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each customer's salesperson history, correcting it for late-arriving changes."""
    stream = (
        intake.read(spark, source, "customer_feed")
        .filter(is_state_change())
        .select(
            "change_id",
            "customer_id",
            "changed_at",
            is_delete().alias("deleted"),
            collation_key("sales_person").alias("sales_person"),
        )
    )

    def init_tables(draft: StagedVersion) -> None:
        draft.declare("salesperson_history", _ASSIGNMENT_PERIOD_SCHEMA)

    return run_stream(stream, output, intake, init_tables, _recompute_history)[
        "salesperson_history"
    ]
