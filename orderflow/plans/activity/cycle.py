"""Run the five mutation jobs in business order as one resumable pipeline."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.times import MINUTE
from orderflow.plans.activity.calls import (
    Call,
    JobResult,
    build_audit_record,
    stage_changes,
)
from orderflow.plans.activity.customers import (
    MAX_NEW_CUSTOMERS,
    MIN_NEW_CUSTOMERS,
    PHONE_COUNT,
    add_customers,
    renumber_phones,
)
from orderflow.plans.activity.new_orders import DEFAULT_ORDER_COUNT, add_orders
from orderflow.plans.activity.pending_orders import (
    CANCEL_PERCENT,
    SHIP_PERCENT,
    plan_pending_cancellations,
    ship_pending,
)
from orderflow.plans.activity.status import STATUS_COLUMNS, compute_status_counts
from orderflow.schema import MUTABLE_TABLES
from orderflow.session import run_in_parallel, scratch_folder
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_published, load_tables

# The jobs of a cycle in execution order, timestamped one minute apart.
CYCLE_JOBS = (
    "generate_orders",
    "ship_orders",
    "replace_phones",
    "generate_customers",
    "cancel_orders",
)


def _stage_job_result(
    staged: StagedVersion, job_run: Call, result: JobResult, counts: dict[str, int]
) -> None:
    """Write a job's changes, its audit record and a cycle log entry with the resulting row counts.

    `counts` holds the previous job's counts, if any, and is updated in place. Once it is
    populated, only the changed tables are recounted.
    """
    audit_record = build_audit_record(job_run, stage_changes(staged, job_run, result))
    recount = compute_status_counts(
        staged, result.changes if counts else MUTABLE_TABLES
    ).first
    audit_record, new_counts = run_in_parallel(
        staged.spark, [partial(staged.append, "receipts", audit_record), recount]
    )
    counts.update(new_counts.asDict())
    count_exprs = [f"{counts[name]}L AS {name}" for name in STATUS_COLUMNS]
    staged.append("cycle_log", audit_record.selectExpr("*", *count_exprs))


def run_change_cycle(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    orders: int = DEFAULT_ORDER_COUNT,
    ship_percent: float = SHIP_PERCENT,
    phones: int = PHONE_COUNT,
    min_customers: int = MIN_NEW_CUSTOMERS,
    max_customers: int = MAX_NEW_CUSTOMERS,
    cancel_percent: float = CANCEL_PERCENT,
    cycles: int = 1,
    interval_minutes: int = 5,
    seed: int = SEED,
    start: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Add orders, ship, update phones, add customers and cancel, each on the previous job's output.

    Jobs are timestamped one minute apart, and cycles `interval_minutes` apart. Each job publishes
    its tables, change feeds and audit record as one version, so rerunning with the same `output`,
    `start` and `seed` resumes at the first unfinished job. Any other run must start after the last
    job and continues from the latest version of `output`; `source` is read only if there is none.
    Returns one row per job with its affected row count and the resulting table counts.
    """
    if cycles < 1 or interval_minutes < len(CYCLE_JOBS):
        raise ValueError(
            f"run at least one cycle, at least {len(CYCLE_JOBS)} minutes long"
        )
    planners = {
        "generate_orders": partial(add_orders, count=orders),
        "ship_orders": partial(ship_pending, percent=ship_percent),
        "replace_phones": partial(renumber_phones, count=phones),
        "generate_customers": partial(
            add_customers, min_count=min_customers, max_count=max_customers
        ),
        "cancel_orders": lambda tables, seed, _: plan_pending_cancellations(
            tables, seed, cancel_percent
        ),
    }
    output = output or scratch_folder(spark, "cycle")
    run_id = f"{start.isoformat()}/{seed}"

    tables = load_published(spark, output, verify=True)
    if not tables.version:
        tables = load_tables(spark, source, verify=True)
    progress = tables.state.get("cycle", {})
    counts = {}
    if progress.get("run") != run_id:
        if start.isoformat() <= progress.get("last_job_at", ""):
            raise ValueError(
                f"{output} holds cycles up to {progress['last_job_at']}; start later"
            )
        progress = {
            "run": run_id,
            "jobs_done": 0,
            "after_job_seq": tables.state.get("job_seq", 0),
        }

    for step in range(progress["jobs_done"], cycles * len(CYCLE_JOBS)):
        cycle, job_index = divmod(step, len(CYCLE_JOBS))
        name = CYCLE_JOBS[job_index]
        job_run = Call.following(
            tables, name, start + (cycle * interval_minutes + job_index) * MINUTE
        )
        staged = StagedVersion(spark, output, tables)
        _stage_job_result(
            staged,
            job_run,
            planners[name](tables, job_run.seed(seed), job_run.at),
            counts,
        )
        progress = {
            **progress,
            "jobs_done": step + 1,
            "last_job_at": job_run.at.isoformat(),
        }
        staged.state["cycle"] = progress
        tables = staged.publish()
    return tables["cycle_log"].filter(F.col("job_seq") > progress["after_job_seq"])
