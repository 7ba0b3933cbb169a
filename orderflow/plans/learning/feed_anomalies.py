"""Detect hours in which a change feed deviates from its seasonal baseline.

Feeds are first aggregated to one row per active hour and at most a week of rows per gap, so every
window partition is bounded by how long the feed was running.
Changes arrive in clusters (an order and its lines), so counts are overdispersed relative to a
Poisson distribution. Dispersion is estimated per feed from medians, which are robust to anomalies.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.times import HOUR, moment, period_start, period_index
from orderflow.operators.changes import deduplicate_changes, is_state_change
from orderflow.plans.quality.feeds import union_feed_envelopes
from orderflow.schema import DELETE, INSERT, UPDATE_AFTER
from orderflow.sources.tables import load_tables

_OPS_BY_COUNT_COLUMN = {"inserts": INSERT, "updates": UPDATE_AFTER, "deletes": DELETE}

# Medians of the chi-squared distribution with one and two degrees of freedom.
_MEDIAN_DEVIANCE = {"burst": 0.455, "unusual_mix": 1.386}

_HOURS_PER_WEEK = 7 * 24


def _count_hourly_changes(changes: DataFrame, until: datetime) -> DataFrame:
    """Count job `calls`, total `changes` and changes by operation type per feed and hour.

    Inactive hours up to `until` are gap-filled and tagged with their `last_active` hour. Each such
    row represents the same hour of the week across `weeks` weeks. Gaps longer than a week and far
    longer than usual for the feed have `teaches` set to false, excluding them from the baseline.
    """
    active_hours = (
        deduplicate_changes(
            changes.select("feed_name", "change_id", "op", "job_seq", "changed_at")
        )
        .filter(F.col("changed_at") <= moment(until))
        .groupBy(
            "feed_name",
            period_index("changed_at", HOUR).alias("last_active"),
            "job_seq",
        )
        .agg(
            *[
                F.count_if(F.col("op") == op).alias(column)
                for column, op in _OPS_BY_COUNT_COLUMN.items()
            ]
        )
        .groupBy("feed_name", "last_active")
        .agg(
            F.count("*").alias("calls"),
            *[F.sum(column).alias(column) for column in _OPS_BY_COUNT_COLUMN],
        )
    )
    feed_window = Window.partitionBy("feed_name")
    next_active_hour = F.lead("last_active").over(feed_window.orderBy("last_active"))
    hours_to_next = F.coalesce(
        next_active_hour, period_index(moment(until), HOUR)
    ) - F.col("last_active")
    return (
        active_hours.withColumn("stride", F.greatest(hours_to_next, F.lit(1)))
        .withColumn(
            "usual_stride", F.percentile_approx("stride", 0.5).over(feed_window)
        )
        .withColumn(
            "step",
            F.expr(f"explode(sequence(0, least(stride - 1, {_HOURS_PER_WEEK})))"),
        )
        .selectExpr(
            "feed_name",
            "last_active",
            "last_active + step AS hour",
            f"IF(step = 0, 1, (stride - 1 - step) div {_HOURS_PER_WEEK} + 1) AS weeks",
            f"step = 0 OR stride <= greatest({_HOURS_PER_WEEK}, 10 * usual_stride) AS teaches",
            *[
                f"IF(step = 0, {column}, 0) AS {column}"
                for column in ("calls", *_OPS_BY_COUNT_COLUMN)
            ],
        )
        .withColumn("changes", F.expr(" + ".join(_OPS_BY_COUNT_COLUMN)))
    )


def _with_expected_counts(hourly_df: DataFrame) -> DataFrame:
    """Add expected counts as `usual_<count>`: the hour-of-day mean times a weekday factor.

    The busiest 10% of hours for each hour of day are winsorised first, so that a burst does not
    inflate its own baseline.
    """
    feed_window = Window.partitionBy("feed_name")
    hour_of_day_window = Window.partitionBy("feed_name", F.col("hour") % 24)
    weekday_window = Window.partitionBy("feed_name", F.expr("hour div 24 % 7"))
    cap = F.percentile_approx("changes", 0.9).over(hour_of_day_window) + 1
    hourly_df = hourly_df.withColumn(
        "trust", F.least(F.try_divide(cap, "changes"), F.lit(1.0))
    )
    capped_changes = F.col("changes") * F.col("trust")
    baseline_hours = F.when(F.col("teaches"), F.col("weeks"))
    weekday_mean, overall_mean = (
        F.sum(capped_changes).over(w) / F.sum(baseline_hours).over(w)
        for w in (weekday_window, feed_window)
    )
    hourly_df = hourly_df.withColumn(
        "weekday_factor", F.coalesce(weekday_mean / overall_mean, F.lit(1.0))
    )

    def estimate_count(column: str) -> Column:
        smoothed_total = (
            F.sum(F.col(column) * F.col("trust")).over(hour_of_day_window) + 0.5
        )
        mean = F.coalesce(
            smoothed_total / F.sum(baseline_hours).over(hour_of_day_window), F.lit(0.0)
        )
        return mean * F.col("weekday_factor") * F.col("weeks")

    hourly_df = hourly_df.withColumns(
        {
            f"usual_{column}": estimate_count(column)
            for column in ("calls", *_OPS_BY_COUNT_COLUMN)
        }
    )
    return hourly_df.withColumn(
        "usual_changes",
        F.expr(" + ".join(f"usual_{column}" for column in _OPS_BY_COUNT_COLUMN)),
    )


def _deviance_term_sql(observed: str, expected: str) -> str:
    return f"IF({observed} > 0, {observed} * ln({observed} / ({expected})), 0)"


def find_anomalies(
    changes: DataFrame, threshold: float, until: datetime | None
) -> DataFrame:
    """Find stalls, bursts and unusual operation mixes in state changes tagged with `feed_name`."""
    until = until or changes.agg(F.max("changed_at")).first()[0] or datetime.min
    mix_terms = [
        _deviance_term_sql(column, f"changes * usual_{column} / usual_changes")
        for column in _OPS_BY_COUNT_COLUMN
    ]
    hourly_df = _with_expected_counts(_count_hourly_changes(changes, until)).selectExpr(
        "*",
        f"2 * ({_deviance_term_sql('changes', 'usual_changes')} - changes + usual_changes) AS burst",
        f"2 * ({' + '.join(mix_terms)}) AS unusual_mix",
    )
    feed_window = Window.partitionBy("feed_name")
    is_active = F.col("changes") > 0

    def scale_deviance(column: str) -> Column:
        median = F.percentile_approx(F.when(is_active, F.col(column)), 0.5).over(
            feed_window
        )
        return F.col(column) / F.greatest(median / _MEDIAN_DEVIANCE[column], F.lit(1.0))

    hourly_df = hourly_df.withColumns(
        {column: scale_deviance(column) for column in _MEDIAN_DEVIANCE}
    )
    # Consecutive inactive hours share `last_active`, so their deviances sum into a single anomaly.
    deviances = hourly_df.selectExpr(
        "*",
        """stack(3, 'stall', IF(changes = 0, 2 * usual_calls, NULL),
                    'burst', IF(changes > 2 * usual_changes, burst, NULL),
                    'unusual_mix', IF(changes > 0, unusual_mix, NULL)) AS (anomaly, deviance)""",
    )
    last_hour = F.col("hour") + (F.col("weeks") - 1) * _HOURS_PER_WEEK
    return (
        deviances.filter("deviance > 0")
        .groupBy("feed_name", "anomaly", "last_active")
        .agg(
            period_start(F.min("hour"), HOUR).alias("starts_at"),
            period_start(F.max(last_hour) + 1, HOUR).alias("ends_at"),
            *[
                F.sum(column).alias(column)
                for column in (*_OPS_BY_COUNT_COLUMN, "changes")
            ],
            F.sum("usual_changes").alias("expected_changes"),
            F.sqrt(F.sum("deviance")).alias("score"),
        )
        .filter(F.col("score") >= threshold)
        .drop("last_active")
    )


def detect_feed_anomalies(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = 5.0,
    until: datetime | None = None,
) -> DataFrame:
    """Fit each feed's daily and weekly seasonality, and flag stalls, bursts and unusual op mixes.

    All feeds are evaluated up to `until`, which defaults to the latest change across feeds, so a
    feed that stops permanently is reported as a stall. `score` is comparable to a z-score;
    anomalies below `threshold` are filtered out.
    """
    changes = union_feed_envelopes(load_tables(spark, source)).filter(is_state_change())
    return find_anomalies(changes, threshold, until)
