"""Four-week forecast of daily demand per product category.

Daily demand for a single category is too noisy to model, so the forecast is top-down: trend and
weekly and yearly seasonality are fitted on the daily totals across all categories. The forecast
total is then allocated by each category's exponentially weighted share of demand.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.changes import union_all
from orderflow.operators.lines import with_category, with_header
from orderflow.plans.learning.reporting import publish_predictions
from orderflow.session import materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables

HORIZON_DAYS = 28
TOTAL_HALF_LIFE_DAYS = 3 * 365
SHARE_HALF_LIFE_DAYS = 120

_DAYS_PER_WEEK = 7
_DAYS_PER_YEAR = 365.25
_LEVEL_DAYS = 28
_IRLS_ITERATIONS = 25


def _build_calendar_features(days: np.ndarray, history_days: int) -> np.ndarray:
    """Build the design matrix, with one column per effect.

    Trend and yearly seasonality can only be separated with more than a year of history.
    """
    terms = [
        np.ones(len(days)),
        days >= -_LEVEL_DAYS,
        *(days % _DAYS_PER_WEEK == n for n in range(_DAYS_PER_WEEK)),
    ]
    if history_days > 1.25 * _DAYS_PER_YEAR:
        years = days / _DAYS_PER_YEAR
        trend = np.minimum(days, HORIZON_DAYS) / _DAYS_PER_YEAR
        terms += [trend, trend**2, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    return np.column_stack(terms)


def forecast_totals(history: Mapping[int, int]) -> list[float]:
    """Forecast total units for each day of the horizon.

    `history` maps day offsets to units, where -1 is the day before the forecast starts.

    Fits a Poisson regression by iteratively reweighted least squares (IRLS). Outliers, such as
    outages or bulk orders, are downweighted so they do not carry into the forecast. Weights decay
    with age, but no day is dropped. A history that ends more than one horizon ago is treated as
    truncated rather than followed by zero sales, and its trend is not extrapolated across the gap.
    Forecasts are capped at twice the historical daily maximum.
    """
    if not history:
        return [0.0] * HORIZON_DAYS
    history_end = max(history) + 1 if max(history) < -HORIZON_DAYS else 0
    units = np.array(
        [history.get(day, 0) for day in range(min(history), history_end)], dtype=float
    )
    days = np.arange(-len(units), 0)
    train_features = _build_calendar_features(days, len(units))
    forecast_features = _build_calendar_features(
        np.arange(HORIZON_DAYS) - history_end, len(units)
    )
    recency_weights = np.exp2(days / TOTAL_HALF_LIFE_DAYS)
    ridge_penalty = np.diag([0.0] + [1.0] * (train_features.shape[1] - 1))

    expected = np.full(len(units), units.mean())
    robust_weights = 1.0
    for _ in range(_IRLS_ITERATIONS):
        weighted_features = train_features.T * (
            expected * robust_weights * recency_weights
        )
        target = np.log(expected) + np.minimum(units / expected - 1, 5)
        coefficients = np.linalg.solve(
            weighted_features @ train_features + ridge_penalty,
            weighted_features @ target,
        )
        expected = np.exp(train_features @ coefficients)
        residuals = np.abs(units - expected) / np.sqrt(expected)
        robust_weights = 1 / (
            1 + (residuals / (2 * max(np.quantile(residuals[units > 0], 0.9), 1))) ** 4
        )
    return np.minimum(
        np.exp(forecast_features @ coefficients), 2 * units.max()
    ).tolist()


def _compute_error_metrics(forecasts: DataFrame) -> DataFrame:
    return forecasts.selectExpr(
        "sum(actual_units) AS actual_units",
        "sqrt(avg(pow(forecast_units - actual_units, 2))) AS model_root_mean_squared_error",
        "sqrt(avg(pow(baseline_units - actual_units, 2))) AS baseline_root_mean_squared_error",
    )


def forecast_category_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: date = date(2024, 12, 3),
) -> DataFrame:
    """Forecast each category's ordered units for 28 days from `start`, using only earlier days.

    The baseline is a seasonal naive forecast that repeats the last week before `start`.
    """
    tables = load_tables(spark, source)
    category_column = "product_category_id"
    order_days = tables["order_headers"].select(
        "sales_order_id", F.datediff("order_date", F.lit(start)).alias("day")
    )
    lines = with_category(
        tables["order_details"].filter("order_qty > 0"), tables["products"]
    )
    weighted_units = F.expr(
        f"sum(IF(day < 0, units * pow(2, day / {SHARE_HALF_LIFE_DAYS}), 0))"
    )
    daily_units, metrics = materialize_with_metrics(
        with_header(
            lines,
            order_days.filter(F.col("day") < HORIZON_DAYS),
            tables["order_details"],
        )
        .groupBy(category_column, "day")
        .agg(F.sum("order_qty").alias("units")),
        weight=weighted_units,
    )
    history = daily_units.filter("day < 0")
    totals = F.lit(forecast_totals(dict(history.groupBy("day").sum("units").collect())))
    model_forecast = (
        history.groupBy(category_column)
        .agg((weighted_units / (metrics["weight"] or 1.0)).alias("share"))
        .select("*", F.posexplode(totals).alias("day", "total"))
        .selectExpr(category_column, "day", "share * total AS forecast")
    )
    baseline_forecast = daily_units.filter(
        F.col("day").between(-_DAYS_PER_WEEK, -1)
    ).selectExpr(
        category_column,
        f"explode(sequence(day + {_DAYS_PER_WEEK}, {HORIZON_DAYS - 1}, {_DAYS_PER_WEEK})) AS day",
        "units AS baseline",
    )
    forecasts = (
        union_all([model_forecast, baseline_forecast, daily_units.filter("day >= 0")])
        .groupBy(category_column, F.date_add(F.lit(start), "day").alias("forecast_day"))
        .agg(
            F.max("forecast").alias("forecast_units"),
            F.coalesce(F.max("units"), F.lit(0)).alias("actual_units"),
            F.coalesce(F.max("baseline"), F.lit(0)).alias("baseline_units"),
        )
        .filter("forecast_units IS NOT NULL")
    )
    published = publish_predictions(
        StagedVersion(spark, output),
        "demand_forecasts",
        forecasts,
        _compute_error_metrics,
    )
    return published.drop("baseline_units")
