"""Publish predictions together with their model and evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_published

logger = logging.getLogger(__name__)


def save_model(staged: StagedVersion, name: str, model: PipelineModel) -> PipelineModel:
    """Save the model for table `name` and return a reloaded copy for scoring.

    A freshly fitted model holds its training summary, which cannot always be sent to executors.
    """
    path = staged.new_directory(f"{name}_model")
    model.save(path)
    staged.state.setdefault("models", {})[name] = staged.folder.shorten(path)
    return PipelineModel.load(path)


def publish_predictions(
    staged: StagedVersion,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish `predictions` as table `name`, along with the metrics row computed by `evaluate`."""
    metrics = staged.replace(
        f"{name}_metrics", evaluate(staged.replace(name, predictions))
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", name, metrics.first().asDict())
    return staged.publish()[name]


def load_model(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    """Load the model that produced table `name` from a published folder."""
    published = load_published(spark, folder)
    return PipelineModel.load(published.folder.resolve(published.state["models"][name]))
