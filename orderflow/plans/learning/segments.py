"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import compress

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.functions.money import total
from orderflow.operators.pricing import with_line_totals
from orderflow.session import materialize_with_metrics
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_published, load_tables

RFM_MEASURES = ("recency_days", "order_count", "revenue")


def _log_scale(measure: str) -> Column:
    return F.expr(f"log1p(greatest(double({measure}), 0d))")


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for `RFM_MEASURES` and the segment centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Segmentation":
        """Load the segmentation that `segment_customers` published to `folder`."""
        return cls(**load_published(spark, folder).state["segmentation"])

    def with_point(self, customers: DataFrame) -> DataFrame:
        """Add `point`, an array of z-scores for the customer's log-scaled RFM measures."""
        z_scores = [
            (_log_scale(measure) - mean) / stddev if stddev else F.lit(0.0)
            for measure, mean, stddev in zip(RFM_MEASURES, self.means, self.deviations)
        ]
        return customers.withColumn("point", F.array(z_scores))

    def nearest(self) -> Column:
        """Return the squared `distance` and `segment` of the centroid nearest to `point`."""
        candidates = []
        for segment, centroid in enumerate(self.centres):
            squared_distance = sum(
                (F.col("point")[axis] - x) ** 2 for axis, x in enumerate(centroid)
            )
            candidates.append(
                F.struct(
                    squared_distance.alias("distance"), F.lit(segment).alias("segment")
                )
            )
        return F.array_min(F.array(candidates))

    def place(self, customers: DataFrame) -> DataFrame:
        """Assign a `segment` to each row. The input must have the `RFM_MEASURES` columns."""
        assigned = self.with_point(customers).withColumn(
            "segment", self.nearest()["segment"]
        )
        return assigned.drop("point")


def _fit_centroids(
    customers: DataFrame, model: Segmentation, segments: int, seed: int
) -> None:
    """Populate `model.centres` using k-means, reinitialising empty clusters where possible."""
    points = model.with_point(customers).select("point")
    kmeans_model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(
        points.select(array_to_vector("point").alias("features"))
    )
    cluster_sizes = kmeans_model.summary.clusterSizes
    model.centres.extend(
        centroid.tolist()
        for centroid in compress(kmeans_model.clusterCenters(), cluster_sizes)
    )
    while len(model.centres) < segments:
        farthest_expr = F.max(F.struct(model.nearest()["distance"], "point"))
        squared_distance, farthest_point = points.agg(farthest_expr).first()[0]
        if squared_distance < 1e-18:
            return
        model.centres.append(farthest_point)


def segment_customers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    segments: int = 5,
    seed: int = SEED,
    at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Cluster customers with at least one order by recency, frequency and revenue.

    Also publishes the scaling parameters and centroids; see `Segmentation.load` and `place`.
    """
    tables = load_tables(spark, source)
    customers, metrics = materialize_with_metrics(
        with_line_totals(tables["order_headers"], tables["order_details"])
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(at.date()), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            total("line_total").alias("revenue"),
        ),
        **{f"mean_{measure}": F.avg(_log_scale(measure)) for measure in RFM_MEASURES},
        **{
            f"deviation_{measure}": F.stddev_pop(_log_scale(measure))
            for measure in RFM_MEASURES
        },
    )
    means, stddevs = (
        [metrics[f"{statistic}_{measure}"] or 0.0 for measure in RFM_MEASURES]
        for statistic in ("mean", "deviation")
    )
    model = Segmentation(means, stddevs, [])
    if any(stddevs):
        _fit_centroids(customers, model, segments, seed)
    else:
        model.centres.append([0.0] * len(RFM_MEASURES))

    staged = StagedVersion(spark, output)
    staged.replace("customer_segments", model.place(customers))
    staged.state["segmentation"] = asdict(model)
    return staged.publish()["customer_segments"]
