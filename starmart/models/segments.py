"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.models.store import StoredModel

# Log-transform the features so that outliers do not each form their own cluster.
RFM_FEATURES = (
    "log1p(recency_days)",
    "log1p(purchase_days)",
    "log1p(greatest(total_spent, 0))",
)

# Training converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def compute_rfm(daily_spend: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's ``recency_days``, ``purchase_days`` and ``total_spent`` up to ``as_of``."""
    return (
        daily_spend.where(F.col("date") <= as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            F.count("*").alias("purchase_days"),
            F.sum("spend").cast("decimal(22,2)").alias("total_spent"),
        )
    )


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """RFM scaling parameters and standardized cluster centroids, ordered by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm: DataFrame, num_segments: int, seed: int = 0) -> SegmentModel:
        """Train on the output of `compute_rfm`. The input is scanned more than once."""
        customer_count, means, stddevs = rfm.agg(
            F.count("*"),
            F.array(
                *(F.expr(f"coalesce(avg({feature}), 0)") for feature in RFM_FEATURES)
            ),
            F.array(
                *(
                    F.expr(f"coalesce(stddev_pop({feature}), 0)")
                    for feature in RFM_FEATURES
                )
            ),
        ).first()
        base_model = cls(means, stddevs, [[0.0] * len(RFM_FEATURES)])
        if not customer_count:
            return base_model
        features = rfm.select(
            array_to_vector(F.array(*base_model._point())).alias("features")
        )
        # The default solver fails when there are fewer distinct points than segments.
        kmeans_model = KMeans(
            k=num_segments,
            seed=seed,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
            solver="row",
        ).fit(features)
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
        return replace(
            base_model, centres=sorted(centroids, key=lambda centroid: centroid[-1])
        )

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add ``cluster``, the index of the nearest centroid."""
        features = self._point()
        squared_distances = F.array(
            *(
                sum(
                    (feature - coord) ** 2
                    for feature, coord in zip(features, centroid, strict=True)
                )
                for centroid in self.centres
            )
        )
        nearest = F.expr("int(array_position(_distances, array_min(_distances)) - 1)")
        return (
            rfm.withColumn("_distances", squared_distances)
            .withColumn("cluster", nearest)
            .drop("_distances")
        )

    def _point(self) -> list[Column]:
        return [
            (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                RFM_FEATURES, self.means, self.deviations, strict=True
            )
        ]
