"""Cluster devices by typical climate so that each environment (e.g. freezer, bakery) can have its own thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cinderwatch.functions.risk import (
    DEFAULT_RULE,
    MEASUREMENTS,
    RiskRule,
    is_plausible,
)
from cinderwatch.sources.published_table import PublishedTable
from cinderwatch.workspace import truncate_lineage

CLIMATE_FEATURES = tuple(f"mean_{name}" for name in MEASUREMENTS)

# A standard deviation this small is floating-point noise in a constant feature.
_STDDEV_EPSILON = 1e-12


def compute_device_climates(
    readings: DataFrame, min_readings: int = 24, rule: RiskRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each device's mean measurements over its plausible, non-risk readings."""
    return truncate_lineage(
        readings.where(is_plausible() & ~rule.holds())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(m).alias(name) for m, name in zip(MEASUREMENTS, CLIMATE_FEATURES)),
        )
        .where(F.col("readings") >= min_readings)
        .drop("readings")
    )


def _standardise_features(
    means: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(CLIMATE_FEATURES, means, scales)
    ]


@dataclass(frozen=True)
class ClimateClusterModel:
    """A k-means model whose cluster `centres` are in standardised feature space, `(value - mean) * scale`."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, climates: DataFrame, n_clusters: int = 5, restarts: int = 5
    ) -> ClimateClusterModel:
        """Return the lowest-cost model of several k-means runs; a single run often ends in a poor local optimum."""
        moments = climates.agg(
            *(F.array(F.avg(name), F.stddev_pop(name)) for name in CLIMATE_FEATURES)
        ).first()
        means = [mean or 0.0 for mean, _ in moments]
        scales = [
            1 / stddev if (stddev or 0.0) > _STDDEV_EPSILON else 0.0
            for _, stddev in moments
        ]
        if not any(scales):
            return cls(means, scales, [[0.0] * len(CLIMATE_FEATURES)])
        points = climates.select(
            array_to_vector(F.array(*_standardise_features(means, scales))).alias(
                "features"
            )
        )

        @inheritable_thread_target(climates.sparkSession)
        def run_kmeans(seed: int) -> tuple[float, list[list[float]]]:
            model = KMeans(
                k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=100
            ).fit(points)
            return model.summary.trainingCost, sorted(
                centre.tolist() for centre in model.clusterCenters()
            )

        with ThreadPoolExecutor(restarts) as pool:
            _, centres = min(pool.map(run_kmeans, range(restarts)))
        return cls(means, scales, centres)

    def nearest(self) -> Column:
        """Return the index of the cluster centre nearest to each row's climate features."""
        point = _standardise_features(self.means, self.scales)
        distances = F.array(
            *(
                sum((p - c) ** 2 for p, c in zip(point, centre))
                for centre in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        columns = (F.lit(value).alias(name) for name, value in asdict(self).items())
        PublishedTable(path).replace(spark.range(1, numPartitions=1).select(*columns))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClimateClusterModel:
        return cls(**PublishedTable(path).read(spark).first().asDict())
