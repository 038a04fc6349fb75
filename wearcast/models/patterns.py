"""Unsupervised models: a PCA wear index and k-means clustering of engine failure patterns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.defaults import HORIZON, SEED
from wearcast.functions.values import all_finite, double_sql
from wearcast.operators.moments import compute_moments
from wearcast.operators.partitions import run_concurrently
from wearcast.schema import SENSORS
from wearcast.sources.workspace import materialise, create_small_dataframe


@dataclass(frozen=True)
class WearIndex:
    """The first principal component of the sensors, with its explained variance ratio."""

    sensors: Sequence[str]
    means: Sequence[float]
    loadings: Sequence[float]
    explained: float | None

    def value(self) -> Column:
        """Return a reading's wear index as a column expression."""
        terms = [
            f"{double_sql(loading)} * ({name} - {double_sql(mean)})"
            for name, mean, loading in zip(self.sensors, self.means, self.loadings)
        ]
        return F.expr(" + ".join(terms))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per sensor with its mean, its loading and the component's explained variance ratio."""
        rows = [
            (*term, self.explained)
            for term in zip(self.sensors, self.means, self.loadings)
        ]
        return create_small_dataframe(
            spark, rows, "sensor string, mean double, loading double, explained double"
        )


def fit_wear_index(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> WearIndex:
    """Fit the wear index on readings with finite sensor values, signed so the first non-zero loading is positive."""
    moments = compute_moments(readings, sensors)
    eigvals, eigvecs = np.linalg.eigh(moments.scatter)
    loadings = np.where(np.abs(eigvecs[:, -1]) > 1e-14, eigvecs[:, -1], 0.0)
    loadings = loadings * np.sign(loadings[np.flatnonzero(loadings)[0]]) + 0.0
    explained = (
        float(eigvals[-1] / moments.scatter.trace()) if moments.scatter.any() else None
    )
    return WearIndex(sensors, moments.mean.tolist(), loadings.tolist(), explained)


def compute_failure_signatures(
    labelled_df: DataFrame, sensors: Sequence[str] = SENSORS, horizon: int = HORIZON
) -> DataFrame:
    """Average each sensor per engine over its complete readings within the failure horizon."""
    return (
        labelled_df.filter((F.col("rul") <= horizon) & all_finite(sensors))
        .groupBy("unit")
        .agg(F.array(*map(F.avg, sensors)).alias("signature"))
    )


def cluster_signatures(
    signatures: DataFrame, n_clusters: int = 2, n_init: int = 4, seed: int = SEED
) -> DataFrame:
    """Add each engine's k-means cluster (``pattern``) and its ``distance`` from the cluster centroid.

    The best of ``n_init`` runs is kept, because a single run can converge on a few outliers. Clusters are numbered
    from 1 in order of their smallest unit, so that the numbering does not depend on initialisation.
    """
    spark = signatures.sparkSession
    signatures = materialise(signatures)
    if signatures.isEmpty():
        return signatures.selectExpr(
            "unit", "signature", "1 AS pattern", "0D AS distance"
        )
    features_df = signatures.withColumn("features", array_to_vector("signature"))

    def fit_kmeans(run: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct signatures than clusters.
        return KMeans(
            k=n_clusters, seed=seed + run, maxIter=100, tol=1e-6, solver="row"
        ).fit(features_df)

    best_model = min(
        run_concurrently(spark, fit_kmeans, range(n_init)),
        key=lambda model: model.summary.trainingCost,
    )
    clustered_df = best_model.transform(features_df)
    cluster_stats = clustered_df.groupBy("prediction").agg(
        F.min("unit").alias("first_unit"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"),
    )
    numbered_clusters = enumerate(
        sorted(cluster_stats.collect(), key=lambda cluster: cluster.first_unit), start=1
    )
    centroids_df = create_small_dataframe(
        spark,
        [
            (cluster.prediction, pattern, cluster.centre)
            for pattern, cluster in numbered_clusters
        ],
        "prediction int, pattern int, centre array<double>",
    )
    distance_sql = "sqrt(aggregate(zip_with(signature, centre, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap))"
    return clustered_df.join(F.broadcast(centroids_df), "prediction").selectExpr(
        "unit", "signature", "pattern", f"{distance_sql} AS distance"
    )
