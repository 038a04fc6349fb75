"""Channel reports: profiling, degradation patterns and drift between service and training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.values import all_finite
from wearcast.models.patterns import (
    compute_failure_signatures,
    fit_wear_index,
    cluster_signatures,
)
from wearcast.operators import channels
from wearcast.operators.labels import label_rul
from wearcast.operators.partitions import repartition_if_small
from wearcast.operators.ranking import (
    build_auc_aggregates,
    build_risk_curve,
    count_by_risk,
)
from wearcast.schema import FEATURES, CONSTANT_CHANNELS, SENSORS, get_features_by_prefix
from wearcast.sources.datasets import read_histories, read_table, get_table_path
from wearcast.sources.store import Table
from wearcast.sources.workspace import make_unique_path, create_small_dataframe

PERCENTS = (1, 25, 50, 75, 99)


def run_wear_index(spark: SparkSession, data_path: str, output_path: str) -> DataFrame:
    """Fit the wear index, write it for every reading with finite sensor values, and return the model terms."""
    readings = read_histories(spark, data_path).filter(all_finite(SENSORS))
    wear_index = fit_wear_index(readings)
    Table(spark, output_path).replace(
        readings.select(
            "row_no", "unit", "cycle", wear_index.value().alias("wear_index")
        )
    )
    return wear_index.terms(spark)


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's counts, range, mean and standard deviation, and whether it is dropped from training."""
    return channels.profile_channels(_load_histories(spark, data_dir)).select(
        "channel",
        "n_values",
        "n_missing",
        "n_distinct",
        "lowest",
        "highest",
        "mean",
        "deviation",
        F.col("channel").isin(*CONSTANT_CHANNELS).alias("dropped"),
    )


def channel_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five percentiles per channel, within a rank error of 0.001, as reference ranges for new data."""
    return channels.approx_channel_percentiles(
        _load_histories(spark, data_dir), PERCENTS
    )


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and RUL."""
    return channels.compute_pairwise_correlations(
        label_rul(read_table(spark, data_dir, "telemetry")), [*FEATURES, "rul"]
    )


def degradation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's fleet-wide 10th, 50th and 90th percentiles by RUL."""
    return channels.compute_deciles_by_rul(label_rul(_load_histories(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each site's feature drift from the training data, in both mean and distribution."""
    readings = repartition_if_small(
        read_table(spark, data_dir, "service_readings"), "reading_id"
    )
    return channels.compute_drift_by_site(readings, _load_histories(spark, data_dir))


def sensor_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each channel, rising or falling, as a univariate risk score for failure within 30 cycles."""
    labelled = repartition_if_small(
        read_table(spark, data_dir, "labelled_telemetry"), "row_no"
    ).filter("rul IS NOT NULL")
    features = get_features_by_prefix(labelled)
    unpivoted = channels.unpivot_channels(
        labelled, features, ["rul"]
    ).withColumnRenamed("value", "risk")
    directions = ["rising", "falling"]
    risk_counts = (
        count_by_risk(unpivoted, ["channel"])
        .withColumn("direction", F.explode(F.lit(directions)))
        .withColumn("risk", F.expr("if(direction = 'rising', risk, -risk)"))
    )
    keys = ["channel", "direction"]
    combinations = [
        (i, direction, name)
        for i, name in enumerate(features)
        for direction in directions
    ]
    return (
        create_small_dataframe(
            spark, combinations, "channel int, direction string, feature string"
        )
        .join(
            build_risk_curve(risk_counts, keys)
            .groupBy(keys)
            .agg(*build_auc_aggregates()),
            keys,
            "left",
        )
        .withColumn("n_rows", F.expr("coalesce(n_positive + n_negative, 0)"))
        .select("feature", "direction", "n_rows", "roc_auc", "average_precision")
    )


def health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised wear index, write its value per reading, and return the sensor weights."""
    return run_wear_index(
        spark,
        get_table_path(data_dir, "telemetry"),
        make_unique_path(spark, "wear-index"),
    )


def failure_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed engines into two groups by their sensor values over the last 30 cycles."""
    return cluster_signatures(
        compute_failure_signatures(
            label_rul(read_table(spark, data_dir, "telemetry"), cap=None)
        )
    )


def _load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "telemetry"), "row_no")
