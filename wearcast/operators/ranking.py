"""Exact ROC and precision-recall metrics for a risk score.

MLlib's evaluators bin the scores, interpolate the precision-recall curve and weight F1 by class, so their
results differ. Here, tied scores form a single step of the curve, which matters because ties are common
among clamped and rounded predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.defaults import HORIZON
from wearcast.functions.errors import f1_score
from wearcast.operators.ordering import with_running_totals
from wearcast.sources.workspace import materialise

# Number of bins per doubling of the risk score in the single-pass approximation.
_BINS_PER_OCTAVE = 1024


def count_by_risk(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    horizons: Sequence[int] = (HORIZON,),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count all rows, and those with ``rul`` within each horizon, per group and distinct ``risk``.

    Rows with a null risk are excluded.
    """
    failure_counts = [
        F.count_if(F.col("rul") <= horizon).alias(f"failing_{horizon}")
        for horizon in horizons
    ]
    return (
        df.groupBy(*group_cols, "risk")
        .agg(F.count("risk").alias("n_rows"), *failure_counts, *also)
        .filter("n_rows > 0")
    )


def build_risk_curve(
    risk_counts: DataFrame,
    group_cols: Sequence[str] = (),
    horizons: Sequence[int] = (HORIZON,),
) -> DataFrame:
    """Convert per-risk counts into a curve with one row per group, ``horizon`` and distinct risk.

    ``positives`` and ``negatives`` count the rows at that risk; ``tp`` and ``fp`` count those at or above it.
    """
    count_cols = ["n_rows", *(f"failing_{horizon}" for horizon in horizons)]
    cumulative = with_running_totals(
        materialise(risk_counts),
        group_cols,
        ["-risk"],
        {f"sum_{name}": F.col(name) for name in count_cols},
    )
    points_sql = ", ".join(
        f"struct({h} AS horizon, failing_{h} AS positives, n_rows - failing_{h} AS negatives, "
        f"sum_failing_{h} AS tp, sum_n_rows - sum_failing_{h} AS fp)"
        for h in horizons
    )
    return cumulative.selectExpr(
        *(name for name in risk_counts.columns if name not in count_cols),
        f"inline(array({points_sql}))",
    )


def build_auc_aggregates() -> list[Column]:
    """Build aggregate expressions for a curve's class counts, ROC-AUC and step-wise average precision.

    Ties count as half in ROC-AUC. Both metrics are null if either class is absent.
    """
    return [
        F.expr("coalesce(sum(positives), 0) AS n_positive"),
        F.expr("coalesce(sum(negatives), 0) AS n_negative"),
        F.expr(
            "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives)) AS roc_auc"
        ),
        F.expr(
            "if(sum(negatives) > 0, try_divide(sum(positives * (tp / (tp + fp))), sum(positives)), null) "
            "AS average_precision"
        ),
    ]


def compute_classifier_metrics(
    curve: DataFrame, predicted_positive: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, F1, ROC-AUC and average precision for each group of a curve."""

    def sum_where(condition: Column, count_col: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

    metrics = curve.groupBy(*group_cols).agg(
        sum_where(predicted_positive, "positives").alias("tp"),
        sum_where(predicted_positive, "negatives").alias("fp"),
        sum_where(~predicted_positive, "positives").alias("fn"),
        sum_where(~predicted_positive, "negatives").alias("tn"),
        *build_auc_aggregates(),
    )
    return metrics.withColumn("f1", f1_score(F.col("tp"), F.col("fp"), F.col("fn")))


def approx_auc_metrics(
    df: DataFrame,
    horizons: Sequence[int],
    auc_tolerance: float = 0.002,
    precision_tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ROC-AUC and average precision per horizon, within absolute tolerances, without sorting the rows.

    Scores are binned in one pass. Only the order within a bin is lost, so the bin counts bound the error. If
    scores are so tightly clustered that a bound exceeds its tolerance, fall back to the exact curve.
    """
    exact_risk = F.col("exact")
    bin_value = F.pow(
        F.lit(2.0),
        F.rint(F.log2(F.abs(exact_risk)) * _BINS_PER_OCTAVE) / _BINS_PER_OCTAVE,
    )
    binned = df.select("rul", F.col("risk").alias("exact")).withColumn(
        "risk", F.signum(exact_risk) * F.coalesce(bin_value, F.lit(0.0))
    )
    risk_counts = count_by_risk(
        binned,
        horizons=horizons,
        also=[(F.min(exact_risk) < F.max(exact_risk)).alias("mixed")],
    )
    unordered_pairs = "sum(if(mixed, double(positives) * negatives, 0))"
    precision_range = (
        "tp / (tp + fp - negatives) - (tp - positives + 1) / (tp - positives + 1 + fp)"
    )
    precision_error_bound = (
        f"sum(if(mixed AND positives > 0, positives * ({precision_range}), 0))"
    )
    exceeds_tolerance = F.expr(
        f"{unordered_pairs} / 2 > {auc_tolerance}D * sum(positives) * sum(negatives) "
        f"OR {precision_error_bound} > {precision_tolerance}D * sum(positives) AS too_coarse"
    )
    curve = build_risk_curve(risk_counts, horizons=horizons)
    approx_metrics = materialise(
        curve.groupBy("horizon").agg(*build_auc_aggregates(), exceeds_tolerance)
    )
    if approx_metrics.filter("too_coarse").isEmpty():
        return approx_metrics.drop("too_coarse")
    curve = build_risk_curve(count_by_risk(df, horizons=horizons), horizons=horizons)
    return curve.groupBy("horizon").agg(*build_auc_aggregates())
