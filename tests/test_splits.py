"""Tests for train/test splits and cross-validation folds grouped by engine."""

import pytest

from tests import brute_force
from tests.support import collect_sorted_tuples
from wearcast.operators.splits import split_engines, with_folds, with_holdout


@pytest.mark.parametrize(
    ("engines", "share", "held_out"),
    [(0, 0.25, 0), (1, 0.25, 1), (5, 0.25, 2), (30, 0.1, 3), (20_001, 0.25, 5001)],
)
def test_holds_out_exact_number_of_engines(spark, engines, share, held_out):
    df = spark.range(engines).selectExpr("explode(array(id, id, null)) AS unit")
    train, test = (
        set(collect_sorted_tuples(split_df))
        for split_df in split_engines(df, test_share=share)
    )
    assert (len(train), len(test), train & test) == (
        engines - held_out,
        held_out,
        set(),
    )


def test_holdout_depends_on_seed_but_not_duplicates_or_partitioning(spark):
    def get_holdout_keys(df, seed):
        return set(
            collect_sorted_tuples(
                with_holdout(df, "tail", seed=seed).where("held_out"), "tail"
            )
        )

    df = spark.range(40).selectExpr("concat('E-', id) AS tail")
    assert (
        get_holdout_keys(df, 1)
        == get_holdout_keys(df.union(df.limit(7)).repartition(3), 1)
        != get_holdout_keys(df, 2)
    )


@pytest.mark.parametrize("engines", [2, 7, 9000])
def test_folds_are_assigned_evenly_in_hash_order(spark, engines):
    folds_pdf = with_folds(spark.range(engines).toDF("unit"), 4).toPandas()
    assert (
        folds_pdf["fold"].tolist()
        == brute_force.assign_folds(folds_pdf["unit"]).tolist()
    )
