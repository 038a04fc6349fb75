"""Many-to-one joins that handle skewed keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. Here one side is
almost always a per-engine aggregate, so that optimisation does not apply and hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import get_max_broadcast_values, get_rows_per_partition
from wearcast.sources.workspace import materialise

# Salt only the most frequent keys to limit the broadcast size. Any other key has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have one fixed-width row per key.

    The lookup table is materialised and counted. If it is small, it is broadcast to avoid shuffling ``df``.
    Otherwise hot keys are salted across partitions using the ``spread_by`` columns, which should vary
    between rows with the same key. Null keys never match.
    Pass ``counted_on`` to detect hot keys from a table that has the same keys as ``df`` but is cheaper to read.
    """
    lookup_df = materialise(lookup_df)
    if lookup_df.count() * len(lookup_df.columns) <= get_max_broadcast_values(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, list(join_keys), spread_by, how, counted_on)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: Sequence[str],
    how: str,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run the shuffle join for ``lookup_join``, salting hot keys and replicating their lookup rows once per salt."""
    hot_keys = materialise(
        (df if counted_on is None else counted_on)
        .groupBy(F.xxhash64(*join_keys).alias("_key"))
        .agg(
            F.ceil(F.count("*") / get_rows_per_partition(df.sparkSession)).alias(
                "_salts"
            )
        )
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        # Joining on the key's hash also salts null keys, whose rows a left join must preserve.
        return (
            side.withColumn("_key", F.xxhash64(*join_keys))
            .join(F.broadcast(hot_keys), "_key", "left")
            .drop("_key")
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    salted = with_salt_counts(df).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    replicated = with_salt_counts(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
