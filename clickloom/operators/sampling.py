"""Deterministic, hash-based sampling.

Each row's random value is a hash of the seed and its identifying columns ``by``, so results do not depend on
storage layout or task retries. Rows that are equal in those columns get the same value.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.functions.columns import bucketize, unit_hash
from clickloom.operators.joins import join_lookup
from clickloom.operators.ranking import top_k, top_n_per_group


def bernoulli_sample(
    df: DataFrame, by: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Keep each row with probability ``fraction``."""
    return df.filter(unit_hash(by, seed) < fraction)


def fixed_size_sample(
    df: DataFrame, by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, with a 1-based row number in ``pick``."""
    return top_k(df, [unit_hash(by, seed), *by], size).withColumnRenamed(
        "place", "pick"
    )


def stratified_sample(
    df: DataFrame,
    by: Sequence[str],
    quotas: DataFrame,
    strata: Sequence[str],
    max_quota: int,
    seed: int,
) -> DataFrame:
    """Sample ``quota`` rows per stratum, as given in ``quotas``, with a 1-based row number in ``pick``.

    ``max_quota`` must be an upper bound on all quotas. It lets each task discard most rows before the shuffle.
    """
    candidates = top_n_per_group(df, strata, [unit_hash(by, seed), *by], max_quota)
    with_quotas = join_lookup(
        candidates.withColumnRenamed("place", "pick"), quotas, strata
    )
    return with_quotas.filter(col("pick") <= col("quota"))


def with_split(
    df: DataFrame, by: Sequence[str], weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Assign each row to exactly one split, ``split_name``, with probability proportional to the split's weight."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every set needs a positive weight")
    *names, last_name = weights
    bounds = (
        cumulative_weight / sum(weights.values())
        for cumulative_weight in accumulate(weights.values())
    )
    return df.withColumn(
        "split_name",
        bucketize(unit_hash(by, seed), dict(zip(names, bounds)), above=last_name),
    )
