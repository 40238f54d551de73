"""Approximate aggregates for fast dashboard figures, and a repeatable point sample.

Sketches are mergeable, so per-partition partial results combine before the
shuffle and a hot group never lands on one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestgrid.operators.analytics import with_grand_total


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Distinct count estimate from an HLL sketch (relative standard error about
    1.04 / 2^(k/2), under 1% at k = 14). Small sets are held as exact coupons, so
    counts in the hundreds come out exact unless two values collide in 26 bits."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))


# Groups whose estimate is below this get an exact count (the estimate's error
# there is far below the margin to 100).
EXACT_BELOW = 150
# Largest number of small-group keys sent to every task as a broadcast.
BROADCAST_KEYS = 100_000


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str = "distinct",
                       lg_config_k: int = 14, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Rows (exact) and distinct non-null values of ``col`` per key: a sketch
    estimate, replaced by the exact count where the estimate is below
    ``exact_below``.

    Only rows of those small groups are counted exactly. They are picked with a
    broadcast of the small groups' keys when there are at most
    ``BROADCAST_KEYS`` of them (checked first), else with a shuffled semi-join."""
    est = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                approx_distinct(col, lg_config_k).alias("_est")).persist()
    renamed = [f"_key{i}" for i in range(len(keys))]
    small = est.where(F.col("_est") < exact_below).select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)])
    n_small = small.count()
    side = F.broadcast(small) if n_small <= BROADCAST_KEYS else small
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    exact = (df.join(side, cond, "left_semi").groupBy(*keys)
             .agg(F.count_distinct(F.col(col)).alias("_exact"))
             .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_exact"))
    joined = est.join(exact, [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)], "left")
    return joined.select(*keys, "rows", F.coalesce("_exact", "_est").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per key: rows and approximate quantiles of ``col``; each is a value of the
    group whose rank is within ``rows / accuracy`` of the exact rank."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(*keys, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Values of ``col`` (non-null) holding at least ``support`` of all rows, with counts.

    Counting is exact: partial aggregation keeps one row per value per input
    partition before the shuffle, which for a low-cardinality key such as a ZIP
    code is smaller than a sketch."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows_estimate"))
    with_total = with_grand_total(counts, "rows_estimate", "_n")
    return (with_total.where(F.col(col).isNotNull()
                             & (F.col("rows_estimate") >= F.lit(support) * F.col("_n")))
            .select(col, "rows_estimate"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so the same seed keeps the
    same rows however the data is partitioned or ordered."""
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return df.where(u < fraction)
