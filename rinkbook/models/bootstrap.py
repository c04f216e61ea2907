"""Poisson bootstrap confidence intervals for returns grouped by rest.

Sampling a group's bets with replacement requires the whole group in one task. Giving each bet a Poisson(1)
weight yields nearly the same distribution of the mean (Chamandy et al., 2012), and can be done for each
shard of the bets independently. Bets with equal returns are sampled together, as Poisson(count).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rinkbook.operators.bets import REST_COLUMNS
from rinkbook.operators.returns import SMALL_SAMPLE_THRESHOLD
from rinkbook.operators.skew import join_summary
from rinkbook.schemas import DOUBLE, INT, LONG, struct
from rinkbook.staging import materialize

RESAMPLES = 2000
CONFIDENCE = 0.95
# A group's distinct returns are hashed into shards of about this size, each resampled in a separate call.
RETURNS_PER_SHARE = 2000

_GROUP_FIELDS = dict.fromkeys(REST_COLUMNS, INT)
SHARD_DRAWS_SCHEMA = struct(
    **_GROUP_FIELDS, seed=LONG, draws=ArrayType(DOUBLE), profit=ArrayType(DOUBLE)
)
INTERVALS_SCHEMA = struct(**_GROUP_FIELDS, low=DOUBLE, high=DOUBLE)


def _get_group_keys(rows: pa.Table, *extra_keys: str) -> dict[str, pa.ChunkedArray]:
    return {name: rows[name][:1] for name in [*REST_COLUMNS, *extra_keys]}


def _resample_shard(share: pa.Table) -> pa.Table:
    """Return the number of bets drawn from this shard, and their profit, for each resample."""
    share = share.sort_by("ml_net_ret")
    rng = np.random.default_rng(abs(share["seed"][0].as_py()))
    weights = rng.poisson(share["bets"].to_numpy(), (RESAMPLES, len(share))).astype(
        float
    )
    profit = (weights * share["ml_net_ret"].to_numpy()).sum(axis=1)
    return pa.table(
        {
            **_get_group_keys(share, "seed"),
            "draws": [weights.sum(axis=1)],
            "profit": [profit],
        }
    )


def _compute_confidence_interval(shares: pa.Table) -> pa.Table:
    shares = shares.sort_by("seed")
    draws, profit = (np.sum(shares[name].to_numpy()) for name in ("draws", "profit"))
    means = profit[draws > 0] / draws[draws > 0]
    low, high = np.quantile(means, [(1 - CONFIDENCE) / 2, (1 + CONFIDENCE) / 2])
    return pa.table({**_get_group_keys(shares), "low": [low], "high": [high]})


def rest_roi_bootstrap(
    bets: DataFrame, sample_threshold: int = SMALL_SAMPLE_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Compute moneyline ROI per rest combination, with confidence bounds ``roi_low`` and ``roi_high``.

    Draws are seeded by group and shard, so they don't depend on partitioning or task retries.
    """
    net_return = F.col("ml_net_ret")
    return_counts = materialize(
        bets.groupBy(*REST_COLUMNS, net_return).agg(F.count("*").alias("bets"))
    )
    groups = (
        return_counts.groupBy(*REST_COLUMNS)
        .agg(
            F.sum("bets").alias("total_games"),
            (F.sum(net_return * F.col("bets")) / F.sum("bets")).alias("avg_roi"),
            F.min(net_return).alias("worst"),
            F.max(net_return).alias("best"),
            F.ceil(F.count("*") / RETURNS_PER_SHARE).alias("shares"),
        )
        .filter(F.col("total_games") > sample_threshold)
    )
    intervals = (
        join_summary(
            return_counts, groups.select(*REST_COLUMNS, "shares"), REST_COLUMNS
        )
        .withColumn(
            "seed",
            F.xxhash64(
                F.lit(seed), *REST_COLUMNS, F.pmod(F.xxhash64(net_return), "shares")
            ),
        )
        .groupBy(*REST_COLUMNS, "seed")
        .applyInArrow(_resample_shard, SHARD_DRAWS_SCHEMA)
        .groupBy(*REST_COLUMNS)
        .applyInArrow(_compute_confidence_interval, INTERVALS_SCHEMA)
    )
    # Clamp to the observed range, since rounding error can push a mean of equal values outside it.
    bounds = (
        F.least(F.greatest(bound, "worst"), "best").alias(f"roi_{bound}")
        for bound in ("low", "high")
    )
    return groups.join(intervals, REST_COLUMNS).select(
        *REST_COLUMNS, "total_games", "avg_roi", *bounds
    )
