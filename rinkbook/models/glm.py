"""Generalised linear models, fitted with one Spark aggregation per iteration and scored as column expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.models import newton
from rinkbook.staging import cached

INTERCEPT = "intercept"
# Below this many groups, running an iteration in a single task is faster than shuffling partial aggregates.
GROUPS_PER_TASK = 200_000


def binomial(score: Column) -> tuple[Column, Column, Column]:
    """Return the log partition function, mean and variance of a binary outcome, given its log odds."""
    exp_neg_abs = F.exp(-F.abs(score))
    log_partition = F.greatest(score, F.lit(0.0)) + F.log1p(exp_neg_abs)
    return (
        log_partition,
        1 / (1 + F.exp(-score)),
        exp_neg_abs / (1 + exp_neg_abs) / (1 + exp_neg_abs),
    )


def poisson(score: Column) -> tuple[Column, Column, Column]:
    """Return the log partition function, mean and variance of a Poisson count, given its log mean."""
    return (F.exp(score),) * 3


FAMILIES = {"binomial": binomial, "poisson": poisson}


@dataclass(frozen=True)
class LinearModel:
    """Coefficient estimates by term, including the intercept. Estimates are null if the training set was empty."""

    estimates: dict[str, float | None]
    train_rows: int

    def linear_score(self) -> Column:
        """Return the linear predictor: the intercept plus each coefficient times its feature column."""
        terms = (
            F.lit(estimate).cast("double") * (1 if term == INTERCEPT else F.col(term))
            for term, estimate in self.estimates.items()
        )
        return sum(terms, F.lit(0.0))

    def probability(self) -> Column:
        """Return the predicted probability for a binomial model."""
        return 1 / (1 + F.exp(-self.linear_score()))

    def rounded(self, decimals: int) -> Self:
        """Return a copy of the model with its estimates rounded to ``decimals`` places."""
        estimates = {
            term: value and round(value, decimals)
            for term, value in self.estimates.items()
        }
        return replace(self, estimates=estimates)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per term, for reporting and persistence."""
        terms = (
            F.struct(
                F.lit(term).alias("term"),
                F.lit(estimate).cast("double").alias("estimate"),
            )
            for term, estimate in self.estimates.items()
        )
        return spark.range(1, numPartitions=1).select(
            F.inline(F.array(*terms)),
            F.lit(self.train_rows).cast("long").alias("train_rows"),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from a DataFrame produced by :meth:`to_table`."""
        rows = table.collect()
        return cls({row.term: row.estimate for row in rows}, rows[0].train_rows)


class Likelihood:
    """Loss, gradient and Hessian as native aggregate expressions, which keeps the training data in the JVM.

    Each row represents ``size`` observations with identical features, whose outcomes sum to ``total``.
    Pre-aggregating this way gives the same optimum as the raw observations and makes each iteration much cheaper.
    """

    def __init__(
        self, features: Sequence[str], total: str, size: str, family: Callable
    ):
        inputs = [F.lit(1.0), *map(F.col, features)]
        outcome_sum = F.col(total)
        count = F.col(size)
        score = F.col("_score")
        log_partition, mean, variance = family(score)
        self._moments = {
            "_residual": count * mean - outcome_sum,
            "_weight": count * variance,
        }
        # Spark deduplicates identical aggregate expressions, so only half of the symmetric Hessian is computed.
        index_pairs = map(sorted, product(range(len(inputs)), repeat=2))
        summands = [
            count * log_partition - outcome_sum * score,
            *(F.col("_residual") * value for value in inputs),
            *(F.col("_weight") * inputs[i] * inputs[j] for i, j in index_pairs),
        ]
        self._sums = F.array(*map(F.sum, summands)).alias("sums")

    def sums(self, rows: DataFrame, score: Column, *group_cols: str) -> DataFrame:
        """Aggregate each group's ``sums`` at ``score``, for :func:`~rinkbook.models.newton.take_newton_step`."""
        return (
            rows.withColumn("_score", score)
            .withColumns(self._moments)
            .groupBy(*group_cols)
            .agg(self._sums)
        )


def fit_glm(
    groups: DataFrame,
    features: Sequence[str],
    total: str,
    size: str,
    family: Callable,
    ridge: float = 0.0,
) -> LinearModel:
    """Fit a GLM from one of the ``FAMILIES``, with an intercept and coefficients on the original feature scale.

    ``groups`` is pre-aggregated as described in :class:`Likelihood`, and ``ridge`` is the penalty per observation.
    MLlib's solver has no step-size control and can diverge on a single heavily duplicated bet. This solver
    either converges to the optimum or raises ``ArithmeticError``.
    """
    terms = [INTERCEPT, *features]
    likelihood = Likelihood(features, total, size, family)

    def compute_sums(beta: np.ndarray) -> np.ndarray:
        model = LinearModel(dict(zip(terms, beta[0].tolist())), train_rows)
        return np.array(
            [
                row.sums
                for row in likelihood.sums(train_df, model.linear_score()).collect()
            ]
        )

    numeric_cols = (F.col(name).cast("double") for name in (total, *features))
    with cached(groups.select(size, *numeric_cols)) as cached_df:
        num_groups, train_rows = cached_df.agg(
            F.count("*"), F.zeroifnull(F.sum(size))
        ).first()
        if not train_rows:
            return LinearModel(dict.fromkeys(terms), 0)
        train_df = cached_df.coalesce(num_groups // GROUPS_PER_TASK + 1)
        penalty = np.array([0.0, *[ridge * train_rows] * len(features)])
        (estimates,) = newton.minimise(compute_sums, 1, penalty).tolist()
    return LinearModel(dict(zip(terms, estimates)), train_rows)
