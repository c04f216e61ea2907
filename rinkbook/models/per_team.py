"""Per-team logistic win models.

MLlib fits one model per job, which is too slow for many thousands of teams. Most teams are instead fitted in
batches within tasks, from their outcome counts. Teams with too many rows for one task are fitted together with
the same Newton updates: solver state is kept in a DataFrame, and each iteration runs one Spark aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.models import newton
from rinkbook.models.glm import Likelihood, binomial
from rinkbook.models.win import FEATURES, count_outcomes
from rinkbook.operators.skew import apply_to_groups, semi_join
from rinkbook.schemas import DOUBLE, LONG, TEXT, struct
from rinkbook.staging import materialize, relay

COEFFICIENTS = ["intercept", "b_team_rest", "b_opp_rest", "b_odds"]
TEAM_MODEL_SCHEMA = struct(
    team_abbr=TEXT, train_rows=LONG, **dict.fromkeys(COEFFICIENTS, DOUBLE)
)

MAX_COUNTS_PER_TASK = 100_000
# Ridge penalty per coefficient; the intercept is not penalised.
RIDGE_PENALTY = np.array([0.0, 1.0, 1.0, 1.0])


def _sum_likelihood_by_team(
    counts: pa.Table, team_idx: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute likelihood terms from per-row coefficients and sum them by team index."""
    terms = newton.likelihood_terms(
        counts, ["wins", "bets", *FEATURES], beta, newton.binomial
    )
    return np.column_stack([np.bincount(team_idx, column) for column in terms.T])


def _fit_local(counts: pa.Table) -> pa.Table:
    encoded = counts["team_abbr"].combine_chunks().dictionary_encode()
    team_idx = encoded.indices.to_numpy()
    estimates = newton.minimise(
        lambda beta: _sum_likelihood_by_team(counts, team_idx, beta[team_idx]),
        len(encoded.dictionary),
        RIDGE_PENALTY,
    )
    train_rows = np.bincount(team_idx, counts["bets"].to_numpy()).astype(np.int64)
    return pa.table(
        [encoded.dictionary, train_rows, *estimates.T], TEAM_MODEL_SCHEMA.names
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _fit_distributed(counts: DataFrame) -> DataFrame:
    @F.arrow_udf("array<double>")
    def update_state(states: pa.Array, sums: pa.Array) -> pa.Array:
        return pa.array(
            newton.take_newton_step(
                _to_matrix(states), _to_matrix(sums), RIDGE_PENALTY
            ).tolist()
        )

    num_terms = len(RIDGE_PENALTY)
    state = F.col("search")
    likelihood = Likelihood(FEATURES, "wins", "bets", binomial)
    score = sum(
        (state[i] * F.col(name) for i, name in enumerate(FEATURES, 1)), state[0]
    )
    teams = counts.groupBy("team_abbr").agg(F.sum("bets").alias("train_rows"))
    with relay() as checkpoint:
        teams = checkpoint(
            teams.withColumn("search", F.lit(newton.start(1, num_terms)[0].tolist()))
        )
        for _ in newton.iterate_with_limit(newton.MAX_STEPS, "the team models"):
            counts_with_state = counts.join(teams, "team_abbr")
            team_sums = likelihood.sums(counts_with_state, score, "team_abbr").join(
                teams, "team_abbr"
            )
            teams = checkpoint(
                team_sums.select(
                    "team_abbr",
                    "train_rows",
                    update_state(state, "sums").alias("search"),
                )
            )
            if teams.filter(F.element_at(state, newton.SETTLED) == 0).isEmpty():
                estimates = (
                    state[i].alias(name) for i, name in enumerate(COEFFICIENTS)
                )
                return materialize(teams.select("team_abbr", "train_rows", *estimates))


def team_win_models(
    bets: DataFrame, max_counts_per_task: int = MAX_COUNTS_PER_TASK
) -> DataFrame:
    """Fit a ridge-penalised logistic win model for each team with at least one win and one loss.

    The penalty makes the optimum unique and finite even for a team with very few games.
    """
    counts = count_outcomes(bets, "team_abbr")
    team_flags = counts.groupBy("team_abbr").agg(
        F.sum("wins").between(1, F.sum("bets") - 1).alias("mixed")
    )
    eligible_counts = semi_join(counts, team_flags.filter("mixed").select("team_abbr"))
    return apply_to_groups(
        eligible_counts,
        ["team_abbr"],
        TEAM_MODEL_SCHEMA,
        _fit_local,
        _fit_distributed,
        max_counts_per_task,
    )
