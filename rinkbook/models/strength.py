"""Bradley-Terry team strengths per season: a team of strength s beats one of strength t in s / (s + t) games.

Every team is also credited with an even record against a made-up team of strength 1, which keeps unbeaten
teams finite. The equations of one season and circuit involve no other, so ordinary circuits are solved
side by side inside tasks. Circuits with too many pairings for a task are solved by joins and aggregates.
Either way, a solution counts only once every team's equation holds, and a search that gets nowhere fails.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.hockey import win_points
from rinkbook.models import conjugate
from rinkbook.models.newton import iterate_with_limit
from rinkbook.operators.circuits import label_circuits
from rinkbook.operators.results import team_results
from rinkbook.operators.skew import apply_to_groups, join_summary
from rinkbook.schemas import DOUBLE, INT, LONG, TEXT, struct
from rinkbook.staging import cached, materialize, relay

STRENGTH_SCHEMA = struct(
    season_year=INT, team_abbr=TEXT, games=LONG, win_points=DOUBLE, strength=DOUBLE
)
SEASON_CIRCUIT_KEYS = ["season_year", "circuit"]
SEASON_TEAM_KEYS = ["season_year", "team_abbr"]
SEASON_OPPONENT_KEYS = ["season_year", "opp_abbr"]

PRIOR_GAMES = 10
MAX_PAIRINGS_PER_TASK = 500_000
# An equation holds if the team's actual and expected points differ by less than this per game.
TOLERANCE = 1e-10
# A Newton step is only a guess, so it need not be solved as closely.
STEP_TOLERANCE = 1e-6
MAX_ITERATIONS = 5000
# A Newton step that moves no log strength further than this is sure to raise the likelihood.
MAX_STEP_SIZE = 0.75
# The share of each pass's movement that is carried into the next.
MOMENTUM = 0.5


def _has_converged(surplus, all_games):
    """The one test of a team's equation, for arrays and for columns alike."""
    return (surplus <= TOLERANCE * all_games) & (-surplus <= TOLERANCE * all_games)


def _newton_step(
    log_strength: np.ndarray,
    own: np.ndarray,
    other: np.ndarray,
    games: np.ndarray,
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Each team's points beyond those expected, and the change in log strength that would explain them."""
    chance = 1 / (1 + np.exp(log_strength[other] - log_strength[own]))
    prior_chance = 1 / (1 + np.exp(-log_strength))
    surplus = np.bincount(own, points - games * chance) + PRIOR_GAMES * (
        0.5 - prior_chance
    )
    variance = games * chance * (1 - chance)
    diagonal = np.bincount(own, variance) + PRIOR_GAMES * prior_chance * (
        1 - prior_chance
    )

    def curvature_times(change: np.ndarray) -> np.ndarray:
        return diagonal * change - np.bincount(own, variance * change[other])

    return surplus, conjugate.solve_local(curvature_times, surplus, STEP_TOLERANCE)


def _solve_local(pairings: pa.Table) -> pa.Table:
    teams = pairings.group_by(SEASON_TEAM_KEYS).aggregate(
        [("games", "sum"), ("win_points", "sum")]
    )
    numbers = teams.select(SEASON_TEAM_KEYS).append_column(
        "own", [np.arange(len(teams))]
    )
    pairings = pairings.join(numbers, SEASON_TEAM_KEYS)
    pairings = pairings.join(
        numbers.rename_columns([*SEASON_OPPONENT_KEYS, "other"]), SEASON_OPPONENT_KEYS
    )
    arrays = [
        pairings[name].to_numpy() for name in ("own", "other", "games", "win_points")
    ]

    log_strength = np.zeros(len(teams))
    for _ in iterate_with_limit(MAX_ITERATIONS, "team strengths"):
        surplus, step = _newton_step(log_strength, *arrays)
        log_strength += step * MAX_STEP_SIZE / max(np.abs(step).max(), MAX_STEP_SIZE)
        if _has_converged(surplus, teams["games_sum"].to_numpy() + PRIOR_GAMES).all():
            return teams.append_column(
                "strength", [np.exp(log_strength)]
            ).rename_columns(STRENGTH_SCHEMA.names)


def _solve_distributed(pairings: DataFrame) -> DataFrame:
    """Move every team half-way to the odds that its record shows, until all equations hold.

    Only the made-up games fix a circuit's overall level, which would therefore settle slowly; so each
    pass also rescales the circuit as a whole. Momentum cuts the number of passes to about a third.
    The pairings stay partitioned by opponent, so a pass shuffles them once, and frees the pass before it.
    """
    strength = F.col("strength")
    games = F.col("games")
    points = F.col("win_points")
    all_games = F.sum(games) + PRIOR_GAMES
    actual = F.sum(points) + PRIOR_GAMES / 2
    expected = strength * (
        F.sum(games / (strength + F.col("opp_strength"))) + PRIOR_GAMES / (strength + 1)
    )
    measures = {
        "games": F.sum(games),
        "win_points": F.sum(points),
        "holds": _has_converged(actual - expected, all_games),
        "moved": strength
        * F.sqrt(actual / (all_games - actual) * (all_games - expected) / expected),
    }
    prior_chance = F.avg(F.col("moved") / (F.col("moved") + 1))
    rescaled = F.col("moved") * F.col("level")
    onward = {
        "reached": rescaled,
        "strength": rescaled * (rescaled / F.col("reached")) ** MOMENTUM,
    }

    teams = (
        pairings.select(*SEASON_TEAM_KEYS)
        .distinct()
        .withColumns(dict.fromkeys(onward, F.lit(1.0)))
    )
    with cached(
        pairings.repartition(*SEASON_OPPONENT_KEYS)
    ) as pairings, relay() as store:
        for _ in iterate_with_limit(MAX_ITERATIONS, "team strengths"):
            opponents = teams.select(*SEASON_TEAM_KEYS, strength).toDF(
                *SEASON_OPPONENT_KEYS, "opp_strength"
            )
            proposed = store(
                pairings.join(opponents, SEASON_OPPONENT_KEYS)
                .join(teams.select(*SEASON_TEAM_KEYS, *onward), SEASON_TEAM_KEYS)
                .groupBy(*SEASON_TEAM_KEYS, "circuit", *onward)
                .agg(*(measure.alias(name) for name, measure in measures.items()))
            )
            if proposed.filter(~F.col("holds")).isEmpty():
                return materialize(proposed.select(*STRENGTH_SCHEMA.names))
            levels = proposed.groupBy(*SEASON_CIRCUIT_KEYS).agg(
                ((1 - prior_chance) / prior_chance).alias("level")
            )
            teams = join_summary(proposed, levels, SEASON_CIRCUIT_KEYS).withColumns(
                onward
            )


def team_strength(
    results: DataFrame, max_pairings_per_task: int = MAX_PAIRINGS_PER_TASK
) -> DataFrame:
    """Each team's games, win points (a tie is half a win) and strength in each season."""
    pairings = materialize(
        team_results(results)
        .groupBy(*SEASON_TEAM_KEYS, "opp_abbr")
        .agg(
            F.count("*").alias("games"),
            F.sum(win_points(F.col("margin"))).alias("win_points"),
        )
    )
    pairings = pairings.join(
        label_circuits(pairings, "team_abbr", "opp_abbr"), "team_abbr"
    )
    return apply_to_groups(
        pairings,
        SEASON_CIRCUIT_KEYS,
        STRENGTH_SCHEMA,
        _solve_local,
        _solve_distributed,
        max_pairings_per_task,
    )
