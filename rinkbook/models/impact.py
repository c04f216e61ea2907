"""Estimate each skater's effect on goal margin, adjusted for teammates and opponents.

The model is a ridge regression of the home margin on the lineups, with an unpenalised home advantage term.
That term is the only parameter shared across circuits. Each circuit is therefore solved independently for two
targets, the observed margins and a constant margin of 1, and home advantage is derived by aggregating both.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.models import conjugate
from rinkbook.operators.circuits import label_circuits
from rinkbook.operators.skew import apply_to_groups, semi_join
from rinkbook.schemas import DOUBLE, LONG, TEXT, struct
from rinkbook.staging import materialize

SKATER_KEYS = ["team_abbr", "player"]
RIDGE_PENALTY = 10.0
TOLERANCE = 1e-11
MAX_APPEARANCES_PER_TASK = 2_000_000

# Per skater: games played, home minus away games, and the solutions for observed and unit margins.
_SOLUTION_SCHEMA = struct(
    team_abbr=TEXT,
    player=TEXT,
    games=LONG,
    home_surplus=LONG,
    by_margin=DOUBLE,
    by_unit=DOUBLE,
)


def _solve_local(lineups: pa.Table, penalty: float) -> pa.Table:
    skaters = lineups.group_by(SKATER_KEYS).aggregate(
        [("side", "count"), ("side", "sum")]
    )
    lineups = lineups.join(
        skaters.select(SKATER_KEYS).append_column("number", [np.arange(len(skaters))]),
        SKATER_KEYS,
    )
    game_idx = (
        lineups["game_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    skater_idx, side, margin = (
        lineups[name].to_numpy() for name in ("number", "side", "margin")
    )

    def matvec(impacts: np.ndarray) -> np.ndarray:
        predictions = np.bincount(game_idx, side * impacts[skater_idx])
        return np.bincount(skater_idx, side * predictions[game_idx]) + penalty * impacts

    rhs_vectors = np.bincount(skater_idx, side * margin), np.bincount(skater_idx, side)
    solutions = (conjugate.solve_local(matvec, rhs, TOLERANCE) for rhs in rhs_vectors)
    return pa.table([*skaters.columns, *solutions], _SOLUTION_SCHEMA.names)


def _solve_distributed(lineups: DataFrame, penalty: float) -> DataFrame:
    side, value = F.col("side"), F.col("value")

    def matvec(impacts: DataFrame) -> DataFrame:
        predictions = (
            lineups.join(impacts, SKATER_KEYS)
            .groupBy("game_id")
            .agg(F.sum(side * value).alias("value"))
        )
        contributions = lineups.join(predictions, "game_id").select(
            *SKATER_KEYS, (side * value).alias("value")
        )
        penalised = contributions.union(impacts.select(*SKATER_KEYS, penalty * value))
        return penalised.groupBy(*SKATER_KEYS).agg(F.sum(value).alias("value"))

    def solve_for(outcome: Column, output_col: str) -> DataFrame:
        rhs = lineups.groupBy(*SKATER_KEYS).agg(
            F.sum(side * outcome).cast("double").alias("value")
        )
        return conjugate.solve_distributed(matvec, rhs, SKATER_KEYS, TOLERANCE).toDF(
            *SKATER_KEYS, output_col
        )

    skaters = lineups.groupBy(*SKATER_KEYS).agg(
        F.count("*").alias("games"), F.sum(side).alias("home_surplus")
    )
    by_margin = solve_for(F.col("margin"), "by_margin")
    by_unit = solve_for(F.lit(1), "by_unit")
    return skaters.join(by_margin, SKATER_KEYS).join(by_unit, SKATER_KEYS)


def _build_lineups(matchups: DataFrame, skaters: DataFrame) -> DataFrame:
    """Return one row per skater and game, for games with both lineups. ``side`` is 1 for home and -1 for away."""
    team = F.col("team_abbr")
    side = F.when(team == F.col("home_team"), 1).when(team == F.col("away_team"), -1)
    lineups = (
        skaters.select("game_id", *SKATER_KEYS).distinct().join(matchups, "game_id")
    )
    lineups = materialize(
        lineups.select("game_id", *SKATER_KEYS, side.alias("side"), "margin").dropna()
    )
    complete_games = (
        lineups.groupBy("game_id")
        .agg((F.min("side") < F.max("side")).alias("both"))
        .filter("both")
    )
    return semi_join(lineups, complete_games.select("game_id"))


def skater_impact(
    matchups: DataFrame,
    skaters: DataFrame,
    penalty: float = RIDGE_PENALTY,
    max_appearances_per_task: int = MAX_APPEARANCES_PER_TASK,
) -> DataFrame:
    """Return each skater's ``games`` and ``impact``, along with the global home advantage, ``home_edge``.

    ``matchups`` is the output of :func:`rinkbook.operators.scoring.matchups`. Skaters are keyed by team and
    player name.
    """
    matchups = materialize(matchups)
    circuits = label_circuits(matchups, "home_team", "away_team")
    lineups = _build_lineups(matchups, skaters).join(circuits, "team_abbr")

    def solve_local(table: pa.Table) -> pa.Table:
        return _solve_local(table, penalty)

    solve_distributed = partial(_solve_distributed, penalty=penalty)
    solutions = materialize(
        apply_to_groups(
            lineups,
            ["circuit"],
            _SOLUTION_SCHEMA,
            solve_local,
            solve_distributed,
            max_appearances_per_task,
        )
    )

    num_games, total_margin = (
        lineups.select("game_id", "margin")
        .distinct()
        .agg(F.count("*"), F.sum("margin"))
        .first()
    )
    explained = solutions.agg(
        *(
            F.sum(F.col("home_surplus") * F.col(name))
            for name in ("by_margin", "by_unit")
        )
    )
    explained_margin, explained_games = explained.first()
    home_edge = (
        (total_margin - explained_margin) / (num_games - explained_games)
        if num_games
        else 0.0
    )
    impact = F.col("by_margin") - home_edge * F.col("by_unit")
    return solutions.select(
        *SKATER_KEYS,
        "games",
        impact.alias("impact"),
        F.lit(home_edge).alias("home_edge"),
    )
