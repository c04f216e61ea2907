"""Reconcile a box score's scoring summary with its skater and goalie tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.operators.bets import GAME_TEAM_KEYS
from rinkbook.operators.tables import union_fill

GOAL_COUNT_COLUMNS = ["summary_goals", "skater_goals", "goalie_goals"]
CONFLICT = "conflict"


def _aggregate_player_goals(skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """Compute the sum, row count and null count of goals ``scored`` and ``conceded`` per game and team."""
    player_goals = union_fill(
        skaters.select(*GAME_TEAM_KEYS, "goals", F.lit("scored").alias("kind")),
        goalies.select(
            *GAME_TEAM_KEYS, F.col("ga").alias("goals"), F.lit("conceded").alias("kind")
        ),
    )
    agg_exprs = []
    for kind in ("scored", "conceded"):
        matches_kind = F.col("kind") == kind
        agg_exprs += [
            F.zeroifnull(F.sum(F.when(matches_kind, F.col("goals")))).alias(
                f"{kind}_sum"
            ),
            F.count_if(matches_kind).alias(f"{kind}_rows"),
            F.count_if(matches_kind & F.col("goals").isNull()).alias(f"{kind}_unknown"),
        ]
    return player_goals.groupBy(*GAME_TEAM_KEYS).agg(*agg_exprs)


def crosscheck_goals(
    scoring: DataFrame, skaters: DataFrame, goalies: DataFrame
) -> DataFrame:
    """Add the team's goal counts from three sources and a game-level ``verdict`` to each scoring row.

    The sources are the summary (excluding the shootout), the team's skaters and the opposing goalies.
    A count is null if its source has no rows or contains a null. A game is a ``conflict`` if any two counts
    for a team differ, else ``unchecked`` if a team has only the summary count, else ``confirmed``.
    """
    game_window = Window.partitionBy("game_id")

    def sum_for_opponents(column: str) -> Column:
        return F.sum(column).over(game_window) - F.zeroifnull(column)

    skater_goals = F.when(
        (F.col("scored_rows") > 0) & (F.col("scored_unknown") == 0), F.col("scored_sum")
    )
    has_goalie_stats = (sum_for_opponents("conceded_rows") > 0) & (
        sum_for_opponents("conceded_unknown") == 0
    )
    counts = (
        F.col("total_goals") - F.col("shtout"),
        skater_goals,
        F.when(has_goalie_stats, sum_for_opponents("conceded_sum")),
    )
    joined = scoring.join(
        _aggregate_player_goals(skaters, goalies), GAME_TEAM_KEYS, "left"
    )
    with_counts = joined.withColumns(dict(zip(GOAL_COUNT_COLUMNS, counts)))
    verdict = (
        F.when(
            F.bool_or(
                F.least(*GOAL_COUNT_COLUMNS) != F.greatest(*GOAL_COUNT_COLUMNS)
            ).over(game_window),
            CONFLICT,
        )
        .when(
            F.bool_or(F.coalesce("skater_goals", "goalie_goals").isNull()).over(
                game_window
            ),
            "unchecked",
        )
        .otherwise("confirmed")
    )
    return with_counts.select(
        *scoring.columns, *GOAL_COUNT_COLUMNS, verdict.alias("verdict")
    )
