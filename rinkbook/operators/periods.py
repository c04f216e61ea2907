"""Goals by period in long format, with one row per game, team and period.

These operators take goal events rather than grids. They support per-period analysis and recomputing scores
from manually corrected events or another feed. Every window is partitioned by game.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.dates import season_year
from rinkbook.functions.hockey import (
    PERIODS,
    SHOOTOUT,
    home_away_flag,
    wins_shootout,
    yes_no_flag,
)
from rinkbook.operators.scoring import null_if_rejected
from rinkbook.operators.tables import union_all

TEAM_GAME_KEYS = ["game_id", "game_date", "team_abbr"]
PERIOD_COLUMNS = [period.lower() for period in PERIODS]


def period_goal_counts(goals: DataFrame) -> DataFrame:
    """Count ``goals`` per game, team and period, omitting periods in which the team did not score."""
    return goals.groupBy(*TEAM_GAME_KEYS, "period").agg(F.count("*").alias("goals"))


def period_grid(score_sheets: DataFrame) -> DataFrame:
    """Generate five rows, one per period, for each team in an accepted score sheet."""
    teams = score_sheets.select(
        "game_id", "game_date", F.explode(null_if_rejected("teams")).alias("team_abbr")
    )
    return teams.withColumn("period", F.explode(F.lit(list(PERIODS))))


def densify_periods(counts: DataFrame, grid: DataFrame) -> DataFrame:
    """Zero-fill goal counts for :func:`period_grid` rows that are missing from ``counts``."""
    combined = union_all(counts, grid.withColumn("goals", F.lit(0).cast("long")))
    return combined.groupBy(*TEAM_GAME_KEYS, "period").agg(
        F.sum("goals").alias("goals")
    )


def resolve_shootout(counts: DataFrame) -> DataFrame:
    """Count a shootout as one goal for the winning team and zero otherwise."""
    goals = F.col("goals")
    in_shootout = F.col("period") == SHOOTOUT
    won = wins_shootout(
        goals, F.sum(F.when(in_shootout, goals)).over(Window.partitionBy("game_id"))
    )
    return counts.withColumn(
        "goals", F.when(in_shootout, won.cast("long")).otherwise(goals)
    )


def period_scores(goals: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the goal count for each :func:`period_grid` row, with shootouts resolved."""
    return resolve_shootout(densify_periods(period_goal_counts(goals), grid))


def period_pivot(counts: DataFrame) -> DataFrame:
    """Pivot to one row per game and team, with a column for each period and their sum, ``total_goals``."""
    period_cols = [
        F.sum(F.when(F.col("period") == period, F.col("goals")).otherwise(0))
        .cast("int")
        .alias(name)
        for period, name in zip(PERIODS, PERIOD_COLUMNS)
    ]
    return counts.groupBy(*TEAM_GAME_KEYS).agg(
        *period_cols, F.sum("goals").cast("int").alias("total_goals")
    )


def allowed(
    scores: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``NAME_alwd`` for each column: the opponents' total per game and any ``within`` keys."""
    game_window = Window.partitionBy("game_id", *within)
    return scores.withColumns(
        {
            f"{name}_alwd": (F.sum(name).over(game_window) - F.col(name)).cast("int")
            for name in columns
        }
    )


def shootout_flag(scores: DataFrame) -> DataFrame:
    """Add ``shootout_flag``: ``Y`` on all rows of a game decided by a shootout, else ``N``."""
    decided_by_shootout = F.sum("shtout").over(Window.partitionBy("game_id")) > 0
    return scores.withColumn("shootout_flag", yes_no_flag(decided_by_shootout))


def build_scoring_rows(goals: DataFrame, grid: DataFrame) -> DataFrame:
    """Build scoring table rows from goal events."""
    return (
        period_pivot(period_scores(goals, grid))
        .transform(allowed, [*PERIOD_COLUMNS, "total_goals"])
        .transform(shootout_flag)
        .withColumn("home_away", home_away_flag(F.col("game_id"), F.col("team_abbr")))
        .select(*schemas.TEAM_SCORING.names)
    )


def team_period_profile(scores: DataFrame) -> DataFrame:
    """Aggregate :func:`period_scores` by season, team and period: goals for/against and periods won/lost."""
    goals = F.col("goals")
    conceded = F.col("goals_alwd")
    return (
        allowed(scores, ["goals"], within=["period"])
        .groupBy(
            season_year(F.col("game_date")).alias("season_year"), "team_abbr", "period"
        )
        .agg(
            F.count("*").alias("games"),
            F.sum(goals).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
            F.count_if(goals > conceded).alias("periods_won"),
            F.count_if(goals < conceded).alias("periods_lost"),
        )
    )
