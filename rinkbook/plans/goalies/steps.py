"""Intermediate steps of the goalie reports, for checking which games are attributed to each goalie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.operators import goalies
from rinkbook.plans.betting.queries import scores_odds_table
from rinkbook.sources.catalog import read_table


def real_goalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goalie rows that have a valid player name."""
    return goalies.real_goalies(read_table(spark, folder, "goalie_games"))


def league_save_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the league-wide save percentage."""
    return goalies.league_save_pct(read_table(spark, folder, "goalie_games"))


def solo_goalie_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2021 games in which a team used a single goalie."""
    return goalies.solo_goalie_games(read_table(spark, folder, "goalie_games"))


def join_goalie_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Join single-goalie games in 2021 to the prices and returns of the team's settled bets."""
    return goalies.join_goalie_returns(
        solo_goalie_games(spark, folder), scores_odds_table(spark, folder)
    )


def starter_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each team's starters and backups by 2021 single-goalie games, including those with no bet."""
    starts = (
        solo_goalie_games(spark, folder)
        .groupBy(*goalies.GOALIE_TEAM_KEYS)
        .agg(F.count("*").alias("games"))
    )
    return goalies.starter_backup(starts)
