"""Queries for goalie career statistics, goalie changes, and betting returns by goalie."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook.operators import goalies, identities
from rinkbook.operators.tables import first_rows, union_all
from rinkbook.plans.betting.queries import scores_odds_table
from rinkbook.sources.catalog import read_table


def _read_goalie_games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "goalie_games")


def first_goalie_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first six rows of the goalie table in a deterministic order."""
    order_by = [
        "game_date",
        "game_id",
        "team_abbr",
        "player",
        "decision",
        "ga",
        "sa",
        "toi",
    ]
    return first_rows(_read_goalie_games(spark, folder), order_by)


def goalie_career(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each goalie's career shots, goals against and save percentage, with the league average."""
    return goalies.goalie_career(_read_goalie_games(spark, folder))


def multi_goalie_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the games in which a team has more than one goalie row."""
    return goalies.multi_goalie_games(_read_goalie_games(spark, folder))


def multi_goalie_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return all goalie rows for games in which a team changed goalies."""
    return goalies.multi_goalie_detail(_read_goalie_games(spark, folder))


def goalie_appearance_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join each solo goalie appearance in 2021 to the team's moneyline price and returns."""
    appearances = goalies.solo_appearances(_read_goalie_games(spark, folder))
    return goalies.join_goalie_returns(appearances, scores_odds_table(spark, folder))


def goalie_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each goalie's ROI, save percentage and role over single-goalie games in 2021."""
    solo_games = goalies.solo_goalie_games(_read_goalie_games(spark, folder))
    return goalies.goalie_roi(solo_games, scores_odds_table(spark, folder))


def goalie_roi_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank goalies with more than ten single-goalie games in 2021 by their team's puck-line ROI."""
    return goalies.goalie_roi_leaderboard(goalie_roi(spark, folder))


def starter_backup_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI by team and opponent goalie role (starter or backup)."""
    solo_games = goalies.solo_goalie_games(_read_goalie_games(spark, folder))
    return goalies.starter_backup_roi(solo_games, scores_odds_table(spark, folder))


def goalie_pregame_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each goalie's rest days and career save percentage as of the start of each game."""
    return goalies.goalie_pregame_form(_read_goalie_games(spark, folder))


def goalie_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each goalie's team history, with the date range of each stint."""
    return goalies.goalie_stints(_read_goalie_games(spark, folder))


def goalie_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each goalie row a stable ID, merging name variants and separating players who share a name."""
    return identities.goalie_identities(_read_goalie_games(spark, folder))


def updated_goalie_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities across existing and late-arriving goalie rows, preserving assigned IDs."""
    combined_df = union_all(
        _read_goalie_games(spark, folder),
        read_table(spark, folder, "late_goalie_games"),
    )
    return identities.goalie_identities(
        combined_df, known=goalie_identities(spark, folder)
    )


def identified_goalie_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate career totals by resolved identity rather than name, excluding duplicates and placeholders."""
    return identities.aggregate_careers(goalie_identities(spark, folder))
