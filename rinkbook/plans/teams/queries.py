"""Team rest, results, form and ratings."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook.jobs.features import build_feature_table
from rinkbook.models import elo, outlook, strength
from rinkbook.operators import circuits, rest, results
from rinkbook.sources.catalog import read_table
from rinkbook.staging import materialize, scratch_folder


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's rest days before each game."""
    return rest.rest_days(read_table(spark, folder, "team_scoring"))


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned row per game with both teams, the final score and how the game ended."""
    return results.game_results(read_table(spark, folder, "team_scoring"))


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate wins, losses and goals by team and season."""
    return results.team_season_records(game_results(spark, folder))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each team's last ten results and past week's workload before every game."""
    return results.team_form(game_results(spark, folder))


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Rate each team per season, adjusting for strength of schedule."""
    return strength.team_strength(game_results(spark, folder))


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both teams' pregame Elo ratings and the resulting forecast for every game."""
    return elo.elo_ratings(game_results(spark, folder))


def season_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Project each team's wins and probability of leading its circuit, as of 1 January of each season."""
    return outlook.season_outlook(materialize(game_results(spark, folder)))


def schedule_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the schedule's connected components (circuits). Ratings are only comparable within a component."""
    return circuits.schedule_components(read_table(spark, folder, "team_games"))


def pregame_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store each team's pregame training features: rest, form, rating, odds and previous goalie."""
    return build_feature_table(spark, folder, scratch_folder(spark))
