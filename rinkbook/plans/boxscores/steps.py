"""Intermediate steps from raw grids to scores, for debugging the output for a game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.functions import hockey, locators, parsing
from rinkbook.operators import penalties, periods, players, raw, scoring, tables
from rinkbook.sources.catalog import read_table


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_tables")


def _read_current_tables(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return raw.current_tables(raw.route_tables(_read_archive(spark, folder), kind))


def _load_score_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.build_score_sheets(_read_archive(spark, folder))


def derive_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each archive row's source locators with the derived game ID and table ID."""
    keyed_df = raw.derive_ids(_read_archive(spark, folder))
    return keyed_df.select(
        "fetch_id", "game_date", "game_id", "table_id", "grid", "error"
    )


def route_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive row with its game ID, grid and scope (shared or team-specific)."""
    archive = raw.derive_ids(_read_archive(spark, folder))
    routed = (
        raw.route_tables(archive, scope).withColumn("scope", F.lit(scope))
        for scope in locators.SCOPES
    )
    return tables.union_all(*routed).select(
        "scope", "fetch_id", "game_id", "table_id", "grid"
    )


def team_from_table_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the team code from each distinct table ID."""
    table_ids = derive_ids(spark, folder).select("table_id").distinct()
    return table_ids.withColumn(
        "team_abbr", locators.team_from_table_id(F.col("table_id"))
    )


def game_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted team codes for each game."""
    return raw.game_teams(_read_archive(spark, folder))


def opponent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each team in a game with its opponent."""
    return raw.opponent_pairs(raw.extract_table_ids(_read_archive(spark, folder)))


def home_away(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each team in a game as home or away, based on the game ID."""
    teams = game_teams(spark, folder).select(
        "game_id", F.explode("teams").alias("team_abbr")
    )
    return teams.withColumn(
        "home_away", hockey.home_away_flag(F.col("game_id"), F.col("team_abbr"))
    )


def attach_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of the current tables with team and opponent, omitting the grids."""
    archive = _read_archive(spark, folder)
    current_df = raw.current_tables(archive).select("game_id", "table_id", "team_abbr")
    return raw.attach_teams(current_df, raw.extract_table_ids(archive))


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's team count and its table counts before and after the opponent join."""
    return raw.check_row_count(raw.extract_table_ids(_read_archive(spark, folder)))


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the current penalty grids with the period header forward-filled."""
    penalty_rows = penalties.penalty_grid_rows(
        _read_current_tables(spark, folder, "penalty")
    )
    return penalty_rows.select("game_id", "row_idx", "cells", "period_name")


def period_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per distinct team or period header in the scoring grids, and map headers to periods."""
    rows = tables.grid_rows(_read_current_tables(spark, folder, "scoring"))
    name_counts = rows.groupBy(tables.cell(scoring.NAME).alias("name")).agg(
        F.count("*").alias("row_count")
    )
    return name_counts.withColumn("period", hockey.period_lookup(F.col("name")))


def period_goal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count goals by game, team and period, omitting periods in which the team did not score."""
    return periods.period_goal_counts(
        scoring.goal_events(_load_score_sheets(spark, folder))
    )


def period_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Generate all five periods for each team in each valid game."""
    return periods.period_grid(_load_score_sheets(spark, folder))


def densify_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Count goals by game, team and period, including scoreless periods."""
    return periods.densify_periods(
        period_goal_counts(spark, folder), period_grid(spark, folder)
    )


def resolve_shootout(spark: SparkSession, folder: str) -> DataFrame:
    """Count goals by game, team and period, treating a shootout as one goal for the winner."""
    return periods.resolve_shootout(densify_periods(spark, folder))


def period_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each team's goals in a game into one column per period, plus a total."""
    return periods.period_pivot(resolve_shootout(spark, folder))


def allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's goals scored and allowed, by period and in total."""
    return periods.allowed(
        period_pivot(spark, folder), [*periods.PERIOD_COLUMNS, "total_goals"]
    )


def shootout_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each team won a shootout and whether the game was decided by one."""
    return periods.shootout_flag(
        period_pivot(spark, folder).select("game_id", "team_abbr", "shtout")
    )


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goalie grid rows with named columns, keeping the values as raw strings."""
    grids = _read_current_tables(spark, folder, "goalies")
    headers = {name: header for name, (header, _) in players.GOALIE_COLUMNS.items()}
    return tables.promote_header(
        grids.select("game_id", "table_id", "grid"), players.HEADER_ROW, headers
    )


def clock_to_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each goalie's time on ice as both the raw string and decimal minutes."""
    minutes = parsing.clock_to_minutes(F.col("toi")).alias("minutes")
    return promote_header(spark, folder).select(
        "game_id", "table_id", "row_idx", "toi", minutes
    )
