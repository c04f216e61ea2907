"""Intermediate steps from stored tables to settled bets, for debugging dropped or duplicated rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.operators import bets, returns, tables
from rinkbook.plans.betting.queries import scores_odds_table
from rinkbook.plans.lines.queries import closing_prices
from rinkbook.plans.teams.queries import rest_days
from rinkbook.sources import catalog
from rinkbook.sources.catalog import read_table, table_path
from rinkbook.staging import scratch_folder


def _read_boxscore_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in catalog.BOXSCORE_TABLES}


def _count_rows_per_day(dfs: Mapping[str, DataFrame]) -> DataFrame:
    date_dfs = (
        df.select(F.lit(name).alias("table_name"), "game_date")
        for name, df in dfs.items()
    )
    return (
        tables.union_all(*date_dfs)
        .groupBy("table_name", "game_date")
        .agg(F.count("*").alias("row_count"))
    )


def _round_trip_csv(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    output_folder = scratch_folder(spark)
    catalog.write_csv_tables(spark, dfs, output_folder)
    return {
        name: catalog.read_csv_table(
            spark, table_path(output_folder, name, "csv"), schemas.TABLES[name]
        )
        for name in dfs
    }


def save_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three box-score tables as Parquet and return their daily row counts."""
    return _count_rows_per_day(
        catalog.save_tables(
            spark, _read_boxscore_tables(spark, folder), scratch_folder(spark)
        )
    )


def write_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three box-score tables as CSV and return their daily row counts."""
    return _count_rows_per_day(
        _round_trip_csv(spark, _read_boxscore_tables(spark, folder))
    )


def read_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the goalie table through CSV. Its player names contain commas, quotes and accents."""
    return _round_trip_csv(
        spark, {"goalie_games": read_table(spark, folder, "goalie_games")}
    )["goalie_games"]


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four analysis input tables and return their daily row counts."""
    return _count_rows_per_day(
        catalog.load_tables(spark, folder, table_path(folder, "book_lines"))
    )


def join_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the scoring rows to their opponents."""
    return bets.join_opponent(
        read_table(spark, folder, "team_scoring"),
        read_table(spark, folder, "team_games"),
    )


def join_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the game table to both teams' rest days."""
    return bets.join_rest(
        read_table(spark, folder, "team_games"), rest_days(spark, folder)
    )


def join_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the scoring rows to closing prices on team and date."""
    return bets.join_lines(
        read_table(spark, folder, "team_scoring"), closing_prices(spark, folder)
    )


def settle_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Settle bets for each scoring row where scores and prices are available, keeping incomplete rows."""
    return bets.settle_bets(join_lines(spark, folder))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank teams with more than ten settled bets by moneyline ROI."""
    teams = (
        scores_odds_table(spark, folder)
        .groupBy("team_abbr")
        .agg(returns.bet_count(), returns.roi("ml"))
    )
    return tables.leaderboard(
        teams,
        "roi_ml",
        ["team_abbr"],
        qualifies=F.col("bets") > returns.SMALL_SAMPLE_THRESHOLD,
    )


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first six rows of the game table."""
    games = read_table(spark, folder, "team_games")
    return tables.first_rows(games, ["game_date", "game_id", "team_abbr", "opp_abbr"])
