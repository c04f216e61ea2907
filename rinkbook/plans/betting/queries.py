"""Queries for settled bets, their returns, and the jobs that produce them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.jobs import analysis, ledger
from rinkbook.models import bootstrap
from rinkbook.operators import audits, bets, markets, returns
from rinkbook.operators.results import team_streaks
from rinkbook.operators.tables import profile_columns, union_all
from rinkbook.plans.boxscores.queries import game_table, scoring_table
from rinkbook.plans.lines.queries import closing_prices, lines_table
from rinkbook.plans.teams.queries import game_results
from rinkbook.sources import catalog
from rinkbook.sources.catalog import read_table, table_path
from rinkbook.sources.releases import new_release
from rinkbook.staging import materialize, run_concurrently, scratch_folder

BET_INPUTS = ("team_scoring", "team_games", "book_lines")
# Column summed to measure each report's coverage. Reports not listed here use ``games``.
COVERAGE_COLUMNS = {
    "overall_roi": "bets",
    "rest_roi": "total_games",
    "multi_goalie_games": "goalie_cnt",
}


def scores_odds_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the settled bets table: scores, opponent, both teams' rest days, closing odds and returns."""
    return bets.scores_odds_table(
        *(read_table(spark, folder, name) for name in BET_INPUTS)
    )


def ledger_scores_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Build the settled bets table from tables bucketed by team and date, so settlement avoids a shuffle."""
    ledger_folder = scratch_folder(spark)
    ledger.build_ledger(spark, folder, table_path(folder, "book_lines"), ledger_folder)
    return ledger.settle_ledger(spark, ledger_folder)


def dropped_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the scoring rows excluded from the settled bets, by year and reason."""
    return audits.dropped_rows_audit(
        *(read_table(spark, folder, name) for name in BET_INPUTS)
    )


def overall_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moneyline and puck-line ROI for a one-unit stake on every team in every game."""
    return returns.overall_roi(scores_odds_table(spark, folder))


def moneyline_roi_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moneyline ROI per season, including first games and seasons with no puck line."""
    results = bets.moneyline_results(
        read_table(spark, folder, "team_scoring")
    ).distinct()
    prices = bets.moneyline_prices(read_table(spark, folder, "book_lines")).distinct()
    return returns.moneyline_roi_by_season(bets.settle_moneyline(results, prices))


def rest_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compare moneyline ROI across combinations of team and opponent rest days."""
    return returns.rest_roi(scores_odds_table(spark, folder))


def rest_roi_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI by rest days with 95% bootstrap confidence intervals, to distinguish an edge from noise."""
    return bootstrap.rest_roi_bootstrap(scores_odds_table(spark, folder))


def streak_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROI of betting on teams on a winning or losing streak."""
    return returns.streak_roi(
        scores_odds_table(spark, folder), team_streaks(game_results(spark, folder))
    )


def roi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ROI by season, home/away and favourite/underdog, including all subtotals."""
    return returns.roi_cube(scores_odds_table(spark, folder))


def bankroll_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily bankroll and its peak when betting on the more, equally or less rested team."""
    return returns.bankroll_curve(scores_odds_table(spark, folder))


def totals_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute over, under and push frequencies against the closing total."""
    return markets.totals_outcomes(scores_odds_table(spark, folder))


def totals_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROI of over and under bets by season and goal line."""
    return markets.totals_roi(
        scores_odds_table(spark, folder), read_table(spark, folder, "total_sides")
    )


def odds_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare implied probabilities with observed win rates."""
    return markets.odds_calibration(scores_odds_table(spark, folder))


def bookmaker_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bookmaker's margin and the no-vig home win probability for each game."""
    return markets.bookmaker_margin(
        game_results(spark, folder), closing_prices(spark, folder)
    )


def line_movement_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI at the opening and closing moneyline, grouped by line movement."""
    return markets.line_movement_roi(
        read_table(spark, folder, "book_lines"), game_results(spark, folder)
    )


def load_analysis_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three box-score tables as Parquet and the lines as CSV, then reload and profile them."""
    with new_release(spark, scratch_folder(spark)) as release:
        curated_dfs = {
            name: read_table(spark, folder, name) for name in catalog.BOXSCORE_TABLES
        }
        catalog.save_tables(spark, curated_dfs, release)
        catalog.write_csv_tables(
            spark, {"book_lines": read_table(spark, folder, "book_lines")}, release
        )
    loaded_dfs = catalog.load_tables(
        spark, release, table_path(release, "book_lines", "csv")
    )
    return union_all(
        *(
            profile_columns(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in loaded_dfs.items()
        )
    )


def betting_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis job and return the row count and coverage of each report."""
    reports = analysis.deliver_reports(
        spark, folder, table_path(folder, "book_lines"), scratch_folder(spark)
    )
    report_counts = (
        df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(COVERAGE_COLUMNS.get(name, "games"))).alias("covered"),
        )
        for name, df in reports.items()
    )
    return union_all(*report_counts)


def archive_to_rest_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROI by rest days end to end from the raw archive and odds sheets."""

    def materialize_query(query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return materialize(query(spark, folder))

    input_dfs = run_concurrently(
        spark,
        [
            partial(materialize_query, query)
            for query in (scoring_table, game_table, lines_table)
        ],
    )
    return returns.rest_roi(bets.scores_odds_table(*input_dfs))
