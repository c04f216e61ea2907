"""Incremental updates to the completed seasons' tables from the raw archive and the stored sheets."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rinkbook.jobs import ledger, merge
from rinkbook.operators.tables import count_changes
from rinkbook.plans.betting.queries import BET_INPUTS, scores_odds_table
from rinkbook.plans.boxscores.queries import game_table, scoring_table
from rinkbook.plans.lines.queries import lines_table
from rinkbook.sources.catalog import read_table, table_path
from rinkbook.staging import materialize, run_concurrently, scratch_folder

# The settled bet columns that are compared when reporting changes.
WATCHED_COLUMNS = [
    "game_id",
    "game_date",
    "team_abbr",
    "opp_abbr",
    "team_days_off",
    "opp_days_off",
    "puck_difference",
    "ml_odds_amer",
]


def upsert_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly parsed games into the scoring table and return it with each row's merge outcome."""
    table = merge.overwrite_table(
        read_table(spark, folder, "team_scoring"), scratch_folder(spark)
    )
    return merge.merge_scoring(table, scoring_table(spark, folder))


def upsert_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert newly compiled sheets into the lines table and return it with each row's merge outcome."""
    table = merge.overwrite_table(
        read_table(spark, folder, "book_lines"), scratch_folder(spark)
    )
    return merge.merge_lines(table, lines_table(spark, folder), scratch_folder(spark))


def _late_input_builders(
    spark: SparkSession, folder: str
) -> list[Callable[[], DataFrame]]:
    """Return callables that build the scores, games and lines arriving after the completed seasons."""
    return [
        lambda: materialize(scoring_table(spark, folder)),
        lambda: materialize(game_table(spark, folder)),
        lambda: merge.validate_lines(lines_table(spark, folder), scratch_folder(spark)),
    ]


def refresh_scores_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored settled bets with late-arriving games and lines, and count the changes."""
    builders = [
        lambda: merge.overwrite_table(
            scores_odds_table(spark, folder), scratch_folder(spark)
        )
    ]
    table, *late_inputs = run_concurrently(
        spark, builders + _late_input_builders(spark, folder)
    )
    existing_inputs = merge.BetInputs(
        *(read_table(spark, folder, name) for name in BET_INPUTS)
    )
    before_df, after_df = merge.refresh_bets(
        table, existing_inputs, merge.BetInputs(*late_inputs)
    )
    return count_changes(
        before_df.select(*WATCHED_COLUMNS), after_df.select(*WATCHED_COLUMNS)
    )


def resettled_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving games and lines into a bucketed ledger and return all settled bets."""
    ledger_path = scratch_folder(spark)
    ledger_builder = partial(
        ledger.build_ledger,
        spark,
        folder,
        table_path(folder, "book_lines"),
        ledger_path,
    )
    _, *late_inputs = run_concurrently(
        spark, [ledger_builder, *_late_input_builders(spark, folder)]
    )
    ledger.merge_into_ledger(merge.BetInputs(*late_inputs), ledger_path)
    return ledger.settle_ledger(spark, ledger_path)
