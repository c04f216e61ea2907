"""Jobs that settle bets and publish the downstream reports and models."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.models import tuning, win
from rinkbook.operators import goalies, returns
from rinkbook.operators.bets import (
    GAME_TEAM_KEYS,
    join_opponent_and_rest,
    scores_odds_table,
    settle_matched,
)
from rinkbook.operators.rest import TEAM_DAY_KEYS
from rinkbook.operators.tables import complete_cases
from rinkbook.sources.bucketed import bucket_count, read_bucketed, write_bucketed
from rinkbook.sources.catalog import (
    load_tables,
    read_path,
    read_table,
    save_tables,
    table_path,
)
from rinkbook.sources.delimited import (
    malformed_rows,
    scan_csv,
    valid_rows,
    drop_valid_raw_cells,
)
from rinkbook.sources.quarantine import set_aside
from rinkbook.sources.releases import new_release
from rinkbook.staging import materialize, run_concurrently, scratch_folder, staged

HOLDOUT_YEAR = 2021


def settle(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Settle bets using the tables returned by :func:`load_tables`."""
    return scores_odds_table(
        tables["team_scoring"], tables["team_games"], tables["book_lines"]
    )


def prepare_scores(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Materialize complete score rows with opponent and rest days, for reuse across deliveries.

    The table is bucketed by team and date, so settling a delivery shuffles only its betting lines.
    """
    scoring_df, games_df = (
        read_table(spark, tables_folder, name)
        for name in ("team_scoring", "team_games")
    )
    path = table_path(scratch_folder(spark), "scores")
    num_buckets = bucket_count(spark, scoring_df.count())
    write_bucketed(
        complete_cases(join_opponent_and_rest(scoring_df, games_df)),
        path,
        TEAM_DAY_KEYS,
        num_buckets,
    )
    return read_bucketed(spark, path)


def settle_delivery(
    spark: SparkSession,
    tables_folder: str,
    lines_path: str,
    output: str,
    multi_line: bool = True,
    scores: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Load a CSV of betting lines by header name, and settle the bets on its valid rows.

    Raises ``MissingColumnError`` before writing anything if a column is missing. Returns the release's
    ``book_lines`` and ``scores_odds`` tables and its quarantined ``malformed_lines``. Deliveries settled
    against the same tables can reuse the ``scores`` returned by :func:`prepare_scores`.
    """
    scanned_df = drop_valid_raw_cells(
        scan_csv(spark, lines_path, schemas.BOOK_LINES, multi_line)
    )
    tables = {
        name: read_table(spark, tables_folder, name)
        for name in ("team_scoring", "team_games")
    }
    with staged(scanned_df) as staged_df, new_release(spark, output) as release:
        saved = save_tables(spark, {"book_lines": valid_rows(staged_df)}, release)
        bets_df = (
            settle(tables | saved)
            if scores is None
            else settle_matched(scores, saved["book_lines"])
        )
        saved |= save_tables(spark, {"scores_odds": bets_df}, release)
        return saved | {
            "malformed_lines": set_aside(
                malformed_rows(staged_df), release, "malformed_lines"
            )
        }


def _in_sample_value_bets(bets_df: DataFrame) -> DataFrame:
    outcome_counts = win.count_outcomes(bets_df)
    return win.value_bets(outcome_counts, win.fit_win_model(outcome_counts))


def deliver_reports(
    spark: SparkSession,
    tables_folder: str,
    lines_path: str,
    output: str,
    goalie_year: int = goalies.REPORT_YEAR,
) -> dict[str, DataFrame]:
    """Write the seven ROI and goalie reports as one release, all from the same settled bets."""
    tables = load_tables(spark, tables_folder, lines_path)
    goalie_games_df = tables["goalie_games"]
    bets_df = materialize(
        settle(tables).select(
            *GAME_TEAM_KEYS,
            *win.FEATURES,
            "win_loss_res_binary",
            "ml_net_ret",
            "pl_net_ret"
        )
    )
    value_bets_df, goalie_roi_df = run_concurrently(
        spark,
        [
            lambda: _in_sample_value_bets(bets_df),
            lambda: goalies.goalie_roi(
                goalies.solo_goalie_games(goalie_games_df, goalie_year), bets_df
            ),
        ],
    )
    reports = {
        "overall_roi": returns.overall_roi(bets_df),
        "rest_roi": returns.rest_roi(bets_df),
        "value_bets": value_bets_df,
        "goalie_career": goalies.goalie_career(goalie_games_df),
        "multi_goalie_games": goalies.multi_goalie_games(goalie_games_df),
        "goalie_roi": goalie_roi_df,
        "goalie_roi_leaderboard": goalies.goalie_roi_leaderboard(goalie_roi_df),
    }
    with new_release(spark, output) as release:
        return save_tables(spark, reports, release)


def tune_win_model(
    spark: SparkSession,
    tables_folder: str,
    lines_path: str,
    output: str,
    holdout_year: int = HOLDOUT_YEAR,
    candidates: Sequence[tuning.Candidate] = tuning.CANDIDATES,
) -> dict[str, DataFrame]:
    """Select a win model using the games before ``holdout_year``, and forecast the holdout games.

    The release contains the ``model``, ``validation_scores`` and ``forecasts`` tables.
    """
    scoring_df, games_df = (
        read_table(spark, tables_folder, name)
        for name in ("team_scoring", "team_games")
    )
    bets_df = scores_odds_table(
        scoring_df, games_df, read_path(spark, lines_path, schemas.BOOK_LINES)
    )
    features_df = materialize(tuning.pregame_features(bets_df, scoring_df))
    is_holdout = F.col("game_date") >= date(holdout_year, 1, 1)
    model, validation_scores_df = tuning.choose_win_model(
        features_df.filter(~is_holdout), candidates
    )
    results = {
        "model": model.to_table(spark),
        "validation_scores": validation_scores_df,
        "forecasts": tuning.forecast_games(features_df.filter(is_holdout), model),
    }
    with new_release(spark, output) as release:
        return save_tables(spark, results, release)
