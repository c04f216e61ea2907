"""Transform the raw archive into the game, scoring and goalie tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.hockey import PERIOD_HEADERS
from rinkbook.operators.crosscheck import CONFLICT, crosscheck_goals
from rinkbook.operators.measures import (
    DECLARED_COLUMNS,
    measure_report,
    player_measures,
)
from rinkbook.operators.players import (
    GOALIE_COLUMNS,
    GOALIE_MEASURES,
    GridColumns,
    goalie_table,
    skater_table,
)
from rinkbook.operators.raw import (
    current_tables,
    failed_tables,
    game_table,
    route_tables,
    sorted_tables,
    extract_table_ids,
    team_join_audit,
)
from rinkbook.operators.scoring import (
    build_score_sheets,
    scoring_rejects,
    scoring_table,
)
from rinkbook.operators.tables import union_all
from rinkbook.sources.archive import read_raw, read_score_tables
from rinkbook.sources.catalog import save_tables, table_path, write_csv_tables
from rinkbook.sources.quarantine import set_aside
from rinkbook.sources.releases import new_release
from rinkbook.staging import materialize, run_concurrently

log = logging.getLogger(__name__)

# Output tables of a release. The goalie table has a few extra columns that the analyses don't read.
OUTPUT_SCHEMAS = {
    "team_games": schemas.TEAM_GAMES,
    "team_scoring": schemas.TEAM_SCORING,
    "goalie_games": schemas.GOALIE_TABLE,
}


class RowCountError(Exception):
    """Raised when a step does not produce the expected row count."""


def audit_teams(ids: DataFrame, strict: bool = False) -> Row:
    """Check that the opponent join preserves the row count. Log a mismatch, or raise if ``strict``."""
    audit = team_join_audit(ids).first()
    if not audit.passed:
        message = (
            f"adding opponents turns {audit.rows_before} tables into {audit.rows_after} rows: "
            f"{audit.crowded_games} games have more than two teams"
        )
        if strict:
            raise RowCountError(message)
        log.warning(message)
    return audit


def quarantine_games(sheets: DataFrame, release_dir: str) -> DataFrame:
    """Quarantine the games that can't be scored under ``release_dir`` and return them."""
    return set_aside(scoring_rejects(sheets), release_dir, "rejected_games")


def build_scoring_table(
    raw: DataFrame, release_dir: str, banners: Mapping[str, str] = PERIOD_HEADERS
) -> DataFrame:
    """Build the scoring table. Games that can't be scored are quarantined under ``release_dir``."""
    sheets = materialize(build_score_sheets(raw, banners))
    quarantine_games(sheets, release_dir)
    return scoring_table(sheets)


def build_goalie_table(
    raw: DataFrame, release_dir: str, columns: GridColumns = GOALIE_COLUMNS
) -> DataFrame:
    """Build the goalie table. Goalie grids that failed to scrape are quarantined under ``release_dir``."""
    tables = materialize(current_tables(route_tables(raw, "goalies")))
    set_aside(failed_tables(tables), release_dir, "failed_goalie_grids")
    return goalie_table(tables, columns)


def publish_boxscores(
    spark: SparkSession,
    archive: str,
    output: str,
    strict: bool = False,
    banners: Mapping[str, str] = PERIOD_HEADERS,
    goalie_columns: GridColumns = GOALIE_COLUMNS,
) -> str:
    """Publish the game, scoring and goalie tables as Parquet and CSV, and return the release directory.

    With ``strict``, a game with more than two teams fails the job, and the previous release stays current.
    """
    raw = read_raw(spark, archive)
    with new_release(spark, output) as release_dir:
        _, *tables = run_concurrently(
            spark,
            [
                lambda: audit_teams(extract_table_ids(raw), strict),
                lambda: game_table(raw),
                lambda: build_scoring_table(
                    read_score_tables(spark, archive), release_dir, banners
                ),
                lambda: build_goalie_table(
                    read_raw(spark, archive, "goalies"), release_dir, goalie_columns
                ),
            ],
        )
        write_csv_tables(
            spark,
            save_tables(spark, dict(zip(OUTPUT_SCHEMAS, tables)), release_dir),
            release_dir,
        )
    return release_dir


def publish_goalies(
    spark: SparkSession,
    archive: str,
    output: str,
    goalie_columns: GridColumns = GOALIE_MEASURES,
) -> DataFrame:
    """Publish only the goalie table (all measures by default) as Parquet and CSV, and return it."""
    with new_release(spark, output) as release_dir:
        goalies = build_goalie_table(
            read_raw(spark, archive, "goalies"), release_dir, goalie_columns
        )
        saved = save_tables(spark, {"goalie_games": goalies}, release_dir)
        write_csv_tables(spark, saved, release_dir)
    return saved["goalie_games"]


def split_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Write the archive's current tables partitioned by scope and kind, to allow partition pruning.

    Partition paths look like ``tables.parquet/scope=team/kind=goalies``. The release is committed only if the
    output row count matches the number of distinct tables in the archive. Returns all partitions as one DataFrame.
    """
    raw = read_raw(spark, archive)
    with new_release(spark, output) as release_dir:
        tables = sorted_tables(raw)
        path = table_path(release_dir, "tables")
        tables.write.partitionBy("scope", "kind").parquet(path)
        saved = spark.read.schema(tables.schema).parquet(path).select(*tables.columns)
        actual_count, expected_count = run_concurrently(
            spark, [saved.count, extract_table_ids(raw).count]
        )
        if actual_count != expected_count:
            raise RowCountError(
                f"the parts hold {actual_count} of {expected_count} current tables"
            )
    return saved


def publish_checked_scores(
    spark: SparkSession,
    archive: str,
    output: str,
    banners: Mapping[str, str] = PERIOD_HEADERS,
) -> dict[str, DataFrame]:
    """Publish the game scores that don't conflict with the skater and goalie tables.

    Returns the release's ``team_scoring``, ``goal_checks`` (the counts and verdict for every scored game) and
    the quarantined ``conflicting_games``. The release is committed only if each scored game is either
    published or quarantined, but not both.
    """
    skaters = skater_table(current_tables(read_raw(spark, archive, "skaters")))
    goalies = goalie_table(current_tables(read_raw(spark, archive, "goalies")))
    with new_release(spark, output) as release_dir:
        scoring = build_scoring_table(
            read_score_tables(spark, archive), release_dir, banners
        )
        saved = save_tables(
            spark,
            {"goal_checks": crosscheck_goals(scoring, skaters, goalies)},
            release_dir,
        )
        checks = saved["goal_checks"]
        is_conflict = F.col("verdict") == CONFLICT
        valid_scores = checks.filter(~is_conflict).select(*scoring.columns)
        splits = save_tables(spark, {"team_scoring": valid_scores}, release_dir)
        splits["conflicting_games"] = set_aside(
            checks.filter(is_conflict), release_dir, "conflicting_games"
        )

        game_ids = union_all(
            *(df.select("game_id").distinct() for df in (scoring, *splits.values()))
        )
        if (
            mismatch_count := game_ids.groupBy("game_id")
            .count()
            .filter(F.col("count") != 2)
            .count()
        ):
            raise RowCountError(
                f"{mismatch_count} scored games are not in exactly one of the two outputs"
            )
    return saved | splits


def publish_player_measures(
    spark: SparkSession, archive: str, output: str
) -> dict[str, DataFrame]:
    """Publish every goalie and skater row with all measures listed in its header, plus a report on them.

    Returns the release's ``player_measures`` and the ``measure_report`` computed from the saved table.
    Failed grids and ``undeclared_measures`` (those not included in any typed table) are quarantined.
    """

    def load_player_measures(kind: str) -> DataFrame:
        tables = materialize(
            current_tables(read_raw(spark, archive, kind), "boxscore_url")
        )
        set_aside(
            failed_tables(tables), release_dir, f"failed_{kind.removesuffix('s')}_grids"
        )
        return player_measures(tables, kind)

    with new_release(spark, output) as release_dir:
        players = union_all(
            *run_concurrently(
                spark,
                [partial(load_player_measures, kind) for kind in DECLARED_COLUMNS],
            )
        )
        saved = save_tables(spark, {"player_measures": players}, release_dir)
        saved |= save_tables(
            spark,
            {"measure_report": measure_report(saved["player_measures"])},
            release_dir,
        )
        set_aside(
            saved["measure_report"].filter(~F.col("declared")),
            release_dir,
            "undeclared_measures",
        )
    return saved
