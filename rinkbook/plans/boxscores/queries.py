"""Queries that transform the raw archive into typed tables of games, goals, players and penalties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.jobs import boxscores
from rinkbook.models import impact
from rinkbook.operators import crosscheck, penalties, periods, raw, scoring
from rinkbook.operators.tables import union_all
from rinkbook.sources.catalog import read_path, read_table, table_path
from rinkbook.staging import materialize, scratch_folder


def _read_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_tables")


def _read_current_tables(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return raw.current_tables(raw.route_tables(_read_archive(spark, folder), kind))


def keyed_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each raw table with its game, team and opponent keys."""
    archive = _read_archive(spark, folder)
    table_ids = materialize(raw.extract_table_ids(archive))
    boxscores.audit_teams(table_ids)
    return raw.keyed_raw_tables(archive, table_ids)


def split_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current tables, partitioned by scope and kind so each kind can be read alone."""
    return boxscores.split_archive(
        spark, table_path(folder, "raw_tables"), scratch_folder(spark)
    )


def team_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the opponent join preserves the table count. With ``strict``, jobs fail on a mismatch."""
    return raw.team_join_audit(raw.extract_table_ids(_read_archive(spark, folder)))


def game_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the game table of teams, opponents and dates."""
    return raw.game_table(_read_archive(spark, folder))


def goal_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per counted goal, with its period and team."""
    return scoring.goal_events(scoring.build_score_sheets(_read_archive(spark, folder)))


def scoring_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine games that fail score validation and return them with the rejection reason."""
    return boxscores.quarantine_games(
        scoring.build_score_sheets(_read_archive(spark, folder)), scratch_folder(spark)
    )


def scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's goals for and against by period, with home/away and shootout flags."""
    return boxscores.build_scoring_table(
        _read_archive(spark, folder), scratch_folder(spark)
    )


def team_period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize goals for and against by team, season and period."""
    score_sheets = materialize(scoring.build_score_sheets(_read_archive(spark, folder)))
    scores = periods.period_scores(
        scoring.goal_events(score_sheets), periods.period_grid(score_sheets)
    )
    return periods.team_period_profile(scores)


def live_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the home win rate by goal differential and game minute."""
    return scoring.live_win_rates(
        materialize(scoring.build_score_sheets(_read_archive(spark, folder)))
    )


def goalie_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per goalie appearance."""
    return boxscores.build_goalie_table(
        _read_archive(spark, folder), scratch_folder(spark)
    )


def publish_goalie_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the goalie table with all measures, including saves, shutouts and penalty minutes."""
    return boxscores.publish_goalies(
        spark, table_path(folder, "raw_tables"), scratch_folder(spark)
    )


def publish_boxscore_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three box-score tables and count daily rows, games and goals in both CSV and Parquet."""
    release = boxscores.publish_boxscores(
        spark, table_path(folder, "raw_tables"), scratch_folder(spark)
    )
    table_specs = {
        "games": ("team_games", F.lit(0)),
        "scoring": ("team_scoring", F.col("total_goals")),
        "goalies": ("goalie_games", F.col("ga")),
    }
    published_dfs = (
        read_path(
            spark,
            table_path(release, table, extension),
            boxscores.OUTPUT_SCHEMAS[table],
        ).select(
            F.lit(label).alias("table_name"),
            F.lit(store).alias("store"),
            "game_date",
            "game_id",
            goals.alias("goals"),
        )
        for label, (table, goals) in table_specs.items()
        for store, extension in {"csv": "csv", "typed": "parquet"}.items()
    )
    return (
        union_all(*published_dfs)
        .groupBy("table_name", "store", "game_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("game_id").alias("games"),
            F.zeroifnull(F.sum("goals")).alias("goals"),
        )
    )


def crosscheck_boxscores(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile team goals across the summary, skater and opposing goalie tables, with a verdict per game."""
    outputs = boxscores.publish_checked_scores(
        spark, table_path(folder, "raw_tables"), scratch_folder(spark)
    )
    return outputs["goal_checks"].select(
        "game_id", "game_date", "team_abbr", *crosscheck.GOAL_COUNT_COLUMNS, "verdict"
    )


def discover_player_measures(spark: SparkSession, folder: str) -> DataFrame:
    """List the measures in each site's goalie and skater headers and whether they map to declared columns."""
    outputs = boxscores.publish_player_measures(
        spark, table_path(folder, "raw_tables"), scratch_folder(spark)
    )
    return outputs["measure_report"]


def penalty_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per penalty, with its period."""
    return penalties.penalty_table(_read_current_tables(spark, folder, "penalty"))


def goals_after_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each team concedes a goal while serving a penalty."""
    score_sheets = scoring.build_score_sheets(_read_archive(spark, folder))
    return penalties.goals_after_penalties(penalty_table(spark, folder), score_sheets)
