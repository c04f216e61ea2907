"""Incrementally update scoring, rest days and goalie career totals as games and corrections arrive."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook import schemas
from rinkbook.functions.hockey import PERIOD_HEADERS
from rinkbook.operators.goalies import goalie_totals
from rinkbook.operators.rest import SCHEDULE_ENTRY_KEYS, TEAM_DAY_KEYS, schedule_gaps
from rinkbook.operators.scoring import build_score_sheets, scoring_table
from rinkbook.operators.skew import semi_join, anti_join
from rinkbook.operators.tables import union_all
from rinkbook.sources.partitioned import PartitionedTable, by_hash, by_month
from rinkbook.staging import staged
from rinkbook.streaming.landing import (
    StreamingTable,
    TriggerConfig,
    feed,
    read_parquet_stream,
)


def _unpartitioned_table(
    spark: SparkSession, key: str, folder: str, schema: StructType
) -> PartitionedTable:
    """Return a keyed, single-partition table. Updates are appended, so it needs no date partitioning."""
    return PartitionedTable(spark, folder, schema, by_hash(key, 1), [key])


def maintain_scoring(
    spark: SparkSession,
    raw_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    banners: Mapping[str, str] = PERIOD_HEADERS,
) -> StreamingTable:
    """Incrementally update the scoring table from a stream of raw tables.

    The streaming state holds one score sheet per game. When a sheet changes, the game's rows are recomputed
    and upserted, or deleted if it can no longer be scored. Only the month partitions in which the game has
    ever been listed are read.
    """
    table = PartitionedTable(spark, output, schemas.TEAM_SCORING, by_month("game_date"))

    def upsert_scores(changed_sheets: DataFrame) -> None:
        with staged(changed_sheets) as sheets:
            delete_keys = sheets.select(
                "game_id", F.explode("listed_dates").alias("game_date")
            )
            table.upsert(scoring_table(sheets), delete_keys)

    raw = read_parquet_stream(spark, raw_path, schemas.RAW_TABLES, pace)
    return feed(table, build_score_sheets(raw, banners), upsert_scores, pace)


def _last_games_before(
    month: str, first_daily_games: DataFrame, last_game_dates: DataFrame
) -> DataFrame:
    """Build a placeholder row for each team's last game before ``month`` without scanning earlier partitions.

    Its date is either derived from a later game's rest days or is the team's latest game date overall.
    """
    previous_dates = first_daily_games.select(
        "team_abbr", F.date_sub("game_date", "team_days_off").alias("game_date")
    )
    prior_games = union_all(previous_dates, last_game_dates).filter(
        F.col("game_date") < date.fromisoformat(month)
    )
    return prior_games.withColumn("game_id", F.lit(""))


def maintain_rest_days(
    spark: SparkSession,
    scoring_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Incrementally update rest days from a stream of scoring rows. Rest is null for a team's first game.

    A micro-batch cannot affect games before its earliest month, or games that follow another on the same day.
    It is therefore merged only with its teams' first games of each day from that month on, and only new or
    changed rows are written.
    """
    entries = read_parquet_stream(
        spark, scoring_path, schemas.TEAM_SCORING, pace
    ).select(*SCHEDULE_ENTRY_KEYS)
    schema = StructType([*entries.schema, *schemas.struct(team_days_off=schemas.INT)])
    table = PartitionedTable(
        spark, f"{output}/rest", schema, by_month("game_date"), SCHEDULE_ENTRY_KEYS
    )
    last_game_table = _unpartitioned_table(
        spark, "team_abbr", f"{output}/last_days", entries.select(*TEAM_DAY_KEYS).schema
    )

    def update_rest_days(batch: DataFrame) -> None:
        if not (months := table.partitions_of(batch)):
            return
        start_month = min(months)
        teams = batch.select("team_abbr")
        recent_games = table.read(
            {month for month in table.partitions() if month >= start_month}
        )
        existing = semi_join(
            recent_games.filter(~F.col("team_days_off").eqNullSafe(0)), teams
        )
        last_game_dates = semi_join(last_game_table.read(), teams)

        schedule = union_all(
            batch,
            existing.select(*SCHEDULE_ENTRY_KEYS),
            _last_games_before(start_month, existing, last_game_dates),
        )
        gaps = schedule_gaps(schedule).filter(
            F.col("game_date") >= date.fromisoformat(start_month)
        )
        table.append(anti_join(gaps, existing))
        game_dates = union_all(last_game_dates, batch.select(*TEAM_DAY_KEYS))
        last_game_table.append(
            game_dates.groupBy("team_abbr").agg(F.max("game_date").alias("game_date"))
        )

    return feed(table, entries, update_rest_days, pace)


def maintain_goalie_totals(
    spark: SparkSession,
    goalies_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Incrementally update goalie career totals from a stream of goalie rows.

    The totals are kept in Spark's versioned state store, so a replayed micro-batch is not double-counted.
    Each micro-batch writes totals only for the goalies it contains.
    """
    totals = goalie_totals(
        read_parquet_stream(spark, goalies_path, schemas.GOALIE_GAMES, pace)
    )
    table = _unpartitioned_table(spark, "player", output, totals.schema)
    return feed(table, totals, table.append, pace)
