"""Upsert late-arriving games and lines into stored tables, and resettle the affected bets."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook import schemas
from rinkbook.operators.bets import scores_odds_table
from rinkbook.operators.pruning import build_key_filter, possibly_matching, exclude_keys
from rinkbook.operators.rest import (
    SCHEDULE_ENTRY_KEYS,
    TEAM_DAY_KEYS,
    find_affected_team_days,
    rest_days,
)
from rinkbook.operators.skew import join_summary, semi_join, anti_join
from rinkbook.operators.tables import is_complete, union_all, union_fill
from rinkbook.sources.catalog import load_tables, table_path
from rinkbook.sources.clustering import Clustering
from rinkbook.sources.partitioned import PartitionedTable, by_month
from rinkbook.sources.quarantine import set_aside
from rinkbook.sources.releases import new_release
from rinkbook.staging import materialize, run_concurrently

# Incoming rows replace all existing rows with the same merge key.
MERGE_KEYS = {
    "team_games": ["game_id"],
    "team_scoring": ["game_id"],
    "goalie_games": ["game_id", "team_abbr"],
    "book_lines": TEAM_DAY_KEYS,
}


class BetInputs(NamedTuple):
    """The three input tables for bet settlement, or late-arriving updates to them."""

    team_scoring: DataFrame
    team_games: DataFrame
    book_lines: DataFrame


def get_monthly_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    """Return a table of games, lines or bets, partitioned by month.

    Late-arriving rows are mostly recent, so a merge rewrites few partitions. Files are sorted by team and have
    Bloom filters on ``game_id`` (if present), to support lookups by either.
    """
    clustering = Clustering(
        TEAM_DAY_KEYS, scattered=[name for name in schema.names if name == "game_id"]
    )
    return PartitionedTable(
        spark, path, schema, by_month("game_date"), clustering=clustering
    )


def overwrite_table(df: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the entire month-partitioned table at ``path`` with ``df``."""
    table = get_monthly_table(df.sparkSession, path, df.schema)
    table.replace_partitions(df, emptied=table.partitions())
    return table


def upsert_rows(
    table: PartitionedTable, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the incoming rows, replacing all existing rows with the same key.

    Returns the merged table with each row's ``outcome``: ``replaced``, ``added`` or ``kept``.
    """
    incoming = materialize(incoming)
    lookup_columns = list(dict.fromkeys([*keys, table.partitioning.source]))
    matched_keys = materialize(
        semi_join(
            table.read().select(lookup_columns).distinct(), incoming.select(*keys)
        )
    )
    changed_partitions = table.upsert(incoming, matched_keys)

    outcomes = (
        union_fill(
            incoming.select(*keys),
            matched_keys.select(*keys, F.lit("replaced").alias("outcome")),
        )
        .groupBy(*keys)
        .agg(F.coalesce(F.max("outcome"), F.lit("added")).alias("outcome"))
    )
    rewritten = join_summary(table.read(changed_partitions), outcomes, keys, "left")
    return union_fill(
        rewritten, table.read(table.partitions() - changed_partitions)
    ).fillna({"outcome": "kept"})


def merge_scoring(table: PartitionedTable, scoring: DataFrame) -> DataFrame:
    """Upsert newly scored games into the scoring table by game ID."""
    return upsert_rows(table, scoring, MERGE_KEYS["team_scoring"])


def validate_lines(lines: DataFrame, release_dir: str) -> DataFrame:
    """Return deduplicated lines that have a team and a date. Quarantine incomplete ones under ``release_dir``."""
    lines = materialize(lines)
    set_aside(
        lines.filter(~is_complete(TEAM_DAY_KEYS)),
        release_dir,
        "lines_without_team_or_date",
    )
    return (
        lines.filter(is_complete(TEAM_DAY_KEYS))
        .select(*schemas.BOOK_LINES.names)
        .distinct()
    )


def merge_lines(
    table: PartitionedTable, lines: DataFrame, release_dir: str
) -> DataFrame:
    """Upsert newly compiled lines by team and date, quarantining invalid ones under ``release_dir``."""
    return upsert_rows(
        table, validate_lines(lines, release_dir), MERGE_KEYS["book_lines"]
    )


def find_affected_games(scoring: DataFrame, updates: BetInputs) -> DataFrame:
    """Return the existing and incoming (team, game, date) rows of games whose bets ``updates`` may change.

    These are the incoming games, the games matching an incoming line's team and date, and those whose rest
    days an incoming game may change. Only these games and their teams are looked up in ``scoring``.
    """
    existing = scoring.select(*SCHEDULE_ENTRY_KEYS)
    incoming = updates.team_scoring.select(*SCHEDULE_ENTRY_KEYS)
    changed = materialize(
        union_all(
            existing.transform(build_key_filter(incoming.select("game_id"))), incoming
        )
    )
    repriced_keys = updates.book_lines.select(*TEAM_DAY_KEYS)
    teams = materialize(
        union_fill(changed, repriced_keys).select("team_abbr").distinct()
    )
    histories = existing.transform(build_key_filter(teams, exact=False))
    affected = semi_join(
        histories, union_all(find_affected_team_days(histories, changed), repriced_keys)
    )
    game_ids = materialize(
        union_fill(affected, incoming, updates.team_games).select("game_id").distinct()
    )
    return union_all(
        existing.transform(build_key_filter(game_ids)), incoming
    ).distinct()


def refresh_bets(
    table: PartitionedTable, existing_inputs: BetInputs, updates: BetInputs
) -> tuple[DataFrame, DataFrame]:
    """Incrementally refresh stored bets with late-arriving scores, games and lines, which replace earlier ones.

    Only the games from :func:`find_affected_games` are resettled. Rest days are computed once, for just their
    teams, and only their monthly partitions of the bets table are read. Other existing rows are filtered out at
    scan time, before the updates are merged in. Returns the affected games' bets before and after the refresh.
    """
    affected = materialize(find_affected_games(existing_inputs.team_scoring, updates))
    incoming = updates.team_scoring
    team_filter = build_key_filter(
        materialize(affected.select("team_abbr").distinct()), exact=False
    )
    affected_ids = materialize(affected.select("game_id").distinct())
    key_hash = F.xxhash64(*TEAM_DAY_KEYS).alias("_day")
    game_filter = build_key_filter(affected_ids)
    approx_game_filter = build_key_filter(affected_ids, exact=False)
    scoring, games, lines = map(team_filter, existing_inputs)

    unchanged = exclude_keys(
        scoring.select(*SCHEDULE_ENTRY_KEYS), incoming.select("game_id")
    )
    rest = approx_game_filter(
        rest_days(
            materialize(union_all(unchanged, incoming.select(*SCHEDULE_ENTRY_KEYS)))
        )
    )
    lines = possibly_matching(
        lines.select("*", key_hash), affected.select(key_hash)
    ).drop("_day")
    merged = (
        union_all(anti_join(existing_df, update_df.select(MERGE_KEYS[name])), update_df)
        for name, existing_df, update_df in zip(
            updates._fields,
            (game_filter(scoring), approx_game_filter(games), lines),
            updates,
        )
    )
    resettled_bets = materialize(scores_odds_table(*merged, rest))
    affected_keys = affected.select("game_id", "game_date")
    previous_bets = semi_join(table.beside(affected_keys), affected_keys)
    table.upsert(resettled_bets, affected_keys)
    return previous_bets, resettled_bets


def update_store(
    spark: SparkSession, tables_folder: str, lines_path: str, store: str
) -> DataFrame:
    """Merge published box-score tables and compiled lines into the historical store, and return its bets.

    The store may start empty, and can be passed to any query or job as its tables directory. Bets are
    refreshed before their source tables are merged, so an interrupted run is safe to retry.
    """
    updates = load_tables(spark, tables_folder, lines_path)
    with new_release(spark, f"{store}/updates") as release_dir:
        updates["book_lines"] = validate_lines(updates["book_lines"], release_dir)
        targets = {
            name: get_monthly_table(
                spark, table_path(store, name), schemas.TABLES[name]
            )
            for name in updates
        }
        existing_inputs = BetInputs(
            *(targets[name].read() for name in BetInputs._fields)
        )
        bets = get_monthly_table(
            spark, table_path(store, "scores_odds"), schemas.SCORES_ODDS
        )
        refresh_bets(
            bets,
            existing_inputs,
            BetInputs(*(updates[name] for name in BetInputs._fields)),
        )
        merge_tasks = (
            partial(targets[name].upsert, df, df.select(MERGE_KEYS[name]))
            for name, df in updates.items()
        )
        run_concurrently(spark, merge_tasks)
    return bets.read()
