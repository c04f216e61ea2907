"""Deduplicate the raw archive to the latest version of each table and map tables to teams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.locators import (
    SCOPES,
    SHARED_KINDS,
    game_id_from_url,
    kind_from_table_id,
    table_id_from_xpath,
    table_kind,
    table_scope,
    team_from_table_id,
)
from rinkbook.operators.skew import split_by_key_size
from rinkbook.operators.tables import complete_cases
from rinkbook.schemas import GRID
from rinkbook.staging import materialize

# By default, Spark's JSON reader rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
# Target number of tables per sort task (about 50 MB of box scores). The task count scales with the archive.
TABLES_PER_TASK = 100_000
# Tables for the same game and team list the same players, so co-locating them improves compression.
GAME_TEAM_KEYS = ["game_id", "team_abbr"]


def table_version() -> Column:
    """Return a sort key for table versions. The maximum has the highest fetch id, then the earliest date."""
    return F.struct("fetch_id", (-F.unix_date("game_date")).alias("earliness"))


def grid_failed() -> Column:
    """Return whether the scraped grid is null or empty."""
    return F.col("grid").isNull() | (F.size("grid") == 0)


def derive_ids(raw: DataFrame) -> DataFrame:
    """Add ``game_id`` from the box score URL and ``table_id`` from the XPath."""
    return raw.withColumns(
        {
            "game_id": game_id_from_url(F.col("boxscore_url")),
            "table_id": table_id_from_xpath(F.col("xpath")),
        }
    )


def is_of_kind(kind: str) -> Column:
    """Return a predicate for a table kind: ``scoring``, ``penalty``, ``goalies``, ``skaters`` or ``adv``.

    Also accepts a scope: ``shared`` matches the first two kinds, and ``team`` matches everything else.
    """
    xpath = F.col("xpath")
    if kind in SCOPES:
        return table_scope(table_id_from_xpath(xpath)) == kind
    if kind in SHARED_KINDS:
        # The first condition is redundant, but unlike the second it supports predicate pushdown.
        return xpath.contains(kind) & (table_id_from_xpath(xpath) == kind)
    return xpath.contains(f"_{kind}")


def route_tables(raw: DataFrame, kind: str) -> DataFrame:
    """Filter the archive to one table kind or scope (see :func:`is_of_kind`)."""
    return raw.filter(is_of_kind(kind))


def _estimate_sort_partitions(tables: DataFrame) -> int:
    """Estimate the number of partitions needed for each task to sort in memory.

    Above the bypass merge threshold, a shuffle buffers and spills rows instead of streaming them to files.
    Partitions may grow to five times the target size before the count exceeds that threshold.
    """
    sc = tables.sparkSession.sparkContext
    target_partitions = tables.count() // TABLES_PER_TASK + 1
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        sc.defaultParallelism,
        min(target_partitions, bypass_threshold),
        target_partitions // 5,
    )


def _latest(tables: DataFrame, keys: Sequence[str], *more: str) -> DataFrame:
    """Return the latest fetch id, date, grid, error and ``more`` columns for each combination of ``keys``.

    ``keys`` must include game and team. Each cell takes at least 16 bytes in a Spark row, so grids are
    serialized to JSON for sorting and shuffling. Serialization replaces invalid UTF-8 bytes with U+FFFD, so
    the original grid is also kept whenever its JSON contains that character.

    Files still decompress to ten times their size, and map-side aggregation would sort and spill all of it
    to drop a few duplicates. Only hot games are therefore pre-aggregated; the rest are deduplicated in
    partitions of bounded size. Finding hot games and sizing partitions runs eager counts that read no grids.
    """
    value_cols = dict.fromkeys(
        ("fetch_id", "game_date", "_json", "_verbatim", "error", *more)
    )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.max_by(name, table_version()).alias(name) for name in value_cols)
        )

    def add_game_hash(rows: DataFrame) -> DataFrame:
        """Select the key and value columns and add a non-null hash of ``game_id``."""
        return rows.select(*keys, *value_cols, F.xxhash64("game_id").alias("_game"))

    team = team_from_table_id(F.col("table_id"))
    serialized = tables.withColumns({"team_abbr": team, "_json": F.to_json("grid")})
    serialized = serialized.withColumn(
        "_verbatim", F.when(F.col("_json").contains("\ufffd"), F.col("grid"))
    )
    preaggregated = split_by_key_size(
        add_game_hash(serialized),
        "_game",
        lambda rows: rows,
        lambda rows: add_game_hash(deduplicate(rows)),
    )
    latest = deduplicate(
        preaggregated.repartition(_estimate_sort_partitions(tables), *GAME_TEAM_KEYS)
    )
    return latest.withColumn(
        "grid",
        F.coalesce("_verbatim", F.from_json("_json", GRID, UNLIMITED_STRING_OPTIONS)),
    )


def current_tables(raw: DataFrame, *more: str) -> DataFrame:
    """Return the latest version of each table, even if its scrape failed, with team and ``more`` columns."""
    latest = _latest(derive_ids(raw), [*GAME_TEAM_KEYS, "table_id"], *more)
    return latest.select(
        "game_id", "game_date", "table_id", "team_abbr", "grid", "error", *more
    )


def sorted_tables(raw: DataFrame) -> DataFrame:
    """Return the current tables with their ``scope`` and ``kind`` partition columns.

    These columns lead the grouping keys, so a write partitioned by them does not need to re-sort the grids.
    """
    table_id = F.col("table_id")
    keys = ["scope", "kind", "game_id", "table_id", "team_abbr"]
    partition_cols = {
        "scope": table_scope(table_id),
        "kind": kind_from_table_id(table_id),
    }
    latest = _latest(derive_ids(raw).withColumns(partition_cols), keys)
    return latest.select(*keys, "fetch_id", "game_date", "grid", "error")


def failed_tables(tables: DataFrame) -> DataFrame:
    """Return the current tables with a null or empty grid, including the scraper's error."""
    return tables.filter(grid_failed()).drop("grid")


def collect_team_codes() -> Column:
    """Aggregate a game's table ids into sorted team codes. Duplicates and refetches don't grow the set."""
    codes = F.transform(F.collect_set("table_id"), team_from_table_id)
    return F.sort_array(F.array_distinct(F.array_compact(codes)))


def game_teams(raw: DataFrame) -> DataFrame:
    """Return one row per game with an array of its ``teams``."""
    return derive_ids(raw).groupBy("game_id").agg(collect_team_codes().alias("teams"))


def extract_table_ids(raw: DataFrame) -> DataFrame:
    """Return each game's distinct table ids and teams. Teams are parsed from the ids, so no grids are read.

    Ids are shuffled as one row per game and team and stay co-located, which helps later partial aggregation.
    """
    ids = derive_ids(raw).withColumn("team_abbr", team_from_table_id(F.col("table_id")))
    # Wrap the id in a struct so that collect_set keeps nulls.
    ids_by_team = ids.groupBy(*GAME_TEAM_KEYS).agg(
        F.collect_set(F.struct("table_id")).alias("ids")
    )
    return ids_by_team.select("game_id", F.inline("ids"), "team_abbr")


def _with_opponents(rows: DataFrame) -> DataFrame:
    """Self-join on ``game_id`` to add every other team in the game as ``opp_abbr``.

    Each row has one opponent unless the game lists extra teams. A join streams those extra matches, whereas
    exploding an array of the game's teams would hold them all in memory.
    """
    opponents = rows.select(*GAME_TEAM_KEYS).distinct().toDF("_game", "opp_abbr")
    join_condition = [
        F.col("game_id") == F.col("_game"),
        F.col("team_abbr") != F.col("opp_abbr"),
    ]
    return rows.join(opponents, join_condition).drop("_game")


def opponent_pairs(ids: DataFrame) -> DataFrame:
    """Pair each team from :func:`extract_table_ids` with its opponent, dropping single-team games."""
    return _with_opponents(ids.select("game_id", "team_abbr").distinct())


def attach_teams(tables: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``opp_abbr`` using :func:`extract_table_ids`; it is null for shared tables and single-team games.

    The tables are already partitioned by the join keys, so the grids are not shuffled again. Without the
    rebalance, an opponent lookup with more partitions than the tables would force a reshuffle of the grids.
    """
    opponents = opponent_pairs(ids).hint("rebalance", *GAME_TEAM_KEYS)
    return tables.join(opponents, GAME_TEAM_KEYS, "left").select(
        *tables.columns, "opp_abbr"
    )


def keyed_raw_tables(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Return every current table with its game, team and opponent."""
    enriched = attach_teams(current_tables(raw), ids)
    return enriched.select(
        "game_date", "game_id", "table_id", "grid", "team_abbr", "opp_abbr"
    )


def game_table(raw: DataFrame) -> DataFrame:
    """Return team-opponent pairs dated by their current tables, normally two mirrored rows per game."""
    appearances = complete_cases(
        current_tables(raw).select("game_id", "game_date", "team_abbr")
    )
    return _with_opponents(materialize(appearances.distinct()))


def check_row_count(ids: DataFrame) -> DataFrame:
    """Count teams, and tables before and after the opponent join, per game in :func:`extract_table_ids`.

    The post-join count is computed without running the join, so it stays cheap even with a large fan-out.
    """
    table_count = F.count("*")
    team_count = F.count_distinct("team_abbr")
    extra_opponents = F.greatest(team_count - 2, F.lit(0))
    return ids.groupBy("game_id").agg(
        team_count.cast("int").alias("teams"),
        table_count.alias("rows_before"),
        (table_count + F.count("team_abbr") * extra_opponents).alias("rows_after"),
    )


def team_join_audit(ids: DataFrame) -> DataFrame:
    """Summarize whether the opponent join preserves the row count and how many games don't have two teams."""
    rows_before = F.zeroifnull(F.sum("rows_before"))
    rows_after = F.zeroifnull(F.sum("rows_after"))
    return check_row_count(ids).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before == rows_after).alias("passed"),
        F.count("*").alias("games"),
        F.count_if(F.col("teams") < 2).alias("short_games"),
        F.count_if(F.col("teams") > 2).alias("crowded_games"),
    )


def raw_archive_health(raw: DataFrame) -> DataFrame:
    """Compute volume, duplication and failure metrics per date and table kind, over all stored versions."""
    keys = ["game_date", "kind"]
    rows = raw.withColumn("kind", table_kind(F.col("xpath")))
    volume = rows.groupBy(*keys).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("boxscore_url", "xpath").alias("distinct_tables"),
        F.count_distinct("boxscore_url").alias("games"),
        F.count_if(grid_failed()).alias("failed_rows"),
    )
    top_errors = (
        rows.filter(F.col("error").isNotNull())
        .groupBy(*keys, "error")
        .count()
        .groupBy(*keys)
        .agg(F.min_by("error", F.struct(-F.col("count"), "error")).alias("top_error"))
    )
    return volume.join(top_errors, keys, "left")
