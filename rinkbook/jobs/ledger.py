"""The ledger: co-bucketed scoring, matchup and line tables for settling bets without a shuffle.

All three tables are bucketed and sorted by team and date; the composite key limits skew from any one team or
date. Opponents and rest days depend on rows for other teams and dates, so they are precomputed on a narrow
projection when the ledger is written. Prices change more often than scores, so external lines can also be
settled against the ledger, shuffling only those lines. Late-arriving games and lines are merged per bucket.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import filesystem, schemas
from rinkbook.jobs.merge import BetInputs, validate_lines, find_affected_games
from rinkbook.operators.bets import (
    build_dated_matchups,
    join_dated_matchups,
    settle_matched,
)
from rinkbook.operators.pruning import BloomFilter, build_key_filter, exclude_keys
from rinkbook.operators.rest import SCHEDULE_ENTRY_KEYS, TEAM_DAY_KEYS, schedule_gaps
from rinkbook.operators.skew import semi_join, anti_join
from rinkbook.operators.tables import union_all
from rinkbook.sources.bucketed import (
    bucket_count,
    bucket_load_factor,
    read_bucket_metadata,
    read_bucketed,
    force_bucketed_scans,
    write_bucketed,
)
from rinkbook.sources.catalog import read_path, read_table, save_tables, table_path
from rinkbook.sources.releases import current_release, new_release
from rinkbook.staging import materialize, run_concurrently, staged

LEDGER_SCHEMAS = {
    "scoring": schemas.TEAM_SCORING,
    "matchups": schemas.MATCHUPS,
    "lines": schemas.BOOK_LINES,
}
# A team-day key normally has three rows. Spark can't split a bucket, so keys above this limit are stored separately.
SKEWED_DAY_ROWS = 1000
# Buckets may grow to this multiple of their target size, so that full rebucketing is rare.
MAX_GROWTH = 2

Tables = Mapping[str, DataFrame]


def _write_release(
    spark: SparkSession,
    to_shuffle: Tables,
    prebucketed: Tables,
    release_dir: str,
    num_buckets: int,
) -> None:
    """Write a release's tables. Each team-day key must be entirely in ``to_shuffle`` or in ``prebucketed``."""
    key_counts = (
        union_all(*(df.select(*TEAM_DAY_KEYS) for df in to_shuffle.values()))
        .groupBy(*TEAM_DAY_KEYS)
        .count()
    )
    with staged(
        key_counts.filter(F.col("count") > SKEWED_DAY_ROWS).drop("count")
    ) as skewed_keys:
        if not skewed_keys.isEmpty():
            skewed = {
                name: semi_join(df, skewed_keys) for name, df in to_shuffle.items()
            }
            save_tables(spark, skewed, f"{release_dir}/crowded")
            to_shuffle = {
                name: anti_join(df, skewed_keys) for name, df in to_shuffle.items()
            }

        def write_table(name: str) -> None:
            write_bucketed(
                to_shuffle[name],
                table_path(release_dir, name),
                TEAM_DAY_KEYS,
                num_buckets,
                prebucketed.get(name),
            )

        with force_bucketed_scans(spark):
            run_concurrently(
                spark, [partial(write_table, name) for name in LEDGER_SCHEMAS]
            )


def _read_current_release(
    spark: SparkSession, ledger: str
) -> tuple[str, Tables, Tables]:
    """Return the current release directory, its bucketed tables and its skewed-key tables."""
    if (release_dir := current_release(spark, ledger)) is None:
        raise FileNotFoundError(f"no ledger has been written to {ledger}")
    bucketed = {
        name: read_bucketed(spark, table_path(release_dir, name))
        for name in LEDGER_SCHEMAS
    }
    if filesystem.exists(spark, skewed_dir := f"{release_dir}/crowded"):
        skewed = {
            name: read_path(spark, table_path(skewed_dir, name), LEDGER_SCHEMAS[name])
            for name in LEDGER_SCHEMAS
        }
    else:
        skewed = {name: df.limit(0) for name, df in bucketed.items()}
    return release_dir, bucketed, skewed


def _max_row_count(spark: SparkSession, tables: Iterable[DataFrame]) -> int:
    return max(run_concurrently(spark, [df.count for df in tables]))


def write_ledger(
    scoring: DataFrame,
    games: DataFrame,
    lines: DataFrame,
    ledger: str,
    num_buckets: int | None = None,
) -> str:
    """Write the three tables as a new ledger release, and return the release directory.

    Rows with skewed team-day keys go to unbucketed tables under ``crowded``, so Spark can split their joins.
    """
    spark = scoring.sparkSession
    num_buckets = num_buckets or bucket_count(
        spark, _max_row_count(spark, [scoring, lines])
    )
    with new_release(spark, ledger) as release_dir, staged(
        build_dated_matchups(scoring, games)
    ) as matchups:
        save_tables(spark, {"team_games": games}, release_dir)
        _write_release(
            spark,
            dict(zip(LEDGER_SCHEMAS, (scoring, matchups, lines))),
            {},
            release_dir,
            num_buckets,
        )
    return release_dir


def merge_into_ledger(updates: BetInputs, ledger: str) -> str:
    """Upsert late-arriving data into a new release: scores and games by game ID, lines by team and date.

    Rest days are recomputed only for the teams returned by :func:`~rinkbook.jobs.merge.find_affected_games`.
    Each bucket is copied by one task, and only the rows of changed team-day keys are shuffled. A ledger that has
    outgrown its buckets is rebucketed. ``updates`` is read several times. The merge is idempotent: applying the
    same updates twice leaves the bets unchanged.
    """
    spark, (scoring, games, lines) = updates.team_scoring.sparkSession, updates
    current_dir, bucketed, skewed = _read_current_release(spark, ledger)
    existing = union_all(bucketed["scoring"], skewed["scoring"]).select(
        *SCHEDULE_ENTRY_KEYS
    )
    affected = materialize(find_affected_games(existing, updates))
    rescored_ids = scoring.select("game_id")
    team_filter = build_key_filter(
        materialize(affected.select("team_abbr").distinct()), exact=False
    )
    affected_ids = materialize(affected.select("game_id").distinct())
    key_hash = F.xxhash64(*TEAM_DAY_KEYS).alias("_day")
    entries = materialize(
        union_all(
            exclude_keys(team_filter(existing), rescored_ids),
            scoring.select(*SCHEDULE_ENTRY_KEYS),
        )
    )
    gaps, changed_keys = run_concurrently(
        spark,
        [
            lambda: materialize(
                schedule_gaps(entries).transform(
                    build_key_filter(affected_ids, exact=False)
                )
            ),
            lambda: BloomFilter(
                union_all(affected.select(key_hash), lines.select(key_hash)),
                stored=True,
            ),
        ],
    )

    def merge_table(
        name: str, delete_keys: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        candidates = union_all(
            changed_keys.passed(bucketed[name].select("*", key_hash)).drop("_day"),
            skewed[name],
        )
        return materialize(union_all(anti_join(candidates, delete_keys), incoming))

    with new_release(spark, ledger) as release_dir:
        unchanged_games = exclude_keys(
            read_table(spark, current_dir, "team_games"), games.select("game_id")
        )
        (schedule,) = save_tables(
            spark, {"team_games": union_all(unchanged_games, games)}, release_dir
        ).values()
        matchups = build_dated_matchups(
            entries, schedule.transform(build_key_filter(affected_ids)), gaps
        )
        merge_tasks = [
            partial(merge_table, "scoring", rescored_ids, scoring),
            partial(merge_table, "matchups", affected_ids, matchups),
            partial(merge_table, "lines", lines.select(*TEAM_DAY_KEYS), lines),
        ]
        to_shuffle = dict(zip(LEDGER_SCHEMAS, run_concurrently(spark, merge_tasks)))
        unchanged = {
            name: changed_keys.stopped(bucketed[name].select("*", key_hash)).drop(
                "_day"
            )
            for name in LEDGER_SCHEMAS
        }
        num_buckets = read_bucket_metadata(spark, table_path(current_dir, "scoring"))[
            "buckets"
        ]
        max_rows = _max_row_count(
            spark,
            (union_all(bucketed[name], to_shuffle[name]) for name in LEDGER_SCHEMAS),
        )
        if (
            bucket_load_factor(max_rows, num_buckets) > MAX_GROWTH
            and (new_num_buckets := bucket_count(spark, max_rows)) > num_buckets
        ):
            _write_release(
                spark,
                {
                    name: union_all(to_shuffle[name], unchanged[name])
                    for name in LEDGER_SCHEMAS
                },
                {},
                release_dir,
                new_num_buckets,
            )
        else:
            _write_release(spark, to_shuffle, unchanged, release_dir, num_buckets)
    return release_dir


def settle_ledger(
    spark: SparkSession, ledger: str, lines: DataFrame | None = None
) -> DataFrame:
    """Settle bets against the ledger's scores, using ``lines`` if given and the stored lines otherwise."""

    def settle_tables(tables: Tables, by_day: bool) -> DataFrame:
        matched = join_dated_matchups(tables["scoring"], tables["matchups"], by_day)
        return settle_matched(matched, tables["lines"] if lines is None else lines)

    _, bucketed, skewed = _read_current_release(spark, ledger)
    return union_all(
        settle_tables(bucketed, by_day=True), settle_tables(skewed, by_day=False)
    )


def build_ledger(
    spark: SparkSession, tables_folder: str, lines_path: str, ledger: str
) -> str:
    """Write scores, matchups and lines bucketed by team and date, and return the release directory."""
    scoring, games = (
        read_table(spark, tables_folder, name)
        for name in ("team_scoring", "team_games")
    )
    return write_ledger(
        scoring, games, read_path(spark, lines_path, schemas.BOOK_LINES), ledger
    )


def update_ledger(
    spark: SparkSession, tables_folder: str, lines_path: str, ledger: str
) -> str:
    """Merge newly published scores, games and lines into the ledger, and return the new release directory.

    Lines missing a team or a date are quarantined in a release under the ledger's ``updates`` directory.
    """
    scoring, games = (
        read_table(spark, tables_folder, name)
        for name in ("team_scoring", "team_games")
    )
    with new_release(spark, f"{ledger}/updates") as update_dir:
        lines = validate_lines(
            read_path(spark, lines_path, schemas.BOOK_LINES), update_dir
        )
        return merge_into_ledger(BetInputs(scoring, games, lines), ledger)


def publish_bets(
    spark: SparkSession, ledger: str, output: str, lines_path: str | None = None
) -> DataFrame:
    """Settle and publish bets from the ledger, using its stored lines or those at ``lines_path``."""
    lines = read_path(spark, lines_path, schemas.BOOK_LINES) if lines_path else None
    bets = settle_ledger(spark, ledger, lines)
    with new_release(spark, output) as release_dir:
        return save_tables(spark, {"scores_odds": bets}, release_dir)["scores_odds"]
