"""Tests that pruning and data skipping limit how much data jobs scan and shuffle."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.jobs import merge
from rinkbook.operators import pruning
from rinkbook.operators.bets import scores_odds_table
from rinkbook.operators.pruning import BloomFilter, build_key_filter, possibly_matching
from rinkbook.operators.raw import route_tables
from rinkbook.operators.scoring import build_score_sheets, scoring_table
from rinkbook.sources.archive import (
    PARTITIONS_BY_KIND,
    raw_archive,
    read_raw,
    read_score_tables,
    write_raw_daily,
)
from rinkbook.sources.catalog import read_table
from rinkbook.sources.partitioned import PartitionedTable, by_day
from rinkbook.staging import materialize
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    explain_plan,
    collect_rows,
    settings,
)
from tests.traffic import traffic, measure_io

DAY = day("2021-01-02")


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("max_blocks", "strangers"), [(1 << 20, 0.003), (100, 0.25), (10, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_blocks, strangers
):
    monkeypatch.setattr(pruning, "MAX_BLOCKS", max_blocks)
    df = spark.range(100_000).select(F.nullif("id", F.lit(0)).alias("id"))
    is_member = F.zeroifnull("id") % 10 == 0
    candidates_df = possibly_matching(
        df, df.filter(is_member).select(F.col("id").cast("int"))
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == 10_000 and false_positives <= strangers * 90_000
    rejected_df = BloomFilter(df.filter(is_member)).stopped(df)
    assert rejected_df.agg(F.count_if(is_member), F.count("*")).first() == (
        0,
        90_000 - false_positives,
    )


def test_key_filter_pushes_down_small_key_sets_and_joins_large_ones(spark, monkeypatch):
    monkeypatch.setattr(pruning, "NAMED_KEYS", 2)
    df = materialize(
        make_df(spark, "team string", zip(["A", "A", "B", "C", "D", None]))
    )
    for keys in ([], ["A", "A", "B"], ["A", "B", "C"], ["D", None]):
        filtered_df = df.transform(
            build_key_filter(make_df(spark, "team string", zip(keys)))
        )
        assert_same_rows(
            filtered_df, [row for row in collect_rows(df) if row[0] in keys]
        )
        assert bool(
            re.search(r"PushedFilters: .*In\(team", explain_plan(filtered_df))
        ) == (keys == ["A", "A", "B"])


def test_reading_one_table_kind_scans_fraction_of_daily_bytes(
    spark, sample_tables, tmp_path
):
    raw = read_table(spark, sample_tables, "raw_tables").withColumn(
        "game_date", F.lit(DAY)
    )
    url_prefix = F.concat(F.lit("/boxscores/"), "copy")
    leagues = raw.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(8))))
    leagues = leagues.withColumn(
        "boxscore_url", F.replace("boxscore_url", F.lit("/boxscores/"), url_prefix)
    )
    write_raw_daily(leagues, archive := str(tmp_path))

    full_io, goalies_io = (
        measure_io(read_raw(spark, archive, kind)) for kind in (None, "goalies")
    )
    assert goalies_io.bytes_read < 0.4 * full_io.bytes_read
    assert goalies_io.rows_read < 1.5 * route_tables(leagues, "goalies").count()
    assert (
        measure_io(build_score_sheets(read_score_tables(spark, archive))).bytes_read
        < 0.6 * full_io.bytes_read
    )


def test_partition_pruning_keeps_tables_with_unusual_ids_or_legacy_layout(
    spark, tmp_path
):
    ids = [
        "scoring",
        "penalty",
        "A_goalies",
        "B_skaters",
        "A_adv_ALL5v5",
        "A_goalies_skaters",
        "all_scoring",
    ]
    rows = [
        (1, DAY, "", "/1A.html", f'//*[@id="{name}"]', [["1st Period"] * 2], None)
        for name in ids
    ]
    raw = make_df(spark, schemas.RAW_TABLES, rows)
    archive = str(tmp_path)
    PartitionedTable(spark, archive, schemas.RAW_TABLES, by_day("game_date")).append(
        raw
    )
    raw_archive(spark, archive).append(raw)
    for kind in PARTITIONS_BY_KIND:
        assert_same_rows(
            read_raw(spark, archive, kind), 2 * collect_rows(route_tables(raw, kind))
        )
    scores = (
        scoring_table(build_score_sheets(tables))
        for tables in (raw, read_score_tables(spark, archive))
    )
    assert_same_rows(*scores)


def test_null_key_does_not_disable_data_skipping(spark, tmp_path):
    row_id = F.col("id")
    games = spark.range(200_000).select(
        F.when(row_id > 0, F.md5(row_id.cast("string"))).alias("game_id"),
        F.add_months(F.lit(DAY), (row_id % 20).cast("int")).alias("game_date"),
        F.format_string("T%03d", row_id % 997).alias("team_abbr"),
    )
    stored_df = merge.overwrite_table(games, str(tmp_path)).read()
    lookup_df = materialize(games.limit(2))
    filtered_df = stored_df.transform(build_key_filter(lookup_df.select("game_id")))
    assert_same_rows(filtered_df, lookup_df)
    assert (
        lookup_df.filter("game_id IS NULL").count() == 1
        and measure_io(filtered_df).rows_read < 0.1 * games.count()
    )


def test_late_arriving_game_scans_fraction_of_stored_scores(spark, tmp_path):
    # 50,000 pairs of teams, each playing each other on twenty days.
    row_id, num_teams = F.col("id"), 100_000
    key_columns = {
        "game_id": F.format_string("game %d", F.floor(row_id / 2)),
        "game_date": F.date_add(
            F.lit(DAY), 3 * F.floor(row_id / num_teams).cast("int")
        ),
        "team_abbr": F.format_string("T%06d", row_id % num_teams),
        "opp_abbr": F.format_string("T%06d", (row_id % num_teams).bitwiseXOR(1)),
    }

    def build_table(name: str):
        columns = (
            key_columns.get(f.name, F.lit(1).cast(f.dataType)).alias(f.name)
            for f in schemas.TABLES[name]
        )
        return spark.range(20 * num_teams).select(*columns)

    scoring, games, lines = map(build_table, merge.BetInputs._fields)
    is_late = F.col("game_id") == f"game {5 * num_teams + 7}"
    tables = zip(merge.BetInputs._fields, (scoring.filter(~is_late), games, lines))
    stored = merge.BetInputs(
        *(merge.overwrite_table(df, f"{tmp_path}/{name}").read() for name, df in tables)
    )
    late = merge.BetInputs(
        materialize(scoring.filter(is_late)), games.limit(0), lines.limit(0)
    )
    bets = merge.get_monthly_table(spark, f"{tmp_path}/bets", schemas.SCORES_ODDS)

    with traffic(spark) as metrics:
        _, resettled = merge.refresh_bets(bets, stored, late)
    assert metrics.rows_read < 0.1 * scoring.count()
    affected_dates = [DAY + timedelta(offset) for offset in (30, 33)]
    matchup_inputs = (
        df.filter("team_abbr IN ('T000014', 'T000015')")
        for df in (scoring, games, lines)
    )
    recomputed = scores_odds_table(*map(materialize, matchup_inputs))
    assert_same_rows(
        resettled, recomputed.filter(F.col("game_date").isin(affected_dates))
    )
    assert resettled.count() == 4


@pytest.mark.parametrize("exact", [True, False])
def test_large_key_lookup_avoids_shuffling_unmatched_rows(spark, exact):
    df = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    lookup_df = materialize(df.filter("key % 100 = 0 OR key IS NULL"))
    filtered_df = df.transform(build_key_filter(lookup_df, exact))
    actual = set(filtered_df.collect())
    expected = set(lookup_df.collect())
    assert expected <= actual and len(actual - expected) <= (0 if exact else 500)
    assert measure_io(filtered_df).rows_shuffled < 5000
