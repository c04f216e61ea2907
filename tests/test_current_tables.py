"""Test that selecting the latest version of each raw table shuffles little data and preserves grids."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.operators import raw, skew
from rinkbook.sources.catalog import read_table
from rinkbook.staging import materialize
from tests.support import assert_same_rows, day, make_df, explain_plan, settings
from tests.traffic import measure_io

# These grids and the invalid UTF-8 bytes below are synthetic test data.
EDGE_CASE_GRIDS = [
    None,
    [],
    [[]],
    [None],
    [[None]],
    [[""], [], ["null", None]],
    [['"\\\n\0', " é🏒", "\ufffd"]],
]


def test_sorted_tables_orders_rows_by_partition_columns_with_small_shuffle(
    spark, small_tables
):
    archive_df = read_table(spark, small_tables, "raw_tables")
    sorted_df = raw.sorted_tables(archive_df)
    sort_keys = [
        row[:3]
        for row in sorted_df.select(
            F.spark_partition_id(), *sorted_df.columns
        ).collect()
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        measure_io(sorted_df).bytes_shuffled
        < 0.7 * measure_io(archive_df.repartition("xpath")).bytes_shuffled
    )


def test_sorted_tables_preserves_edge_case_grids(spark):
    rows = [
        (1, day("2021-01-02"), "", f"{game}", "A_adv", grid, None)
        for game, grid in enumerate(EDGE_CASE_GRIDS)
    ]
    archive_df = materialize(make_df(spark, schemas.RAW_TABLES, rows))
    template_df = archive_df.filter(F.col("boxscore_url") == "0")
    for game, cell_expr in {
        "bytes": "string(X'41FFC3')",
        "long": "repeat('x', int(21e6 * fetch_id))",
    }.items():
        overrides = {
            "boxscore_url": F.lit(game),
            "grid": F.expr(f"array(array({cell_expr}))"),
        }
        archive_df = archive_df.union(template_df.withColumns(overrides))
    sorted_df = raw.sorted_tables(archive_df).select("game_id", "grid")
    expected_df = archive_df.select(
        F.col("boxscore_url").alias("game_id"), F.col("grid").alias("given")
    )
    assert (
        sorted_df.join(expected_df, "game_id").filter("grid <=> given").count()
        == len(rows) + 2
    )


def test_keyed_raw_tables_limits_shuffle_size(spark, small_tables):
    archive_df = read_table(spark, small_tables, "raw_tables")
    keyed_df = raw.keyed_raw_tables(
        archive_df, materialize(raw.extract_table_ids(archive_df))
    )
    assert (
        measure_io(keyed_df).bytes_shuffled
        < 0.7 * measure_io(archive_df.repartition("xpath")).bytes_shuffled
    )


def generated_archive(spark, game_expr: str, team_expr: str) -> DataFrame:
    """Generate 30,000 synthetic raw tables, deriving game and team from SQL expressions over the fetch ``id``."""
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS fetch_id",
        "DATE '2021-01-02' AS game_date",
        f"concat('site/', {game_expr}, '.html') AS boxscore_url",
        f"concat('T', {team_expr}, '_adv') AS xpath",
        "array(array(string(id))) AS grid",
        "string(null) AS error",
    )
    return materialize(df)


@pytest.mark.parametrize("choose", [raw.current_tables, raw.sorted_tables])
def test_grids_are_sorted_once_after_shuffle(spark, choose):
    plan = explain_plan(choose(generated_archive(spark, "id div 2", "id % 2")))
    assert re.findall(r"\) (Sort|Exchange)\n", plan) == ["Exchange", "Sort"]


@pytest.mark.parametrize(
    ("game", "team", "current"),
    [
        pytest.param("id div 2", "id % 2", 30_000, id="even"),
        pytest.param("if(id % 2 = 0, 0, id)", "0", 15_001, id="refetched_table"),
        pytest.param("if(id % 2 = 0, 0, id)", "id", 30_000, id="crowded_game"),
    ],
)
def test_current_tables_bounds_rows_per_task(spark, monkeypatch, game, team, current):
    monkeypatch.setattr(raw, "TABLES_PER_TASK", 500)
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        current_df = raw.current_tables(generated_archive(spark, game, team))
        assert max(measure_io(current_df).task_rows) < 1000
        assert current_df.count() == current


@pytest.mark.parametrize(("share", "tasks"), [(50, 200), (10, 600)])
def test_partition_size_grows_up_to_a_cap_to_allow_bypass_merge_shuffle(
    spark, monkeypatch, share, tasks
):
    monkeypatch.setattr(raw, "TABLES_PER_TASK", share)
    assert (
        raw.current_tables(
            generated_archive(spark, "id div 2", "id % 2")
        ).rdd.getNumPartitions()
        == tasks
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1m"])
def test_table_id_join_does_not_shuffle_grids_with_many_partitions(
    spark, broadcast_bytes
):
    archive_df = generated_archive(spark, "id div 2", "id % 2")
    ids_df = materialize(raw.extract_table_ids(archive_df))
    conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with settings(spark, conf):
        assert not re.search(
            r"\) Exchange\nInput .*grid",
            explain_plan(raw.keyed_raw_tables(archive_df, ids_df)),
        )


@pytest.mark.parametrize(("hot_rows", "named_keys"), [(100, 100), (2, 100), (2, 1)])
def test_keyed_raw_tables_output_is_independent_of_hot_key_thresholds(
    spark, monkeypatch, hot_rows, named_keys
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_rows)
    monkeypatch.setattr(skew, "NAMED_HOT_KEYS", named_keys)
    early, late = day("2021-01-02"), day("2021-01-03")
    rows = [
        (1, early, "pair", "A_adv", [["old"]]),
        (2, late, "pair", "A_adv", [["late"]]),
        *[(2, early, "pair", "A_adv", [["new"]])] * 2,
        (1, early, "pair", "B_goalies", [["old"]]),
        (3, late, "pair", "B_goalies", None),
        (1, early, "pair", "scoring", []),
        (1, early, "pair", None, [["no id"]]),
        *[(4, early, "trio", f"{team}_skaters", [["\ufffd"]]) for team in "ABC"],
        (5, None, "lone", "A_adv", [[None]]),
        (6, early, None, "A_adv", [["old"]]),
        (7, early, None, "A_adv", [["no game"]]),
    ]
    schema = "fetch_id long, game_date date, boxscore_url string, xpath string, grid array<array<string>>"
    archive_df = materialize(
        make_df(spark, schema, rows).withColumn("error", F.lit(""))
    )
    ids_df = materialize(raw.extract_table_ids(archive_df))
    expected = [
        (early, "pair", "A_adv", [["new"]], "A", "B"),
        (late, "pair", "B_goalies", None, "B", "A"),
        (early, "pair", "scoring", [], None, None),
        (early, "pair", None, [["no id"]], None, None),
        *[
            (early, "trio", f"{a}_skaters", [["\ufffd"]], a, b)
            for a in "ABC"
            for b in "ABC"
            if a != b
        ],
        (None, "lone", "A_adv", [[None]], "A", None),
        (early, None, "A_adv", [["no game"]], "A", None),
    ]
    assert_same_rows(raw.keyed_raw_tables(archive_df, ids_df), expected)
    assert_same_rows(
        ids_df, {(game, table, team) for _, game, table, _, team, _ in expected}
    )
