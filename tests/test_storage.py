"""Tests for CSV round trips, releases, partitioned tables and scratch space."""

import math
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rinkbook import schemas, staging
from rinkbook.sources import partitioned
from rinkbook.sources.catalog import (
    read_csv_table,
    read_path,
    save_tables,
    write_csv_tables,
)
from rinkbook.sources.partitioned import PartitionedTable, by_month
from rinkbook.sources.releases import current_release, new_release
from tests.support import assert_same_rows, day, make_df, stop_at_release

GAMES = schemas.struct(game_id=schemas.TEXT, game_date=schemas.DATE)
JANUARY = day("2021-01-05")
FEBRUARY = day("2021-02-05")
MARCH = day("2021-03-05")


def test_csv_round_trip_preserves_all_values_except_na_string(spark, tmp_path):
    texts = [
        "",
        " ",
        " both ",
        "a,b",
        '"',
        '""',
        'say "x"',
        "é😀",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        '\\"',
        "#c",
    ]
    texts += ["\ufeffmark", "\t", "\0", "na", " NA", None]
    numbers = [0.1 + 0.2, -0.0, 1e300, 5e-324, math.nan, math.inf, -math.inf, None]
    dates = [JANUARY, day("0001-01-01"), day("1582-10-10"), day("9999-12-31"), None]
    schema = schemas.struct(
        first=schemas.TEXT, number=schemas.DOUBLE, date=schemas.DATE, last=schemas.TEXT
    )
    rows = [
        (text, number, date, text)
        for text in texts
        for number in numbers
        for date in dates
    ]

    write_csv_tables(
        spark,
        {"t": make_df(spark, schema, [*rows, ("NA", 1.0, None, "")])},
        str(tmp_path),
    )

    assert_same_rows(
        read_csv_table(spark, f"{tmp_path}/t.csv", schema),
        [*rows, (None, 1.0, None, "")],
        tolerance=0,
    )
    assert all(
        part.read_text().startswith("first,number,date,last\n")
        for part in tmp_path.glob("t.csv/*.csv")
    )


def test_interrupted_release_never_becomes_current(spark, tmp_path):
    def publish(game_id: str) -> None:
        with new_release(spark, str(tmp_path)) as release:
            save_tables(
                spark, {"games": make_df(spark, GAMES, [(game_id, JANUARY)])}, release
            )

    def read_published_game_id() -> str:
        return (
            spark.read.parquet(f"{current_release(spark, str(tmp_path))}/games.parquet")
            .first()
            .game_id
        )

    assert current_release(spark, str(tmp_path)) is None
    publish("first")
    with stop_at_release(1):
        publish("stopped")
    assert read_published_game_id() == "first"
    publish("second")
    assert read_published_game_id() == "second"


def test_current_release_returns_latest(spark, tmp_path):
    output = f"{tmp_path}/odd [name]"
    for _ in range(12):
        with new_release(spark, output):
            pass
    assert current_release(spark, output) == f"{output}/release=00000012"


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), GAMES, by_month("game_date"))
    assert table.read().isEmpty()
    initial_rows = [
        ("stays", JANUARY),
        ("moves", FEBRUARY),
        ("goes", None),
        (None, None),
    ]
    table.append(make_df(spark, GAMES, initial_rows))
    snapshot_df = table.read()
    january_files = table.read({"2021-01-01"}).inputFiles()

    for _ in range(2):
        table.upsert(
            make_df(spark, GAMES, [("moves", MARCH)]),
            make_df(spark, "game_id string", zip(["moves", "goes"])),
        )
        assert_same_rows(
            table.read(), [("stays", JANUARY), ("moves", MARCH), (None, None)]
        )

    assert january_files and table.read({"2021-01-01"}).inputFiles() == january_files
    assert "2021-02-01" not in table.partitions()
    assert_same_rows(snapshot_df, initial_rows)


def test_appends_are_compacted_and_superseded_releases_are_listed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 2)
    table = PartitionedTable(spark, str(tmp_path), GAMES, by_month("game_date"))
    rows = [("a", JANUARY), ("b", FEBRUARY), ("c", FEBRUARY), ("d", FEBRUARY)]
    for row in rows:
        table.append(make_df(spark, GAMES, [row]))

    assert len(table.read().inputFiles()) == 2
    assert_same_rows(read_path(spark, str(tmp_path), GAMES), rows)
    superseded = partitioned.superseded_releases(spark, str(tmp_path))
    assert superseded == [f"{tmp_path}/release=0000000{number}" for number in (2, 3, 4)]


def test_keyed_table_reads_latest_rows_and_compacts_only_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_PIECES", 3)
    table = PartitionedTable(
        spark, str(tmp_path), GAMES, partitioned.by_hash("game_id", 1), ["game_id"]
    )
    dates = {f"game {i}": JANUARY for i in range(5000)}
    table.append(make_df(spark, GAMES, dates.items()))
    (first_file,) = table.read().inputFiles()
    for changes in (
        {"game 1": MARCH},
        {"game 1": FEBRUARY, "new": None},
        {"game 2": None},
        {"game 1": None},
    ):
        table.append(make_df(spark, GAMES, changes.items()))
        dates |= changes
        assert_same_rows(read_path(spark, str(tmp_path), GAMES), dates.items())
    assert (
        first_file in table.read().inputFiles() and len(table.read().inputFiles()) == 3
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = staging.scratch_folder(spark)
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.scratch_folder(cluster_session)


def test_staged_table_is_computed_once_and_deleted_on_exit(spark):
    with staging.staged(spark.range(5).select(F.expr("uuid()").alias("token"))) as df:
        assert_same_rows(df, df.collect())
        files = [Path(name.removeprefix("file:")) for name in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_scratch_space_does_not_grow_across_iterations(spark):
    df, folders = spark.range(3), []
    with staging.relay() as checkpoint:
        for _ in range(4):
            df = checkpoint(df.withColumn("id", F.col("id") * 2))
            folders.append(Path(df.inputFiles()[0].removeprefix("file:")).parent)
            assert [folder for folder in folders if folder.exists()] == folders[-1:]
        assert_same_rows(df, zip([0, 16, 32]))
    assert not folders[-1].exists()
