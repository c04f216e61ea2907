"""Tests that every stream converges to the batch result despite out-of-order rows and two interruptions."""

import os
import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rinkbook import schemas
from rinkbook.streaming import games, lines, pages
from rinkbook.streaming.landing import StreamingTable, TriggerConfig
from tests import by_hand
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_reference_sql,
    day,
    normalize_errors,
    stop_at_release,
    stored_rows,
    write_table,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def land_file(folder: Path, name: str, rows: list) -> str:
    """Write a file to a table's landing directory with a later modification time than the existing files."""
    landing_dir = folder / f"{name}.parquet"
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    pq.write_table(
        arrow_table(schemas.TABLES[name], rows), landing_dir / f"{file_index}.parquet"
    )
    os.utime(landing_dir / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)
    return str(landing_dir)


@pytest.fixture
def landed(awkward_tables, tmp_path) -> Callable[[str], str]:
    """Return a function that writes an edge-case table to three landing files in random row order."""

    def land_table(name: str) -> str:
        rows = stored_rows(awkward_tables, name)
        random.Random(name).shuffle(rows)
        return [land_file(tmp_path, name, rows[part::3]) for part in range(3)][-1]

    return land_table


def run_with_restarts(start: Callable[[], StreamingTable]):
    """Interrupt a stream before a commit and again after one, finish it, then check that a rerun is a no-op."""
    with stop_at_release(2):
        start().result()
    with stop_at_release(2, published=True):
        start().result()
    result_df = start().result()
    assert set(start().result().inputFiles()) == set(result_df.inputFiles())
    return result_df


def tables_of_all_fetches(folder: str) -> list[tuple]:
    return [
        (fetch["fetch_id"], fetch["game_date"], fetch["url"], *table)
        for fetch in by_hand.fetches(stored_rows(folder, "site_pages"))
        for table in by_hand.extract_tables(fetch)
    ]


def lines_of_all_workbooks(folder: str) -> list[tuple]:
    rows = arrow_table(
        schemas.ODDS_ROWS, by_hand.sheet_rows(stored_rows(folder, "odds_workbooks"))
    )
    return run_reference_sql("sheet_lines", folder, odds_rows=rows).fetchall()


def test_page_ingestion_matches_reference(spark, awkward_tables, landed, tmp_path):
    landing_dir = landed("site_pages")
    archive = run_with_restarts(
        lambda: pages.ingest_new_pages(
            spark, landing_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH
        )
    )
    assert_same_rows(normalize_errors(archive), tables_of_all_fetches(awkward_tables))


@pytest.mark.parametrize(
    ("start", "inputs", "result"),
    [
        (pages.watch_fetches, ["site_pages"], "stream_fetch_health"),
        (games.maintain_scoring, ["raw_tables"], "scoring_table"),
        (games.maintain_goalie_totals, ["goalie_games"], "stream_goalie_totals"),
        (
            lines.settle_as_they_arrive,
            ["team_scoring", "book_lines"],
            "stream_settle_moneyline",
        ),
    ],
)
def test_streaming_table_matches_batch_result(
    spark, awkward_tables, landed, tmp_path, start, inputs, result
):
    landing_dirs = [landed(name) for name in inputs]
    table = run_with_restarts(
        lambda: start(spark, *landing_dirs, f"{tmp_path}/out", ONE_FILE_PER_BATCH)
    )
    assert_same_rows(table, run_reference_sql(result, awkward_tables).fetchall())


def test_rest_days_match_batch_result(spark, awkward_tables, landed, tmp_path):
    landing_dir = landed("team_scoring")
    table = run_with_restarts(
        lambda: games.maintain_rest_days(
            spark, landing_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH
        )
    )
    assert_same_rows(
        table.dropna(), run_reference_sql("rest_days", awkward_tables).fetchall()
    )


def test_rest_days_with_mostly_ordered_input(spark, awkward_tables, tmp_path):
    """Each micro-batch starts in a later month and must find prior games without scanning earlier months."""
    rng = random.Random(1)
    rows = stored_rows(awkward_tables, "team_scoring")
    rows.sort(
        key=lambda row: row["game_date"] + timedelta(rng.choice([0, 0, 0, 20, 70]))
    )
    for offset in range(0, len(rows), 160):
        landing_dir = land_file(tmp_path, "team_scoring", rows[offset : offset + 160])
    table = run_with_restarts(
        lambda: games.maintain_rest_days(
            spark, landing_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH
        )
    )
    assert_same_rows(
        table.dropna(), run_reference_sql("rest_days", awkward_tables).fetchall()
    )


def test_small_batch_has_bounded_write_amplification(spark, sample_tables, tmp_path):
    def count_rows_written() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("out/**/part-*.parquet")
        )

    streams = [
        ("goalie_games", games.maintain_goalie_totals, 50),
        ("team_scoring", games.maintain_rest_days, 150),
    ]
    for name, start, max_rows in streams:
        rows = stored_rows(sample_tables, name)
        random.Random(0).shuffle(rows)
        start(
            spark, land_file(tmp_path, name, rows[50:]), f"{tmp_path}/out/{name}"
        ).result()
        count_before = count_rows_written()
        start(
            spark, land_file(tmp_path, name, rows[:50]), f"{tmp_path}/out/{name}"
        ).result()
        assert 0 < count_rows_written() - count_before <= max_rows


def test_late_workbook_with_old_mtime_is_compiled(spark, tmp_path):
    folder = tmp_path / "odds"
    folder.mkdir()
    paths = str(folder), write_table(tmp_path, "team_aliases", []), f"{tmp_path}/out"
    for season, mtime in [("2021", 1_700_000_000), ("2001", 1_000_000_000)]:
        file = folder / f"odds {season}.xlsx"
        file.write_bytes(by_hand.build_workbook_from_rows([["113"] * 14]))
        os.utime(file, (mtime, mtime))
        table = lines.compile_landed_workbooks(spark, *paths).result()
    expected = [
        ("odds 2021.xlsx", day("2021-01-13")),
        ("odds 2001.xlsx", day("2001-01-13")),
    ]
    assert_same_rows(table.select("file_name", "game_date"), expected)


def test_game_is_upserted_or_deleted_by_latest_version(spark, tmp_path):
    def ingest_and_get_goals(
        fetch_id: int, date: str, table_id: str, *names: str
    ) -> list[tuple]:
        grid = [["", name] for name in names]
        landing_dir = land_file(
            tmp_path,
            "raw_tables",
            [(fetch_id, day(date), "", "g.html", f'//*[@id="{table_id}"]', grid, None)],
        )
        table = games.maintain_scoring(spark, landing_dir, f"{tmp_path}/out").result()
        return [(str(row.game_date), row.total_goals) for row in table.collect()]

    assert ingest_and_get_goals(2, "2021-01-31", "scoring", "1st Period", "AAA") == []
    assert ingest_and_get_goals(2, "2021-01-31", "AAA_goalies") == [("2021-01-31", 1)]
    assert ingest_and_get_goals(1, "2021-01-31", "scoring", "1st Period") == [
        ("2021-01-31", 1)
    ]
    assert ingest_and_get_goals(
        3, "2021-02-01", "scoring", "1st Period", "AAA", "AAA"
    ) == [("2021-02-01", 2)]
    assert (
        ingest_and_get_goals(4, "2021-03-01", "scoring", "1st Period", "OT Period")
        == []
    )
