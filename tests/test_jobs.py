"""End-to-end tests for the batch jobs: outputs, quarantine, failure recovery and idempotency."""

from unittest.mock import patch
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rinkbook import cli, schemas
from rinkbook.jobs import analysis, merge
from rinkbook.jobs.boxscores import (
    OUTPUT_SCHEMAS,
    RowCountError,
    publish_boxscores,
    split_archive,
)
from rinkbook.operators.bets import scores_odds_table
from rinkbook.operators.tables import count_changes
from rinkbook.plans.betting import queries as betting
from rinkbook.plans.boxscores.queries import game_table, scoring_table
from rinkbook.plans.forecasts.queries import value_bets
from rinkbook.plans.lines.queries import lines_table
from rinkbook.plans.registry import all_queries
from rinkbook.sources import partitioned
from rinkbook.sources.catalog import read_path, read_table
from rinkbook.sources.releases import current_release
from rinkbook.staging import materialize
from rinkbook.streaming.lines import quarantined_files
from tests import by_hand
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_reference_sql,
    day,
    read_quarantine,
    stop_at_release,
    stored_rows,
    write_table,
)

SOURCES = ("site_pages", "odds_workbooks", "team_aliases")


def bets_from_sources(tables_dir: str) -> list[tuple]:
    parsed_sources = {
        "raw_tables": arrow_table(
            schemas.RAW_TABLES,
            by_hand.raw_tables(stored_rows(tables_dir, "site_pages")),
        ),
        "odds_rows": arrow_table(
            schemas.ODDS_ROWS,
            by_hand.sheet_rows(stored_rows(tables_dir, "odds_workbooks")),
        ),
    }

    def build_table(table_name: str, query_name: str) -> pa.Table:
        return arrow_table(
            schemas.TABLES[table_name],
            run_reference_sql(query_name, tables_dir, **parsed_sources).fetchall(),
        )

    query_by_table = {
        "team_games": "game_table",
        "team_scoring": "scoring_table",
        "book_lines": "lines_table",
    }
    return run_reference_sql(
        "scores_odds_table",
        tables_dir,
        **{
            name: build_table(name, query_name)
            for name, query_name in query_by_table.items()
        },
    ).fetchall()


def test_publish_writes_parquet_csv_and_quarantine(spark, awkward_tables, tmp_path):
    archive = f"{awkward_tables}/raw_tables.parquet"
    release = publish_boxscores(spark, archive, str(tmp_path))

    for table, query_name in zip(
        OUTPUT_SCHEMAS, ["game_table", "scoring_table", "goalie_table"]
    ):
        expected = run_reference_sql(query_name, awkward_tables).fetchall()
        assert_same_rows(
            read_path(spark, f"{release}/{table}.parquet", OUTPUT_SCHEMAS[table]),
            expected,
        )
        expected_csv = [
            [None if value == "NA" else value for value in row] for row in expected
        ]
        assert_same_rows(
            read_path(spark, f"{release}/{table}.csv", OUTPUT_SCHEMAS[table]),
            expected_csv,
        )
    assert_same_rows(
        read_quarantine(spark, release, "rejected_games"),
        run_reference_sql("scoring_rejects", awkward_tables).fetchall(),
    )
    assert not read_quarantine(spark, release, "failed_goalie_grids").isEmpty()

    with pytest.raises(RowCountError):
        publish_boxscores(spark, archive, str(tmp_path), strict=True)
    assert current_release(spark, str(tmp_path)) == release


def test_reports_match_individual_queries(spark, tables, tmp_path):
    reports = analysis.deliver_reports(
        spark, tables, f"{tables}/book_lines.parquet", str(tmp_path)
    )
    report_sizes = []
    for name, report_df in reports.items():
        assert_same_rows(
            report_df,
            (
                value_bets(spark, tables)
                if name == "value_bets"
                else run_reference_sql(name, tables).fetchall()
            ),
        )
        counts = [
            row[betting.COVERAGE_COLUMNS.get(name, "games")]
            for row in report_df.collect()
        ]
        report_sizes.append((name, len(counts), sum(counts)))
    assert len(report_sizes) == 7
    assert_same_rows(betting.betting_reports(spark, tables), report_sizes)


def test_merge_scoring_is_atomic_and_idempotent(spark, small_tables, tmp_path):
    existing_df = read_table(spark, small_tables, "team_scoring")
    incoming_df = scoring_table(spark, small_tables)
    table = merge.overwrite_table(existing_df, str(tmp_path))
    with stop_at_release(1):
        merge.merge_scoring(table, incoming_df)
    assert_same_rows(table.read(), existing_df)
    for _ in range(2):
        merge.merge_scoring(table, incoming_df)
        assert_same_rows(
            table.read(),
            [
                row[:-1]
                for row in run_reference_sql("upsert_scoring", small_tables).fetchall()
            ],
        )


def assert_refresh_gives(
    expected: list[tuple], inputs: list, late_inputs: list, output_dir: str
) -> None:
    """Assert that retrying an interrupted refresh yields ``expected`` and a further refresh is a no-op."""
    inputs, late_inputs = (
        merge.BetInputs(*map(materialize, dfs)) for dfs in (inputs, late_inputs)
    )
    table = merge.overwrite_table(scores_odds_table(*inputs), output_dir)
    with stop_at_release(1):
        merge.refresh_bets(table, inputs, late_inputs)
    assert not count_changes(*merge.refresh_bets(table, inputs, late_inputs)).isEmpty()
    assert count_changes(*merge.refresh_bets(table, inputs, late_inputs)).isEmpty()
    assert_same_rows(table.read(), expected)


def test_refresh_with_scattered_late_rows_matches_full_recompute(
    spark, small_tables, tmp_path
):
    full_inputs = [read_table(spark, small_tables, name) for name in betting.BET_INPUTS]
    late_predicates = [
        "hash(game_id) % 17 = 0",
        "hash(game_id) % 19 = 0",
        "hash(team_abbr, game_date) % 23 = 0",
    ]
    inputs = [
        df.filter(f"NOT {is_late}") for df, is_late in zip(full_inputs, late_predicates)
    ]
    late_inputs = [
        df.filter(is_late) for df, is_late in zip(full_inputs, late_predicates)
    ]
    assert_refresh_gives(
        run_reference_sql("scores_odds_table", small_tables).fetchall(),
        inputs,
        late_inputs,
        str(tmp_path),
    )


def test_refresh_for_late_game_reads_only_affected_month_partitions(
    spark, small_tables, tmp_path
):
    scoring_df, games_df, lines_df = (
        read_table(spark, small_tables, name) for name in betting.BET_INPUTS
    )
    late_game = (
        scoring_df.filter("game_date >= '2021-02-05'").orderBy("game_date").first()
    )
    is_late = scoring_df.game_id == late_game.game_id
    inputs = merge.BetInputs(scoring_df.filter(~is_late), games_df, lines_df)
    table = merge.overwrite_table(scores_odds_table(*inputs), str(tmp_path))

    with patch.object(
        partitioned, "read_partitioned", wraps=partitioned.read_partitioned
    ) as read_spy:
        merge.refresh_bets(
            table,
            inputs,
            merge.BetInputs(
                scoring_df.filter(is_late), games_df.limit(0), lines_df.limit(0)
            ),
        )
    assert read_spy.called and all(
        call.args[-1] == {"2021-02-01"} for call in read_spy.call_args_list
    )
    assert_same_rows(
        table.read(), run_reference_sql("scores_odds_table", small_tables).fetchall()
    )


def test_incrementally_loaded_store_matches_full_load(spark, small_tables, tmp_path):
    store_dir = f"{tmp_path}/store"

    def load_batch(batch_id: int) -> DataFrame:
        for name, keys in merge.MERGE_KEYS.items():
            rows = stored_rows(small_tables, name)
            batch_rows = [
                row
                for row in rows
                if crc32(repr([row[key] for key in keys]).encode()) % 2 == batch_id
            ]
            write_table(tmp_path / str(batch_id), name, batch_rows)
        return merge.update_store(
            spark,
            f"{tmp_path}/{batch_id}",
            f"{tmp_path}/{batch_id}/book_lines.parquet",
            store_dir,
        )

    load_batch(0)
    with stop_at_release(3):
        load_batch(1)
    bets_df = load_batch(1)
    goalie_roi_df = all_queries()["goalie_roi"](spark, store_dir)

    # The merge deduplicates identical betting lines.
    distinct_lines = {
        tuple(line.values()) for line in stored_rows(small_tables, "book_lines")
    }
    for name, result_df in [
        ("scores_odds_table", bets_df),
        ("goalie_roi", goalie_roi_df),
    ]:
        expected = run_reference_sql(
            name,
            small_tables,
            book_lines=arrow_table(schemas.BOOK_LINES, distinct_lines),
        )
        assert_same_rows(result_df, expected.fetchall())


def test_split_archive_partitions_can_be_read_independently(
    spark, small_tables, tmp_path
):
    for _ in range(2):
        tables_df = split_archive(
            spark, f"{small_tables}/raw_tables.parquet", str(tmp_path)
        )
    goalies_df = spark.read.parquet(
        f"{current_release(spark, str(tmp_path))}/tables.parquet/scope=team/kind=goalies"
    )
    expected = run_reference_sql("split_raw_archive", small_tables).fetchall()
    assert_same_rows(goalies_df, [row[2:] for row in expected if row[1] == "goalies"])
    assert tables_df.count() == len(expected)


def test_cli_accepts_extra_banners_and_goalie_columns(spark, tmp_path):
    grids = {
        "scoring": [["", "Extra Time"], ["1:00", "AAA"]],
        "AAA_goalies": [[], ["Player", "SV"], ["Ann", "7"]],
    }
    fetch_metadata = (1, day("2021-01-02"), "", "1AAA.html")
    rows = [
        (*fetch_metadata, f'//*[@id="{name}"]', grid, None)
        for name, grid in grids.items()
    ]
    raw_path = write_table(tmp_path, "raw_tables", rows)
    banners_arg = "--banners=Extra Time=OT"
    cli.main(
        [
            "publish",
            f"--archive={raw_path}",
            f"--output={tmp_path}/batch",
            banners_arg,
            "--goalie-columns=sv",
        ]
    )
    cli.main(
        [
            "stream-scoring",
            f"--raw={raw_path}",
            f"--output={tmp_path}/stream",
            banners_arg,
        ]
    )

    release = current_release(spark, f"{tmp_path}/batch")
    assert spark.read.parquet(f"{release}/goalie_games.parquet").first().sv == 7
    for scoring_path in (f"{release}/team_scoring.csv", f"{tmp_path}/stream"):
        assert read_path(spark, scoring_path, schemas.TEAM_SCORING).first().ot == 1


def test_cli_accepts_custom_title_and_quarantines_unparseable_seasons(spark, tmp_path):
    files = [
        (name, None, by_hand.build_workbook_from_rows([["113"] * 14]))
        for name in ("ice 2021.xlsx", "odds 2021.xlsx")
    ]
    common_options = {
        "workbooks": write_table(tmp_path, "odds_workbooks", files),
        "title": "ice ",
    }
    common_options["aliases"] = write_table(tmp_path, "team_aliases", [])
    for command in ("compile-lines", "stream-workbooks"):
        options = common_options | {"output": tmp_path / command}
        cli.main([command, *(f"--{name}={value}" for name, value in options.items())])

    release = current_release(spark, f"{tmp_path}/compile-lines")
    stream_dir = f"{tmp_path}/stream-workbooks"
    for lines_path in (f"{release}/sheet_lines.parquet", f"{stream_dir}/lines"):
        dates_df = read_path(spark, lines_path, schemas.SHEET_LINES).select(
            "file_name", "game_date"
        )
        assert_same_rows(
            dates_df, [("ice 2021.xlsx", day("2021-01-13")), ("odds 2021.xlsx", None)]
        )
    assert_same_rows(
        read_quarantine(spark, release, "unreadable_seasons"),
        [("odds 2021.xlsx", "odds 2021")],
    )
    assert_same_rows(
        quarantined_files(spark, stream_dir).read(), [("odds 2021.xlsx", "no season")]
    )


def test_queries_can_be_listed_and_run_by_name(spark, small_tables, tmp_path, capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_queries()
    )
    cli.main(
        [
            "query",
            "overall_roi",
            "--tables",
            small_tables,
            "--output",
            f"{tmp_path}/roi",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/roi"),
        run_reference_sql("overall_roi", small_tables).fetchall(),
    )
