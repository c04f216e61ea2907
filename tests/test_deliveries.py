"""Test that CSV ingestion resolves columns by header name and never silently ignores malformed input."""

import gzip
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from rinkbook import cli, schemas
from rinkbook.jobs.analysis import prepare_scores, settle, settle_delivery
from rinkbook.jobs.deliveries import load_csv_folder
from rinkbook.operators.returns import overall_roi
from rinkbook.sources import delimited, headers
from rinkbook.sources.catalog import (
    load_tables,
    read_aliases,
    read_csv_table,
    read_table,
)
from rinkbook.sources.delimited import (
    CsvFolder,
    malformed_rows,
    scan_csv,
    valid_rows,
    write_csv,
)
from rinkbook.sources.headers import MissingColumnError
from rinkbook.sources.releases import current_release
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    explain_plan,
    settings,
)
from tests.traffic import traffic

SCORES = schemas.struct(team=schemas.TEXT, played=schemas.DATE, goals=schemas.INT)
# Intentionally malformed test data.
MALFORMED_CSV = """Goals,a.note,PLAYED,team
1,x,2021-01-02,A
NA,,"",B
1.5,x,NA,C
2,x,2021-02-30,D
3,x
4,x,NA,E,extra
"""


def test_malformed_rows_are_reported_or_fail_the_job(spark, tmp_path):
    (path := tmp_path / "scores.csv").write_text(MALFORMED_CSV)
    for multi_line in (True, False):
        scanned_df = scan_csv(spark, str(path), SCORES, multi_line)
        assert_same_rows(
            valid_rows(scanned_df), [("A", day("2021-01-02"), 1), ("B", None, None)]
        )
        reasons = [
            "goals is no int",
            "played is no date",
            *["wrong number of cells"] * 2,
        ]
        assert_same_rows(malformed_rows(scanned_df).select("reason"), zip(reasons))
    with pytest.raises(PySparkException, match="goals is no int"):
        read_csv_table(spark, str(path), SCORES).count()


@pytest.fixture
def exports(tmp_path) -> str:
    """Create a directory of CSV files, each with a different layout. Team A has 1 goal, B has 2, and so on."""
    files = {
        "plain.csv": "team,played,goals\nA,NA,1\n",
        "row numbers [1] 50%+.csv": '"",team,played,goals\n7,B,NA,2\n',
        "notes.csv": 'note,goals,PLAYED, Team ,note\n"x, ""y""",3,NA,C,z\n',
        "twice.csv": "goals,team,played,GOALS,,\n4,D,NA,0,,\n",
        "windows.csv": "\ufeffplayed,team,goals\r\nNA,E,5\r\n",
        "late start.csv": "\n\nplayed,goals,team\nNA,6,F\n",
        "header only.csv": "team,goals,played,a.b `c`\n",
        "empty.csv": "",
        "_hidden.csv": "nothing\n",
    }
    (exports_dir := tmp_path / "exports").mkdir()
    for name, text in files.items():
        (exports_dir / name).write_bytes(text.encode())
    (exports_dir / "packed.csv.gz").write_bytes(
        gzip.compress(b"goals,played,team\n7,NA,G\n")
    )
    return str(exports_dir)


@pytest.mark.parametrize("multi_line", [True, False])
def test_resolves_columns_from_each_file_header(spark, exports, multi_line):
    mixed_case_schema = schemas.struct(Team=schemas.TEXT, GOALS=schemas.INT)
    df = read_csv_table(spark, exports, mixed_case_schema, multi_line)
    assert df.columns == ["Team", "GOALS"]
    assert_same_rows(df, zip("ABCDEFG", range(1, 8)))
    assert "Exchange" not in explain_plan(df) and "Python" not in explain_plan(df)


@pytest.mark.parametrize("broadcast_bytes", [1, delimited.SHARED_SCAN_BYTES])
def test_shared_scans_match_per_layout_scans(
    spark, exports, tmp_path, monkeypatch, broadcast_bytes
):
    (tmp_path / "exports" / "spoilt é#?.csv").write_text(MALFORMED_CSV)
    expected = scan_csv(spark, exports, SCORES).collect()
    monkeypatch.setattr(delimited, "OWN_SCANS", 0)
    monkeypatch.setattr(delimited, "SHARED_SCAN_BYTES", broadcast_bytes)
    shared_scan_df = scan_csv(spark, exports, SCORES)
    assert (
        sorted(map(str, shared_scan_df.collect())) == sorted(map(str, expected))
        and len(expected) == 13
    )


def test_scan_count_is_bounded_with_many_layouts(spark, tmp_path):
    schema = schemas.struct(**dict.fromkeys("abcde", schemas.INT))
    for file_idx, column_order in enumerate(permutations(range(5))):
        lines = (
            [schema.names[i] for i in column_order],
            [str(10 * file_idx + i) for i in column_order],
        )
        (tmp_path / f"{file_idx}.csv").write_text("\n".join(map(",".join, lines)))
    df = read_csv_table(spark, str(tmp_path), schema)
    plan = explain_plan(df)
    assert (
        plan.count("ReadSchema") == delimited.OWN_SCANS + 1
        and "hashpartitioning" not in plan
    )
    assert_same_rows(
        df, [tuple(range(10 * file_idx, 10 * file_idx + 5)) for file_idx in range(120)]
    )


def test_file_arriving_after_header_scan_is_deferred_to_next_load(spark, tmp_path):
    empty_folder = CsvFolder(spark, str(tmp_path), SCORES)
    (tmp_path / "early.csv").write_text("team,played,goals\n1,NA,2\n")
    folder = CsvFolder(spark, str(tmp_path), SCORES)
    (tmp_path / "late.csv").write_text("goals,played,team\n3,NA,4\n")
    assert empty_folder.scan().isEmpty()
    assert_same_rows(valid_rows(folder.scan()), [("1", None, 2)])
    assert_same_rows(
        read_csv_table(spark, str(tmp_path), SCORES), [("1", None, 2), ("4", None, 3)]
    )


def test_parses_integers_in_decimal_or_scientific_notation(spark, tmp_path):
    expected = {
        "3.0": 3,
        "-4.": -4,
        "1e+05": 100_000,
        "1.5E3": 1500,
        " 7 ": 7,
        " NA": None,
        " ": None,
    }
    expected["9007199254740993.0"] = 2**53 + 1
    invalid = [
        "1.5",
        "1e-05",
        "1e+19",
        "1e99",
        "2.0000000000000000001",
        "3.0.0",
        "e5",
        "NaN",
    ]
    (tmp_path / "a.csv").write_text(
        "text,n\n" + "".join(f"{text},{text}\n" for text in [*expected, *invalid])
    )
    scanned_df = scan_csv(
        spark, str(tmp_path), schemas.struct(text=schemas.TEXT, n=schemas.LONG)
    )
    assert dict(valid_rows(scanned_df).collect()) == expected
    assert [row.cells[0] for row in malformed_rows(scanned_df).collect()] == invalid


def test_reads_headers_on_executors_when_there_are_many_files(
    spark, exports, monkeypatch
):
    expected = headers.files_by_header(spark.read.text(exports))
    monkeypatch.setattr(headers, "FILES_PER_TASK", 3)
    monkeypatch.delattr(headers, "_read_through_hadoop")
    assert (
        headers.files_by_header(spark.read.text(exports)) == expected
        and len(expected) == 8
    )


def test_handles_empty_directory_and_multiline_header(spark, tmp_path):
    assert read_csv_table(spark, str(tmp_path), SCORES).collect() == []
    (tmp_path / "one.csv").write_text('"long\nnote",goals,played,team\n"a\nb",2,NA,A\n')
    assert_same_rows(read_csv_table(spark, str(tmp_path), SCORES), [("A", None, 2)])


def test_read_aliases_accepts_index_column_and_custom_column_names(spark, tmp_path):
    for header in (",team,team_abbr", ",spelling,code"):
        (tmp_path / "aliases.csv").write_text(f"{header}\n1,Alpha,AAA\n")
        assert_same_rows(
            read_aliases(spark, f"{tmp_path}/aliases.csv"), [("Alpha", "AAA")]
        )


def test_load_reports_ignored_data_and_fails_on_missing_column(
    spark, exports, tmp_path
):
    (tmp_path / "exports" / "spoilt.csv").write_text("goals,team,played\nmany,H,NA\n")
    outputs = load_csv_folder(spark, exports, SCORES, output_dir := f"{tmp_path}/out")
    assert_same_rows(
        outputs["rows"].select("team", "ignored_columns"),
        zip("ABCDEFG", [0, 1, 2, 3, 0, 0, 0]),
    )
    ignored = {
        row.file.rpartition("/")[2]: row.ignored for row in outputs["files"].collect()
    }
    assert (
        ignored["twice.csv"] == [(3, "GOALS"), (4, ""), (5, "")]
        and ignored["plain.csv"] == []
    )
    [(file, cells, reason)] = outputs["malformed_rows"].collect()
    assert file.endswith("/spoilt.csv") and (cells, reason) == (
        ["many", "H", None],
        "goals is no int",
    )

    (tmp_path / "exports" / "short.csv").write_text("team,goals\nI,9\n")
    with pytest.raises(MissingColumnError, match="short.csv has no column played"):
        load_csv_folder(spark, exports, SCORES, output_dir)
    assert current_release(spark, output_dir).endswith("01")
    cli.main(
        [
            "load-csv",
            f"--csv={exports}",
            "--columns=team string, goals int",
            f"--output={output_dir}",
        ]
    )
    assert (
        spark.read.parquet(f"{current_release(spark, output_dir)}/rows.parquet").count()
        == 8
    )


def test_large_tables_are_split_on_read_and_write(spark, tmp_path, monkeypatch):
    (path := tmp_path / "scores.csv").write_text(
        "team,played,goals\n" + "A,NA,1\n" * 3000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv_table(spark, str(path), SCORES, multi_line=False)
        assert (df.rdd.getNumPartitions(), df.count()) == (3, 3000)
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 1000)
    write_csv(df.coalesce(1), f"{tmp_path}/written")
    assert len(list(tmp_path.glob("written/*.csv"))) == 3


def test_settlement_ignores_column_order_and_fails_on_missing_column(
    spark, small_tables, tmp_path
):
    lines_df = read_table(spark, small_tables, "book_lines")
    expected = run_reference_sql("overall_roi", small_tables).fetchall()
    reordered_columns = (
        f"{name} AS {name.upper()}" for name in sorted(lines_df.columns)
    )
    write_csv(lines_df.selectExpr("1 AS desk", *reordered_columns), f"{tmp_path}/a.csv")
    write_csv(lines_df.drop("close_ml"), f"{tmp_path}/b.csv")

    with pytest.raises(MissingColumnError, match="close_ml"):
        settle_delivery(spark, small_tables, f"{tmp_path}/b.csv", f"{tmp_path}/out")
    assert current_release(spark, f"{tmp_path}/out") is None
    outputs = settle_delivery(
        spark, small_tables, f"{tmp_path}/a.csv", f"{tmp_path}/out"
    )
    assert outputs["malformed_lines"].isEmpty()
    assert_same_rows(overall_roi(outputs["scores_odds"]), expected)
    assert_same_rows(
        overall_roi(settle(load_tables(spark, small_tables, f"{tmp_path}/a.csv"))),
        expected,
    )


def test_settlement_with_prepared_scores_shuffles_only_delivered_lines(
    spark, small_tables, tmp_path
):
    lines_df = read_table(spark, small_tables, "book_lines")
    write_csv(lines_df, f"{tmp_path}/a.csv")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = prepare_scores(spark, small_tables)
        with traffic(spark) as metrics:
            outputs = settle_delivery(
                spark, small_tables, f"{tmp_path}/a.csv", f"{tmp_path}/a", scores=scores
            )
    assert metrics.rows_shuffled <= lines_df.count()
    assert_same_rows(
        outputs["scores_odds"],
        run_reference_sql("scores_odds_table", small_tables).fetchall(),
    )
