"""Tests for reading workbooks and compiling them into betting lines. The corrupt files are synthetic."""

import pytest

from rinkbook import schemas
from rinkbook.jobs.lines import compile_lines, get_lines_csv_path
from rinkbook.plans.lines import steps
from rinkbook.sources.catalog import read_csv_table
from rinkbook.sources.releases import current_release
from tests import by_hand
from tests.support import assert_same_rows, day, read_quarantine

WIDE_ROW = "1204 1 H Alpha 1 0 2 3 -120 -150 -1.5 +180 5.5 -110 6 NL".split()


def test_compile_lines_quarantines_bad_files_and_replaces_output(spark, tmp_path):
    league_dir = tmp_path / "odds 100%" / "ligue é"
    league_dir.mkdir(parents=True)
    (league_dir / "pro odds 2019-20.xlsx").write_bytes(
        by_hand.build_workbook_from_rows([WIDE_ROW])
    )
    (league_dir / "pro odds 2020-21.xlsx").write_bytes(
        by_hand.build_workbook_from_rows([WIDE_ROW[:15]])
    )
    (league_dir / "~$pro odds 2019-20.xlsx").write_bytes(b"locked")
    (league_dir / "notes.txt").write_text("ask about December")
    (tmp_path / "aliases.csv").write_bytes(b"spelling,code\r\nAlpha,AAA\r\n")
    output = f"{tmp_path}/lines"

    for _ in range(2):
        release = compile_lines(
            spark,
            str(league_dir.parent),
            f"{tmp_path}/aliases.csv",
            output,
            title="pro odds ",
        )

    assert release == current_release(spark, output)
    expected_line = (
        "AAA",
        day("2019-12-04"),
        "2019-20",
        "H",
        1,
        0,
        2,
        3,
        -120.0,
        -150.0,
        -1.5,
        180.0,
        5.5,
        -110.0,
        6.0,
        None,
    )
    assert_same_rows(
        read_csv_table(spark, get_lines_csv_path(release), schemas.BOOK_LINES),
        [expected_line],
    )
    assert_same_rows(
        read_quarantine(spark, release, "faulty_sheets"),
        [("ligue é/pro odds 2020-21.xlsx", 15, 1)],
    )
    reasons = dict(read_quarantine(spark, release, "unreadable_files").collect())
    assert reasons.keys() == {"ligue é/notes.txt", "ligue é/~$pro odds 2019-20.xlsx"}
    assert reasons["ligue é/notes.txt"] == "not a workbook"
