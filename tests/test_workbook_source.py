"""Tests that the workbook source opens only the requested files."""

from pathlib import Path

import pytest

from rinkbook import filesystem
from rinkbook.jobs.lines import compile_lines
from tests import by_hand
from tests.support import assert_same_rows, settings, write_table
from tests.test_workbooks import WIDE_ROW

NAMES = [
    f"{league}/odds {year}.xlsx"
    for league in ("east", "wést 50%")
    for year in (2019, 2020, 2021)
]
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Create single-row workbooks, so the number of rows read equals the number of files opened."""
    root = tmp_path_factory.mktemp("odds") / "my odds"
    for name in [*NAMES, "east/_draft.xlsx", ".old/odds 2018.xlsx"]:
        Path(root / name).parent.mkdir(parents=True, exist_ok=True)
        Path(root / name).write_bytes(by_hand.build_workbook_from_rows([WIDE_ROW]))
    return str(root)


def test_compiles_only_selected_league(spark, folder, tmp_path):
    aliases = write_table(tmp_path, "team_aliases", [])
    release = compile_lines(spark, folder, aliases, str(tmp_path), only="east/")
    assert_same_rows(
        spark.read.parquet(f"{release}/sheet_lines.parquet").select("file_name"),
        zip(NAMES[:3]),
    )


def test_paths_are_converted_for_pyarrow():
    assert (
        filesystem.to_arrow_uri("s3a://bucket/odds 2021/a#b")
        == "s3://bucket/odds%202021/a%23b"
    )
    assert (
        filesystem.to_arrow_uri("hdfs://namenode:8020/odds")
        == "hdfs://namenode:8020/odds"
    )
    assert filesystem.arrow_location("file:/odds 50%/é?")[1] == "/odds 50%/é?"
