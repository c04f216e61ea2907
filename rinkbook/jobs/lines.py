"""Compile season workbooks into the betting lines table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.dates import WORKBOOK_TITLE
from rinkbook.operators.lines import (
    faulty_sheets,
    lines_table,
    parse_sheet_rows,
    unreadable_seasons,
)
from rinkbook.operators.linking import link_sheet_games
from rinkbook.operators.raw import game_table
from rinkbook.sources.archive import read_raw
from rinkbook.sources.catalog import (
    read_aliases,
    read_path,
    save_tables,
    table_path,
    write_csv_tables,
)
from rinkbook.sources.quarantine import set_aside
from rinkbook.sources.releases import new_release
from rinkbook.sources.workbook_source import read_workbooks
from rinkbook.sources.workbooks import sheet_rows, unreadable_files
from rinkbook.staging import materialize, run_concurrently, staged


def import_workbooks(
    spark: SparkSession,
    workbooks_path: str,
    release_dir: str,
    wanted: Column | None = None,
) -> DataFrame:
    """Read sheet rows from all files, or from those matching the ``wanted`` predicate.

    Unreadable files are quarantined under ``release_dir``.
    """
    scanned = materialize(read_workbooks(spark, workbooks_path, wanted))
    set_aside(unreadable_files(scanned), release_dir, "unreadable_files")
    return sheet_rows(scanned)


def _quarantine_invalid_sheets(sheets: DataFrame, release_dir: str, title: str) -> None:
    reports = {
        "faulty_sheets": faulty_sheets(sheets),
        "unreadable_seasons": unreadable_seasons(sheets, title),
    }
    write_tasks = [
        partial(set_aside, report, release_dir, name)
        for name, report in reports.items()
    ]
    run_concurrently(sheets.sparkSession, write_tasks)


def compile_sheets(
    sheets: DataFrame, aliases: DataFrame, release_dir: str, title: str = WORKBOOK_TITLE
) -> DataFrame:
    """Build the betting lines table from sheet rows.

    The quarantine under ``release_dir`` lists sheets with an unrecognized column count, which produce no
    lines, and files whose season can't be parsed, whose lines have no date.
    """
    _quarantine_invalid_sheets(sheets, release_dir, title)
    return lines_table(sheets, aliases, title)


def get_lines_csv_path(release_dir: str) -> str:
    """Return the path of the lines CSV in a release written by :func:`compile_lines`."""
    return table_path(release_dir, "book_lines", "csv")


def compile_lines(
    spark: SparkSession,
    workbooks_path: str,
    aliases_path: str,
    output: str,
    title: str = WORKBOOK_TITLE,
    only: str | None = None,
) -> str:
    """Compile a directory of workbooks into ``book_lines.csv``, and return the release directory.

    ``title`` is the text that precedes the season in workbook file names. If ``only`` is set (e.g. to a league
    or a season), files whose path doesn't contain it are not opened. The release also includes
    ``sheet_lines.parquet``, which has the same lines with their source file and row.
    """
    aliases = read_aliases(spark, aliases_path)
    file_filter = F.col("file_name").contains(only) if only else None
    with new_release(spark, output) as release_dir:
        sheets = import_workbooks(spark, workbooks_path, release_dir, file_filter)
        lines = compile_sheets(sheets, aliases, release_dir, title)
        lines = save_tables(spark, {"sheet_lines": lines}, release_dir)["sheet_lines"]
        write_csv_tables(
            spark, {"book_lines": lines.select(*schemas.BOOK_LINES.names)}, release_dir
        )
    return release_dir


def link_lines(
    spark: SparkSession,
    sheets_path: str,
    aliases_path: str,
    archive: str,
    output: str,
    title: str = WORKBOOK_TITLE,
) -> dict[str, DataFrame]:
    """Match odds sheet rows to game IDs in the archive.

    Returns the release's ``linked_lines`` (prices, game and team) and the quarantined ``unlinked_lines``, whose
    ``status`` gives the reason. The quarantine also lists the sheets that can't be parsed or dated.
    """
    sheets = read_path(spark, sheets_path, schemas.ODDS_ROWS)
    aliases = read_aliases(spark, aliases_path)
    linked = link_sheet_games(
        parse_sheet_rows(sheets, title), aliases, game_table(read_raw(spark, archive))
    )
    columns = [*schemas.SHEET_LINES.names, "team", "partner_idx", "status", "game_id"]
    has_game = F.col("game_id").isNotNull()
    with staged(linked.select(*columns)) as lines, new_release(
        spark, output
    ) as release_dir:
        _quarantine_invalid_sheets(sheets, release_dir, title)
        saved = save_tables(
            spark, {"linked_lines": lines.filter(has_game)}, release_dir
        )
        return saved | {
            "unlinked_lines": set_aside(
                lines.filter(~has_game), release_dir, "unlinked_lines"
            )
        }
