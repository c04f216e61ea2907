"""Queries that transform season workbooks into betting lines and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook import schemas
from rinkbook.jobs.lines import (
    compile_lines,
    compile_sheets,
    import_workbooks,
    get_lines_csv_path,
    link_lines,
)
from rinkbook.operators import audits, lines, markets, sheet_checks
from rinkbook.operators.tables import union_all
from rinkbook.sources.catalog import read_csv_table, read_table, table_path
from rinkbook.staging import materialize, scratch_folder


def _read_sheets_and_aliases(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "odds_rows"), read_table(
        spark, folder, "team_aliases"
    )


def read_odds_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each workbook's first sheet as rows of string cells, indexed by position."""
    return import_workbooks(
        spark, table_path(folder, "odds_workbooks"), scratch_folder(spark)
    )


def odds_row_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the full date of each sheet row, since sheets contain only the month and day."""
    dated_df = lines.add_game_dates(read_table(spark, folder, "odds_rows"))
    return dated_df.select("file_name", "row_idx", "season", "game_date")


def forward_filled_sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sheet row's date, forward-filling unparseable dates from the last valid one."""
    dated_df = odds_row_dates(spark, folder).drop("season")
    return lines.forward_fill_dates(materialize(dated_df))


def match_sheet_rows_to_games(spark: SparkSession, folder: str) -> DataFrame:
    """Match each sheet row to a game, either on its own team and date or through its paired row."""
    input_paths = (
        table_path(folder, name) for name in ("odds_rows", "team_aliases", "raw_tables")
    )
    df = union_all(*link_lines(spark, *input_paths, scratch_folder(spark)).values())
    return df.select(
        "file_name", "row_idx", "team", "partner_idx", "status", "game_id", "team_abbr"
    )


def lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize both sheet layouts into one typed lines table with game dates and team codes."""
    compiled_df = compile_sheets(
        *_read_sheets_and_aliases(spark, folder), scratch_folder(spark)
    )
    return compiled_df.select(*schemas.BOOK_LINES.names)


def compile_workbook_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compile the workbooks into a lines CSV and read it back."""
    input_paths = table_path(folder, "odds_workbooks"), table_path(
        folder, "team_aliases"
    )
    release = compile_lines(spark, *input_paths, scratch_folder(spark))
    return read_csv_table(spark, get_lines_csv_path(release), schemas.BOOK_LINES)


def lines_history(spark: SparkSession, folder: str) -> DataFrame:
    """Combine lines from completed seasons, stored sheets and new workbooks, tagged with their source."""
    sheet_rows, aliases = _read_sheets_and_aliases(spark, folder)
    return lines.lines_history(
        sheet=lines.lines_table(sheet_rows, aliases),
        workbook=lines.lines_table(read_odds_workbooks(spark, folder), aliases),
        closed=read_table(spark, folder, "book_lines"),
    )


def closing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closing markets for each line, in American and decimal odds."""
    return lines.closing_prices(read_table(spark, folder, "book_lines"))


def approx_odds_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of closing prices by season and market."""
    return markets.approx_odds_quantiles(closing_prices(spark, folder))


def odds_sheet_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each sheet for an invalid column count, unknown teams, and unparseable or out-of-order dates."""
    return sheet_checks.odds_sheet_checks(*_read_sheets_and_aliases(spark, folder))


def unmapped_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sportsbook team names that are missing from the alias table."""
    return sheet_checks.unmapped_team_names(*_read_sheets_and_aliases(spark, folder))


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a team code for each unmapped name within edit distance 1 of a known alias."""
    aliases = read_table(spark, folder, "team_aliases")
    return sheet_checks.alias_suggestions(unmapped_team_names(spark, folder), aliases)


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between the sportsbook's scores and the box scores."""
    scoring = read_table(spark, folder, "team_scoring")
    return audits.score_reconciliation(scoring, read_table(spark, folder, "book_lines"))


def unmatched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines with no matching game, each paired with the team's nearest game that has no line."""
    scoring = read_table(spark, folder, "team_scoring")
    return audits.unmatched_lines(read_table(spark, folder, "book_lines"), scoring)


def line_date_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected dates for lines off by a day or a year, validated against the sportsbook's scores."""
    scoring = read_table(spark, folder, "team_scoring")
    return audits.line_date_repairs(read_table(spark, folder, "book_lines"), scoring)
