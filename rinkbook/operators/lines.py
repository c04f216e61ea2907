"""Parse season odds sheets into a typed table of betting lines with game dates and team codes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.dates import (
    WORKBOOK_TITLE,
    assemble_date,
    season_label,
    season_years,
    split_mmdd,
)
from rinkbook.functions.hockey import home_away
from rinkbook.functions.odds import american_to_decimal
from rinkbook.functions.parsing import finite_or_null
from rinkbook.operators.sequences import forward_fill
from rinkbook.operators.skew import join_summary
from rinkbook.operators.tables import cell, coerce_columns, union_fill

# The columns of an odds sheet, from left to right. Older, narrow sheets lack the puck line.
SHEET_COLUMNS = (
    "date",
    "rot",
    "vh",
    "team",
    "q1",
    "q2",
    "q3",
    "total",
    "open_ml",
    "close_ml",
    "puck_line",
    "puck_line_odds",
    "open_total",
    "open_total_odds",
    "close_total",
    "close_total_odds",
)
NARROW_SHEET_COLUMNS = tuple(
    name for name in SHEET_COLUMNS if not name.startswith("puck_line")
)
NUMBER_COLUMNS = {
    field.name: field.dataType
    for field in schemas.BOOK_LINES
    if field.name in SHEET_COLUMNS
}

# Maps closing market columns to the names used in bet settlement.
CLOSING_MARKETS = {
    "close_ml": "ml_odds_amer",
    "close_total": "tot_handicap",
    "close_total_odds": "tot_odds_amer",
    "puck_line": "pl_handicap",
    "puck_line_odds": "pl_odds_amer",
}
MARKETS = ("ml", "tot", "pl")

JANUARY = 1


def sheet_cell(name: str) -> Column:
    """Return the text of a named sheet column, choosing the layout by the sheet's width."""
    wide = cell(SHEET_COLUMNS.index(name))
    narrow = (
        cell(NARROW_SHEET_COLUMNS.index(name))
        if name in NARROW_SHEET_COLUMNS
        else F.lit(None)
    )
    return F.when(F.col("n_cols") == len(NARROW_SHEET_COLUMNS), narrow).otherwise(wide)


def has_known_width() -> Column:
    """Check whether the sheet's width matches either layout. Columns beyond the wide layout are notes."""
    return (F.col("n_cols") == len(NARROW_SHEET_COLUMNS)) | (
        F.col("n_cols") >= len(SHEET_COLUMNS)
    )


def faulty_sheets(rows: DataFrame) -> DataFrame:
    """Return the sheets with an unrecognised layout, with their column and row counts."""
    return (
        rows.filter(~has_known_width())
        .groupBy("file_name", "n_cols")
        .agg(F.count_distinct("row_idx").alias("row_count"))
    )


def unreadable_seasons(rows: DataFrame, title: str = WORKBOOK_TITLE) -> DataFrame:
    """Return the name and season label of files with no parseable year, whose lines can't be dated."""
    season = season_label(F.col("file_name"), title)
    start_year, _ = season_years(season)
    return (
        rows.select("file_name")
        .distinct()
        .filter(start_year.isNull())
        .withColumn("season", season)
    )


def parse_sheet_columns(rows: DataFrame) -> DataFrame:
    """Expand ``cells`` into named string columns, dropping rows from sheets with an unrecognised layout."""
    parsed = rows.filter(has_known_width()).withColumns(
        {name: sheet_cell(name) for name in SHEET_COLUMNS}
    )
    return parsed.drop("n_cols", "cells")


def infer_year(rows: DataFrame, title: str = WORKBOOK_TITLE) -> DataFrame:
    """Infer the ``year`` of each ``month`` in each file.

    Sheets omit the year but list games chronologically. Months use the season's start year until January
    appears after another month, and its end year from then on. The window holds only one row per month.
    """
    month, _ = split_mmdd(sheet_cell("date"))
    months = (
        rows.groupBy("file_name", month.alias("month"))
        .agg(F.min("row_idx").alias("first_row"))
        .filter(F.col("month").isNotNull())
    )
    file_window = Window.partitionBy("file_name")
    new_year_row = F.min(F.when(F.col("month") == JANUARY, F.col("first_row"))).over(
        file_window
    )
    rolled_over = (new_year_row > F.min("first_row").over(file_window)) & (
        F.col("first_row") >= new_year_row
    )
    start_year, end_year = season_years(season_label(F.col("file_name"), title))
    year = F.when(rolled_over, end_year).otherwise(start_year)
    return months.select("file_name", "month", year.alias("year"))


def add_game_dates(rows: DataFrame, title: str = WORKBOOK_TITLE) -> DataFrame:
    """Deduplicate sheet rows and add ``season`` and ``game_date``. Invalid dates become null."""
    month, day = split_mmdd(sheet_cell("date"))
    with_year = join_summary(
        rows.distinct().withColumn("month", month),
        infer_year(rows, title),
        ["file_name", "month"],
        "left",
    )
    return with_year.select(
        *rows.columns,
        season_label(F.col("file_name"), title).alias("season"),
        assemble_date(F.col("year"), F.col("month"), day).alias("game_date"),
    )


def forward_fill_dates(dated_rows: DataFrame) -> DataFrame:
    """Forward-fill null dates within each file in the output of :func:`add_game_dates`.

    Sheets are chronological, so the preceding date is the best estimate. ``dated_by`` is the source row's index.
    """
    with_source = dated_rows.withColumn(
        "dated_by", F.when(F.col("game_date").isNotNull(), F.col("row_idx"))
    )
    return forward_fill(
        with_source, ["game_date", "dated_by"], ["file_name"], ["row_idx"]
    )


def map_team_alias(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``team_abbr`` by exact match on ``team``: null if unmatched, otherwise one row per matching alias.

    The alias table grows with the number of leagues, so Spark decides whether to broadcast it based on size.
    """
    return rows.join(aliases, "team", "left")


def parse_sheet_rows(rows: DataFrame, title: str = WORKBOOK_TITLE) -> DataFrame:
    """Deduplicate rows from sheets with a known layout and parse their date, side, scores and prices."""
    parsed = coerce_columns(
        parse_sheet_columns(add_game_dates(rows, title)), NUMBER_COLUMNS
    )
    return parsed.withColumn("home_away", home_away(F.col("vh") == "H"))


def lines_table(
    rows: DataFrame, aliases: DataFrame, title: str = WORKBOOK_TITLE
) -> DataFrame:
    """Build betting lines with their source file and row. Incomplete lines are kept, with nulls."""
    return map_team_alias(parse_sheet_rows(rows, title), aliases).select(
        *schemas.SHEET_LINES.names
    )


def lines_history(**origins: DataFrame) -> DataFrame:
    """Union tables of lines by column name, setting ``origin`` to each table's keyword."""
    return union_fill(
        *(
            lines.select(F.lit(name).alias("origin"), "*")
            for name, lines in origins.items()
        )
    )


def closing_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select team, date, season, closing markets and ``extra_cols``. Non-finite market values become null."""
    markets = (
        finite_or_null(F.col(column)).alias(name)
        for column, name in CLOSING_MARKETS.items()
    )
    return lines.select("team_abbr", "game_date", "season", *markets, *extra_cols)


def with_decimal_odds(markets: DataFrame) -> DataFrame:
    """Add decimal odds for the three markets returned by :func:`closing_lines`."""
    return markets.withColumns(
        {
            f"{market}_odds_numeric": american_to_decimal(F.col(f"{market}_odds_amer"))
            for market in MARKETS
        }
    )


def closing_prices(lines: DataFrame) -> DataFrame:
    """Return each line's closing markets in both American and decimal odds."""
    return with_decimal_odds(closing_lines(lines))
