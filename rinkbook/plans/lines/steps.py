"""Intermediate steps from workbooks to lines, for debugging the output for a sheet row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.functions import dates, odds
from rinkbook.operators import lines, tables
from rinkbook.sources import workbook_source
from rinkbook.sources.catalog import read_table, table_path


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "odds_rows")


def _sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines.lines_table(
        _rows(spark, folder), read_table(spark, folder, "team_aliases")
    )


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's column and row counts, or the reason no rows were read."""
    workbook_rows = workbook_source.read_workbooks(
        spark, table_path(folder, "odds_workbooks")
    )
    return workbook_rows.groupBy("file_name", "n_cols", "reason").agg(
        F.count("row_idx").alias("row_count")
    )


def name_columns_by_width(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate sheet rows and parse those with a supported column count into named string columns."""
    return lines.parse_sheet_columns(_rows(spark, folder).distinct())


def coerce_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the score and price columns of the parsed sheet rows to numeric types."""
    return tables.coerce_columns(
        name_columns_by_width(spark, folder), lines.NUMBER_COLUMNS
    )


def map_team_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Map each sheet row's raw team name to a team code using the alias table."""
    team_names = name_columns_by_width(spark, folder).select(
        "team", "file_name", "row_idx"
    )
    return lines.map_team_alias(team_names, read_table(spark, folder, "team_aliases"))


def season_years(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the season and its start and end years from each file name."""
    season = dates.season_label(F.col("file_name"))
    start_year, end_year = dates.season_years(season)
    files = _rows(spark, folder).select("file_name").distinct()
    return files.withColumns(
        {"season": season, "start_year": start_year, "end_year": end_year}
    )


def split_mmdd(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the month and day from each sheet row's first cell."""
    month, day = dates.split_mmdd(lines.sheet_cell("date"))
    date_parts = _rows(spark, folder).select(
        "file_name", "row_idx", month.alias("month"), day.alias("day")
    )
    return date_parts.distinct()


def infer_year(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the calendar year for each month in each file."""
    return lines.infer_year(_rows(spark, folder))


def assemble_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build full dates from each file's distinct month/day pairs and their inferred years."""
    days = split_mmdd(spark, folder).drop("row_idx").distinct()
    days = days.join(infer_year(spark, folder), ["file_name", "month"])
    return days.withColumn(
        "game_date", dates.assemble_date(F.col("year"), F.col("month"), F.col("day"))
    )


def closing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closing markets for each line, in American odds."""
    return lines.closing_lines(read_table(spark, folder, "book_lines"))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closing lines with no missing values. Only these can be settled."""
    return tables.complete_cases(closing_lines(spark, folder))


def american_to_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct closing price per market, with its row count and decimal odds."""
    prices = [F.col(f"{market}_odds_amer").alias(market) for market in lines.MARKETS]
    quotes = closing_lines(spark, folder).unpivot([], prices, "market", "odds_amer")
    quote_counts = quotes.groupBy("market", "odds_amer").agg(
        F.count("*").alias("row_count")
    )
    return quote_counts.withColumn(
        "odds_numeric", odds.american_to_decimal(F.col("odds_amer"))
    )


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Union the lines from completed seasons and stored sheets on their common columns."""
    sheet_lines = _sheet_lines(spark, folder).drop("file_name", "row_idx")
    return tables.union_all(read_table(spark, folder, "book_lines"), sheet_lines)


def union_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Union the lines from completed seasons and stored sheets, keeping sheet file names and row indices."""
    return tables.union_fill(
        read_table(spark, folder, "book_lines"), _sheet_lines(spark, folder)
    )
