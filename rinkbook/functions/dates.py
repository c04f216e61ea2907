"""Parse dates and seasons from manually entered text and file names."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkbook.functions.parsing import strip_affixes

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_AND_DAY = r"\A *([0-9]{3,4})(?:\.0)? *\z"
SEASON_LABEL = r"\A([0-9]{4})(?:-([0-9]{2}))?\z"
WORKBOOK_TITLE = "odds "
FIRST_MONTH_OF_SEASON = 8


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_DATE), trimmed.try_cast("date"))


def split_mmdd(text: Column) -> tuple[Column, Column]:
    """Split a sheet date such as ``113`` or ``1204.0`` into month and day, without range validation."""
    mmdd = F.regexp_extract(text, MONTH_AND_DAY, 1).try_cast("int")
    return F.floor(mmdd / 100).cast("int"), mmdd % 100


def season_label(file_name: Column, title: str = WORKBOOK_TITLE) -> Column:
    """Extract the season from a workbook's file name: ``league/odds 2019-20.xlsx`` gives ``2019-20``."""
    return strip_affixes(F.substring_index(file_name, "/", -1), title, ".xlsx")


def season_years(season: Column) -> tuple[Column, Column]:
    """Return a season's start and end years: ``2019-20`` gives (2019, 2020), ``2021`` gives (2021, 2021)."""
    start_year = F.regexp_extract(season, SEASON_LABEL, 1).try_cast("int")
    end_year = F.regexp_extract(season, SEASON_LABEL, 2).try_cast("int") + 2000
    return start_year, F.coalesce(end_year, start_year)


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, returning null if a part is null or the date is invalid."""
    return F.format_string("%04d-%d-%d", year, month, day).try_cast("date")


def season_year(game_date: Column) -> Column:
    """Return the calendar year in which the date's season ends."""
    return F.year(game_date) + (F.month(game_date) >= FIRST_MONTH_OF_SEASON).cast("int")


def in_year(game_date: Column, year: int) -> Column:
    """Return whether a date is in a calendar year, using a range predicate to allow data skipping."""
    return game_date.between(date(year, 1, 1), date(year, 12, 31))
