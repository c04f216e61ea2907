"""Parse typed values from the text of table and spreadsheet cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+) *\z"
CLOCK = r"\A[0-9]+:[0-9]+\z"


def to_number(text: Column) -> Column:
    """Parse an optionally signed plain decimal, such as ``+130`` or ``.933``, as a double.

    Return null for anything else, such as ``NL``, ``1e3`` or a number with a Unicode fraction.
    """
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def to_whole_number(text: Column) -> Column:
    """Parse a plain decimal as an int if it is whole and in range: ``3.0`` gives 3 and ``3.5`` gives null."""
    number = to_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def _parse_clock_parts(text: Column) -> tuple[Column, Column]:
    minutes = F.substring_index(text, ":", 1)
    seconds = F.substring_index(text, ":", -1)
    return minutes.try_cast("double"), seconds.try_cast("double")


def clock_to_minutes(text: Column) -> Column:
    """Convert ``mm:ss`` to decimal minutes. Minutes may exceed 59, for example in overtime games."""
    minutes, seconds = _parse_clock_parts(text)
    return F.when(text.rlike(CLOCK), minutes + seconds / 60)


def clock_to_seconds(text: Column) -> Column:
    """Convert ``mm:ss`` to integer seconds."""
    minutes, seconds = _parse_clock_parts(text)
    return F.when(text.rlike(CLOCK), (minutes * 60 + seconds).try_cast("int"))


def strip_affixes(text: Column, prefix: str = "", suffix: str = "") -> Column:
    """Remove ``prefix`` and ``suffix`` from the text where present."""
    prefix_length = F.when(text.startswith(prefix), len(prefix)).otherwise(0)
    suffix_length = F.when(text.endswith(suffix), len(suffix)).otherwise(0)
    return text.substr(
        prefix_length + 1, F.length(text) - prefix_length - suffix_length
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one check covers both."""
    return F.when(F.abs(number) < float("inf"), number)


def header_name(text: Column) -> Column:
    """Normalize a header cell for column lookup: ``sv%`` becomes ``SV_PCT``."""
    return F.replace(F.upper(text), F.lit("%"), F.lit("_PCT"))
