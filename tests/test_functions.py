"""Test edge cases of the column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from rinkbook.functions import dates, hockey, locators, odds, parsing
from tests.support import assert_same_rows, day, make_df, settings


def both(function):
    return lambda column: F.array(*function(column))


# Each case is (function, input data type, {input: expected output}).
CASES = {
    "to_number": (
        parsing.to_number,
        "string",
        {"+130": 130.0, " -1.5 ": -1.5, ".933": 0.933, "3.": 3.0}
        | dict.fromkeys(
            ["", ".", "NL", "5½", "1e3", "1d", "NaN", "\t1", "1\n", "٣", "1,5"]
        ),
    ),
    "to_whole_number": (
        parsing.to_whole_number,
        "string",
        {"3.0": 3, "-0": 0, "2147483647": 2147483647, "2147483648": None, "3.5": None},
    ),
    "clock_to_minutes": (
        parsing.clock_to_minutes,
        "string",
        {"58:30": 58.5, "85:15": 85.25}
        | dict.fromkeys(["60", "", " 1:00", "1:2:3", "-1:00"]),
    ),
    "clock_to_seconds": (
        parsing.clock_to_seconds,
        "string",
        {"01:05": 65, "99999999:00": None},
    ),
    "finite_or_null": (
        parsing.finite_or_null,
        "double",
        {-1.5: -1.5, math.nan: None, -math.inf: None},
    ),
    "header_name": (
        parsing.header_name,
        "string",
        {"sv%": "SV_PCT", "+/-": "+/-", "räd%%": "RÄD_PCT_PCT"},
    ),
    "parse_iso_date": (
        dates.parse_iso_date,
        "string",
        {" 2020-02-29 ": day("2020-02-29")}
        | dict.fromkeys(["2021-02-29", "2021-3-8", "2021", "2021-03-08T"]),
    ),
    "split_mmdd": (
        both(dates.split_mmdd),
        "string",
        {
            "1004": [10, 4],
            " 113.0": [1, 13],
            "9999": [99, 99],
            "13": [None, None],
            "113.5": [None, None],
        },
    ),
    "season_label": (
        dates.season_label,
        "string",
        {
            "a/b/odds 2019-20.xlsx": "2019-20",
            "2021": "2021",
            "my odds 1.xlsx.bak": "my odds 1.xlsx.bak",
        },
    ),
    "season_years": (
        both(dates.season_years),
        "string",
        {"2019-20": [2019, 2020], "2021": [2021, 2021], "2019-2020": [None, None]},
    ),
    "assemble_date": (
        lambda day_of_month: dates.assemble_date(F.lit(2021), F.lit(2), day_of_month),
        "int",
        {28: day("2021-02-28"), 30: None, 0: None},
    ),
    "season_year": (
        dates.season_year,
        "date",
        {day("2020-07-31"): 2020, day("2020-08-01"): 2021},
    ),
    "american_to_decimal": (
        odds.american_to_decimal,
        "double",
        {-200.0: 1.5, 130.0: 2.3, -100.0: 2.0, 100.0: 2.0, 0.0: 1.0},
    ),
    "probability_band": (
        lambda price: odds.probability_band(price, 20),
        "double",
        {-150.0: 12, 150.0: 8, 400.0: 4, 1900.0: 1, 1901.0: 0, 0.0: 19},
    ),
    "team_from_table_id": (
        locators.team_from_table_id,
        "string",
        {
            "AAA_goalies": "AAA",
            "AAA_adv": "AAA",
            "AAA_adv_CL5v5": "AAA",
            "scoring": None,
        },
    ),
    "index_url": (
        lambda date: locators.index_url(F.lit("s"), date),
        "date",
        {day("2021-03-08"): "s/boxscores/index.fcgi?month=3&day=8&year=2021"},
    ),
    "period_lookup": (
        hockey.period_lookup,
        "string",
        {"5th OT Period": "OT", "OT Period": None},
    ),
    "home_away": (
        lambda side: hockey.home_away(side == "H"),
        "string",
        {"H": "H", "V": "A", "N": "A"},
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_returns_expected_values(spark, name, ansi):
    function, data_type, expected = CASES[name]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(spark, f"input {data_type}", zip(expected))
        assert_same_rows(
            input_df.select("input", function(F.col("input"))), expected.items()
        )


@pytest.mark.parametrize("name", CASES)
def test_null_input_returns_null(spark, name):
    function, data_type, _ = CASES[name]
    (result,) = (
        make_df(spark, f"input {data_type}", [(None,)])
        .select(function(F.col("input")))
        .first()
    )
    assert result in (None, [None, None])
