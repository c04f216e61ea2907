"""Extract all measures from goalie and skater grids, including those with no declared column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.locators import site_of_game_url
from rinkbook.functions.parsing import (
    clock_to_minutes,
    empty_to_null,
    header_name,
    to_number,
)
from rinkbook.operators.players import (
    GOALIE_COLUMNS,
    HEADER_ROW,
    SKATER_COLUMNS,
    TABLE_COLUMNS,
    TOTALS_ROW,
)
from rinkbook.operators.tables import cell, grid_rows

DECLARED_COLUMNS = {"goalies": GOALIE_COLUMNS, "skaters": SKATER_COLUMNS}
# Headers of non-numeric columns and of clock-formatted durations.
TEXT_HEADERS = ("", "PLAYER", "DEC")
CLOCK_HEADERS = ("TOI",)


def player_measures(tables: DataFrame, kind: str) -> DataFrame:
    """Return the player rows of current ``goalies`` or ``skaters`` tables, each with a ``measures`` map.

    The map is keyed by the headers of the row's own grid, so new measures need no schema change. Duplicate
    headers use the first occurrence. Invalid and missing cells are null. ``tables`` must have ``boxscore_url``.
    """

    def find_header_index(name: Column | str) -> Column:
        return F.array_position("header", name).cast("int") - 1

    def parse_measure(name: Column, index: Column) -> Column:
        return F.when(
            name.isin(*CLOCK_HEADERS), clock_to_minutes(cell(index))
        ).otherwise(to_number(cell(index)))

    site = site_of_game_url(F.col("boxscore_url")).alias("site")
    with_headers = (
        tables.select(site, *TABLE_COLUMNS, "grid")
        .withColumn("header", F.transform(F.get("grid", HEADER_ROW), header_name))
        .withColumn(
            "names",
            F.filter(
                F.array_distinct("header"), lambda name: ~name.isin(*TEXT_HEADERS)
            ),
        )
        .withColumns(
            {
                "places": F.transform("names", find_header_index),
                "player_place": find_header_index("PLAYER"),
            }
        )
    )
    rows = grid_rows(with_headers).filter(F.col("row_idx") > HEADER_ROW)
    players = rows.select(
        F.lit(kind).alias("kind"),
        "site",
        *TABLE_COLUMNS,
        "row_idx",
        empty_to_null(cell(F.col("player_place"))).alias("player"),
        F.map_from_arrays("names", F.zip_with("names", "places", parse_measure)).alias(
            "measures"
        ),
    )
    return (
        players.filter(F.col("player") != TOTALS_ROW) if kind == "skaters" else players
    )


def measure_report(players: DataFrame) -> DataFrame:
    """Profile each measure by kind and site: counts, sum, date range and whether its column is ``declared``."""
    is_declared = F.lit(False)
    for kind, columns in DECLARED_COLUMNS.items():
        headers = [header for header, _ in columns.values()]
        is_declared |= (F.col("kind") == kind) & F.col("measure").isin(headers)
    return (
        players.select(
            "kind", "site", "game_date", F.explode("measures").alias("measure", "value")
        )
        .groupBy("kind", "site", "measure")
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("row_count"),
            F.count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
