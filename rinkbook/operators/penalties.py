"""Parse penalty grids into typed rows and measure how often penalties lead to goals against."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.hockey import period_lookup, regulation_seconds
from rinkbook.functions.parsing import clock_to_seconds, empty_to_null
from rinkbook.operators.scoring import null_if_rejected
from rinkbook.operators.sequences import forward_fill_small_groups
from rinkbook.operators.tables import cell, grid_rows, is_complete

# Column indices in a penalty grid. A period header row repeats its text in every column.
CLOCK, TEAM, PLAYER, OFFENCE, LENGTH = range(5)


def _banner() -> Column:
    return F.when(
        cell(TEAM).endswith("Period") | (cell(TEAM) == "Shootout"), cell(TEAM)
    )


def penalty_grid_rows(tables: DataFrame) -> DataFrame:
    """Explode the current penalty tables into rows, forward-filling ``period_name`` from period headers."""
    rows = grid_rows(tables).withColumn("period_name", _banner())
    # The id determines the team, but including it lets the window reuse the existing partitioning.
    return forward_fill_small_groups(
        rows, ["period_name"], ["game_id", "team_abbr", "table_id"], ["row_idx"]
    )


def penalty_table(tables: DataFrame) -> DataFrame:
    """Return one typed row per penalty in the current penalty tables."""
    penalties = penalty_grid_rows(tables).filter(
        _banner().isNull() & F.col("period_name").isNotNull()
    )
    return penalties.select(
        "game_id",
        "game_date",
        "row_idx",
        "period_name",
        clock_to_seconds(cell(CLOCK)).alias("clock_seconds"),
        empty_to_null(cell(TEAM)).alias("team_abbr"),
        empty_to_null(cell(PLAYER)).alias("player"),
        empty_to_null(cell(OFFENCE)).alias("offence"),
        F.regexp_extract(cell(LENGTH), r"\A([0-9]+) min\z", 1)
        .try_cast("int")
        .alias("penalty_minutes"),
    )


def goals_after_penalties(penalties: DataFrame, score_sheets: DataFrame) -> DataFrame:
    """Compute how often each team concedes while serving a penalty taken in regulation time.

    Each game's goals are joined as a single small array, which prevents fan-out.
    """
    start = regulation_seconds(
        period_lookup(F.col("period_name")), F.col("clock_seconds")
    )
    penalty_intervals = penalties.select(
        "game_id", "team_abbr", "penalty_minutes", start.alias("start")
    )
    games = score_sheets.select("game_id", null_if_rejected("goals").alias("goals"))

    def is_conceded_during_penalty(goal: Column) -> Column:
        elapsed = regulation_seconds(
            goal["period"], clock_to_seconds(goal["clock"])
        ) - F.col("start")
        is_during_penalty = elapsed.between(
            1, F.col("penalty_minutes").cast("long") * 60
        )
        return (goal["team_abbr"] != F.col("team_abbr")) & is_during_penalty

    is_valid = is_complete(["team_abbr", "penalty_minutes", "start", "goals"])
    return (
        penalty_intervals.join(games, "game_id")
        .groupBy("team_abbr")
        .agg(
            F.count_if(is_valid).alias("penalties"),
            F.count_if(is_valid & F.exists("goals", is_conceded_during_penalty)).alias(
                "punished"
            ),
        )
        .filter(F.col("penalties") > 0)
        .withColumn("punished_rate", F.try_divide("punished", "penalties"))
    )
