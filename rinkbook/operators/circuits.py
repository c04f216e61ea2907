"""Circuits: connected components of the schedule graph, with teams as vertices and games as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.operators.graph import connected_components
from rinkbook.operators.skew import join_summary


def label_circuits(matchups: DataFrame, team_col: str, opponent_col: str) -> DataFrame:
    """Return one row per ``team_abbr`` with ``circuit``, the code of its component's representative team."""
    return connected_components(matchups, team_col, opponent_col).toDF(
        "team_abbr", "circuit"
    )


def schedule_components(games: DataFrame) -> DataFrame:
    """Return each team's circuit, identified by its smallest team code, and the number of teams in it."""
    labelled = label_circuits(games, "team_abbr", "opp_abbr")
    circuits = labelled.groupBy("circuit").agg(
        F.min("team_abbr").alias("name"), F.count("*").alias("circuit_teams")
    )
    return join_summary(labelled, circuits, ["circuit"]).select(
        "team_abbr", F.col("name").alias("circuit"), "circuit_teams"
    )
