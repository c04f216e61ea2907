"""Scoring tests on randomly generated games with varying numbers of teams, period headers and versions."""

import random

import pytest
from pyspark.sql import functions as F

from rinkbook.operators.periods import period_grid, build_scoring_rows
from rinkbook.operators.scoring import goal_events, build_score_sheets, scoring_table
from rinkbook.plans.registry import all_queries
from rinkbook.sources.catalog import read_table
from tests.support import assert_same_rows, run_reference_sql, day, write_table

BANNERS = ["1st Period", "2nd Period", "3rd Period", "2nd OT Period", "Shootout"]
CLOCKS = ["00:00", "02:00", "04:00", "19:00", "20:00", "soon"]


@pytest.fixture(scope="module")
def random_games(tmp_path_factory) -> str:
    rng, rows = random.Random(11), []

    def generate_grid(teams: list[str], details: list) -> list[list]:
        names = rng.choices(
            [*BANNERS * 4, *teams * 20, "OT Period", None], k=rng.randrange(12)
        )
        return [
            [rng.choice(CLOCKS), name, "", rng.choice(details), "2 min"]
            for name in names
        ]

    for game in range(600):
        teams = rng.sample(
            ["AAA", "BBB", "CCC", "DDD"], rng.choice([0, 1, 2, 2, 2, 3, 4])
        )
        for _ in range(rng.choice([1, 1, 2])):
            fetch = (
                rng.getrandbits(60),
                day(f"2021-01-0{rng.choice('12')}"),
                "index",
                f"s/{game}AAA.html",
            )
            grids = {
                "scoring": generate_grid(teams, ["successful", "unsuccessful", None]),
                "penalty": generate_grid(teams, [""]),
            }
            grids |= {f"{team}_goalies": None for team in teams}
            rows += [
                (*fetch, f'//*[@id="{name}"]', grids[name], None)
                for name in grids
                if rng.random() < 0.95
            ]
    folder = tmp_path_factory.mktemp("random")
    write_table(folder, "raw_tables", rows)
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "game_table",
        "team_join_audit",
        "scoring_rejects",
        "goal_events",
        "scoring_table",
        "goals_after_penalties",
    ],
)
def test_query_matches_reference_sql(spark, random_games, name):
    assert_same_rows(
        all_queries()[name](spark, random_games),
        run_reference_sql(name, random_games).fetchall(),
    )


def test_scoring_is_independent_of_aggregation_method_and_partitioning(
    spark, random_games
):
    raw = read_table(spark, random_games, "raw_tables")
    sheets = build_score_sheets(raw.repartition(7))
    assert_same_rows(
        build_scoring_rows(goal_events(sheets), period_grid(sheets)),
        scoring_table(build_score_sheets(raw)),
    )


def test_goal_totals_reconcile_and_shootout_adds_at_most_one_goal(spark, random_games):
    scoring = scoring_table(
        build_score_sheets(read_table(spark, random_games, "raw_tables"))
    )
    is_balanced = F.sum("total_goals_alwd") == F.sum("total_goals") * (F.count("*") - 1)
    games = scoring.groupBy("game_id").agg(
        is_balanced.alias("balanced"), F.sum("shtout").alias("deciding_goals")
    )
    assert_same_rows(games.drop("game_id").distinct(), [(True, 0), (True, 1)])
