"""Physical plan checks for the properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from rinkbook.operators.scoring import build_score_sheets, scoring_table
from rinkbook.plans.registry import all_queries
from rinkbook.sources.catalog import read_table
from tests.support import explain_plan, settings


@pytest.fixture
def query(spark, small_tables):
    """Yield a function that builds a query by name, planned as if its tables were too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: all_queries()[name](spark, small_tables)


def shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_plan(df))


def test_scoring_uses_single_shuffle(spark, small_tables):
    assert (
        len(
            shuffle_columns(
                scoring_table(
                    build_score_sheets(read_table(spark, small_tables, "raw_tables"))
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["rest_days", "game_results", "goal_events", "penalty_table"]
)
def test_query_uses_single_shuffle(query, name):
    assert len(shuffle_columns(query(name))) == 1


def test_grid_column_is_scanned_once_and_not_shuffled(query):
    plan = explain_plan(query("keyed_raw_tables"))
    assert len(re.findall(r"ReadSchema: .*grid", plan)) == 1
    assert not re.search(r"\) Exchange\nInput .*grid", plan)


@pytest.mark.parametrize("name", ["game_table", "team_join_audit"])
def test_grid_column_is_pruned_when_only_ids_are_needed(query, name):
    assert "grid" not in " ".join(
        re.findall(r"ReadSchema: .*", explain_plan(query(name)))
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("solo_goalie_games", "GreaterThanOrEqual(game_date,2021-01-01)"),
        ("rest_roi", "IsNotNull(total_goals_alwd)"),
    ],
)
def test_filters_are_pushed_down(query, name, pushed):
    assert pushed in " ".join(
        re.findall(r"PushedFilters: .*", explain_plan(query(name)))
    )


def test_bet_settlement_avoids_outer_joins_and_python_udfs(query):
    assert not re.search("Outer|Python|Arrow", explain_plan(query("scores_odds_table")))


def test_rest_days_window_is_computed_once_for_both_teams(query):
    bets = query("scores_odds_table")
    bets.collect()
    final_plan = explain_plan(bets).partition("Initial Plan")[0]
    assert final_plan.count("Window") == 1


def test_matchups_are_not_reshuffled_for_scores_join(query):
    rest_shuffles = [
        columns
        for columns in shuffle_columns(query("scores_odds_table"))
        if "team_days_off" in columns
    ]
    assert len(rest_shuffles) == 1 and "total_goals" in rest_shuffles[0]
