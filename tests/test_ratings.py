"""Single-task and distributed tests for Elo ratings, team strengths and circuits (connected components)."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from rinkbook.models.elo import elo_ratings, split_into_batches
from rinkbook.models.strength import team_strength
from rinkbook.operators import graph
from rinkbook.operators.circuits import schedule_components
from rinkbook.plans.forecasts.queries import elo_against_market
from rinkbook.plans.teams import queries
from tests import by_hand
from tests.support import assert_same_rows, run_reference_sql, day, make_df

RESULTS = (
    "game_id string, game_date date, season_year int, home_team string, away_team string, "
    "home_goals int, away_goals int, ended string"
)


def points(team_goals: int, opp_goals: int) -> float:
    return 1.0 if team_goals > opp_goals else 0.5 if team_goals == opp_goals else 0.0


def reference_elo(results: list[tuple]) -> list[tuple]:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for _, games in groupby(
        sorted(results, key=lambda game: game[1]), key=lambda game: game[1]
    ):
        prior_ratings = ratings.copy()
        for game_id, date, _, home, away, home_goals, away_goals, _ in games:
            home_prob = 1 / (
                1 + 10 ** ((prior_ratings[away] - prior_ratings[home]) / 400)
            )
            rows.append(
                (
                    game_id,
                    date,
                    home,
                    away,
                    prior_ratings[home],
                    prior_ratings[away],
                    home_prob,
                )
            )
            ratings[home] += 20 * (points(home_goals, away_goals) - home_prob)
            ratings[away] -= 20 * (points(home_goals, away_goals) - home_prob)
    return rows


def assert_satisfies_rating_equations(strengths, results: list[tuple]) -> None:
    ratings = {(row.season_year, row.team_abbr): row for row in strengths.collect()}
    games = defaultdict(list)
    for _, _, season, home, away, home_goals, away_goals, _ in results:
        games[season, home].append(
            (ratings[season, away].strength, points(home_goals, away_goals))
        )
        games[season, away].append(
            (ratings[season, home].strength, points(away_goals, home_goals))
        )
    assert ratings.keys() == games.keys()
    for team, row in ratings.items():
        opp_strengths, game_points = zip(*games[team])
        assert (row.games, row.win_points) == (len(game_points), sum(game_points))
        expected = sum(
            row.strength / (row.strength + opp_strength)
            for opp_strength in [*opp_strengths, *[1.0] * 10]
        )
        assert expected == pytest.approx(row.win_points + 5, abs=1e-8)


def two_circuits() -> list[tuple]:
    """Return results for five teams whose games are skewed to one day, and two that play only each other."""
    rng = random.Random(3)
    dates = [
        day("2021-01-01") + timedelta(offset)
        for offset in [0, 1, 1, *[2] * 9, 3, 4, 4, 5]
    ]
    schedule = [(date, *rng.sample("ABCDE", 2)) for date in dates] + [
        (date, "X", "Y") for date in dates[:2]
    ]
    return [
        (f"g{i}", date, 2021, home, away, rng.randrange(3), rng.randrange(3), "REG")
        for i, (date, home, away) in enumerate(schedule)
    ]


def test_elo_matches_reference(spark, tables):
    assert_same_rows(
        queries.elo_ratings(spark, tables),
        reference_elo(run_reference_sql("game_results", tables).fetchall()),
    )


def test_elo_handles_circuit_exceeding_task_limit(spark):
    ratings = elo_ratings(make_df(spark, RESULTS, two_circuits()), max_games_per_task=4)
    assert_same_rows(ratings, reference_elo(two_circuits()))


def test_batching_keeps_sparsely_connected_leagues_parallel(spark):
    schedule = [
        (offset, f"{league}1", f"{league}2") for league in "ABC" for offset in range(4)
    ]
    results = [
        (
            f"g{i}",
            day("2021-01-01") + timedelta(offset),
            2021,
            home,
            away,
            i % 3,
            1,
            "REG",
        )
        for i, (offset, home, away) in enumerate(
            [*schedule, (7, "A1", "B1"), (7, "B2", "C1")]
        )
    ]
    batches = split_into_batches(make_df(spark, RESULTS, results), max_games=5)
    circuit_sizes = [
        [size for _, size in batch.groupBy("circuit").count().collect()]
        for batch, _ in batches
    ]
    assert circuit_sizes == [[4, 4, 4], [1, 1]]


def test_elo_and_market_forecast_metrics_match_reference(spark, awkward_tables):
    results = run_reference_sql("game_results", awkward_tables).fetchall()
    market = {
        game_id: prob
        for game_id, *_, prob in run_reference_sql(
            "bookmaker_margin", awkward_tables
        ).fetchall()
    }
    elo = {game_id: prob for game_id, *_, prob in reference_elo(results)}
    home_won = {
        game_id: home_goals > away_goals
        for game_id, *_, home_goals, away_goals, _ in results
    }
    expected = [
        (
            name,
            *by_hand.forecast_metrics(
                [probs[game] for game in market], [home_won[game] for game in market]
            ),
        )
        for name, probs in [("elo", elo), ("market", market)]
    ]
    assert_same_rows(elo_against_market(spark, awkward_tables), expected)


def test_strength_satisfies_rating_equations(spark, tables):
    assert_satisfies_rating_equations(
        queries.team_strength(spark, tables),
        run_reference_sql("game_results", tables).fetchall(),
    )


def test_strength_handles_circuit_exceeding_task_limit(spark):
    strengths = team_strength(
        make_df(spark, RESULTS, two_circuits()), max_pairings_per_task=4
    )
    assert_satisfies_rating_equations(strengths, two_circuits())


def test_strength_handles_team_with_thousands_of_wins(spark):
    results = two_circuits() + [
        (f"w{n}", day("2021-02-01"), 2021, "A", "B", 1, 0, "REG") for n in range(5000)
    ]
    assert_satisfies_rating_equations(
        team_strength(make_df(spark, RESULTS, results)), results
    )


def test_empty_input_returns_no_ratings(spark):
    assert elo_ratings(make_df(spark, RESULTS, [])).isEmpty()
    assert team_strength(make_df(spark, RESULTS, [])).isEmpty()


@pytest.mark.parametrize("links_per_task", [graph.LINKS_PER_TASK, 100])
def test_long_chain_and_large_star_each_form_one_component(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    chain = [(f"C{n:04d}", f"C{n + 1:04d}") for n in range(999)]
    star = [(f"S{n:04d}", "S9999") for n in range(500)]
    expected = [(f"C{n:04d}", "C0000", 1000) for n in range(1000)]
    expected += [(team, "S0000", 501) for team in ["S9999", *dict(star)]] + [
        ("SELF", "SELF", 1)
    ]
    games = make_df(
        spark,
        "team_abbr string, opp_abbr string",
        [*chain, *star, *star, ("SELF", "SELF")],
    )
    assert_same_rows(schedule_components(games), expected)
