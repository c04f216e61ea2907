"""Goal market and first-place probabilities, checked against brute-force enumeration of outcomes."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkbook.functions.poisson import skellam_survival
from rinkbook.models.outlook import season_outlook
from rinkbook.plans.forecasts.queries import price_goal_markets
from rinkbook.plans.teams import queries
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    collect_rows,
    reference_sql_to_pandas,
)
from tests.test_models import fit, with_intercept
from tests.test_ratings import RESULTS, reference_elo, points


def poisson_pmf(rate: float) -> np.ndarray:
    goals = np.arange(int(rate + 12 * rate**0.5) + 40 if rate else 1)
    return np.exp(
        goals * math.log(rate or 1) - rate - [math.lgamma(count + 1) for count in goals]
    )


def reference_skellam_tail(rate_a: float, rate_b: float, threshold: float) -> float:
    pmf_a = poisson_pmf(rate_a)
    pmf_b = poisson_pmf(rate_b)
    return float(
        np.convolve(pmf_a, pmf_b[::-1])[
            np.arange(1 - len(pmf_b), len(pmf_a)) > threshold
        ].sum()
    )


def test_skellam_survival_across_rates_and_thresholds(spark):
    rates = [0.0, 1e-9, 0.4, 3.1, 9.0, 47.0, 3800.0]
    offsets = [-70.0, -1.5, 0.0, 0.5, 2.0, 1e300]
    cases = [
        (a, b, round(a - b) + offset) for a, b, offset in product(rates, rates, offsets)
    ]
    expected = [(*case, reference_skellam_tail(*case)) for case in cases]
    expected += [
        (1e18, 1e18, 0.0, 0.5),
        (3.0, None, 1.5, None),
        (math.inf, 1.0, 5.5, 1.0),
    ]
    df = make_df(
        spark, "a double, b double, level double", [row[:3] for row in expected]
    )
    assert_same_rows(
        df.withColumn("chance", skellam_survival(*map(F.col, df.columns))), expected
    )


def test_goal_market_prices_match_reference(spark, tables):
    bets = reference_sql_to_pandas("scores_odds_table", tables)
    back_to_back = bets.team_days_off <= 1, bets.opp_days_off <= 1
    features = with_intercept(
        bets.home_away == "H",
        *back_to_back,
        1 / bets.ml_odds_numeric,
        bets.tot_handicap
    )
    has_label = (bets.total_goals >= 0).to_numpy()
    bets["rate"] = np.exp(
        features @ fit(features[has_label], bets.total_goals[has_label], poisson=True)
    )
    rates = bets.groupby(["game_id", "team_abbr"]).rate.mean().to_dict()
    expected = []
    offers = bets[
        ["game_id", "team_abbr", "opp_abbr", "pl_handicap", "tot_handicap"]
    ].drop_duplicates()
    for game, team, opponent, handicap, total in offers.itertuples(index=False):
        rate = rates[game, team]
        opp_rate = rates.get((game, opponent))
        markets = opp_rate and [
            (rate, opp_rate, -handicap),
            (rate + opp_rate, 0, total),
            (0, rate + opp_rate, -total),
        ]
        probs = (
            [reference_skellam_tail(*market) for market in markets]
            if markets
            else [None] * 3
        )
        expected.append((game, team, opponent, handicap, total, rate, opp_rate, *probs))
    assert_same_rows(price_goal_markets(spark, tables), expected, tolerance=1e-8)


def standings(results: list[tuple], season: int) -> tuple[Counter, list[tuple]]:
    """Return wins per team before 1 January and (home, away, home win probability) per remaining game."""
    goals = {game[0]: game[5:7] for game in results}
    ratings = defaultdict(lambda: 1500.0)
    for game, _, home, away, _, _, home_prob in reference_elo(
        [game for game in results if game[1].year < season]
    ):
        ratings[home] += 20 * (points(*goals[game]) - home_prob)
        ratings[away] -= 20 * (points(*goals[game]) - home_prob)
    wins, remaining_games = Counter(), []
    for _, game_date, year, home, away, home_goals, away_goals, _ in results:
        if year == season:
            is_remaining = game_date.year == season
            margin = 0 if is_remaining else home_goals - away_goals
            wins.update({home: int(margin > 0), away: int(margin < 0)})
            remaining_games += [
                (home, away, 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400)))
            ] * is_remaining
    return wins, remaining_games


def test_first_place_probabilities_within_and_across_tasks(spark):
    played = [
        ("A", "B", 3, 1),
        ("A", "C", 2, 0),
        ("B", "D", 4, 2),
        ("C", "D", 1, 1),
        ("X", "Y Z", 1, 0),
    ]
    played += [("Y Z", "X", 2, 1)]
    upcoming = ["AB", "BA", "BC", "CB", "CA", "AC", "BC", "DA"]
    games = [(date(2020, 11, 1 + n), 2021, *game) for n, game in enumerate(played)]
    games += [
        (date(2021, 1, 1 + n), 2021, *teams, 0, 9) for n, teams in enumerate(upcoming)
    ]
    games += [(date(2022, 2, 1), 2022, "D", "X", 1, 0)]
    results = [(str(n), *game, "REG") for n, game in enumerate(games)]

    wins, remaining_games = standings(results, 2021)
    exact_probs = Counter()
    for outcome in product((True, False), repeat=len(remaining_games)):
        final_wins = wins + Counter(
            home if won else away
            for won, (home, away, _) in zip(outcome, remaining_games)
        )
        leaders = [
            team
            for team in "ABCD"
            if final_wins[team] == max(final_wins[other] for other in "ABCD")
        ]
        outcome_prob = math.prod(
            p if won else 1 - p for won, (_, _, p) in zip(outcome, remaining_games)
        )
        exact_probs.update(dict.fromkeys(leaders, outcome_prob / len(leaders)))

    outlook = collect_rows(season_outlook(make_df(spark, RESULTS, results)))
    actual = {
        (season, team): (circuit, first_prob)
        for season, team, circuit, *_, first_prob in outlook
    }
    assert all(
        actual[2021, team] == ("A", pytest.approx(exact_probs[team], abs=0.02))
        for team in "ABC"
    )
    assert actual[2021, "D"] == ("A", 0) and actual[2021, "X"] == actual[
        2021, "Y Z"
    ] == ("X", 0.5)
    assert actual[2022, "X"][0] == "D" and len(actual) == 8
    assert_same_rows(
        season_outlook(make_df(spark, RESULTS, results[::-1]), max_rows_per_task=5),
        outlook,
    )


def test_outlook_matches_reference_for_every_season(spark, sample_tables):
    results = run_reference_sql("game_results", sample_tables).fetchall()
    expected = []
    for season in {game[2] for game in results}:
        wins, remaining_games = standings(results, season)
        for team, win_count in wins.items():
            win_probs = [
                p if team == home else 1 - p
                for home, away, p in remaining_games
                if team in (home, away)
            ]
            expected.append(
                (
                    season,
                    team,
                    win_count,
                    len(win_probs),
                    float(win_count + sum(win_probs)),
                )
            )
    outlook = queries.season_outlook(spark, sample_tables).toPandas()
    assert_same_rows(
        outlook.drop(columns=["circuit", "first_prob"]).itertuples(index=False),
        expected,
    )
    assert np.allclose(outlook.groupby(["season_year", "circuit"]).first_prob.sum(), 1)
