"""Test skater impacts against a dense ridge solve, and pre-game features against a brute-force lookup."""

import numpy as np
import pytest

from rinkbook import schemas
from rinkbook.jobs import features as job
from rinkbook.jobs.boxscores import RowCountError
from rinkbook.models.impact import skater_impact
from rinkbook.operators import skew
from rinkbook.operators.features import last_goalies, prior_save_pct
from rinkbook.operators.goalies import real_goalies
from rinkbook.sources.catalog import read_table
from rinkbook.sources.releases import current_release
from rinkbook.staging import materialize
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    day,
    make_df,
    settings,
    stored_rows,
)
from tests.test_ratings import reference_elo
from tests.traffic import measure_io

MATCHUPS = "game_id string, home_team string, away_team string, margin int"
SKATERS = "game_id string, team_abbr string, player string"


def reference_impacts(matchups: list[tuple], skaters: list[tuple]) -> list[tuple]:
    lineups = []
    for game_id, home, away, margin in matchups:
        signs = {
            (team, player): 1 if team == home else -1
            for game, team, player in skaters
            if game == game_id
        }
        if {team for team, _ in signs} == {home, away}:
            lineups.append((signs, margin))
    skater_keys = sorted({key for signs, _ in lineups for key in signs})
    design = np.array(
        [[1, *(signs.get(key, 0) for key in skater_keys)] for signs, _ in lineups],
        float,
    )
    normal_matrix = design.T @ design + np.diag([0] + [10] * len(skater_keys))
    home_advantage, *impacts = np.linalg.solve(
        normal_matrix, design.T @ [margin for _, margin in lineups]
    )
    game_counts = np.count_nonzero(design[:, 1:], axis=0).tolist()
    return [
        (*key, count, impact, home_advantage)
        for key, count, impact in zip(skater_keys, game_counts, impacts)
    ]


def test_skater_impact_when_connected_component_exceeds_task_limit(spark):
    matchups = [
        ("g1", "A", "B", 3),
        ("g2", "B", "A", 1),
        ("g3", "X", "Y", -2),
        ("g4", "X", "Y", 9),
    ]
    skaters = [
        ("g1", "A", "Al"),
        ("g1", "A", "Al"),
        ("g1", "A", "Bo"),
        ("g1", "B", "Al"),
        ("g2", "A", "Al"),
    ]
    skaters += [
        ("g2", "B", "Al"),
        ("g3", "X", "Cy"),
        ("g3", "Y", "Di"),
        ("g4", "X", "Ed"),
    ]
    result_df = skater_impact(
        make_df(spark, MATCHUPS, matchups),
        make_df(spark, SKATERS, skaters),
        max_appearances_per_task=3,
    )
    assert_same_rows(result_df, reference_impacts(matchups, skaters))


def reference_goalie_features(
    appearances: set[tuple], game_id: str, team: str, date
) -> tuple:
    prior_rows = [row for row in appearances if row[1] < date and row[0] != game_id]
    candidates = [
        (date - prior_date, sa is None, -(sa or 0), player)
        for _, prior_date, goalie_team, player, _, _, sa, _ in prior_rows
        if goalie_team == team
    ]
    last_goalie = min(candidates)[-1] if candidates else None
    shot_stats = [
        (ga, sa)
        for *_, player, _, ga, sa, _ in prior_rows
        if player == last_goalie and None not in (ga, sa)
    ]
    goals, shots = map(sum, zip((0, 0), *shot_stats))
    return last_goalie, (shots - goals) / shots if shots else None


def test_same_game_rows_with_earlier_date_do_not_leak_into_features(spark):
    appearances = [
        ("old", day("2021-01-01"), "A", "Ann", None, 1, 10, None),
        ("new", day("2021-01-01"), "A", "Bea", None, 0, 99, None),
        ("new", day("2021-01-02"), "A", "Ann", None, 9, 10, None),
    ]
    game_rows = [
        ("new", "A", day("2021-01-03")),
        ("next", "A", day("2021-01-03")),
        ("old", "A", day("2021-01-01")),
    ]
    games_df = make_df(
        spark, "game_id string, team_abbr string, game_date date", game_rows
    )
    goalies_df = make_df(spark, schemas.GOALIE_GAMES, appearances)
    expected = [
        (*game_rows[0], "Ann", 0.9),
        (*game_rows[1], "Ann", 0.5),
        (*game_rows[2], None, None),
    ]
    assert_same_rows(
        prior_save_pct(last_goalies(games_df, goalies_df), goalies_df), expected
    )


def test_feature_table_matches_reference_and_validates_row_count(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def build_lookup(query_name: str, columns: str) -> dict:
        return {
            row[:-1]: row[-1]
            for row in run_reference_sql(query_name, awkward_tables)
            .select(columns)
            .fetchall()
        }

    results = run_reference_sql("game_results", awkward_tables).fetchall()
    rest_days = build_lookup(
        "rest_days", "game_id, team_abbr, game_date, team_days_off"
    )
    form = build_lookup("team_form", "game_id, team_abbr, avg_margin")
    fair_probs = build_lookup("bookmaker_margin", "game_id, home_fair_prob")
    elo = {
        game_id: {home: home_elo, away: away_elo}
        for game_id, _, home, away, home_elo, away_elo, _ in reference_elo(results)
    }
    goalie_rows = (
        row
        for row in stored_rows(awkward_tables, "goalie_games")
        if row["player"] not in (None, "Empty Net")
    )
    appearances = {
        tuple((row | {"toi": repr(row["toi"])}).values()) for row in goalie_rows
    }

    expected = []
    for game_id, date, _, home, away, home_goals, away_goals, _ in results:
        home_margin = home_goals - away_goals
        home_prob = fair_probs.get((game_id,))
        sides = [
            (home, away, home_margin, home_prob),
            (away, home, -home_margin, home_prob and 1 - home_prob),
        ]
        for team, opponent, margin, win_prob in sides:
            expected.append(
                (game_id, team, date, opponent, team == home)
                + (
                    rest_days.get((game_id, team, date)),
                    rest_days.get((game_id, opponent, date)),
                    form[game_id, team],
                )
                + (elo[game_id][team], elo[game_id][opponent], win_prob)
                + (
                    *reference_goalie_features(appearances, game_id, team, date),
                    int(margin > 0),
                )
            )
    features_df = job.build_feature_table(spark, awkward_tables, str(tmp_path))
    assert_same_rows(features_df, expected)

    release = current_release(spark, str(tmp_path))
    for step in ("rest_days", "team_form", "elo_ratings", "pregame_features"):
        monkeypatch.setattr(job, step, lambda *_: features_df.filter("is_home"))
    with pytest.raises(RowCountError):
        job.build_feature_table(spark, awkward_tables, str(tmp_path))
    assert current_release(spark, str(tmp_path)) == release


def test_goalie_features_shuffle_rows_once_and_match_with_skew_handling(
    spark, small_tables, monkeypatch
):
    goalies_df = real_goalies(read_table(spark, small_tables, "goalie_games"))
    games_df = read_table(spark, small_tables, "team_scoring").select(
        "game_id", "team_abbr", "game_date"
    )
    for add_feature in (last_goalies, prior_save_pct):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            baseline_df = add_feature(games_df, goalies_df)
            assert (
                measure_io(baseline_df).rows_shuffled
                <= games_df.count() + goalies_df.count()
            )
        with monkeypatch.context() as patched:
            patched.setattr(skew, "HOT_KEY_ROWS", 50)
            games_df = materialize(add_feature(games_df, goalies_df))
        assert_same_rows(baseline_df, games_df)
