"""Tests for goalie entity resolution."""

import unicodedata
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.operators.identities import goalie_identities
from rinkbook.plans.goalies import queries
from tests.support import assert_same_rows, day, make_df, settings, stored_rows
from tests.traffic import traffic


def spells(
    person: str | None, name: str | None, team: str, start_date: str, games: int = 6
) -> list[dict]:
    """Build goalie rows for a same-league game every five days. ``decision`` holds the true identity."""
    rows = []
    for date in (day(start_date) + timedelta(5 * i) for i in range(games)):
        game = {"game_id": f"{date}{team}", "game_date": date}
        rows += [
            game | {"team_abbr": team, "player": name, "decision": person},
            game | {"team_abbr": f"{team[0]}0"},
        ]
    return rows


UNAMBIGUOUS_NAMES = [
    *spells("Jan", "Jan O'Novák", "A1", "2018-01-01"),
    *spells("Jan", "JAN O'NOVÁK ", "A1", "2018-03-01", games=1),
    *spells("Jan", "Jan  ONova\u0301k", "B1", "2019-01-01", games=2),
    *spells("on loan", "Lou Lane", "A1", "2018-01-01"),
    *spells("on loan", "Lou Lane", "A2", "2018-01-08", games=1),
    *spells("father", "Sam Berg", "A1", "2001-01-01"),
    *spells("son", "Sam Berg", "A1", "2021-01-01"),
    *spells("junior", "Sam Berg, Jr.", "A1", "2021-01-01"),
    *(
        row
        for name in (None, " ", "Empty Net", "UNLISTED GOALIE")
        for row in spells(None, name, "A1", "2018-01-01")
    ),
]
NAMESAKES = [
    *spells("Kim of A", "Kim Lee", "A1", "2018-01-01"),
    *spells("Kim of A", "Kim Lee", "A2", "2019-01-01"),
    *spells("Kim of B", "Kim Lee", "B1", "2018-01-02"),
    *spells("first Max", "Max Roth", "A1", "2018-01-01"),
    *spells("second Max", "Max Roth", "A2", "2018-01-02"),
]


def identify(spark, rows: list[dict]) -> set[tuple]:
    resolved_df = goalie_identities(make_df(spark, schemas.GOALIE_GAMES, rows))
    return {
        tuple(row)
        for row in resolved_df.select("decision", "goalie_id", "goalie_name").collect()
    }


def test_goalie_ids_are_unique_and_stable_when_games_are_added(spark):
    initial = identify(spark, UNAMBIGUOUS_NAMES)
    updated = identify(
        spark,
        UNAMBIGUOUS_NAMES
        + NAMESAKES
        + spells("Jan", "Jan O'Novák", "A2", "2021-01-01"),
    )
    people, ids, names = zip(*updated)

    assert len(set(people)) == len(set(ids)) == len(updated)
    assert (None, None, None) in initial < updated
    assert "Jan O'Novák" in names


def test_late_arriving_row_before_debut_does_not_change_ids(spark):
    late_rows = spells("Jan", "Jan O'Novák", "B1", "2017-01-01", games=1)
    assert identify(spark, UNAMBIGUOUS_NAMES + late_rows) == identify(
        spark, UNAMBIGUOUS_NAMES
    )


def test_existing_ids_are_preserved_with_late_arriving_rows(spark):
    existing_df = goalie_identities(
        make_df(spark, schemas.GOALIE_GAMES, UNAMBIGUOUS_NAMES + NAMESAKES)
    )
    late_rows = spells("second Max", "Max Roth", "A2", "2017-01-01", games=20)
    late_rows += spells("son", "Sam Berg", "A1", "2020-01-01")
    late_rows += spells("another Lou", "Lou Lane", "B1", "2018-01-01", 30)
    updated_df = goalie_identities(
        make_df(spark, schemas.GOALIE_GAMES, UNAMBIGUOUS_NAMES + NAMESAKES + late_rows),
        existing_df,
    )
    before, after = (
        set(df.select("decision", "goalie_id").collect())
        for df in (existing_df, updated_df)
    )
    people, ids = zip(*after)
    assert (
        before < after
        and len(set(people)) == len(set(ids)) == len(after) == len(before) + 1
    )


def test_preserves_all_rows_and_merges_name_variants(spark, tables):
    resolved_df = queries.goalie_identities(spark, tables)
    source_rows = [tuple(row.values()) for row in stored_rows(tables, "goalie_games")]
    assert_same_rows(resolved_df.drop("goalie_id", "goalie_name"), source_rows)
    name_counts_df = resolved_df.groupBy(F.upper(F.trim("player"))).agg(
        F.count_distinct("goalie_name").alias("names")
    )
    assert name_counts_df.filter("names > 1").isEmpty()


def test_career_totals_aggregate_across_name_variants(spark, sample_tables):
    """No two goalies in the sample tables share a name, so the normalized name identifies a goalie."""
    rows_by_name = defaultdict(set)
    for row in stored_rows(sample_tables, "goalie_games"):
        name = unicodedata.normalize("NFC", row.pop("player") or "").strip().upper()
        if name not in ("", "EMPTY NET", "UNLISTED GOALIE"):
            rows_by_name[name].add(tuple(row.values()))
    expected = []
    for rows in rows_by_name.values():
        game_ids, dates, *_ = zip(*rows)
        goals, shots = map(
            sum, zip(*((ga, sa) for *_, ga, sa, _ in rows if None not in (ga, sa)))
        )
        expected.append((len(set(game_ids)), min(dates), max(dates), shots, goals))
    careers_df = queries.identified_goalie_careers(spark, sample_tables)
    assert_same_rows(
        careers_df.select("games", "first_date", "last_date", "sa", "ga"), expected
    )


def test_goalie_rows_are_shuffled_only_for_id_assignment(spark):
    rows = [
        row
        for name in "ABCD"
        for row in spells(name, name, f"{name}1", "2001-01-01", games=500)
    ]
    goalies_df = make_df(spark, schemas.GOALIE_GAMES, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        resolved_rows = goalie_identities(goalies_df).collect()
    assert (
        len({(row.player, row.goalie_id) for row in resolved_rows if row.goalie_id})
        == 4
    )
    assert len(resolved_rows) == len(rows) and metrics.rows_shuffled < 1.2 * len(rows)


def test_years_with_another_team_do_not_count_as_career_gap(spark):
    rows = spells("Al", "Al Moe", "A1", "2001-01-01") + spells(
        "Al", "Al Moe", "A2", "2002-01-01"
    )
    rows += spells("Al", "Al Moe", "A1", "2004-01-01") + spells(
        "Al", "Al Moe", "A3", "2007-01-01"
    )
    rows += spells("Al", "Al Moe", "A1", "2010-01-01") + spells(
        "namesake", "Al Moe", "A1", "2020-01-01"
    )
    people, ids, _ = zip(*identify(spark, rows))
    assert len(people) == len(set(people)) == len(set(ids)) == 3
