"""Test box score reconciliation, retention of undeclared measures, and linking of odds rows to games."""

import pytest

from rinkbook import cli, schemas
from rinkbook.jobs import boxscores
from rinkbook.jobs.lines import link_lines
from rinkbook.sources.releases import current_release
from tests.support import assert_same_rows, day, read_quarantine, write_table

BANNER = ["1st Period"] * 5


def game(
    game_id: str, game_date: str = "2021-01-02", site: str = "http://a", **grids
) -> list[tuple]:
    url = f"{site}/boxscores/{game_id}.html"
    return [
        (1, day(game_date), "", url, f'//*[@id="{table_id}"]', grid, None)
        for table_id, grid in grids.items()
    ]


def player_grid(header: str, *rows: str) -> list[list[str]]:
    return [[], header.split(","), *(row.split(",") for row in rows)]


def test_quarantines_all_rows_of_games_with_conflicting_goal_counts(
    spark, tmp_path, monkeypatch
):
    one_goal = [BANNER, ["1:00", "A", "EV", "Ann", ""]]
    skaters = player_grid("Player,G", "Ann,1", "TOTAL,1")
    goalies = player_grid("Player,GA", "Bo,0", "Empty Net,1")
    archive = [
        *game(
            "sound",
            scoring=one_goal,
            A_skaters=skaters,
            B_goalies=goalies,
            A_goalies=player_grid("GA", "0"),
        ),
        *game(
            "unentered",
            scoring=[BANNER],
            A_skaters=skaters,
            B_skaters=player_grid("Player,G", "Bo,0"),
        ),
        *game(
            "smudged",
            scoring=one_goal,
            A_skaters=skaters,
            B_skaters=player_grid("Player,G", "Bo,0", "Cy,n/a"),
        ),
    ]
    path = write_table(tmp_path, "raw_tables", 2 * archive)
    output_dir = f"{tmp_path}/out"
    outputs = boxscores.publish_checked_scores(spark, path, output_dir)
    expected = [
        ("sound", "A", 1, 1, 1, "confirmed"),
        ("sound", "B", 0, None, 0, "confirmed"),
        ("unentered", "A", 0, 1, None, "conflict"),
        ("unentered", "B", 0, 0, None, "conflict"),
        ("smudged", "A", 1, 1, None, "unchecked"),
        ("smudged", "B", 0, None, None, "unchecked"),
    ]
    assert_same_rows(
        outputs["goal_checks"].drop("game_date", *schemas.TEAM_SCORING.names[3:]),
        expected,
    )
    assert_same_rows(
        outputs["team_scoring"].select("game_id"), zip(2 * ["sound", "smudged"])
    )
    assert_same_rows(
        outputs["conflicting_games"].select("game_id"), zip(2 * ["unentered"])
    )

    monkeypatch.setattr(boxscores, "set_aside", lambda df, *_: df.limit(0))
    with pytest.raises(boxscores.RowCountError, match="1 scored games"):
        cli.main(["publish-checked", f"--archive={path}", f"--output={output_dir}"])
    assert current_release(spark, output_dir).endswith("01")


def test_retains_and_reports_undeclared_measures(spark, tmp_path):
    goalies = player_grid("Player,DEC,xGA,hd%,,XGA,toi,GA", "Ann,W,2.5,n/a,7,9,30:30")
    archive = game("1", A_goalies=goalies, B_goalies=None)
    archive += game(
        "2",
        site="http://b",
        A_skaters=player_grid("G,Player, Hits", "1,Bo,3", "2,,4", "3,TOTAL,7"),
    )
    path = write_table(tmp_path, "raw_tables", archive)
    cli.main(["publish-measures", f"--archive={path}", f"--output={tmp_path}"])

    release = current_release(spark, str(tmp_path))
    measures_df = spark.read.parquet(f"{release}/player_measures.parquet").select(
        "player", "measures"
    )
    assert dict(measures_df.collect()) == {
        "Ann": {"XGA": 2.5, "HD_PCT": None, "TOI": 30.5, "GA": None},
        "Bo": {"G": 1.0, " HITS": 3.0},
    }
    undeclared_df = read_quarantine(spark, release, "undeclared_measures").select(
        "site", "measure", "value_sum"
    )
    expected = [
        ("http://a", "XGA", 2.5),
        ("http://a", "HD_PCT", None),
        ("http://b", " HITS", 3.0),
    ]
    assert_same_rows(undeclared_df, expected)
    assert (
        read_quarantine(spark, release, "failed_goalie_grids").first().table_id
        == "B_goalies"
    )


def test_links_odds_rows_to_games_directly_or_via_partner_row(spark, tmp_path):
    archive = [
        *game("ab", A_goalies=None, B_goalies=None),
        *game("noon", "2021-01-03", A_goalies=None, B_goalies=None),
        *game("night", "2021-01-03", A_goalies=None, C_goalies=None),
        *game("three", "2021-01-04", A_goalies=None, B_goalies=None, C_goalies=None),
    ]
    cases = {
        2: ("102 1 V Alpha", 5, "direct", "ab", "A"),
        5: ("230 2.0 H Btea", 2, "partner", "ab", "B"),
        6: ("103 3 V Alpha", 7, "partner", "noon", "A"),
        7: ("103 4 H Beta", 6, "direct", "noon", "B"),
        8: ("103 5 V Alpha", None, "ambiguous", None, None),
        9: ("104 7 V Alpha", 10, "direct", "three", "A"),
        10: ("104 8 H TBA", 9, "unlinked", None, None),
    }
    rows = [
        ("odds 2021.xlsx", row_idx, 14, text.split())
        for row_idx, (text, *_) in cases.items()
    ]
    inputs = {
        "odds_rows": [*rows, *rows, ("odds 2020.xlsx", 2, 15, [])],
        "team_aliases": [
            ("Alpha", "A"),
            ("Alpha", "A"),
            ("Alpha", None),
            ("Beta", "B"),
            (None, "C"),
        ],
        "raw_tables": archive,
    }
    outputs = link_lines(
        spark,
        *(write_table(tmp_path, *table) for table in inputs.items()),
        str(tmp_path),
    )
    columns = "row_idx", "partner_idx", "status", "game_id", "team_abbr"
    linked_df, unlinked_df = (df.select(*columns) for df in outputs.values())
    assert_same_rows(
        linked_df,
        [(row_idx, *link) for row_idx, (_, *link) in cases.items() if link[-1]],
    )
    assert_same_rows(
        unlinked_df,
        [(row_idx, *link) for row_idx, (_, *link) in cases.items() if not link[-1]],
    )
    assert (
        read_quarantine(
            spark, current_release(spark, str(tmp_path)), "faulty_sheets"
        ).count()
        == 1
    )
