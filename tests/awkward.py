"""Generate a deliberately corrupted copy of the sample tables for testing.

Only the tables' invariants are preserved: key columns are non-null, and rows that share a fetch or a sheet
position are exact duplicates. Everything else gets nulls, malformed values, duplicates, and a hot key
with a third of the rows.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from rinkbook import schemas
from tests.support import stored_rows, write_table

JUNK_TEXT = [
    None,
    "",
    " ",
    "NA",
    "n/a",
    " 7 ",
    "3.0",
    "3.",
    "3.5",
    "+2",
    "-.5",
    "1e3",
    "12\n",
    "٣",
    "99999999999",
]
JUNK_TEXT += [
    "60",
    "7:5",
    "1:2:3",
    "99999999999:00",
    "2 min",
    "2  min",
    "OT Period",
    "Shootout",
    "TOTAL",
    "sv%",
]
JUNK_NAMES = [
    None,
    "",
    "NA",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "Empty Net",
    "😀",
    "ﬁ",
]
JUNK_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, 100.0, -100.0, -150.0, 12.5]
JUNK_DATES = [
    None,
    "",
    "soon",
    "2014-02-30",
    "2014-2-3",
    " 2013-04-10 ",
    "2013-04-10\n",
    "2013-04-10T00",
    "2012-01-01",
]
SHEET_DATES = [
    "101",
    "0101",
    "1301",
    "230",
    " 1204.0 ",
    "000",
    "12045",
    "1204.5",
    "Date",
    None,
]
HOT_KEY = "HOTTY"


class _DataCorruptor:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def hits(self, probability: float) -> bool:
        return self.random.random() < probability

    def swap(self, row: dict, column: str, values: list, probability: float) -> None:
        if self.hits(probability):
            row[column] = self.random.choice(values)

    def cells(self, cells: list) -> list:
        cells = [
            self.random.choice(JUNK_TEXT) if self.hits(0.02) else text for text in cells
        ]
        return (
            cells[: self.random.randrange(len(cells) + 1)] if self.hits(0.02) else cells
        )

    def shift(self, row: dict, probability: float) -> None:
        if row["game_date"] and self.hits(probability):
            row["game_date"] += timedelta(self.random.choice([-2, -1, 1, 365]))

    def crawl_requests(self, rows: list[dict]) -> list[dict]:
        dirty_rows = [
            {**row, column: text}
            for row in rows
            for column in ("date_from", "date_to")
            for text in JUNK_DATES
        ]
        return [
            {**row, "request_id": request_id}
            for request_id, row in enumerate(rows + dirty_rows)
        ]

    def site_pages(self, rows: list[dict]) -> list[dict]:
        rows = list({row["fetch_id"]: row for row in rows}.values())
        hot_url = next(row["url"] for row in rows if row["url"].endswith(".html"))
        for row in rows:
            self.swap(row, "html", [None, "", "<table id=scoring>"], 0.08)
            self.swap(row, "url", [hot_url], 0.1)
        return self.repeated(rows)

    def odds_workbooks(self, rows: list[dict]) -> list[dict]:
        workbook = rows[0]
        return [
            *rows,
            {
                **workbook,
                "file_name": "cut/odds 2013.xlsx",
                "content": workbook["content"][:700],
            },
            {**workbook, "file_name": "empty/odds 2013.xlsx", "content": b""},
            {**workbook, "file_name": "odds 2013.XLSX"},
            {**workbook, "file_name": "no season.xlsx"},
        ]

    def raw_tables(self, rows: list[dict]) -> list[dict]:
        rows = list({(row["fetch_id"], row["xpath"]): row for row in rows}.values())
        for row in rows:
            row["grid"] = [
                None if self.hits(0.005) else self.cells(cells)
                for cells in row["grid"] or []
            ]
            self.swap(row, "grid", [None, [], [[]], [["x", "1st Period"]]], 0.03)
            self.swap(row, "error", [None, "", "a", "b"], 0.1)
            self.shift(row, 0.03)
        bad_xpaths = [
            '//*[@id="STRAY_adv"]',
            '//*[@id="_goalies"]',
            '//*[@id="scoring_by_period"]',
            "unframed",
        ]
        fetches = {row["fetch_id"]: row for row in rows}.values()
        return self.repeated(
            rows
            + [
                {**row, "xpath": self.random.choice(bad_xpaths)}
                for row in fetches
                if self.hits(0.1)
            ]
        )

    def odds_rows(self, rows: list[dict]) -> list[dict]:
        rows = list({(row["file_name"], row["row_idx"]): row for row in rows}.values())
        rows += [
            {**row, "file_name": "odds later.xlsx", "row_idx": idx}
            for idx, row in enumerate(rows[:9])
        ]
        for row in rows:
            date_cell = (
                self.random.choice(SHEET_DATES) if self.hits(0.04) else row["cells"][0]
            )
            row["cells"] = self.cells([date_cell, *row["cells"][1:]])
            self.swap(row, "n_cols", [3, 14, 15, 17], 0.1)
        return self.repeated(rows)

    def team_aliases(self, rows: list[dict]) -> list[dict]:
        dropped, *remaining = rows
        variants = [
            dropped["team"][1:],
            dropped["team"].upper() + "!",
            dropped["team"] + "s",
            "--",
            "NL",
            None,
        ]
        dirty_rows = [
            {"team": name, "team_abbr": abbr}
            for name in variants
            for abbr in ("AAAAA", None)
        ]
        return [
            *remaining,
            remaining[0],
            {**remaining[1], "team_abbr": None},
            *dirty_rows,
        ]

    def team_games(self, rows: list[dict]) -> list[dict]:
        for row in rows:
            self.rename_hosts(row, "team_abbr", "opp_abbr")
            self.swap(row, "opp_abbr", [row["team_abbr"], "GUEST"], 0.02)
            self.shift(row, 0.03)
        rows.append({**rows[0], "team_abbr": "ALONE", "opp_abbr": "ALONE"})
        return list({tuple(row.values()): row for row in rows}.values())

    def team_scoring(self, rows: list[dict]) -> list[dict]:
        for row in rows:
            self.rename_hosts(row, "team_abbr")
            for column in ("ot", "q1", "shtout", "total_goals", "total_goals_alwd"):
                self.swap(row, column, [None, -1, 0, 9], 0.015)
            self.swap(row, "home_away", [None, "H", "N"], 0.02)
            self.shift(row, 0.02)
        return self.repeated(rows)

    def goalie_games(self, rows: list[dict]) -> list[dict]:
        for row in rows:
            self.rename_hosts(row, "team_abbr")
            self.swap(row, "player", ["Unlisted Goalie"], 0.33)
            self.swap(row, "player", JUNK_NAMES, 0.08)
            self.swap(row, "sa", [None, 0], 0.05)
            self.swap(row, "ga", [None, -1], 0.05)
            self.swap(row, "toi", JUNK_NUMBERS, 0.05)
            self.shift(row, 0.03)
        return self.repeated(rows)

    def book_lines(self, rows: list[dict]) -> list[dict]:
        rows += [{**row, "team_abbr": HOT_KEY} for row in rows if self.hits(0.3)]
        for row in rows:
            for column in (
                "open_ml",
                "close_ml",
                "puck_line",
                "puck_line_odds",
                "close_total",
            ):
                self.swap(row, column, JUNK_NUMBERS, 0.03)
            self.swap(row, "team_abbr", JUNK_NAMES, 0.03)
            self.swap(row, "season", JUNK_NAMES[1:], 0.03)
            self.swap(row, "q1", [None, 7], 0.05)
            self.shift(row, 0.05)
        return self.repeated(rows)

    def total_sides(self, rows: list[dict]) -> list[dict]:
        rows = list({row["note_id"]: row for row in rows}.values())
        for row in rows:
            self.swap(row, "team_abbr", [HOT_KEY], 0.3)
            self.swap(row, "total_side", [None, " oVer ", "\tu", "overs"], 0.05)
        return self.repeated(rows)

    late_goalie_games = goalie_games

    @staticmethod
    def rename_hosts(row: dict, *columns: str) -> None:
        """Set the home team to the hot key on two of every three days, so it often has several games a day."""
        for column in columns:
            if row["game_id"].endswith(row[column]) and int(row["game_id"][:8]) % 3:
                row[column] = HOT_KEY

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + [row for row in rows if self.hits(0.05)]
            + [self.random.choice(rows)] * 25
        )
        self.random.shuffle(rows)
        return rows


def write_dirty_tables(source: str, target: Path, seed: int = 7) -> str:
    corruptor = _DataCorruptor(seed)
    for name in schemas.TABLES:
        write_table(target, name, getattr(corruptor, name)(stored_rows(source, name)))
    return str(target)
