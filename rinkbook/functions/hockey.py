"""Box score constants and expressions: periods, home/away flags and save percentage."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the section headers of a scoring table to period codes.
PERIOD_HEADERS = {
    "1st Period": "Q1",
    "2nd Period": "Q2",
    "3rd Period": "Q3",
    "1st OT Period": "OT",
    "2nd OT Period": "OT",
    "3rd OT Period": "OT",
    "4th OT Period": "OT",
    "5th OT Period": "OT",
    "Shootout": "SHTOUT",
}
REGULATION = ("Q1", "Q2", "Q3")
SHOOTOUT = "SHTOUT"
PERIODS = (*REGULATION, "OT", SHOOTOUT)
PERIOD_SECONDS = 20 * 60

# Placeholder names in goalie tables: an empty net, and a goalie the source site did not identify.
EMPTY_NET = "Empty Net"
UNLISTED_GOALIE = "Unlisted Goalie"


def period_lookup(text: Column, banners: Mapping[str, str] = PERIOD_HEADERS) -> Column:
    """Map a period header to its period code, returning null for any other text."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in banners.items() for part in entry)),
        text,
    )


def regulation_seconds(period: Column, clock_seconds: Column) -> Column:
    """Return the elapsed game time in seconds, or null outside the three regulation periods."""
    period_number = F.array_position(F.lit(list(REGULATION)), period)
    return F.when(
        period_number > 0, (period_number - 1) * PERIOD_SECONDS + clock_seconds
    )


def home_away(is_home: Column) -> Column:
    """Return ``H`` for home, ``A`` for away, or null if ``is_home`` is null."""
    return F.when(is_home, "H").when(~is_home, "A")


def home_away_flag(game_id: Column, team: Column) -> Column:
    """Return ``H`` if the game id contains the team code, otherwise ``A``."""
    return home_away(game_id.contains(team))


def yes_no_flag(condition: Column) -> Column:
    """Convert a boolean to the ``Y``/``N`` flag used in the tables."""
    return F.when(condition, "Y").otherwise("N")


def wins_shootout(team_goals: Column, total_goals: Column) -> Column:
    """Return whether a team scored more than half of the game's shootout goals."""
    return team_goals * 2 > total_goals


def win_points(margin: Column) -> Column:
    """Return 1 for a win, 0.5 for a tie and 0 for a loss."""
    return (F.signum(margin) + 1) / 2


def save_pct(shots: Column, goals: Column) -> Column:
    """Return the fraction of shots saved, or null if there were no shots."""
    return F.try_divide(shots - goals, shots)
