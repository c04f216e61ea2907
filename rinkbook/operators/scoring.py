"""Parse scoring grids into goals and compute each team's score by period.

A scoring grid is a list of period headers, each followed by that period's goals. One aggregation collects a
game's latest grid and its teams into a single row, the score sheet. Parsing and scoring then operate within
that row, so no further shuffle is needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.hockey import (
    PERIOD_HEADERS,
    PERIOD_SECONDS,
    PERIODS,
    REGULATION,
    SHOOTOUT,
    period_lookup,
    regulation_seconds,
    home_away_flag,
    wins_shootout,
    yes_no_flag,
)
from rinkbook.functions.parsing import clock_to_seconds
from rinkbook.operators.raw import (
    derive_ids,
    grid_failed,
    table_version,
    collect_team_codes,
)

# Cell indices in a scoring grid row. A period header repeats its text in every cell.
CLOCK, NAME, DETAIL = 0, 1, 3
MISSED_SHOT = "unsuccessful"


def _banner_positions(headers: Mapping[str, str]) -> Column:
    """Return the indices of the period header rows in ``grid``."""
    return F.array_compact(
        F.transform(
            "grid",
            lambda cells, row_idx: F.when(F.get(cells, NAME).isin(*headers), row_idx),
        )
    )


def _extract_period_entries(
    header_indices: Column, headers: Mapping[str, str]
) -> Column:
    """Extract the ``grid`` rows under each period header, tagged with their period. Headers are excluded."""

    def extract_period(header_idx: Column, next_header_idx: Column) -> Column:
        period = period_lookup(F.col("grid")[header_idx][NAME], headers)
        length = F.coalesce(next_header_idx, F.size("grid")) - header_idx - 1
        return F.transform(
            F.slice("grid", header_idx + 2, length),
            lambda cells, offset: F.struct(
                (header_idx + 1 + offset).alias("row_idx"),
                period.alias("period"),
                F.get(cells, NAME).alias("team_abbr"),
                F.get(cells, DETAIL).alias("detail"),
                F.get(cells, CLOCK).alias("clock"),
            ),
        )

    return F.flatten(
        F.zip_with(
            header_indices, F.slice(header_indices, 2, F.size("grid")), extract_period
        )
    )


def _is_goal(entry: Column) -> Column:
    return ~(
        (entry["period"] == SHOOTOUT) & entry["detail"].contains(MISSED_SHOT)
    ).eqNullSafe(True)


def _is_unknown_team(entry: Column) -> Column:
    return ~F.array_contains("teams", entry["team_abbr"]).eqNullSafe(True)


def build_score_sheets(
    raw: DataFrame, headers: Mapping[str, str] = PERIOD_HEADERS
) -> DataFrame:
    """Build one row per game with its ``teams``, ``goals`` and a rejection ``reason`` if it can't be scored.

    A game is rejected if a row under a header matches neither a known header nor one of its teams, since
    goals after an unknown header would be assigned to the wrong period. ``stranger`` is the first such row.
    ``listed_dates`` holds the dates of all versions. Uses a single aggregation, so it supports streaming.
    """
    is_scoring = F.col("table_id") == "scoring"
    version = F.when(is_scoring, table_version())
    games = (
        derive_ids(raw)
        .withColumn("grid", F.when(is_scoring, F.col("grid")))
        .groupBy("game_id")
        .agg(
            F.max_by("game_date", version).alias("game_date"),
            F.max_by("grid", version).alias("grid"),
            collect_team_codes().alias("teams"),
            F.collect_set("game_date").alias("listed_dates"),
        )
    )
    reject_reason = (
        F.when(F.col("game_date").isNull(), "no_table")
        .when(grid_failed(), "empty_grid")
        .when(F.size("teams") == 0, "no_teams")
        .when(F.col("stranger").isNotNull(), "unknown_name")
    )
    return (
        games.withColumn("banner_rows", _banner_positions(headers))
        .withColumn("entries", _extract_period_entries(F.col("banner_rows"), headers))
        .withColumn("stranger", F.get(F.filter("entries", _is_unknown_team), 0))
        .withColumns({"goals": F.filter("entries", _is_goal), "reason": reject_reason})
        .select(
            "game_id",
            "game_date",
            "teams",
            "goals",
            "reason",
            "stranger",
            "listed_dates",
        )
    )


def null_if_rejected(column: str) -> Column:
    """Return a score sheet column, or null for rejected games.

    Exploding the result drops rejected games more cheaply than a filter, into which Spark would inline the
    entire ``reason`` expression.
    """
    return F.when(F.col("reason").isNull(), F.col(column))


def scoring_rejects(sheets: DataFrame) -> DataFrame:
    """Return rejected games with the reason and, for an unknown name, its row index and text."""
    unknown_entry = F.when(F.col("reason") == "unknown_name", F.col("stranger"))
    return sheets.filter(F.col("reason").isNotNull()).select(
        "game_id",
        "reason",
        unknown_entry["row_idx"].alias("row_idx"),
        unknown_entry["team_abbr"].alias("found_text"),
    )


def goal_events(sheets: DataFrame) -> DataFrame:
    """Return one row per goal in accepted games, excluding missed shootout attempts."""
    return sheets.select(
        "game_id", "game_date", F.inline(null_if_rejected("goals"))
    ).drop("clock")


def _count_goals(period: str, team: Column | None = None) -> Column:
    """Count a score sheet's goals in a period, optionally for a single team."""

    def is_match(goal: Column) -> Column:
        in_period = goal["period"] == period
        return in_period if team is None else in_period & (goal["team_abbr"] == team)

    return F.size(F.filter("goals", is_match))


def scoring_table(sheets: DataFrame) -> DataFrame:
    """Compute each team's goals for and against by period. A shootout counts as one goal for its winner."""

    def is_shootout_winner(team: Column) -> Column:
        return wins_shootout(_count_goals(SHOOTOUT, team), _count_goals(SHOOTOUT))

    team = F.col("team_abbr")
    non_shootout_periods = [period for period in PERIODS if period != SHOOTOUT]
    period_totals = {
        f"{period.lower()}_all": _count_goals(period) for period in non_shootout_periods
    }
    period_totals["shtout_all"] = F.exists("teams", is_shootout_winner).cast("int")
    goals_for = {
        period.lower(): _count_goals(period, team) for period in non_shootout_periods
    }
    goals_for["shtout"] = is_shootout_winner(team).cast("int")
    goals_against = {
        f"{name}_alwd": F.col(f"{name}_all") - F.col(name) for name in goals_for
    }
    return (
        sheets.withColumns(period_totals)
        .withColumn("team_abbr", F.explode(null_if_rejected("teams")))
        .withColumns(goals_for)
        .withColumns(
            {
                **goals_against,
                "total_goals": sum(map(F.col, goals_for)),
                "total_goals_alwd": sum(goals_against.values()),
                "home_away": home_away_flag(F.col("game_id"), team),
                "shootout_flag": yes_no_flag(F.col("shtout_all") > 0),
            }
        )
        .select(*schemas.TEAM_SCORING.names)
    )


def matchups(sheets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return accepted games with one ``home_team`` and one ``away_team``, and the final home ``margin``."""
    home = F.col("home_team")
    away = F.col("away_team")

    def get_team(side: str) -> Column:
        teams = F.filter(
            "teams", lambda team: home_away_flag(F.col("game_id"), team) == side
        )
        return F.when(F.size(null_if_rejected("teams")) == 2, F.get(teams, 0))

    def compute_final_score(team: Column) -> Column:
        non_shootout_goals = F.filter(
            "goals",
            lambda goal: (goal["team_abbr"] == team) & (goal["period"] != SHOOTOUT),
        )
        is_shootout_winner = wins_shootout(
            _count_goals(SHOOTOUT, team), _count_goals(SHOOTOUT)
        )
        return F.size(non_shootout_goals) + is_shootout_winner.cast("int")

    games = sheets.withColumns({"home_team": get_team("H"), "away_team": get_team("A")})
    margin = compute_final_score(home) - compute_final_score(away)
    return games.filter(home != away).select(
        "game_id", home, away, margin.alias("margin"), *extra_cols
    )


def live_win_rates(sheets: DataFrame) -> DataFrame:
    """Aggregate final outcomes by the home team's lead at each minute of regulation time.

    Each game is counted at every minute. Games with a regulation goal that has no clock time are excluded.
    """

    def to_lead_change(goal: Column) -> Column:
        elapsed_seconds = regulation_seconds(
            goal["period"], clock_to_seconds(goal["clock"])
        )
        lead_delta = F.when(goal["team_abbr"] == F.col("home_team"), 1).otherwise(-1)
        return F.struct(elapsed_seconds.alias("second"), lead_delta.alias("change"))

    def accumulate_lead(lead: Column, goal: Column) -> Column:
        return F.when(
            goal["second"] <= 60 * F.col("game_minute"), lead + goal["change"]
        ).otherwise(lead)

    goals = F.transform(
        F.filter("goals", lambda goal: goal["period"].isin(*REGULATION)), to_lead_change
    )
    minutes = F.sequence(F.lit(0), F.lit(len(REGULATION) * PERIOD_SECONDS // 60))
    has_all_goal_times = F.forall("goals", lambda goal: goal["second"].isNotNull())
    margin = F.col("margin")
    return (
        matchups(sheets, "goals")
        .withColumn("goals", goals)
        .withColumn("game_minute", F.explode(F.when(has_all_goal_times, minutes)))
        .withColumn("home_lead", F.aggregate("goals", F.lit(0), accumulate_lead))
        .groupBy("game_minute", "home_lead")
        .agg(
            F.count("*").alias("games"),
            F.count_if(margin > 0).alias("home_wins"),
            F.count_if(margin == 0).alias("ties"),
            F.count_if(margin < 0).alias("away_wins"),
        )
        .withColumn("home_win_rate", F.col("home_wins") / F.col("games"))
    )
