"""Days of rest before each game."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.operators.skew import split_by_key_size
from rinkbook.operators.tables import complete_cases, union_fill

SCHEDULE_ENTRY_KEYS = ["team_abbr", "game_id", "game_date"]
TEAM_DAY_KEYS = ["team_abbr", "game_date"]


def _gaps_by_game(entries: DataFrame) -> DataFrame:
    """Compute rest days and deduplicate over one window per team, requiring only a single shuffle."""
    team_window = Window.partitionBy("team_abbr").orderBy("game_date", "game_id")
    gap = F.datediff("game_date", F.lag("game_date").over(team_window))
    is_duplicate = (gap == 0) & (F.lag("game_id").over(team_window) == F.col("game_id"))
    gaps = entries.withColumns(
        {"team_days_off": gap, "repeat": is_duplicate.eqNullSafe(True)}
    )
    return gaps.filter(~F.col("repeat")).drop("repeat")


def _gaps_by_day(entries: DataFrame) -> DataFrame:
    """Compute rest days over distinct dates to bound the window size. Only a day's first game has rest."""
    previous_date = F.lag("game_date").over(
        Window.partitionBy("team_abbr").orderBy("game_date")
    )
    first_games = (
        entries.groupBy(*TEAM_DAY_KEYS)
        .agg(F.min("game_id").alias("game_id"))
        .withColumns(
            {"gap": F.datediff("game_date", previous_date), "opens_day": F.lit(True)}
        )
    )
    days_off = F.when(F.col("opens_day"), F.col("gap")).otherwise(0)
    return (
        entries.distinct()
        .join(first_games, SCHEDULE_ENTRY_KEYS, "left")
        .select(*SCHEDULE_ENTRY_KEYS, days_off.alias("team_days_off"))
    )


def schedule_gaps(scoring: DataFrame) -> DataFrame:
    """Return each team's distinct games with ``team_days_off`` since the previous game by date and id.

    The value is null for a team's first game, and 0 for additional games on the same day.
    """
    entries = complete_cases(scoring.select(*SCHEDULE_ENTRY_KEYS))
    return split_by_key_size(
        entries, "team_abbr", ordinary=_gaps_by_game, hot=_gaps_by_day
    )


def rest_days(scoring: DataFrame) -> DataFrame:
    """Return rest days for all but a team's first game. Consecutive days give 1; off-season gaps count."""
    return schedule_gaps(scoring).filter(F.col("team_days_off").isNotNull())


def find_affected_team_days(entries: DataFrame, moved: DataFrame) -> DataFrame:
    """Find the team-date pairs whose rest may change when the ``moved`` entries are inserted or deleted.

    These are the dates of the changed entries and the team's next game date after each.
    """
    combined = union_fill(
        entries.select(*TEAM_DAY_KEYS),
        moved.select(*TEAM_DAY_KEYS, F.lit(True).alias("moved")),
    )
    follows_change = F.lag("moved").over(
        Window.partitionBy("team_abbr").orderBy("game_date")
    )
    team_days = (
        combined.groupBy(*TEAM_DAY_KEYS)
        .agg(F.max("moved").alias("moved"))
        .withColumn("follows", follows_change)
    )
    return team_days.filter(F.col("moved") | F.col("follows")).select(*TEAM_DAY_KEYS)
