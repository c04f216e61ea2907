"""Validated game results and the season records, form and streaks derived from them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkbook.functions.dates import season_year
from rinkbook.operators.rest import TEAM_DAY_KEYS
from rinkbook.operators.sequences import add_global_row_index
from rinkbook.operators.skew import join_summary

GAME_ORDER = ["game_date", "game_id"]
DAYS_PER_WEEK = 7


def game_results(scoring: DataFrame) -> DataFrame:
    """Return one row per game that has exactly one distinct home row and away row, both on the same date.

    A side has one distinct row if and only if its minimum and maximum rows are equal, so a single
    aggregation can validate it without deduplicating first.
    """
    side = F.col("home_away")
    row = F.struct("game_date", "team_abbr", "total_goals", "ot", "shtout")
    home_row = F.when(side == "H", row)
    away_row = F.when(side == "A", row)
    is_unambiguous = (
        (F.min(home_row) == F.max(home_row))
        & (F.min(away_row) == F.max(away_row))
        & (F.count_if(side.isin("H", "A")) == F.count("*"))
    )
    games = (
        scoring.filter(F.col("total_goals").isNotNull())
        .groupBy("game_id")
        .agg(
            F.min(home_row).alias("home"),
            F.min(away_row).alias("away"),
            is_unambiguous.alias("unambiguous"),
        )
    )
    home, away = F.col("home"), F.col("away")

    def has_goal_in(period: str) -> Column:
        return F.greatest(home[period], away[period]) > 0

    is_valid_matchup = (home["game_date"] == away["game_date"]) & (
        home["team_abbr"] != away["team_abbr"]
    )
    return games.filter(F.col("unambiguous") & is_valid_matchup).select(
        "game_id",
        home["game_date"].alias("game_date"),
        season_year(home["game_date"]).alias("season_year"),
        home["team_abbr"].alias("home_team"),
        away["team_abbr"].alias("away_team"),
        home["total_goals"].alias("home_goals"),
        away["total_goals"].alias("away_goals"),
        F.when(has_goal_in("shtout"), "SO")
        .when(has_goal_in("ot"), "OT")
        .otherwise("REG")
        .alias("ended"),
    )


def team_results(results: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team, with that team's goal ``margin``."""

    def build_team_struct(team_side: str, opp_side: str) -> Column:
        return F.struct(
            F.col(f"{team_side}_team").alias("team_abbr"),
            F.col(f"{opp_side}_team").alias("opp_abbr"),
            F.col(f"{team_side}_goals").alias("goals_for"),
            F.col(f"{opp_side}_goals").alias("goals_against"),
        )

    sides = F.inline(
        F.array(build_team_struct("home", "away"), build_team_struct("away", "home"))
    )
    return results.select(
        "game_id", "game_date", "season_year", "ended", sides
    ).withColumn("margin", F.col("goals_for").cast("long") - F.col("goals_against"))


def team_season_records(results: DataFrame) -> DataFrame:
    """Aggregate results and goals per team and season; ``extra_losses`` are overtime or shootout losses."""
    margin = F.col("margin")
    in_regulation = F.col("ended") == "REG"
    return (
        team_results(results)
        .groupBy("season_year", "team_abbr")
        .agg(
            F.count("*").alias("games"),
            F.count_if(margin > 0).alias("wins"),
            F.count_if((margin < 0) & in_regulation).alias("losses"),
            F.count_if((margin < 0) & ~in_regulation).alias("extra_losses"),
            F.count_if(margin == 0).alias("draws"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
    )


def team_form(results: DataFrame, recent_games: int = 10) -> DataFrame:
    """Compute rolling stats over preceding games and the prior week's game count, per team and game."""

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-recent_games, -1)
        return {
            "recent_games": F.count("*").over(trailing_window).cast("int"),
            "recent_wins": F.count_if(F.col("margin") > 0)
            .over(trailing_window)
            .cast("int"),
            "avg_margin": F.avg("margin").over(trailing_window),
        }

    games = team_results(results).select("game_id", "team_abbr", "game_date", "margin")
    ordered = add_global_row_index(games, ["team_abbr"], GAME_ORDER)
    week_window = (
        Window.partitionBy("team_abbr")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    weekly_counts = (
        ordered.rows.groupBy(*TEAM_DAY_KEYS)
        .count()
        .select(
            *TEAM_DAY_KEYS,
            F.zeroifnull(F.sum("count").over(week_window))
            .cast("int")
            .alias("games_last_week"),
        )
    )
    form = ordered.with_neighbours(recent_games, build_rolling_stats).rows
    return join_summary(form.drop("margin", "position"), weekly_counts, TEAM_DAY_KEYS)


def team_streaks(results: DataFrame) -> DataFrame:
    """Compute each team's win (``W``), loss (``L``) or tie (``T``) streak going into each game.

    Streaks reset each season, so a team's first game of a season has no row.
    """
    keys = ["team_abbr", "season_year"]
    outcome = (
        F.when(F.col("margin") > 0, "W").when(F.col("margin") < 0, "L").otherwise("T")
    )
    games = team_results(results).select(*keys, *GAME_ORDER, outcome.alias("outcome"))

    def build_lagged_outcomes(window: WindowSpec) -> dict[str, Column]:
        return {
            "streak_kind": F.lag("outcome").over(window),
            "kind_before": F.lag("outcome", 2).over(window),
        }

    start_position = F.when(
        ~F.col("streak_kind").eqNullSafe(F.col("kind_before")), F.col("position")
    )
    streak_length = F.col("position") - F.col("streak_start") + 1
    return (
        add_global_row_index(games, keys, GAME_ORDER)
        .with_neighbours(2, build_lagged_outcomes)
        .with_running_max("streak_start", start_position)
        .rows.filter(F.col("streak_kind").isNotNull())
        .select(
            "game_id",
            "team_abbr",
            "streak_kind",
            streak_length.cast("int").alias("streak_length"),
        )
    )
