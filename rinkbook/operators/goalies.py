"""Goalie career statistics, goalie changes and betting returns by goalie.

A placeholder name can cause heavy data skew, so these operators avoid sending all of a player's rows to one task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkbook.functions.dates import in_year
from rinkbook.functions.hockey import EMPTY_NET, save_pct
from rinkbook.operators.bets import GAME_TEAM_KEYS
from rinkbook.operators.returns import (
    SMALL_SAMPLE_THRESHOLD,
    bet_totals,
    pooled_returns,
)
from rinkbook.operators.sequences import add_global_row_index
from rinkbook.operators.skew import join_summary
from rinkbook.operators.tables import is_complete, leaderboard
from rinkbook.staging import materialize

REPORT_YEAR = 2021
GOALIE_TEAM_KEYS = ["player", "team_abbr"]


def _shot_totals(shots: Column, goals: Column) -> list[Column]:
    shots_against = F.sum(shots)
    goals_against = F.sum(goals)
    return [
        shots_against.alias("sa"),
        goals_against.alias("ga"),
        save_pct(shots_against, goals_against).alias("sv_pct"),
    ]


def real_goalies(goalies: DataFrame, year: int | None = None) -> DataFrame:
    """Drop rows with a null or empty-net player, optionally filtering to one calendar year."""
    named_goalies = goalies.filter(F.col("player") != EMPTY_NET)
    return (
        named_goalies
        if year is None
        else named_goalies.filter(in_year(F.col("game_date"), year))
    )


def league_save_pct(goalies: DataFrame) -> DataFrame:
    """Return one row with ``agg_sv_pct``, the league-wide save percentage weighted by shots."""
    return real_goalies(goalies).agg(
        save_pct(F.sum("sa"), F.sum("ga")).alias("agg_sv_pct")
    )


def goalie_career(goalies: DataFrame) -> DataFrame:
    """Return each goalie's career totals with the league-wide save percentage, most games first."""
    careers = (
        real_goalies(goalies)
        .groupBy("player")
        .agg(
            *_shot_totals(F.col("sa"), F.col("ga")),
            F.count_distinct("game_id").alias("games"),
        )
    )
    ranked = leaderboard(careers, "games", ["player"])
    return ranked.withColumn("agg_sv_pct", league_save_pct(goalies).scalar())


def goalie_totals(goalies: DataFrame) -> DataFrame:
    """Compute each goalie's career totals and latest team in a single streaming-compatible aggregation."""
    latest = F.max(F.struct("game_date", "team_abbr"))
    return (
        real_goalies(goalies)
        .groupBy("player")
        .agg(
            F.count("*").alias("appearances"),
            *_shot_totals(F.col("sa"), F.col("ga")),
            latest["game_date"].alias("last_date"),
            latest["team_abbr"].alias("last_team"),
        )
    )


def multi_goalie_games(goalies: DataFrame) -> DataFrame:
    """Return each game and team that has more than one goalie row, with the row count."""
    counts = (
        real_goalies(goalies)
        .groupBy(*GAME_TEAM_KEYS)
        .agg(F.count("*").alias("goalie_cnt"))
    )
    return counts.filter(F.col("goalie_cnt") > 1)


def multi_goalie_detail(goalies: DataFrame) -> DataFrame:
    """Return all of a team's goalie rows, including empty-net rows, for games in which it changed goalies."""
    detail_cols = [name for name in goalies.columns if name not in GAME_TEAM_KEYS]
    with_counts = join_summary(goalies, multi_goalie_games(goalies), GAME_TEAM_KEYS)
    return with_counts.select(*GAME_TEAM_KEYS, "goalie_cnt", *detail_cols)


def solo_goalie_games(goalies: DataFrame, year: int | None = REPORT_YEAR) -> DataFrame:
    """Return one row per game and team that used a single goalie, aggregated over that goalie's ``spells``."""
    return (
        real_goalies(goalies, year)
        .groupBy(*GAME_TEAM_KEYS)
        .agg(
            F.when(F.min("player") == F.max("player"), F.min("player")).alias("player"),
            F.count("*").alias("spells"),
            F.sum("sa").alias("sa"),
            F.sum("ga").alias("ga"),
        )
        .filter(F.col("player").isNotNull())
    )


def solo_appearances(goalies: DataFrame, year: int | None = REPORT_YEAR) -> DataFrame:
    """Return the unaggregated goalie rows for :func:`solo_goalie_games`."""
    solo_game_keys = solo_goalie_games(goalies, year).select(*GAME_TEAM_KEYS)
    return join_summary(
        real_goalies(goalies, year), solo_game_keys, GAME_TEAM_KEYS, "left_semi"
    )


def join_goalie_returns(appearances: DataFrame, bets: DataFrame) -> DataFrame:
    """Join each appearance to its team's moneyline odds and both markets' returns, one row per settled bet."""
    bet_cols = ["ml_odds_numeric", "ml_net_ret", "pl_net_ret"]
    joined = appearances.join(bets.select(*GAME_TEAM_KEYS, *bet_cols), GAME_TEAM_KEYS)
    return joined.select(*appearances.columns, *bet_cols)


def _with_bet_totals(
    solo_games: DataFrame, bets: DataFrame, *group_cols: str
) -> DataFrame:
    """Join each solo game to its team's settled bet count and profits, dropping games without bets."""
    return solo_games.join(
        bets.groupBy(*GAME_TEAM_KEYS, *group_cols).agg(*bet_totals()), GAME_TEAM_KEYS
    )


def starter_backup(goalie_stats: DataFrame) -> DataFrame:
    """Mark each team's goalies with the most ``games`` as ``START`` and the others as ``BACK``."""
    max_games = goalie_stats.groupBy("team_abbr").agg(
        F.max("games").alias("team_goalie_max_st")
    )
    role = F.when(F.col("games") == F.col("team_goalie_max_st"), "START").otherwise(
        "BACK"
    )
    return join_summary(goalie_stats, max_games, ["team_abbr"]).withColumn(
        "starter_backup", role
    )


def goalie_roi(solo_games: DataFrame, bets: DataFrame) -> DataFrame:
    """Compute save percentage, ROI and role per goalie and team over single-goalie games.

    Every goalie row counts once per settled bet of its game, and every bet once per goalie row. Totals
    are weighted by those counts to avoid the fan-out of a many-to-many join.
    """
    spell_count = F.col("spells")
    bet_count = F.col("bets")
    goalie_stats = (
        _with_bet_totals(solo_games, bets)
        .groupBy(*GOALIE_TEAM_KEYS)
        .agg(
            *_shot_totals(F.col("sa") * bet_count, F.col("ga") * bet_count),
            F.count("*").alias("games"),
            (
                F.sum(F.col("ml_profit") * spell_count) / F.sum(bet_count * spell_count)
            ).alias("roi_ml"),
            (
                F.sum(F.col("pl_profit") * spell_count) / F.sum(bet_count * spell_count)
            ).alias("roi_pl"),
        )
    )
    return starter_backup(materialize(goalie_stats))


def goalie_roi_leaderboard(
    goalie_stats: DataFrame, games_threshold: int = SMALL_SAMPLE_THRESHOLD
) -> DataFrame:
    """Rank :func:`goalie_roi` rows with more than ``games_threshold`` games by descending puck-line ROI."""
    return leaderboard(
        goalie_stats,
        "roi_pl",
        GOALIE_TEAM_KEYS,
        qualifies=F.col("games") > games_threshold,
    )


def starter_backup_roi(solo_games: DataFrame, bets: DataFrame) -> DataFrame:
    """Aggregate returns by team and opponent goalie role. An unknown opponent role is reported as ``NONE``."""
    game_goalies = materialize(solo_games.select(*GAME_TEAM_KEYS, "player"))
    goalie_bets = materialize(_with_bet_totals(game_goalies, bets, "opp_abbr"))
    game_counts = goalie_bets.groupBy(*GOALIE_TEAM_KEYS).agg(
        F.count_distinct("game_id").alias("games")
    )
    roles = game_goalies.join(starter_backup(game_counts), GOALIE_TEAM_KEYS).select(
        *GAME_TEAM_KEYS, "starter_backup"
    )
    return (
        goalie_bets.join(roles.toDF(*GAME_TEAM_KEYS, "team_role"), GAME_TEAM_KEYS)
        .join(
            roles.toDF("game_id", "opp_abbr", "opp_role"),
            ["game_id", "opp_abbr"],
            "left",
        )
        .fillna({"opp_role": "NONE"})
        .groupBy("team_role", "opp_role")
        .agg(*pooled_returns())
    )


def goalie_pregame_form(goalies: DataFrame) -> DataFrame:
    """Compute each goalie's rest days and career save percentage as of the start of every game date.

    History is pre-aggregated by day, so a player's window partition holds at most one row per date.
    """
    spells = real_goalies(goalies).distinct()
    player_day_keys = ["player", "game_date"]
    has_shot_stats = is_complete(["sa", "ga"])
    prior_window = (
        Window.partitionBy("player")
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = (
        spells.groupBy(*player_day_keys)
        .agg(
            *(
                F.sum(F.when(has_shot_stats, F.col(name))).alias(name)
                for name in ("sa", "ga")
            )
        )
        .select(
            *player_day_keys,
            F.datediff("game_date", F.max("game_date").over(prior_window)).alias(
                "days_rest"
            ),
            F.zeroifnull(F.sum("sa").over(prior_window)).alias("prior_sa"),
            F.zeroifnull(F.sum("ga").over(prior_window)).alias("prior_ga"),
        )
        .withColumn("prior_sv_pct", save_pct(F.col("prior_sa"), F.col("prior_ga")))
    )
    return join_summary(
        spells.select("player", *GAME_TEAM_KEYS, "game_date").distinct(),
        history,
        player_day_keys,
    )


def goalie_stints(goalies: DataFrame) -> DataFrame:
    """Group each goalie's consecutive appearances for a team into numbered stints, with the next stint's start date."""
    order = ["game_date", "game_id", "team_abbr"]
    appearances = real_goalies(goalies).select("player", *order).distinct()

    def detect_team_changes(career_window: WindowSpec) -> dict[str, Column]:
        is_same_team = F.col("team_abbr").eqNullSafe(
            F.lag("team_abbr").over(career_window)
        )
        return {
            "moved": (~is_same_team).cast("int"),
            "next_date": F.lead("game_date").over(career_window),
        }

    careers = add_global_row_index(appearances, ["player"], order).with_neighbours(
        1, detect_team_changes
    )
    numbered = careers.with_running_sum("stint_no", F.col("moved")).rows
    return numbered.groupBy(
        "player", F.col("stint_no").cast("int").alias("stint_no"), "team_abbr"
    ).agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.max_by("next_date", "position").alias("next_start"),
        F.count("*").alias("appearances"),
    )
