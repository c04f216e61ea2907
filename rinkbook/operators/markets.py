"""Sportsbook market analysis: margin, calibration, line movement, totals and odds distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.odds import (
    american_to_decimal,
    implied_probability,
    net_return,
    probability_band,
)
from rinkbook.functions.parsing import finite_or_null
from rinkbook.operators.lines import MARKETS
from rinkbook.operators.rest import TEAM_DAY_KEYS
from rinkbook.operators.results import team_results
from rinkbook.operators.returns import bet_count, roi
from rinkbook.operators.skew import join_summary

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def totals_outcomes(bets: DataFrame) -> DataFrame:
    """Count overs, unders and pushes by season and closing total, using home rows to avoid double counting."""
    goals = F.col("goals_game_total")
    line = F.col("tot_handicap")
    return (
        bets.filter(F.col("home_away") == "H")
        .select("game_id", "season", line, goals)
        .distinct()
        .groupBy("season", line)
        .agg(
            F.count("*").alias("games"),
            F.count_if(goals > line).alias("overs"),
            F.count_if(goals < line).alias("unders"),
            F.count_if(goals == line).alias("pushes"),
            F.avg(goals).alias("avg_goals"),
        )
    )


def settle_totals(bets: DataFrame, notes: DataFrame) -> DataFrame:
    """Add ``side``, from the latest note per team and date, and ``tot_outcome`` (1 win, 0 push, -1 loss).

    If that note is missing or says neither over nor under, the side is ``unknown`` and the outcome is null.
    """
    latest_notes = notes.groupBy(*TEAM_DAY_KEYS).agg(
        F.lower(F.trim(F.max_by("total_side", "note_id"))).alias("side")
    )
    is_over = F.col("side").isin("o", "over")
    is_under = F.col("side").isin("u", "under")
    over_outcome = F.signum(F.col("goals_game_total") - F.col("tot_handicap")).cast(
        "int"
    )
    return join_summary(bets, latest_notes, TEAM_DAY_KEYS, "left").withColumns(
        {
            "side": F.when(is_over, "over")
            .when(is_under, "under")
            .otherwise("unknown"),
            "tot_outcome": F.when(is_over, over_outcome).when(is_under, -over_outcome),
        }
    )


def totals_roi(bets: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute over/under ROI by season and goal line, both with pushes refunded and with pushes lost."""
    won, pushed, lost = (
        (F.col("tot_outcome") == outcome).cast("int") for outcome in (1, 0, -1)
    )
    return_without_refund = net_return(won, F.col("tot_odds_numeric"))
    return (
        settle_totals(bets, notes)
        .groupBy("season", "tot_handicap", "side")
        .agg(
            bet_count(),
            F.sum(won).alias("wins"),
            F.sum(pushed).alias("pushes"),
            F.sum(lost).alias("losses"),
            F.avg(return_without_refund + pushed).alias("roi"),
            F.avg(return_without_refund).alias("roi_pushes_lost"),
        )
    )


def bookmaker_margin(results: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each game's overround and fair home win probability from both sides' best moneylines."""
    best_prices = (
        prices.filter(F.col("ml_odds_numeric") != 1)
        .groupBy(*TEAM_DAY_KEYS)
        .agg(F.max("ml_odds_numeric").alias("price"))
    )
    with_prices = results
    for side in ("home", "away"):
        join_keys = [f"{side}_team", "game_date"]
        with_prices = join_summary(
            with_prices, best_prices.toDF(*join_keys, f"{side}_price"), join_keys
        )
    home_prob = implied_probability(F.col("home_price"))
    overround = home_prob + implied_probability(F.col("away_price"))
    return with_prices.select(
        "game_id",
        "game_date",
        "home_price",
        "away_price",
        overround.alias("overround"),
        (home_prob / overround).alias("home_fair_prob"),
    )


def odds_calibration(bets: DataFrame, num_bands: int = 20) -> DataFrame:
    """Compare implied and actual win rates by implied probability band, from long shots to favourites."""
    return bets.groupBy(
        probability_band(F.col("ml_odds_amer"), num_bands).alias("band")
    ).agg(
        bet_count(),
        F.avg(implied_probability(F.col("ml_odds_numeric"))).alias("avg_implied"),
        F.avg("win_loss_res_binary").alias("win_rate"),
        roi("ml"),
    )


def line_movement_roi(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Compute ROI at the opening and closing moneylines, by season and direction of line movement.

    Results are aggregated per team and day before the join to prevent fan-out.
    """
    valid_lines = (
        lines.filter(
            (finite_or_null(F.col("open_ml")) != 0)
            & (finite_or_null(F.col("close_ml")) != 0)
        )
        .select(*TEAM_DAY_KEYS, "season", "open_ml", "close_ml")
        .distinct()
    )
    won = F.col("margin") > 0
    daily_results = (
        team_results(results)
        .groupBy(*TEAM_DAY_KEYS)
        .agg(bet_count(), F.count_if(won).alias("wins"))
    )
    opening = american_to_decimal(F.col("open_ml"))
    closing = american_to_decimal(F.col("close_ml"))
    movement = (
        F.when(closing < opening, "shortened")
        .when(closing > opening, "drifted")
        .otherwise("flat")
    )

    def mean_return(price: Column) -> Column:
        return F.sum(F.col("wins") * price - F.col("bets")) / F.sum("bets")

    return (
        join_summary(valid_lines, daily_results, TEAM_DAY_KEYS)
        .groupBy("season", movement.alias("movement"))
        .agg(
            F.sum("bets").alias("bets"),
            F.sum("wins").alias("wins"),
            mean_return(opening).alias("roi_open"),
            mean_return(closing).alias("roi_close"),
        )
    )


def approx_odds_quantiles(prices: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of closing decimal odds per season and market."""
    percentiles = F.approx_percentile(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    percentile_cols = [
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    odds_cols = [F.col(f"{market}_odds_numeric").alias(market) for market in MARKETS]
    return (
        prices.unpivot("season", odds_cols, "market", "price")
        .filter(F.col("price").isNotNull())
        .groupBy("season", "market")
        .agg(F.count("*").alias("prices"), *percentile_cols)
    )
