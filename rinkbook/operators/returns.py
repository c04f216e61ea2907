"""Returns on flat one-unit stakes, computed from settled bets. ROI is the mean net return."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.functions.dates import season_year
from rinkbook.operators.bets import GAME_TEAM_KEYS, REST_COLUMNS
from rinkbook.operators.tables import leaderboard

# ROI is only reported for groups with more games than this.
SMALL_SAMPLE_THRESHOLD = 10
EVEN_MONEY = 2
SETTLED_MARKETS = ("ml", "pl")


def bet_count() -> Column:
    """Return an aggregate expression that counts settled bets."""
    return F.count("*").alias("bets")


def win_count() -> Column:
    """Return an aggregate expression that counts moneyline wins."""
    return F.sum("win_loss_res_binary").alias("wins")


def roi(market: str) -> Column:
    """Return an aggregate expression for a market's ROI, aliased ``roi_ml`` or ``roi_pl``."""
    return F.avg(f"{market}_net_ret").alias(f"roi_{market}")


def bet_totals() -> list[Column]:
    """Return the aggregates ``bets``, ``ml_profit`` and ``pl_profit``, which are additive across groups."""
    return [
        bet_count(),
        *(
            F.sum(f"{market}_net_ret").alias(f"{market}_profit")
            for market in SETTLED_MARKETS
        ),
    ]


def pooled_returns() -> list[Column]:
    """Return aggregates that roll up :func:`bet_totals` rows into ``bets``, ``roi_ml`` and ``roi_pl``."""
    roi_cols = (
        (F.sum(f"{market}_profit") / F.sum("bets")).alias(f"roi_{market}")
        for market in SETTLED_MARKETS
    )
    return [F.sum("bets").alias("bets"), *roi_cols]


def overall_roi(bets: DataFrame) -> DataFrame:
    """Compute the ROI of betting on every team in every game."""
    return bets.agg(bet_count(), roi("ml"), roi("pl"))


def rest_roi(
    bets: DataFrame, sample_threshold: int = SMALL_SAMPLE_THRESHOLD
) -> DataFrame:
    """Compute moneyline ROI for each combination of team and opponent rest days, highest first."""
    roi_by_rest = bets.groupBy(*REST_COLUMNS).agg(
        F.count("*").alias("total_games"), F.avg("ml_net_ret").alias("avg_roi")
    )
    return leaderboard(
        roi_by_rest,
        "avg_roi",
        REST_COLUMNS,
        qualifies=F.col("total_games") > sample_threshold,
    )


def roi_cube(bets: DataFrame) -> DataFrame:
    """Build an ROI cube by season, home/away and favourite/underdog. A null dimension marks a subtotal.

    Bets are pre-aggregated at the finest grain, so only those totals are expanded into eight grouping sets.
    """
    dimensions = ["season", "home_away", "price_side"]
    preaggregated = (
        bets.withColumn(
            "price_side",
            F.when(F.col("ml_odds_numeric") < EVEN_MONEY, "FAV").otherwise("DOG"),
        )
        .groupBy(*dimensions)
        .agg(*bet_totals(), win_count(), F.sum("puck_line_res_binary").alias("covers"))
    )
    return (
        preaggregated.cube(*dimensions)
        .agg(
            *pooled_returns(),
            F.sum("wins").alias("wins"),
            F.sum("covers").alias("covers"),
        )
        .select(*dimensions, "bets", "wins", "covers", "roi_ml", "roi_pl")
    )


def streak_roi(bets: DataFrame, streaks: DataFrame) -> DataFrame:
    """Compute moneyline ROI by the kind and length of the team's streak going into the game."""
    return (
        bets.join(streaks, GAME_TEAM_KEYS)
        .groupBy("streak_kind", "streak_length")
        .agg(bet_count(), win_count(), roi("ml"))
    )


def bankroll_curve(bets: DataFrame, initial_bankroll: float = 1000) -> DataFrame:
    """Compute the daily bankroll and running peak from betting on the team with more, equal or less rest.

    Cumulative values are computed over daily totals, so the window size is bounded by the number of dates.
    """
    rest_advantage = F.col("team_days_off") - F.col("opp_days_off")
    strategy = (
        F.when(rest_advantage > 0, "more_rest")
        .when(rest_advantage < 0, "less_rest")
        .otherwise("same_rest")
    )
    running_window = Window.partitionBy("strategy").orderBy("game_date")
    return (
        bets.groupBy(strategy.alias("strategy"), "game_date")
        .agg(bet_count(), F.sum("ml_net_ret").alias("profit"))
        .withColumns(
            {
                "total_bets": F.sum("bets").over(running_window),
                "bankroll": initial_bankroll + F.sum("profit").over(running_window),
            }
        )
        .withColumn(
            "peak",
            F.greatest(
                F.max("bankroll").over(running_window), F.lit(float(initial_bankroll))
            ),
        )
        .drop("profit")
    )


def moneyline_roi_by_season(moneyline_bets: DataFrame) -> DataFrame:
    """Compute ROI per season from the output of :func:`rinkbook.operators.bets.settle_moneyline`."""
    by_season = moneyline_bets.groupBy(
        season_year(F.col("game_date")).alias("season_year")
    )
    return by_season.agg(bet_count(), F.sum("won").alias("wins"), roi("ml"))
