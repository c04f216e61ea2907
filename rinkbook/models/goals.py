"""Poisson model of team goals, used to price puck line and totals markets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.odds import implied_probability
from rinkbook.functions.poisson import skellam_survival
from rinkbook.models.glm import LinearModel, fit_glm, poisson
from rinkbook.operators.bets import GAME_TEAM_KEYS, join_for_both_sides
from rinkbook.staging import materialize

# A team counts as fatigued with at most this many days off, i.e. if it played the previous day.
FATIGUE_MAX_DAYS_OFF = 1


def _features() -> dict[str, Column]:
    return {
        "home": (F.col("home_away") == "H").cast("int"),
        "team_tired": (F.col("team_days_off") <= FATIGUE_MAX_DAYS_OFF).cast("int"),
        "opp_tired": (F.col("opp_days_off") <= FATIGUE_MAX_DAYS_OFF).cast("int"),
        "implied_prob": implied_probability(F.col("ml_odds_numeric")),
        "tot_handicap": F.col("tot_handicap"),
    }


def fit_goals_model(bets: DataFrame) -> LinearModel:
    """Fit a Poisson regression of team goals on home/away status, both teams' fatigue and market prices."""
    features = _features()
    groups = (
        bets.filter(F.col("total_goals") >= 0)
        .groupBy(*(expr.alias(name) for name, expr in features.items()))
        .agg(F.count("*").alias("games"), F.sum("total_goals").alias("goals"))
    )
    return fit_glm(
        materialize(groups), list(features), total="goals", size="games", family=poisson
    )


def price_goal_markets(bets: DataFrame, model: LinearModel) -> DataFrame:
    """Compute fair probabilities for each distinct puck line and total from the model's expected goals.

    A team's scoring rate in a game is averaged over its bets, and the two teams' goals are modelled as
    independent Poisson counts. A push does not count as a cover, over or under. Probabilities are null if
    the opponent has no rate. ``bets`` is read twice.
    """
    predictions = bets.withColumns(_features()).withColumn(
        "rate", F.exp(model.linear_score())
    )
    rates = predictions.groupBy(*GAME_TEAM_KEYS).agg(F.avg("rate").alias("rate"))
    lines = bets.select(
        *GAME_TEAM_KEYS, "opp_abbr", "pl_handicap", "tot_handicap"
    ).distinct()
    team_rate = F.col("team_rate")
    opp_rate = F.col("opp_rate")
    total_line = F.col("tot_handicap")
    zero = F.lit(0.0)
    return join_for_both_sides(lines, rates, ["team_rate", "opp_rate"]).withColumns(
        {
            "cover_prob": skellam_survival(team_rate, opp_rate, -F.col("pl_handicap")),
            "over_prob": skellam_survival(team_rate + opp_rate, zero, total_line),
            "under_prob": skellam_survival(zero, team_rate + opp_rate, -total_line),
        }
    )
