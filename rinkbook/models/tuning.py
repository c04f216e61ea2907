"""Win model selection using only pregame features, without touching the holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.functions.odds import clamp_probability, implied_probability
from rinkbook.models.glm import INTERCEPT, LinearModel, binomial, fit_glm
from rinkbook.models.goals import FATIGUE_MAX_DAYS_OFF
from rinkbook.models.metrics import LOG_LOSS_EPSILON, brier_score, log_loss
from rinkbook.operators.bets import GAME_TEAM_KEYS, join_for_both_sides
from rinkbook.operators.rest import TEAM_DAY_KEYS
from rinkbook.operators.results import game_results, team_results
from rinkbook.operators.tables import union_fill
from rinkbook.staging import materialize, run_concurrently

FORM_GAME_DAYS = 20
# Form is shrunk towards zero as if the team had also played this many tied games.
FORM_PRIOR_GAMES = 5
# Implied probabilities within this margin of 0 or 1 are more often data entry errors than real prices.
PRICE_MARGIN = 0.05
VALIDATION_SHARE = 0.25
DECIMALS = 8

PRICE_FEATURES = ("market_logit",)
SCHEDULE_FEATURES = (*PRICE_FEATURES, "home", "fatigue_edge")
FORM_FEATURES = (*SCHEDULE_FEATURES, "form_edge")


@dataclass(frozen=True)
class Candidate:
    """A candidate logistic regression. With no features, it is the baseline that uses the market price as is."""

    name: str
    features: tuple[str, ...] = ()
    ridge: float = 0.0

    def fit(self, train_df: DataFrame) -> LinearModel:
        """Fit the candidate on the output of :func:`pregame_features`."""
        if not self.features:
            return LinearModel({INTERCEPT: 0.0, "market_logit": 1.0}, train_rows=0)
        return fit_glm(
            train_df,
            self.features,
            total="wins",
            size="bets",
            family=binomial,
            ridge=self.ridge,
        )


# Ordered by increasing complexity; ties go to the earlier candidate.
CANDIDATES = (
    Candidate("market"),
    Candidate("price", PRICE_FEATURES, ridge=0.001),
    Candidate("schedule", SCHEDULE_FEATURES, ridge=0.001),
    Candidate("form, shrunk", FORM_FEATURES, ridge=0.03),
    Candidate("form", FORM_FEATURES, ridge=0.001),
)


def _compute_daily_form(scoring: DataFrame) -> DataFrame:
    """Return each team's rolling goal margin per game as of each game day, excluding that day's games."""
    margins = team_results(game_results(scoring)).select(*TEAM_DAY_KEYS, "margin")
    lookback_window = (
        Window.partitionBy("team_abbr")
        .orderBy("game_date")
        .rowsBetween(-FORM_GAME_DAYS, -1)
    )
    form = F.sum("margin").over(lookback_window) / (
        F.sum("games").over(lookback_window) + FORM_PRIOR_GAMES
    )
    return (
        union_fill(margins, scoring.select(*TEAM_DAY_KEYS))
        .groupBy(*TEAM_DAY_KEYS)
        .agg(F.sum("margin").alias("margin"), F.count("margin").alias("games"))
        .select("game_date", "team_abbr", form.alias("form"))
    )


def pregame_features(bets: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return each settled bet's outcome and pregame features: price, home/away status, fatigue and form."""
    form = _compute_daily_form(scoring)
    implied_prob = clamp_probability(
        implied_probability(F.col("ml_odds_numeric")), PRICE_MARGIN
    )
    # Odds of 0 are a sentinel for a missing price, so use a neutral logit.
    market_logit = F.when(F.col("ml_odds_amer") == 0, 0.0).otherwise(
        F.log(implied_prob / (1 - implied_prob))
    )

    def flag_fatigue(days_off_col: str) -> Column:
        return (F.col(days_off_col) <= FATIGUE_MAX_DAYS_OFF).cast("int")

    return join_for_both_sides(bets, form, ["form", "opp_form"]).select(
        *GAME_TEAM_KEYS,
        "game_date",
        market_logit.alias("market_logit"),
        (F.col("home_away") == "H").cast("int").alias("home"),
        (flag_fatigue("opp_days_off") - flag_fatigue("team_days_off")).alias(
            "fatigue_edge"
        ),
        (F.zeroifnull("form") - F.zeroifnull("opp_form")).alias("form_edge"),
        F.lit(1).alias("bets"),
        F.col("win_loss_res_binary").alias("wins"),
    )


def compare_candidates(
    train_df: DataFrame, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Fit each candidate on the earlier game days of ``train_df`` and validate it on the later ones."""
    days = sorted(
        row.game_date for row in train_df.select("game_date").distinct().collect()
    )
    is_validation = (
        F.col("game_date") >= days[int(len(days) * (1 - VALIDATION_SHARE))]
        if days
        else F.lit(False)
    )
    fit_jobs = [
        partial(candidate.fit, train_df.filter(~is_validation))
        for candidate in candidates
    ]
    models = run_concurrently(train_df.sparkSession, fit_jobs)
    score_exprs = (
        F.struct(
            F.lit(i).alias("candidate_no"),
            F.lit(candidate.name).alias("candidate"),
            F.lit(" ".join(candidate.features)).alias("features"),
            F.lit(candidate.ridge).alias("ridge"),
            F.count("*").alias("validation_rows"),
            log_loss(model.probability()).alias("log_loss"),
            brier_score(model.probability()).alias("brier"),
        )
        for i, (candidate, model) in enumerate(zip(candidates, models))
    )
    scores = train_df.filter(is_validation).agg(F.array(*score_exprs).alias("scores"))
    return materialize(scores.select(F.inline("scores")))


def choose_win_model(
    train_df: DataFrame, candidates: Sequence[Candidate] = CANDIDATES
) -> tuple[LinearModel, DataFrame]:
    """Refit the candidate with the lowest validation log loss on all of ``train_df``; return it with all scores."""
    scores = compare_candidates(train_df, candidates)
    # Round so that non-deterministic summation order across tasks affects neither model selection nor forecasts.
    best_idx = (
        scores.orderBy(F.round("log_loss", DECIMALS).asc_nulls_last(), "candidate_no")
        .first()
        .candidate_no
    )
    model = candidates[best_idx].fit(train_df).rounded(DECIMALS)
    return model, scores.withColumn("chosen", F.col("candidate_no") == best_idx)


def forecast_games(features: DataFrame, model: LinearModel) -> DataFrame:
    """Predict one win probability per game and team, averaging the min and max if there are several prices."""
    win_prob = clamp_probability(model.probability(), LOG_LOSS_EPSILON)
    return features.groupBy(*GAME_TEAM_KEYS).agg(
        ((F.min(win_prob) + F.max(win_prob)) / 2).alias("est")
    )
