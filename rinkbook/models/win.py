"""Win probability model based on both teams' rest days and the odds, with value-bet backtests.

Settled bets are pre-aggregated once by :func:`count_outcomes`. Training, backtests and metrics all use those
counts, so the fact table is scanned only once regardless of the number of iterations or thresholds.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.odds import has_edge, implied_probability
from rinkbook.models.glm import LinearModel, binomial, fit_glm
from rinkbook.models.metrics import brier_score, forecast_metrics
from rinkbook.models.stages import DecimalOdds, NewtonRegression, ValueFlag
from rinkbook.staging import materialize, run_concurrently

FEATURES = ["team_days_off", "opp_days_off", "ml_odds_numeric"]
# A value bet is one whose predicted probability exceeds the implied probability by more than this threshold.
MIN_EDGE = 0.01


def count_outcomes(bets: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count ``bets`` and ``wins`` for each combination of feature values and materialize the result."""
    counts = bets.groupBy(*group_cols, *FEATURES).agg(
        F.count("*").alias("bets"), F.sum("win_loss_res_binary").alias("wins")
    )
    return materialize(counts)


def fit_win_model(counts: DataFrame) -> LinearModel:
    """Fit an unregularized logistic regression on the output of :func:`count_outcomes`."""
    return fit_glm(counts, FEATURES, total="wins", size="bets", family=binomial)


def score_win_model(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add the predicted (``est``) and implied (``implied_prob``) win probabilities to bets or outcome counts."""
    return df.withColumns(
        {
            "est": model.probability(),
            "implied_prob": implied_probability(F.col("ml_odds_numeric")),
        }
    )


def win_pipeline(min_edge: float = MIN_EDGE) -> Pipeline:
    """Build the win model as an MLlib pipeline that can be fitted on settled bets and saved.

    The fitted pipeline needs only both teams' rest days and ``ml_odds_amer``, and adds ``est`` and ``is_value``.
    """
    stages = [
        DecimalOdds(inputCol="ml_odds_amer", outputCol="ml_odds_numeric"),
        NewtonRegression(
            inputCols=FEATURES, labelCol="win_loss_res_binary", predictionCol="est"
        ),
        ValueFlag(
            inputCol="ml_odds_numeric",
            predictionCol="est",
            outputCol="is_value",
            minEdge=min_edge,
        ),
    ]
    return Pipeline(stages=stages)


def extract_linear_model(model: PipelineModel) -> LinearModel:
    """Extract the regression model from a fitted :func:`win_pipeline`."""
    _, regression, _ = model.stages
    return regression.linear_model()


def _backtest_aggregates(min_edge: float) -> list[Column]:
    """Build aggregate expressions for the count, wins and ROI of value bets in scored outcome counts."""
    is_value_bet = has_edge(F.col("est"), F.col("ml_odds_numeric"), min_edge)
    stakes = F.when(is_value_bet, F.col("bets"))
    wins = F.when(is_value_bet, F.col("wins"))
    return [
        F.zeroifnull(F.sum(stakes)).alias("games"),
        F.zeroifnull(F.sum(wins)).alias("wins"),
        (F.sum(wins * F.col("ml_odds_numeric") - stakes) / F.sum(stakes)).alias("roi"),
    ]


def value_bets(
    counts: DataFrame, model: LinearModel, min_edge: float = MIN_EDGE
) -> DataFrame:
    """Return the count and ROI of bets whose predicted edge exceeds ``min_edge``.

    If the model was fitted on the same counts, the result is in-sample and optimistically biased.
    """
    return (
        score_win_model(counts, model).agg(*_backtest_aggregates(min_edge)).drop("wins")
    )


def value_threshold_sweep(
    counts: DataFrame, model: LinearModel, edges_pct: Sequence[int] = range(11)
) -> DataFrame:
    """Return the count, wins and ROI of value bets at each edge threshold, given in percentage points."""
    results = (
        F.struct(F.lit(edge).alias("edge_pct"), *_backtest_aggregates(edge / 100))
        for edge in edges_pct
    )
    return (
        score_win_model(counts, model)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


def walk_forward_value_bets(bets: DataFrame, min_edge: float = MIN_EDGE) -> DataFrame:
    """Backtest each calendar year out of sample, using a model trained on all earlier years."""
    year = F.col("test_year")
    counts = count_outcomes(bets, F.year("game_date").alias("test_year"))
    test_years = sorted(
        row.test_year for row in counts.select(year).distinct().collect()
    )[1:]
    fit_tasks = [
        partial(fit_win_model, counts.filter(year < test_year))
        for test_year in test_years
    ]

    forecast = F.lit(None).cast("struct<train_rows: bigint, est: double>")
    for test_year, model in zip(
        test_years, run_concurrently(bets.sparkSession, fit_tasks)
    ):
        year_forecast = F.struct(
            F.lit(model.train_rows).alias("train_rows"),
            model.probability().alias("est"),
        )
        forecast = F.when(year == test_year, year_forecast).otherwise(forecast)
    return (
        counts.select(
            "*",
            forecast["train_rows"].alias("train_rows"),
            forecast["est"].alias("est"),
        )
        .filter(F.col("train_rows").isNotNull())
        .groupBy(year, "train_rows")
        .agg(
            F.sum("bets").alias("test_rows"),
            *_backtest_aggregates(min_edge),
            brier_score(F.col("est")).alias("brier")
        )
        .drop("wins")
    )


def win_model_metrics(counts: DataFrame, model: LinearModel) -> DataFrame:
    """Compare forecast metrics for the model and the market-implied probabilities on the outcome counts."""
    return forecast_metrics(
        score_win_model(counts, model), {"model": "est", "market": "implied_prob"}
    )
