"""Evaluation metrics for win forecasts, computed from pre-aggregated ``bets`` and ``wins`` counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.odds import clamp_probability
from rinkbook.operators.sequences import add_global_row_index
from rinkbook.operators.tables import create_label_table

LOG_LOSS_EPSILON = 1e-6


def _mean_loss(loss_if_won: Column, loss_if_lost: Column) -> Column:
    return F.sum(
        F.col("wins") * loss_if_won + (F.col("bets") - F.col("wins")) * loss_if_lost
    ) / F.sum("bets")


def brier_score(forecast: Column) -> Column:
    """Compute a forecast's mean squared error as an aggregate over ``bets`` and ``wins`` counts."""
    return _mean_loss((1 - forecast) ** 2, forecast**2)


def log_loss(forecast: Column) -> Column:
    """Compute a forecast's mean negative log-likelihood as an aggregate over ``bets`` and ``wins`` counts."""
    clamped = clamp_probability(forecast, LOG_LOSS_EPSILON)
    return _mean_loss(-F.log(clamped), -F.log(1 - clamped))


def forecast_metrics(counts: DataFrame, forecasters: Mapping[str, str]) -> DataFrame:
    """Compute the Brier score, log loss and exact ROC AUC for each named forecast column.

    AUC is computed from ranks rather than pairwise comparisons: each win counts 1 for every loss with a
    lower forecast and 0.5 for every loss with a tied forecast.
    """
    forecasts = [F.col(column).alias(name) for name, column in forecasters.items()]
    counts_by_prob = (
        counts.unpivot(["bets", "wins"], forecasts, "forecaster", "p")
        .groupBy("forecaster", "p")
        .agg(F.sum("bets").alias("bets"), F.sum("wins").alias("wins"))
    )
    losses = (F.col("bets") - F.col("wins")).cast("double")
    ranked = (
        add_global_row_index(counts_by_prob, ["forecaster"], ["p"])
        .with_running_sum("losses_so_far", losses)
        .rows
    )
    concordant_pairs = F.sum(F.col("wins") * (F.col("losses_so_far") - losses / 2))
    metrics = ranked.groupBy("forecaster").agg(
        F.sum("bets").alias("bets"),
        brier_score(F.col("p")).alias("brier"),
        log_loss(F.col("p")).alias("log_loss"),
        F.try_divide(concordant_pairs, F.sum("wins") * F.sum(losses)).alias("auc"),
    )
    forecaster_names = create_label_table(
        counts.sparkSession, "forecaster", list(forecasters)
    )
    return forecaster_names.join(metrics, "forecaster", "left").fillna({"bets": 0})
