"""Tests for the win model's MLlib pipeline: fitting in the JVM, persistence and serving in a later run."""

import random
import re
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from rinkbook import cli
from rinkbook.jobs.training import ModelError, load_win_model
from rinkbook.models import glm, win
from rinkbook.models.stages import NewtonRegression
from rinkbook.plans.betting.queries import scores_odds_table
from rinkbook.staging import materialize
from rinkbook.streaming.forecasts import serve_win_model
from tests.support import assert_same_rows, make_df
from tests.test_models import fit
from tests.traffic import traffic

OFFERS_SQL = """
WITH rest AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY team_abbr ORDER BY game_date, game_id) AS days
    FROM (SELECT DISTINCT game_id, game_date, team_abbr FROM '{0}/team_games.parquet')
)
SELECT DISTINCT game_id, game_date, team_abbr, opp_abbr, close_ml, days, opp_days
FROM '{0}/team_games.parquet' JOIN '{0}/book_lines.parquet' USING (team_abbr, game_date)
JOIN rest USING (game_id, game_date, team_abbr)
LEFT JOIN rest AS other (game_id, game_date, opp_abbr, opp_days) USING (game_id, game_date, opp_abbr)
WHERE isfinite(close_ml)
"""


@pytest.fixture(scope="module")
def bets(spark, small_tables):
    return materialize(scores_odds_table(spark, small_tables))


@pytest.fixture(scope="module")
def saved(spark, sample_tables, tmp_path_factory) -> Path:
    model_dir = tmp_path_factory.mktemp("model")
    inputs = {"archive": "raw_tables", "sheets": "odds_rows", "aliases": "team_aliases"}
    options = (
        f"--{option}={sample_tables}/{name}.parquet" for option, name in inputs.items()
    )
    cli.main(["train", *options, f"--model={model_dir}"])
    return model_dir


def test_pipeline_matches_win_model_and_fits_without_python_udfs(
    spark, bets, monkeypatch
):
    with traffic(spark) as metrics:
        model = win.win_pipeline().fit(bets)
    assert metrics.steps and not any(
        re.search("Python|Arrow|Pandas", step) for step in metrics.steps
    )

    monkeypatch.setattr(glm, "GROUPS_PER_TASK", 50)
    reference_model = win.fit_win_model(win.count_outcomes(bets).repartition(5))
    assert win.extract_linear_model(model).estimates == pytest.approx(
        reference_model.estimates, abs=1e-10
    )
    value_summary = (
        model.transform(bets).where("is_value").agg(F.count("*"), F.avg("ml_net_ret"))
    )
    assert_same_rows(
        value_summary, win.value_bets(win.count_outcomes(bets), reference_model)
    )


def test_estimator_matches_mllib_and_supports_hyperparameter_tuning(bets):
    feature_cols = ["ml_odds_numeric", "puck_difference"]
    estimator = NewtonRegression(
        inputCols=feature_cols, labelCol="total_goals", family="poisson"
    )
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(bets)
    mllib_model = GeneralizedLinearRegression(
        family="poisson", labelCol="total_goals"
    ).fit(features_df)

    grid = ParamGridBuilder().addGrid(estimator.regParam, [100.0, 0.0]).build()
    evaluator = RegressionEvaluator(labelCol="total_goals")
    tuned = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(bets)
    estimates = list(tuned.bestModel.linear_model().estimates.values())
    assert tuned.bestModel.getRegParam() == 0
    assert estimates == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )


def test_missing_training_data_or_features_yield_no_forecast_or_value_bet(spark, bets):
    offers = [(None, 1, 5000.0), (1, 1, float("nan")), (1, 1, 5000.0)]
    offers = make_df(
        spark, "team_days_off int, opp_days_off int, ml_odds_amer double", offers
    )
    predictions = win.win_pipeline().fit(bets.limit(0)).transform(offers)
    assert_same_rows(predictions.select("est", "is_value"), [(None, False)] * 3)


def test_missing_or_incomplete_model_raises_model_error(spark, saved, tmp_path):
    with pytest.raises(ModelError, match="no training"):
        load_win_model(spark, str(tmp_path))
    for i, omitted_pattern in enumerate(["_READY", "pipeline", "1_*", "part-*"]):
        incomplete_dir = shutil.copytree(
            saved, tmp_path / str(i), ignore=shutil.ignore_patterns(omitted_pattern)
        )
        with pytest.raises(ModelError):
            serve_win_model(
                spark, str(incomplete_dir), "unread", "unread", f"{tmp_path}/out"
            )
