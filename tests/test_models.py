"""Test the models against reference NumPy fits on unaggregated bets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rinkbook.jobs.analysis import tune_win_model
from rinkbook.models import bootstrap, newton, tuning, win
from rinkbook.models.glm import LinearModel
from rinkbook.models.per_team import team_win_models
from rinkbook.plans.betting.queries import rest_roi_bootstrap, scores_odds_table
from rinkbook.plans.forecasts import queries
from tests import by_hand
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    reference_sql_to_pandas,
    stored_rows,
    write_table,
)

BETS = "team_abbr string, team_days_off int, opp_days_off int, ml_odds_numeric double, win_loss_res_binary int"


def logistic(logit):
    return 1 / (1 + np.exp(-logit))


def with_intercept(*columns) -> np.ndarray:
    features = np.column_stack(columns).astype(float)
    return np.column_stack([np.ones(len(features)), features])


def fit(features, labels, poisson=False, ridge=0.0) -> np.ndarray:
    """Fit a logistic or Poisson regression using damped Newton steps, which are slow but stable."""
    beta = np.zeros(features.shape[1])
    penalty = np.diag([0.0] + [ridge] * (len(beta) - 1))
    for _ in range(200):
        mean = np.exp(features @ beta) if poisson else logistic(features @ beta)
        variance = mean if poisson else mean * (1 - mean)
        gradient = features.T @ (np.asarray(labels) - mean) - penalty @ beta
        beta += (
            np.linalg.solve((features.T * variance) @ features + penalty, gradient) / 4
        )
    return beta


def forecast(train_bets, test_bets) -> np.ndarray:
    beta = fit(with_intercept(train_bets[win.FEATURES]), train_bets.win_loss_res_binary)
    return logistic((with_intercept(test_bets[win.FEATURES]) * beta).sum(axis=1))


def backtest(bets, win_probs, edge_threshold) -> tuple:
    placed_bets = bets[win_probs - 1 / bets.ml_odds_numeric > edge_threshold]
    return (
        len(placed_bets),
        int(placed_bets.win_loss_res_binary.sum()),
        placed_bets.ml_net_ret.mean() if len(placed_bets) else None,
    )


@pytest.fixture
def bets(tables):
    return reference_sql_to_pandas("scores_odds_table", tables)


def test_win_model_coefficients_and_predictions_match_reference(spark, tables, bets):
    beta = fit(with_intercept(bets[win.FEATURES]), bets.win_loss_res_binary)
    terms = [
        (term, estimate, len(bets))
        for term, estimate in zip(["intercept", *win.FEATURES], beta)
    ]
    assert_same_rows(queries.fit_win_model(spark, tables), terms)

    scored_df = queries.score_win_model(spark, tables)
    expected = bets.assign(
        est=forecast(bets, bets), implied_prob=1 / bets.ml_odds_numeric
    )[scored_df.columns]
    assert_same_rows(scored_df, expected.itertuples(index=False))


@pytest.mark.parametrize("won", [0, 1])
def test_win_model_converges_when_a_third_of_rows_are_identical(
    spark, small_tables, won
):
    columns = ["team_abbr", *win.FEATURES, "win_loss_res_binary"]
    rows = (
        list(
            reference_sql_to_pandas("scores_odds_table", small_tables)[
                columns
            ].itertuples(index=False)
        )
        * 6
    )
    bets_df = make_df(spark, BETS, rows + [("A", 2, 2, 2.51, won)] * (len(rows) // 2))
    bets_pdf = bets_df.toPandas()
    expected = fit(with_intercept(bets_pdf[win.FEATURES]), bets_pdf.win_loss_res_binary)
    model = win.fit_win_model(win.count_outcomes(bets_df))
    assert list(model.estimates.values()) == pytest.approx(expected, abs=1e-9)


def test_win_model_converges_when_repeated_outlier_dominates_rows(spark, small_tables):
    columns = ["team_abbr", *win.FEATURES, "win_loss_res_binary"]
    rows = list(
        reference_sql_to_pandas("scores_odds_table", small_tables)[columns].itertuples(
            index=False
        )
    )
    bets_df = make_df(spark, BETS, rows + [("A", 20, 20, 1.606, 0)] * 5 * len(rows))
    bets_pdf = bets_df.toPandas()
    expected = fit(with_intercept(bets_pdf[win.FEATURES]), bets_pdf.win_loss_res_binary)
    model = win.fit_win_model(win.count_outcomes(bets_df))
    assert list(model.estimates.values()) == pytest.approx(expected, abs=1e-9)


def test_newton_backtracks_after_overshooting():
    goals = pa.table({"goals": [5000], "games": [1]})

    def compute_likelihood_terms(beta):
        return newton.likelihood_terms(goals, ["goals", "games"], beta, newton.poisson)

    with np.errstate(over="ignore", invalid="ignore"):
        assert newton.minimise(
            compute_likelihood_terms, 1, np.zeros(1)
        ) == pytest.approx(np.log(5000), abs=1e-12)


def test_fit_raises_on_non_convergence_but_allows_non_unique_optimum(
    spark, monkeypatch
):
    counts_df = win.count_outcomes(
        make_df(spark, BETS, [("A", 0, 2, 2.0, won) for won in (1, 1, 1, 0)])
    )
    assert win.score_win_model(
        counts_df, win.fit_win_model(counts_df)
    ).first().est == pytest.approx(0.75)
    monkeypatch.setattr(newton, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        win.fit_win_model(counts_df)


def test_value_bets_at_each_threshold(spark, tables, bets):
    win_probs = forecast(bets, bets)
    games, _, roi = backtest(bets, win_probs, 0.01)
    assert_same_rows(queries.value_bets(spark, tables), [(games, roi)])
    sweep = [
        (edge_pct, *backtest(bets, win_probs, edge_pct / 100)) for edge_pct in range(11)
    ]
    assert_same_rows(queries.value_threshold_sweep(spark, tables), sweep)


def test_walk_forward(spark, tables, bets):
    years = bets.game_date.map(lambda date: date.year)
    expected = []
    for year in sorted(set(years))[1:]:
        train_bets = bets[years < year]
        test_bets = bets[years == year]
        win_probs = forecast(train_bets, test_bets)
        games, _, roi = backtest(test_bets, win_probs, 0.01)
        expected.append(
            (
                year,
                len(train_bets),
                len(test_bets),
                games,
                roi,
                ((win_probs - test_bets.win_loss_res_binary) ** 2).mean(),
            )
        )
    assert_same_rows(queries.walk_forward_value_bets(spark, tables), expected)


def test_metrics_match_pairwise_reference(spark, tables, bets):
    forecasts = {"model": forecast(bets, bets), "market": 1 / bets.ml_odds_numeric}
    labels = bets.win_loss_res_binary
    expected = [
        (name, *by_hand.forecast_metrics(win_probs, labels))
        for name, win_probs in forecasts.items()
    ]
    assert_same_rows(queries.win_model_metrics(spark, tables), expected)


def test_goals_model(spark, tables, bets):
    bets = bets[bets.total_goals >= 0]
    terms = {
        "home": bets.home_away == "H",
        "team_tired": bets.team_days_off <= 1,
        "opp_tired": bets.opp_days_off <= 1,
        "implied_prob": 1 / bets.ml_odds_numeric,
        "tot_handicap": bets.tot_handicap,
    }
    beta = fit(with_intercept(*terms.values()), bets.total_goals, poisson=True)
    expected = [
        (term, estimate, len(bets))
        for term, estimate in zip(["intercept", *terms], beta)
    ]
    assert_same_rows(queries.goals_model(spark, tables), expected)


def reference_team_models(bets) -> list[tuple]:
    return [
        (
            team,
            len(team_bets),
            *fit(
                with_intercept(team_bets[win.FEATURES]),
                team_bets.win_loss_res_binary,
                ridge=1.0,
            ),
        )
        for team, team_bets in bets.groupby("team_abbr")
        if team_bets.win_loss_res_binary.nunique() == 2
    ]


def test_team_models(spark, tables, bets):
    assert_same_rows(
        queries.team_win_models(spark, tables), reference_team_models(bets)
    )


def test_team_models_handle_small_groups_and_group_exceeding_task_limit(spark):
    rows = [
        ("TWO", 1, 300, 2.0, 1),
        ("TWO", 200, 1, 2.0, 0),
        ("SAME", 1, 1, 2.0, 1),
        ("SAME", 1, 1, 2.0, 0),
    ]
    rows += [("UNBEATEN", 1, 2, 1.5, 1)] + [
        ("LARGE", n % 5, n % 3, 1.2 + n / 40, n * n % 7 % 2) for n in range(60)
    ]
    bets_df = make_df(spark, BETS, rows)
    assert_same_rows(
        team_win_models(bets_df, max_counts_per_task=10),
        reference_team_models(bets_df.toPandas()),
    )


def test_large_team_models_are_fitted_in_shared_spark_jobs(spark):
    rows = [
        (f"T{team}", n % 5, n % 3, 1.2 + n / 9, n * team % 7 % 2)
        for team in range(200)
        for n in range(12)
    ]
    bets_df = make_df(spark, BETS, rows)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    baseline_job_id = max(get_job_ids(), default=0)
    assert_same_rows(
        team_win_models(bets_df, max_counts_per_task=10),
        reference_team_models(bets_df.toPandas()),
    )
    assert max(get_job_ids()) - baseline_job_id < 150


def test_reports_preserve_shape_on_empty_input(spark):
    counts_df = win.count_outcomes(make_df(spark, BETS, []))
    model = win.fit_win_model(counts_df)
    assert_same_rows(
        model.to_table(spark),
        [(term, None, 0) for term in ["intercept", *win.FEATURES]],
    )
    assert_same_rows(win.value_bets(counts_df, model), [(0, None)])
    assert_same_rows(
        win.value_threshold_sweep(counts_df, model),
        [(edge_pct, 0, 0, None) for edge_pct in range(11)],
    )
    assert_same_rows(
        win.win_model_metrics(counts_df, model),
        [(name, 0, None, None, None) for name in ("model", "market")],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [("A", 1, 1, 2.0, 1)],
        [("A", 1, 1, 2.0, 1), ("A", 1, 1, 2.0, 0)],
        [("A", n, n * n % 5, 1.5 + n % 3, 0) for n in range(9)],
        [("A", n, n * n % 5, 1.5 + n % 3, int(n > 4)) for n in range(9)],
        [("A", n % 4, n % 4, 1.5 + n % 3, n * n % 7 % 2) for n in range(30)],
    ],
    ids=["one bet", "no variation", "no wins", "separable", "collinear"],
)
def test_fit_succeeds_without_unique_optimum(spark, rows):
    assert win.fit_win_model(
        win.count_outcomes(make_df(spark, BETS, rows))
    ).train_rows == len(rows)


def test_every_holdout_game_gets_a_forecast(spark, awkward_tables):
    bets = reference_sql_to_pandas("scores_odds_table", awkward_tables)
    holdout_keys = {
        (bet.game_id, bet.team_abbr)
        for bet in bets.itertuples()
        if bet.game_date.year >= 2021
    }
    forecasts_df = queries.tuned_win_model(spark, awkward_tables)
    assert_same_rows(
        forecasts_df.where("est > 0 AND est < 1").drop("est"), holdout_keys
    )


def test_tuned_model_is_saved_and_meets_market_log_loss_baseline(
    spark, sample_tables, tmp_path
):
    outputs = tune_win_model(
        spark, sample_tables, f"{sample_tables}/book_lines.parquet", str(tmp_path)
    )
    bets = reference_sql_to_pandas("scores_odds_table", sample_tables)
    holdout = bets[bets.game_date.map(lambda date: date.year >= 2021)]
    forecasts = outputs["forecasts"].toPandas()
    assert_same_rows(
        outputs["forecasts"].drop("est"), set(zip(holdout.game_id, holdout.team_abbr))
    )
    assert forecasts.est.between(0, 1, inclusive="neither").all()

    scored = holdout.merge(forecasts)

    def log_loss(p):
        return -np.log(np.where(scored.win_loss_res_binary == 1, p, 1 - p)).mean()

    assert (
        log_loss(scored.est)
        <= log_loss((1 / scored.ml_odds_numeric).clip(0.05, 0.95)) + 0.01
    )
    scores = outputs["validation_scores"].toPandas()
    assert list(scores.log_loss[scores.chosen]) == [scores.log_loss.min()]
    assert "market_logit" in LinearModel.from_table(outputs["model"]).estimates
    assert_same_rows(
        queries.tuned_win_model(spark, sample_tables), outputs["forecasts"], tolerance=0
    )


def test_tuning_does_not_leak_future_data(spark, small_tables, tmp_path):
    """Flipping results from a 2021 cutoff date onward changes neither the model nor forecasts through that date."""
    bets = reference_sql_to_pandas("scores_odds_table", small_tables)
    cutoff_date = sorted({date for date in bets.game_date if date.year == 2021})[10]
    scoring = stored_rows(small_tables, "team_scoring")
    for row in scoring:
        if row["game_date"] >= cutoff_date and None not in row.values():
            row["total_goals"], row["total_goals_alwd"] = (
                row["total_goals_alwd"],
                row["total_goals"],
            )
    write_table(tmp_path, "team_scoring", scoring)
    write_table(tmp_path, "team_games", stored_rows(small_tables, "team_games"))

    lines_path = f"{small_tables}/book_lines.parquet"
    form_candidates = tuning.CANDIDATES[-2:]
    original, flipped = (
        tune_win_model(
            spark,
            tables_dir,
            lines_path,
            f"{tmp_path}/model",
            candidates=form_candidates,
        )
        for tables_dir in (small_tables, str(tmp_path))
    )
    assert_same_rows(original["model"], flipped["model"])
    assert_same_rows(original["validation_scores"], flipped["validation_scores"])
    through_cutoff = F.col("game_id").isin(
        list(bets.game_id[bets.game_date <= cutoff_date])
    )
    assert_same_rows(
        original["forecasts"].where(through_cutoff),
        flipped["forecasts"].where(through_cutoff),
    )
    with pytest.raises(AssertionError):
        assert_same_rows(original["forecasts"], flipped["forecasts"])


def assert_near_true_bootstrap(intervals_df, bets):
    groups = bets.groupby(["team_days_off", "opp_days_off"]).ml_net_ret
    rng = np.random.default_rng(1)
    for row in intervals_df.collect():
        values = groups.get_group((row.team_days_off, row.opp_days_off)).to_numpy()
        low, high = np.quantile(
            rng.choice(values, (10_000, len(values))).mean(axis=1), [0.025, 0.975]
        )
        tolerance = (0.4 if len(values) >= 100 else 1.2) * values.std() / len(
            values
        ) ** 0.5 + 1e-12
        assert (
            abs(row.roi_low - low) <= tolerance
            and abs(row.roi_high - high) <= tolerance
        )
        assert values.min() <= row.roi_low <= row.roi_high <= values.max()


def test_bootstrap_approximates_reference_and_is_deterministic(spark, tables, bets):
    intervals_df = rest_roi_bootstrap(spark, tables)
    assert_same_rows(
        intervals_df.drop("roi_low", "roi_high"),
        run_reference_sql("rest_roi", tables).fetchall(),
    )
    assert_near_true_bootstrap(intervals_df, bets)
    assert_same_rows(
        bootstrap.rest_roi_bootstrap(scores_odds_table(spark, tables).repartition(3)),
        intervals_df,
    )


def test_bootstrap_handles_groups_split_into_multiple_shards(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(bootstrap, "RETURNS_PER_SHARE", 3)
    assert_near_true_bootstrap(
        rest_roi_bootstrap(spark, small_tables),
        reference_sql_to_pandas("scores_odds_table", small_tables),
    )
