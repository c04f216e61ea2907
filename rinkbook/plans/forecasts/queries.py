"""Queries for win and goal models, their forecasts, and betting backtests."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook.jobs.analysis import tune_win_model
from rinkbook.jobs.training import train_win_model
from rinkbook.models import elo, goals, per_team, win
from rinkbook.models.glm import LinearModel
from rinkbook.operators.markets import bookmaker_margin
from rinkbook.plans.betting.queries import scores_odds_table
from rinkbook.plans.lines.queries import closing_prices
from rinkbook.plans.teams.queries import game_results
from rinkbook.sources.catalog import table_path
from rinkbook.staging import materialize, scratch_folder
from rinkbook.streaming import forecasts


def _count_outcomes_and_fit_model(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, LinearModel]:
    counts = win.count_outcomes(scores_odds_table(spark, folder))
    return counts, win.fit_win_model(counts)


def fit_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the win model on both teams' rest days and the moneyline price, and return its coefficients."""
    _, model = _count_outcomes_and_fit_model(spark, folder)
    return model.to_table(spark)


def score_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bet with its predicted and market-implied win probabilities."""
    columns = ["game_id", "team_abbr", *win.FEATURES, "win_loss_res_binary"]
    bets = materialize(scores_odds_table(spark, folder).select(*columns))
    return win.score_win_model(bets, win.fit_win_model(win.count_outcomes(bets)))


def value_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Run an in-sample backtest of bets whose predicted win probability exceeds the implied probability."""
    return win.value_bets(*_count_outcomes_and_fit_model(spark, folder))


def value_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and return of value bets at each minimum edge threshold."""
    return win.value_threshold_sweep(*_count_outcomes_and_fit_model(spark, folder))


def win_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the win model's predictions against the market-implied baseline."""
    return win.win_model_metrics(*_count_outcomes_and_fit_model(spark, folder))


def walk_forward_value_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Run an out-of-sample backtest of value bets, refitting the model each year on the preceding years."""
    return win.walk_forward_value_bets(scores_odds_table(spark, folder))


def team_win_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one win model per team to identify the teams most sensitive to rest or price."""
    return per_team.team_win_models(scores_odds_table(spark, folder))


def goals_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the team goals model on home/away, fatigue and market prices, and return its coefficients."""
    return goals.fit_goals_model(scores_odds_table(spark, folder)).to_table(spark)


def price_goal_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goals model's probabilities for every quoted puck line and total."""
    bets = materialize(scores_odds_table(spark, folder))
    return goals.price_goal_markets(bets, goals.fit_goals_model(bets))


def serve_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a win model from the archive, then load it to score the stream of incoming lines."""
    model_folder = scratch_folder(spark)
    output_folder = scratch_folder(spark)
    training_paths = (
        table_path(folder, name) for name in ("raw_tables", "odds_rows", "team_aliases")
    )
    train_win_model(spark, *training_paths, model_folder)
    input_paths = table_path(folder, "team_games"), table_path(folder, "book_lines")
    return forecasts.serve_win_model(
        spark, model_folder, *input_paths, output_folder
    ).result()


def tuned_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast games from 2021 onward using the best candidate model trained on earlier years."""
    return tune_win_model(
        spark, folder, table_path(folder, "book_lines"), scratch_folder(spark)
    )["forecasts"]


def elo_against_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compare Elo ratings and market prices as predictors of home wins."""
    results = materialize(game_results(spark, folder))
    return elo.elo_against_market(
        results, bookmaker_margin(results, closing_prices(spark, folder))
    )
