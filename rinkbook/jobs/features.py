"""Build the training table of pre-game features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.jobs.boxscores import RowCountError
from rinkbook.models.elo import elo_ratings
from rinkbook.operators.features import pregame_features
from rinkbook.operators.lines import closing_prices
from rinkbook.operators.markets import bookmaker_margin
from rinkbook.operators.rest import rest_days
from rinkbook.operators.results import game_results, team_form
from rinkbook.sources.catalog import read_table, save_tables
from rinkbook.sources.releases import new_release
from rinkbook.staging import run_concurrently, staged


def build_feature_table(
    spark: SparkSession, tables_folder: str, output: str
) -> DataFrame:
    """Write point-in-time pre-game features for each team and game to ``features.parquet``, and return them.

    If any game does not have exactly two rows, the job fails and the previous release stays current.
    """
    scoring, lines, goalies = (
        read_table(spark, tables_folder, name)
        for name in ("team_scoring", "book_lines", "goalie_games")
    )
    with staged(game_results(scoring)) as results, new_release(
        spark, output
    ) as release_dir:
        team_features = run_concurrently(
            spark,
            [
                lambda: rest_days(scoring),
                lambda: team_form(results),
                lambda: elo_ratings(results),
            ],
        )
        margins = bookmaker_margin(results, closing_prices(lines))
        features = pregame_features(results, *team_features, margins, goalies)
        saved = save_tables(spark, {"features": features}, release_dir)["features"]

        row_counts = results.join(saved.groupBy("game_id").count(), "game_id", "full")
        if (
            invalid_game := row_counts.filter(~F.col("count").eqNullSafe(2))
            .select("game_id")
            .first()
        ):
            raise RowCountError(
                f"game {invalid_game.game_id} does not have two feature rows"
            )
    return saved
