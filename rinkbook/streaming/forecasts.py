"""Run streaming inference on incoming betting lines to flag value bets before games are played."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from rinkbook import schemas
from rinkbook.jobs.merge import overwrite_table
from rinkbook.jobs.training import load_win_model
from rinkbook.operators.bets import moneyline_prices, add_schedule_rest
from rinkbook.operators.rest import TEAM_DAY_KEYS
from rinkbook.sources.catalog import read_path
from rinkbook.sources.partitioned import PartitionedTable, by_month
from rinkbook.staging import scratch_folder, staged
from rinkbook.streaming.landing import (
    StreamingTable,
    TriggerConfig,
    feed,
    read_parquet_stream,
)

OFFER_COLUMNS = [*schemas.TEAM_GAMES.names, "close_ml"]
FORECASTS = StructType(
    [
        *schemas.TEAM_GAMES,
        *schemas.struct(
            close_ml=schemas.DOUBLE, team_days_off=schemas.INT, opp_days_off=schemas.INT
        ),
        *schemas.struct(est=schemas.DOUBLE, is_value=BooleanType()),
    ]
)


def serve_win_model(
    spark: SparkSession,
    model_folder: str,
    games_path: str,
    lines_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Append the saved model's forecast for every new closing moneyline on a scheduled game.

    Rest days are derived from the schedule, so game results are not needed. Prices that already have a forecast
    are skipped, even after a restart or a model update. Each micro-batch reads only the matching month
    partitions of the schedule and forecast tables.
    """
    model = load_win_model(spark, model_folder)
    games = read_path(spark, games_path, schemas.TEAM_GAMES).distinct()
    schedule = overwrite_table(add_schedule_rest(games), scratch_folder(spark))
    forecasts = PartitionedTable(spark, output, FORECASTS, by_month("game_date"))

    def forecast_batch(batch: DataFrame) -> None:
        with staged(batch.distinct()) as prices:
            offers = schedule.beside(prices).join(prices, TEAM_DAY_KEYS)
            with staged(
                model.transform(offers.withColumn("ml_odds_amer", F.col("close_ml")))
            ) as predictions:
                forecasts.append_unseen(predictions, OFFER_COLUMNS)

    lines = read_parquet_stream(spark, lines_path, schemas.BOOK_LINES, pace)
    return feed(forecasts, moneyline_prices(lines), forecast_batch, pace)
