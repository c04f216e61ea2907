"""Running Elo ratings.

Within a date range, a rating depends only on earlier games in the team's connected component (``circuit``).
Components are therefore processed in parallel, each within one task. Oversized components are split into
two date ranges and recomputed in each, which separates leagues that met only once. The base case is a single
day, which needs no sequential updates and can be any size. Ratings carry over between ranges in a DataFrame.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.functions.hockey import win_points
from rinkbook.models.metrics import forecast_metrics
from rinkbook.operators.graph import temporary_components
from rinkbook.operators.skew import apply_in_batches, join_summary
from rinkbook.staging import relay, scratch_folder, staged

INITIAL_RATING = 1500.0
K_FACTOR = 20
# A lead of this many points makes a team ten times as likely to win as to lose.
SCALE = 400
MAX_GAMES_PER_TASK = 100_000


def expected_score(team_elo, opponent_elo):
    """Return a team's expected score, with no home advantage. Accepts numbers or columns."""
    return 1 / (1 + 10 ** ((opponent_elo - team_elo) / SCALE))


def _home_result() -> Column:
    return win_points(F.col("home_goals").cast("long") - F.col("away_goals"))


def _compute_pregame_ratings(games: pa.Table) -> pa.Table:
    """Replay complete components from their starting ratings to get the ratings on each game's day."""
    games = games.sort_by([("game_date", "ascending"), ("game_id", "ascending")])
    input_cols = (
        "game_date",
        "home_team",
        "away_team",
        "home_elo",
        "away_elo",
        "result",
    )
    ratings, home_elos, away_elos = {}, [], []
    for _, day_games in groupby(
        zip(*(games[name].to_pylist() for name in input_cols)), itemgetter(0)
    ):
        gains = []
        for _, home, away, home_start, away_start, result in day_games:
            home_elos.append(ratings.setdefault(home, home_start))
            away_elos.append(ratings.setdefault(away, away_start))
            gains.append(
                (
                    home,
                    away,
                    K_FACTOR * (result - expected_score(ratings[home], ratings[away])),
                )
            )
        for home, away, gain in gains:
            ratings[home] += gain
            ratings[away] -= gain
    columns = dict(zip(games.column_names, games.columns))
    return pa.table(columns | {"home_elo": home_elos, "away_elo": away_elos})


def split_into_batches(
    games: DataFrame, max_games: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield batches of games with their row counts, keeping each team's games in date order across batches.

    Within a batch, each component (``circuit``) has at most ``max_games`` games and is independent of the
    others. A batch is only readable until the next one is requested.
    """
    total, first_day, last_day = games.agg(
        F.count("*"), F.min("game_date"), F.max("game_date")
    ).first()
    if first_day == last_day:
        yield games.withColumn("circuit", F.col("game_id")), total
        return
    with temporary_components(games, "home_team", "away_team") as components:
        labelled = games.join(components.toDF("home_team", "circuit"), "home_team")
        size_flags = labelled.groupBy("circuit").agg(
            (F.count("*") <= max_games).alias("fits")
        )
        with staged(join_summary(labelled, size_flags, ["circuit"])) as games:
            yield from _split_batches_recursively(games, max_games)


def _split_batches_recursively(
    games: DataFrame, max_games: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the components that fit in a task, then bisect the rest by date and batch each half."""
    oversized_date = F.when(~F.col("fits"), F.col("game_date"))
    batch_size, first_day, last_day = games.agg(
        F.count_if("fits"), F.min(oversized_date), F.max(oversized_date)
    ).first()
    if batch_size:
        yield games.filter("fits").drop("fits"), batch_size
    if first_day:
        oversized = games.filter(~F.col("fits")).drop("fits", "circuit")
        in_first_half = F.col("game_date") <= first_day + (last_day - first_day) // 2
        yield from split_into_batches(oversized.filter(in_first_half), max_games)
        if first_day < last_day:
            yield from split_into_batches(oversized.filter(~in_first_half), max_games)


def _with_ratings(games: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Add home and away ratings, given the cumulative rating change (``points``) of each ``team``."""
    for side in ("home", "away"):
        games = games.join(
            net_changes.toDF(f"{side}_team", "points"), f"{side}_team", "left"
        )
        games = games.withColumn(
            f"{side}_elo", INITIAL_RATING + F.zeroifnull("points")
        ).drop("points")
    return games


def _accumulate_rating_changes(net_changes: DataFrame, rated: DataFrame) -> DataFrame:
    gain = K_FACTOR * (
        F.col("result") - expected_score(F.col("home_elo"), F.col("away_elo"))
    )
    changes = net_changes.union(rated.select("home_team", gain)).union(
        rated.select("away_team", -gain)
    )
    return changes.groupBy("team").agg(F.sum("points").alias("points"))


def elo_ratings(
    results: DataFrame, max_games_per_task: int = MAX_GAMES_PER_TASK
) -> DataFrame:
    """Compute both teams' start-of-day ratings and the implied home win probability for each game.

    Ratings are updated at the end of each day, so games on the same day don't affect each other.
    """
    spark = results.sparkSession
    output_dir = scratch_folder(results.sparkSession)
    inputs = results.select(
        "game_id", "game_date", "home_team", "away_team", _home_result().alias("result")
    )
    net_changes = spark.createDataFrame([], "team string, points double").limit(0)
    rated = None
    with staged(inputs) as games, relay() as checkpoint:
        for batch_id, (batch, size) in enumerate(
            split_into_batches(games, max_games_per_task)
        ):
            if rated is not None:
                net_changes = checkpoint(_accumulate_rating_changes(net_changes, rated))
            batch = _with_ratings(batch, net_changes)
            schema, path = batch.schema.toNullable(), f"{output_dir}/part={batch_id}"
            apply_in_batches(
                batch, ["circuit"], size, _compute_pregame_ratings, schema
            ).write.parquet(path)
            rated = spark.read.schema(schema).parquet(path)
    rated = spark.read.schema(schema).parquet(output_dir)
    return rated.select(
        "game_id",
        "game_date",
        "home_team",
        "away_team",
        "home_elo",
        "away_elo",
        expected_score(F.col("home_elo"), F.col("away_elo")).alias("home_prob"),
    )


def compute_rating_changes(results: DataFrame) -> DataFrame:
    """Compute the signed rating change (``gain``) per game and team, applied at the end of the game's day."""
    rated = results.join(elo_ratings(results).select("game_id", "home_prob"), "game_id")
    gain = K_FACTOR * (_home_result() - F.col("home_prob"))
    team_gains = F.stack(F.lit(2), "home_team", gain, "away_team", -gain).alias(
        "team_abbr", "gain"
    )
    return rated.select("game_date", team_gains)


def elo_against_market(results: DataFrame, margins: DataFrame) -> DataFrame:
    """Compare Elo with the market's margin-free probability as home win forecasts for games with odds."""
    home_won = (F.col("home_goals") > F.col("away_goals")).cast("int")
    games = (
        results.select("game_id", F.lit(1).alias("bets"), home_won.alias("wins"))
        .join(margins.select("game_id", "home_fair_prob"), "game_id")
        .join(elo_ratings(results).select("game_id", "home_prob"), "game_id")
    )
    metrics = forecast_metrics(games, {"elo": "home_prob", "market": "home_fair_prob"})
    return metrics.withColumnRenamed("bets", "games")
