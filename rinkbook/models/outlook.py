"""Season projections as of 1 January: expected wins and the probability of finishing first.

Remaining games are run through a Monte Carlo simulation. Each pair of teams has its own random seed, derived
only from the season and the two team codes, so results do not depend on partitioning. Small circuits are
simulated and ranked in a single task; large ones are simulated across many tasks and ranked by Spark.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.models import elo
from rinkbook.operators.circuits import schedule_components
from rinkbook.operators.results import team_results
from rinkbook.operators.skew import apply_to_groups, join_summary
from rinkbook.operators.tables import union_fill
from rinkbook.schemas import DOUBLE, INT, TEXT, struct
from rinkbook.staging import materialize, run_concurrently

# Enough trials to keep the standard error of each probability at or below 0.005.
TRIALS = 10_000
# A task holds the trials for every team in a circuit in memory; this limit caps them at 80 MB.
MAX_ROWS_PER_TASK = 2000

TEAM_SEASON_KEYS = ["season_year", "team_abbr"]
SEASON_CIRCUIT_KEYS = ["season_year", "circuit"]
FIRST_PLACE_SCHEMA = struct(season_year=INT, team_abbr=TEXT, first_prob=DOUBLE)


def _compute_year_start_ratings(results: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return each team's ``elo`` at the start of each year in which it plays or ends a season."""
    rating_changes = elo.compute_rating_changes(results).withColumn(
        "season_year", F.year("game_date")
    )
    by_team_year = union_fill(
        rating_changes, team_games.select(*TEAM_SEASON_KEYS)
    ).groupBy(*TEAM_SEASON_KEYS)
    prior_years = (
        Window.partitionBy("team_abbr")
        .orderBy("season_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rating = elo.INITIAL_RATING + F.zeroifnull(F.sum("gain").over(prior_years))
    return by_team_year.agg(F.sum("gain").alias("gain")).select(
        *TEAM_SEASON_KEYS, rating.alias("elo")
    )


def _label_season_circuits(team_games: DataFrame) -> DataFrame:
    """Return each team's circuit per season. Team codes are prefixed with the season to keep seasons separate."""

    def strip_season_prefix(col_name: str) -> Column:
        return F.split(col_name, " ", 2)[1].alias(col_name)

    team_cols = ("team_abbr", "opp_abbr")
    prefixed = team_games.withColumns(
        {col_name: F.concat_ws(" ", "season_year", col_name) for col_name in team_cols}
    )
    season = F.substring_index("team_abbr", " ", 1).cast("int").alias("season_year")
    return schedule_components(prefixed).select(
        season, strip_season_prefix("team_abbr"), strip_season_prefix("circuit")
    )


def _build_simulation_inputs(team_games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return a row of ``wins`` to date per team, plus a row of remaining ``games`` and win ``chance`` per opponent."""
    is_remaining = F.year("game_date") == F.col("season_year")
    grouped = team_games.groupBy(
        *TEAM_SEASON_KEYS, F.when(is_remaining, F.col("opp_abbr")).alias("opp_abbr")
    ).agg(
        F.count_if(~is_remaining & (F.col("margin") > 0)).alias("wins"),
        F.count_if(is_remaining).alias("games"),
    )
    opp_ratings = ratings.toDF("season_year", "opp_abbr", "opp_elo")
    rated = grouped.join(opp_ratings, ["season_year", "opp_abbr"], "left").join(
        ratings, TEAM_SEASON_KEYS
    )
    team_elo = F.col("elo")
    opp_elo = F.col("opp_elo")
    sorts_first = F.col("team_abbr") < F.col("opp_abbr")
    # Both teams sample wins for the team whose code sorts first. Rounding stops summation order affecting the samples.
    prob = F.round(
        F.when(sorts_first, elo.expected_score(team_elo, opp_elo)).otherwise(
            elo.expected_score(opp_elo, team_elo)
        ),
        6,
    )
    seed = F.xxhash64("season_year", F.sort_array(F.array("team_abbr", "opp_abbr")))
    sampling_cols = {
        "leads": sorts_first,
        "drawn_chance": prob,
        "seed": F.shiftrightunsigned(seed, 1),
    }
    return rated.withColumns(
        {"chance": elo.expected_score(team_elo, opp_elo), **sampling_cols}
    ).drop("elo", "opp_elo")


def _simulate_final_wins(
    prospects: pa.Table | pa.RecordBatch, trials: int
) -> Iterator[tuple]:
    """Yield ``(season, circuit, team, wins per trial)`` in key order, counting only the rows in ``prospects``."""
    keys = [*SEASON_CIRCUIT_KEYS, "team_abbr"]
    for team_key, rows in groupby(
        sorted(prospects.to_pylist(), key=itemgetter(*keys)), itemgetter(*keys)
    ):
        wins = np.zeros(trials, np.int32)
        for row in rows:
            wins += row["wins"]
            if row["games"]:
                sampled_wins = np.random.default_rng(row["seed"]).binomial(
                    row["games"], row["drawn_chance"], trials
                )
                wins += sampled_wins if row["leads"] else row["games"] - sampled_wins
        yield *team_key, wins


def _rank_local(prospects: pa.Table, trials: int) -> pa.Table:
    records = []
    for _, circuit_rows in groupby(
        _simulate_final_wins(prospects, trials), itemgetter(0, 1)
    ):
        seasons, _, teams, wins = zip(*circuit_rows)
        is_first = np.equal(wins, np.max(wins, axis=0))
        records += zip(seasons, teams, is_first @ (1 / is_first.sum(axis=0)) / trials)
    seasons, teams, first_probs = zip(*records)
    return pa.table(
        [pa.array(seasons, pa.int32()), teams, first_probs], FIRST_PLACE_SCHEMA.names
    )


def _rank_distributed(prospects: DataFrame, trials: int) -> DataFrame:
    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for season, circuit, team, wins in _simulate_final_wins(batch, trials):
                columns = [pa.array([season], pa.int32()), [circuit], [team], [wins]]
                yield pa.record_batch(
                    columns, [*SEASON_CIRCUIT_KEYS, "team_abbr", "wins"]
                )

    num_partitions = prospects.count() // MAX_ROWS_PER_TASK + 1
    partitioned = prospects.repartitionByRange(
        num_partitions, *TEAM_SEASON_KEYS, "seed"
    )
    simulated = partitioned.mapInArrow(
        simulate, "season_year int, circuit string, team_abbr string, wins array<int>"
    )
    trial_keys = [*SEASON_CIRCUIT_KEYS, "trial"]
    partial_wins = simulated.select(
        *SEASON_CIRCUIT_KEYS, "team_abbr", F.posexplode("wins").alias("trial", "wins")
    )
    final_wins = materialize(
        partial_wins.groupBy(*trial_keys, "team_abbr").agg(F.sum("wins").alias("wins"))
    )
    counts_by_trial = (
        final_wins.groupBy(*trial_keys, "wins").count().groupBy(*trial_keys)
    )
    max_wins = counts_by_trial.agg(
        F.max("wins").alias("wins"), F.max_by("count", "wins").alias("tied")
    )
    first_places = join_summary(final_wins, max_wins, [*trial_keys, "wins"]).groupBy(
        *TEAM_SEASON_KEYS
    )
    return first_places.agg((F.sum(1 / F.col("tied")) / trials).alias("first_prob"))


def season_outlook(
    results: DataFrame, trials: int = TRIALS, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the circuit, wins before 1 January and end-of-season projections for each team and season.

    Elo ratings are frozen at the start of 1 January, so results of the remaining games do not leak in.
    ``first_prob`` is the fraction of trials in which the team has the most wins in its circuit, with ties
    split equally. ``results`` is read several times.
    """
    team_games = team_results(results)
    jobs = [
        lambda: materialize(_compute_year_start_ratings(results, team_games)),
        lambda: _label_season_circuits(team_games),
    ]
    ratings, circuits = run_concurrently(results.sparkSession, jobs)
    inputs = materialize(
        _build_simulation_inputs(team_games, ratings).join(circuits, TEAM_SEASON_KEYS)
    )

    def rank_local(table: pa.Table) -> pa.Table:
        return _rank_local(table, trials)

    rank_distributed = partial(_rank_distributed, trials=trials)
    first_probs = apply_to_groups(
        inputs,
        SEASON_CIRCUIT_KEYS,
        FIRST_PLACE_SCHEMA,
        rank_local,
        rank_distributed,
        max_rows_per_task,
    )
    expected_wins = F.sum(
        F.col("wins") + F.zeroifnull(F.col("games") * F.col("chance"))
    )
    teams = inputs.groupBy(*TEAM_SEASON_KEYS, "circuit").agg(
        F.sum("wins").alias("wins"),
        F.sum("games").alias("open_games"),
        expected_wins.alias("expected_wins"),
    )
    return teams.join(first_probs, TEAM_SEASON_KEYS, "left").fillna({"first_prob": 0.0})
