"""Point-in-time pregame features for model training, with one row per game and team."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rinkbook.functions.hockey import save_pct
from rinkbook.operators.bets import GAME_TEAM_KEYS
from rinkbook.operators.goalies import real_goalies
from rinkbook.operators.rest import SCHEDULE_ENTRY_KEYS, TEAM_DAY_KEYS
from rinkbook.operators.skew import Transform, join_summary, split_by_key_size
from rinkbook.operators.tables import is_complete, union_fill
from rinkbook.staging import materialize

PLAYER_DAY_KEYS = ["player", "game_date"]


def _prior_days_window(*keys: str) -> WindowSpec:
    """Return a window over all earlier dates. Assumes one row per key and date."""
    return (
        Window.partitionBy(*keys)
        .orderBy("game_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_goalie_history_features(
    games: DataFrame,
    spells: DataFrame,
    key: str,
    row_transform: Transform,
    daily_transform: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Add features to games from earlier goalie spells with the same ``key``; null where the key is null.

    ``row_transform`` receives the union of games and spells, with a null ``spell`` on game rows, and
    needs a single shuffle. Hot keys too large for one window partition use ``daily_transform`` instead.
    """
    shared_cols = [key, "game_date", "game_id"]
    spell = F.struct(
        *(name for name in spells.columns if name not in shared_cols)
    ).alias("spell")
    rows = union_fill(games, spells.select(*shared_cols, spell)).filter(
        F.isnotnull(key)
    )

    def transform_hot_keys(rows: DataFrame) -> DataFrame:
        is_game = F.isnull("spell")
        return daily_transform(
            rows.filter(is_game).drop("spell"),
            rows.filter(~is_game).select(*shared_cols, "spell.*"),
        )

    return union_fill(
        split_by_key_size(rows, key, ordinary=row_transform, hot=transform_hot_keys),
        games.filter(F.isnull(key)),
    )


def _last_goalies_by_row(rows: DataFrame) -> DataFrame:
    """Find each team's previous goalie using a row-level window.

    Within a date, games sort before spells, and the top-ranked spell sorts last.
    """
    sort_cols = {
        "in_goal": F.isnotnull("spell"),
        "shots": F.col("spell.sa"),
        "name": F.col("spell.player"),
    }
    order = "game_date", "in_goal", "shots", F.desc("name"), F.desc("game_id")
    prior_window = (
        Window.partitionBy("team_abbr")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = F.last(
        F.when(F.col("in_goal"), F.struct("game_id", "name")), ignorenulls=True
    ).over(prior_window)
    is_same_game = F.col("latest.game_id") == F.col("game_id")
    latest_goalie = F.col("latest.name")
    prev_game_goalie = F.last(
        F.when(F.col("in_goal") & ~is_same_game, latest_goalie), ignorenulls=True
    ).over(prior_window)
    return (
        rows.withColumns(sort_cols)
        .withColumn("latest", latest)
        .withColumn(
            "player", F.when(is_same_game, prev_game_goalie).otherwise(latest_goalie)
        )
        .filter(~F.col("in_goal"))
        .drop("spell", "latest", *sort_cols)
    )


def _last_goalies_by_day(games: DataFrame, spells: DataFrame) -> DataFrame:
    """Find each team's previous goalie from its top two games per date, which bounds the window partition size.

    The second game is a fallback in case the first is the current game recorded under a wrong date.
    """
    sort_key = F.struct(F.col("sa").isNull(), -F.col("sa").cast("long"), "player")
    top_goalies = (
        spells.groupBy(*SCHEDULE_ENTRY_KEYS)
        .agg(F.min(sort_key).alias("claim"))
        .withColumn("player", F.col("claim.player"))
    )
    daily_rank = F.row_number().over(
        Window.partitionBy(*TEAM_DAY_KEYS).orderBy("claim", "game_id")
    )
    team_window = Window.partitionBy("team_abbr").orderBy("game_date", F.desc("place"))
    goalie_at_boundary = F.when(
        F.col("game_id") != F.lag("game_id").over(team_window),
        F.lag("player").over(team_window),
    )
    prev_game_goalie = F.last("on_change", ignorenulls=True).over(team_window)
    latest = F.struct("game_id", "player", prev_game_goalie.alias("before"))
    daily_goalies = (
        top_goalies.withColumn("place", daily_rank)
        .filter(F.col("place") <= 2)
        .withColumn("on_change", goalie_at_boundary)
        .withColumn("latest", latest)
        .filter(F.col("place") == 1)
    )

    timeline = union_fill(
        daily_goalies.select(*TEAM_DAY_KEYS, "latest"), games.select(*TEAM_DAY_KEYS)
    )
    timeline = timeline.groupBy(*TEAM_DAY_KEYS).agg(F.max("latest").alias("latest"))
    pregame_state = timeline.withColumn(
        "latest",
        F.last("latest", ignorenulls=True).over(_prior_days_window("team_abbr")),
    )
    is_same_game = F.col("latest.game_id") == F.col("game_id")
    player = F.when(is_same_game, F.col("latest.before")).otherwise(
        F.col("latest.player")
    )
    return join_summary(games, pregame_state, TEAM_DAY_KEYS).select(
        *games.columns, player.alias("player")
    )


def last_goalies(games: DataFrame, spells: DataFrame) -> DataFrame:
    """Add ``player``, the team's most recent goalie from a different game on an earlier date.

    Ties within a date are broken by most shots faced, then alphabetically by name.
    """
    candidates = spells.select(*SCHEDULE_ENTRY_KEYS, "sa", "player")
    return _add_goalie_history_features(
        games, candidates, "team_abbr", _last_goalies_by_row, _last_goalies_by_day
    )


def _save_pct_by_row(rows: DataFrame) -> DataFrame:
    """Compute prior save percentage using row-level windows.

    Within a date, games sort before spells. Duplicate spells sort consecutively and are counted once.
    """
    order = "game_date", "spell", "game_id"
    career_window, game_window = (
        Window.partitionBy(*keys).orderBy(*order)
        for keys in (["player"], ["player", "game_id"])
    )
    is_first_occurrence = (
        ~F.lag(F.struct(*order)).over(career_window).eqNullSafe(F.struct(*order))
    )

    def running_sum(column: str, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
        )

    deduped_stats = {
        f"_{column}": F.when(is_first_occurrence, F.col("spell")[column])
        for column in ("sa", "ga")
    }
    totals = {
        f"_career{column}": running_sum(column, career_window)
        for column in deduped_stats
    }
    shots_against, goals_against = (
        F.col(f"_career{column}") - running_sum(column, game_window)
        for column in deduped_stats
    )
    return (
        rows.withColumns(deduped_stats)
        .withColumns(totals)
        .withColumn("goalie_sv_pct", save_pct(shots_against, goals_against))
        .filter(F.isnull("spell"))
        .drop("spell", *deduped_stats, *totals)
    )


def _save_pct_by_day(games: DataFrame, spells: DataFrame) -> DataFrame:
    """Compute prior save percentage from daily totals, limiting each window partition to one row per date."""
    deduped_spells = spells.distinct().select(*PLAYER_DAY_KEYS, "game_id", "sa", "ga")
    lookup_keys = games.select(*PLAYER_DAY_KEYS, "game_id").dropna()
    shots = union_fill(deduped_spells, lookup_keys)

    def compute_prior_totals(keys: list[str], output_col: str) -> DataFrame:
        prior_window = _prior_days_window(*keys)
        totals = (
            F.zeroifnull(F.sum(F.sum(column)).over(prior_window)).alias(column)
            for column in ("sa", "ga")
        )
        return shots.groupBy(*keys, "game_date").agg(
            F.struct(*totals).alias(output_col)
        )

    joined = join_summary(
        games, compute_prior_totals(["player"], "career"), PLAYER_DAY_KEYS, "left"
    )
    joined = join_summary(
        joined,
        compute_prior_totals(["player", "game_id"], "own"),
        [*PLAYER_DAY_KEYS, "game_id"],
        "left",
    )
    shots_against, goals_against = (
        F.col(f"career.{column}") - F.col(f"own.{column}") for column in ("sa", "ga")
    )
    return joined.select(
        *games.columns, save_pct(shots_against, goals_against).alias("goalie_sv_pct")
    )


def prior_save_pct(games: DataFrame, spells: DataFrame) -> DataFrame:
    """Add ``goalie_sv_pct``, the save percentage of ``player`` over all earlier dates, excluding the current game."""
    complete_spells = spells.filter(is_complete(["sa", "ga"]))
    return _add_goalie_history_features(
        games, complete_spells, "player", _save_pct_by_row, _save_pct_by_day
    )


def pregame_features(
    results: DataFrame,
    rest: DataFrame,
    form: DataFrame,
    elo: DataFrame,
    margins: DataFrame,
    goalies: DataFrame,
) -> DataFrame:
    """Build one row per game and team with both teams' rest and Elo, form, fair probability, last goalie and ``won``.

    Only the ``won`` label depends on the game itself or any later data. Missing features are null.
    """
    games = results.join(
        elo.select("game_id", "home_elo", "away_elo"), "game_id", "left"
    )
    games = games.join(margins.select("game_id", "home_fair_prob"), "game_id", "left")
    home_prob = F.col("home_fair_prob")
    team_structs = (
        F.struct(
            F.col(f"{side}_team").alias("team_abbr"),
            F.col(f"{opp_side}_team").alias("opp_abbr"),
            F.lit(side == "home").alias("is_home"),
            F.col(f"{side}_elo").alias("elo"),
            F.col(f"{opp_side}_elo").alias("opp_elo"),
            fair_prob.alias("fair_prob"),
            (F.col(f"{side}_goals") > F.col(f"{opp_side}_goals"))
            .cast("int")
            .alias("won"),
        )
        for side, opp_side, fair_prob in [
            ("home", "away", home_prob),
            ("away", "home", 1 - home_prob),
        ]
    )
    team_games = games.select("game_id", "game_date", F.inline(F.array(*team_structs)))

    entries = results.withColumn(
        "team_abbr", F.explode(F.array("home_team", "away_team"))
    ).select(*SCHEDULE_ENTRY_KEYS)
    spells = real_goalies(goalies)
    goalie_features = prior_save_pct(materialize(last_goalies(entries, spells)), spells)
    opp_rest = rest.withColumnsRenamed(
        {"team_abbr": "opp_abbr", "team_days_off": "opp_days_off"}
    )
    return (
        team_games.join(opp_rest, ["opp_abbr", "game_id", "game_date"], "left")
        .join(rest, SCHEDULE_ENTRY_KEYS, "left")
        .join(goalie_features, SCHEDULE_ENTRY_KEYS, "left")
        .join(
            form.select(*SCHEDULE_ENTRY_KEYS, "avg_margin"), SCHEDULE_ENTRY_KEYS, "left"
        )
        .select(
            *GAME_TEAM_KEYS,
            *(
                "game_date",
                "opp_abbr",
                "is_home",
                "team_days_off",
                "opp_days_off",
                "avg_margin",
            ),
            *(
                "elo",
                "opp_elo",
                "fair_prob",
                F.col("player").alias("last_goalie"),
                "goalie_sv_pct",
                "won",
            ),
        )
    )
