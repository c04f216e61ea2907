"""Entity resolution for goalies: assign stable ids to players that the sites identify only by name.

Names are normalised for case, spacing, accents and punctuation. Each name maps to one person, who may change
teams, unless it appears for two teams over the same weeks. In that case it is split by league, and then by
team if the overlap remains. A gap of several years also starts a new identity.

Resolution runs on tenures: one row per name and team with a sorted array of ``days`` played, whose size is
bounded by the date range. The goalie rows themselves are joined only once, to attach the ids.
"""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.functions.hockey import EMPTY_NET, UNLISTED_GOALIE, save_pct
from rinkbook.operators.circuits import label_circuits
from rinkbook.operators.skew import join_summary
from rinkbook.operators.tables import is_complete
from rinkbook.schemas import TEXT
from rinkbook.staging import materialize

# Appearances for a team at most this many days apart belong to one continuous stint.
MAX_STINT_GAP_DAYS = 30
# Tolerated overlap between teams, which can come from a short loan or a misdated game.
MAX_OVERLAP_DAYS = 7
# Missing two full seasons can leave a gap of up to three years plus a season.
CAREER_BREAK_DAYS = 3 * 365 + 270
# Day number for null dates, far enough in the past that it never merges into a dated career.
MISSING_DATE_SENTINEL = -(1 << 30)

PLAYER_TEAM_KEYS = ["player", "team_abbr"]
TENURE_KEYS = ["name_key", "team_abbr"]
CAREER_KEYS = ["name_key", "debut"]


def _normalise_name(name: str) -> str:
    return "".join(filter(str.isalnum, unicodedata.normalize("NFKD", name).casefold()))


def _name_key(player: Column) -> Column:
    """Build a case-folded, unaccented alphanumeric key. Uses a UDF as Spark lacks Unicode normalisation."""

    @F.arrow_udf(TEXT)
    def normalise_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [_normalise_name(name or "") for name in names.to_pylist()], pa.string()
        )

    return normalise_names.asNondeterministic()(player)


def _day() -> Column:
    return F.coalesce(F.unix_date("game_date"), F.lit(MISSING_DATE_SENTINEL))


def _collect_distinct_days() -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list("days"))))


def _split_into_stints(tenures: DataFrame, max_gap: int) -> DataFrame:
    """Split tenures at gaps in ``days`` longer than ``max_gap``, adding ``first_day`` and ``last_day``."""

    def start_index_or_null(day: Column, index: Column) -> Column:
        return F.when(
            ~(day - F.get("days", index - 1) <= max_gap).eqNullSafe(True), index
        )

    def slice_stint(start: Column, next_start: Column) -> Column:
        return F.slice(
            "days", start + 1, F.coalesce(next_start, F.size("days")) - start
        )

    starts = F.array_compact(F.transform("days", start_index_or_null))
    stints = tenures.withColumn(
        "days",
        F.explode(F.zip_with(starts, F.slice(starts, 2, F.size("days")), slice_stint)),
    )
    return stints.withColumns(
        {"first_day": F.array_min("days"), "last_day": F.array_max("days")}
    )


def _flag_overlaps(tenures: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add ``flag_col``: true if a group's stints overlap by more than ``MAX_OVERLAP_DAYS``, else null."""
    boundary_events = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
        F.struct((F.col("last_day") + 1).alias("day"), F.lit(-1).alias("change")),
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    overlap_days = F.when(
        F.sum("change").over(day_window) > 1,
        F.lead("day").over(day_window) - F.col("day"),
    )
    overlapping = (
        _split_into_stints(tenures, MAX_STINT_GAP_DAYS)
        .filter(F.col("first_day") != MISSING_DATE_SENTINEL)
        .select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("shared_days", overlap_days)
        .groupBy(*keys)
        .agg((F.sum("shared_days") > MAX_OVERLAP_DAYS).alias(flag_col))
        .filter(flag_col)
    )
    return join_summary(tenures, overlapping, keys, "left")


def _infer_circuits(goalies: DataFrame) -> DataFrame:
    game_teams = goalies.select("game_id", "team_abbr").distinct()
    first_teams = game_teams.groupBy("game_id").agg(F.min("team_abbr").alias("met"))
    return label_circuits(
        join_summary(game_teams, first_teams, ["game_id"]), "team_abbr", "met"
    )


def _disambiguate_shared_names(tenures: DataFrame, goalies: DataFrame) -> DataFrame:
    """Add ``bearer`` to distinguish people with the same name. It is null if the name is not shared."""
    tenures = materialize(_flag_overlaps(tenures, ["name_key"], "shared"))
    if tenures.filter("shared").isEmpty():
        return tenures.withColumn("bearer", F.lit(None).cast(TEXT))
    tenures = tenures.join(_infer_circuits(goalies), "team_abbr")
    tenures = _flag_overlaps(tenures, ["name_key", "circuit"], "shared_in_league")
    discriminator = F.when(F.col("shared_in_league"), F.col("team_abbr")).when(
        F.col("shared"), F.col("circuit")
    )
    return materialize(tenures.withColumn("bearer", discriminator))


def _with_debuts(tenures: DataFrame) -> DataFrame:
    """Return stints with their career's ``debut`` (first date and team), which disambiguates shared names."""
    person_keys = ["name_key", "bearer"]
    stints = _split_into_stints(tenures, CAREER_BREAK_DAYS)
    person_window = Window.partitionBy(*person_keys).orderBy("first_day")
    last_seen = F.max("last_day").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_career = F.col("first_day") - last_seen <= CAREER_BREAK_DAYS
    first_date = F.when(
        F.col("first_day") != MISSING_DATE_SENTINEL, F.date_from_unix_date("first_day")
    )
    careers = (
        stints.groupBy(*person_keys, "first_day")
        .agg(
            F.min("team_abbr").alias("debut_team"), F.max("last_day").alias("last_day")
        )
        .withColumn(
            "debut",
            F.when(
                ~is_same_career.eqNullSafe(True),
                F.concat_ws("|", first_date, "debut_team"),
            ),
        )
        .select(
            *person_keys,
            "first_day",
            F.last("debut", ignorenulls=True).over(person_window).alias("debut")
        )
    )
    return join_summary(stints, careers, [*person_keys, "first_day"]).select(
        *TENURE_KEYS, "first_day", "days", "debut"
    )


def _get_mode_per_key(counts: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent value per key with its ``count``, breaking ties by smallest value."""
    mode = F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    return counts.groupBy(*keys).agg(mode, F.max("count").alias("count"))


def _assign_ids(stints: DataFrame, previous_tenures: DataFrame) -> DataFrame:
    """Assign a ``goalie_id`` to each career, reusing ids from ``previous_tenures`` based on ``known_days``.

    An existing id goes to the career with most of its appearances. For a name with no existing ids, the longest
    career gets a hash of the name alone. All other new ids also hash the debut and the name's existing ids.
    """
    overlap_count = F.sum(F.size(F.array_intersect("days", "known_days"))).alias(
        "count"
    )
    overlaps = (
        stints.join(previous_tenures, TENURE_KEYS)
        .groupBy(*CAREER_KEYS, "goalie_id")
        .agg(overlap_count)
        .filter("count > 0")
    )
    best_matches = _get_mode_per_key(overlaps, "debut", ["name_key", "goalie_id"])
    reused_ids = _get_mode_per_key(best_matches, "goalie_id", CAREER_KEYS).drop("count")
    careers = stints.groupBy(*CAREER_KEYS).agg(F.sum(F.size("days")).alias("count"))
    longest_careers = _get_mode_per_key(careers, "debut", ["name_key"]).select(
        "name_key", F.col("debut").alias("longest")
    )
    existing_ids = previous_tenures.select("name_key", "goalie_id").distinct()
    id_hashes = existing_ids.groupBy("name_key").agg(
        F.bit_xor(F.xxhash64("goalie_id")).alias("taken")
    )
    names = longest_careers.join(id_hashes, "name_key", "left")

    use_name_only = F.col("taken").isNull() & (F.col("debut") == F.col("longest"))
    new_id = F.md5(
        F.concat_ws("|", "name_key", F.when(~use_name_only, F.col("debut")), "taken")
    )
    assigned = join_summary(
        careers.join(reused_ids, CAREER_KEYS, "left"), names, ["name_key"]
    )
    return assigned.select(
        *CAREER_KEYS, F.coalesce("goalie_id", new_id).alias("goalie_id")
    )


def goalie_identities(goalies: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``goalie_id`` and ``goalie_name``, the name's most frequent spelling, to every goalie row.

    Both are null for blank or placeholder names. The id for a unique name depends only on that name, so
    late-arriving rows don't change it. Pass a previous result as ``known`` to also preserve ids of shared names.
    """
    appearances = materialize(
        goalies.groupBy(*PLAYER_TEAM_KEYS)
        .agg(F.count("*").alias("count"), F.collect_set(_day()).alias("days"))
        .withColumn("name_key", _name_key(F.col("player")))
        .filter(
            ~F.col("name_key").isin(
                "", _normalise_name(EMPTY_NET), _normalise_name(UNLISTED_GOALIE)
            )
        )
    )
    spellings = appearances.groupBy("player", "name_key").agg(
        F.sum("count").alias("count")
    )
    canonical_names = spellings.groupBy("name_key").agg(
        F.trim(F.min_by("player", F.struct(-F.col("count"), "player"))).alias(
            "goalie_name"
        )
    )
    names = join_summary(
        appearances.select(*PLAYER_TEAM_KEYS, "name_key"), canonical_names, ["name_key"]
    )

    tenures = appearances.groupBy(*TENURE_KEYS).agg(
        _collect_distinct_days().alias("days")
    )
    stints = materialize(_with_debuts(_disambiguate_shared_names(tenures, goalies)))
    if known is None:
        previous_tenures = stints.withColumnsRenamed(
            {"debut": "goalie_id", "days": "known_days"}
        ).limit(0)
    else:
        days = F.collect_set(F.unix_date("game_date")).alias("days")
        known_appearances = (
            known.groupBy(*PLAYER_TEAM_KEYS, "goalie_id")
            .agg(days)
            .join(spellings, "player")
        )
        previous_tenures = materialize(
            known_appearances.groupBy(*TENURE_KEYS, "goalie_id").agg(
                _collect_distinct_days().alias("known_days")
            )
        )
    ids_latest_first = F.sort_array(
        F.collect_list(F.struct("first_day", "goalie_id")), asc=False
    ).alias("_ids")
    assigned = join_summary(
        stints, materialize(_assign_ids(stints, previous_tenures)), CAREER_KEYS
    )
    id_lookup = join_summary(
        names, assigned.groupBy(*TENURE_KEYS).agg(ids_latest_first), TENURE_KEYS, "left"
    )
    started_stints = F.filter("_ids", lambda stint: stint["first_day"] <= _day())
    identified = join_summary(goalies, id_lookup, PLAYER_TEAM_KEYS, "left")
    return identified.select(
        F.get(started_stints, 0)["goalie_id"].alias("goalie_id"),
        "goalie_name",
        *goalies.columns
    )


def aggregate_careers(identified: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`goalie_identities` and aggregate career totals per goalie."""
    has_stats = is_complete(["sa", "ga"])
    shots, goals = (F.sum(F.when(has_stats, F.col(name))) for name in ("sa", "ga"))
    return (
        identified.filter(F.col("goalie_id").isNotNull())
        .drop("player")
        .distinct()
        .groupBy("goalie_id", "goalie_name")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            shots.alias("sa"),
            goals.alias("ga"),
            save_pct(shots, goals).alias("sv_pct"),
        )
    )
