"""Link odds sheet rows to game ids."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rinkbook.functions.parsing import to_number
from rinkbook.operators.bets import GAME_TEAM_KEYS
from rinkbook.operators.sequences import add_global_row_index
from rinkbook.operators.skew import join_summary


def _unique_value_or_null(value: Column | str) -> Column:
    """Return a group's only distinct value, or null if it has several, without collecting the values."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def _match_aliases_to_games(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per team alias and game date. ``match`` holds the game, team and opponent if unique."""
    opponents = games.groupBy(*GAME_TEAM_KEYS).agg(
        _unique_value_or_null("opp_abbr").alias("opp_abbr")
    )
    with_aliases = join_summary(games.drop("opp_abbr"), opponents, GAME_TEAM_KEYS).join(
        aliases.distinct(), "team_abbr"
    )
    match = _unique_value_or_null(F.struct(*GAME_TEAM_KEYS, "opp_abbr")).alias("match")
    candidates = with_aliases.dropna(subset=["team", "game_date"])
    return candidates.groupBy("team", "game_date").agg(
        match, F.lit(True).alias("has_game")
    )


def _partner_columns(sheet: WindowSpec) -> dict[str, Column]:
    """Pair a game's two adjacent rows, which have an odd rotation number followed by the next number."""
    rot = to_number(F.col("rot"))
    row = F.struct("row_idx", "match", rot.alias("rot"))
    prev_row = F.lag(row).over(sheet)
    next_row = F.lead(row).over(sheet)

    def are_paired(first: Column, second: Column) -> Column:
        return (F.pmod(first, F.lit(2)) == 1) & (second == first + 1)

    partner = F.when(are_paired(rot, next_row["rot"]), next_row).when(
        are_paired(prev_row["rot"], rot), prev_row
    )
    return {"partner": partner}


def link_sheet_games(
    rows: DataFrame, aliases: DataFrame, games: DataFrame
) -> DataFrame:
    """Add ``partner_idx``, ``status``, ``game_id`` and ``team_abbr`` to the output of ``parse_sheet_rows``.

    A row is ``direct`` if its date and team alias match exactly one team in one game. Otherwise it falls back to
    its ``partner`` row, if that is a direct match with a single opponent; this recovers misspelt teams and wrong
    dates. Remaining rows get no id and are ``ambiguous`` if they match several games, or else ``unlinked``.
    Matches are resolved per alias and date before the join, which prevents fan-out.
    """
    matched = join_summary(
        rows, _match_aliases_to_games(games, aliases), ["team", "game_date"], "left"
    )
    paired = (
        add_global_row_index(matched, ["file_name"], ["row_idx"])
        .with_neighbours(1, _partner_columns)
        .rows
    )
    direct_match = F.col("match")
    partner_match = F.col("partner.match")
    is_direct = direct_match.isNotNull()
    is_recovered = partner_match["opp_abbr"].isNotNull()
    status = (
        F.when(is_direct, "direct")
        .when(is_recovered, "partner")
        .when(F.col("has_game"), "ambiguous")
    )
    return paired.select(
        *rows.columns,
        F.col("partner.row_idx").alias("partner_idx"),
        status.otherwise("unlinked").alias("status"),
        F.coalesce(
            direct_match["game_id"], F.when(is_recovered, partner_match["game_id"])
        ).alias("game_id"),
        F.coalesce(direct_match["team_abbr"], partner_match["opp_abbr"]).alias(
            "team_abbr"
        ),
    )
