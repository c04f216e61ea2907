"""Data quality checks for odds sheets and team aliases, to catch issues that silently drop betting lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.operators.lines import add_game_dates, has_known_width, sheet_cell
from rinkbook.operators.sequences import add_global_row_index
from rinkbook.operators.skew import join_summary, anti_join
from rinkbook.operators.tables import complete_cases

WILDCARD = "?"


def _count_unmapped_rows(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count distinct rows per file and ``team`` for names that have no team code."""
    grouped = rows.groupBy("file_name", sheet_cell("team").alias("team"))
    counts = grouped.agg(F.count_distinct("row_idx").alias("row_count"))
    return anti_join(counts, complete_cases(aliases).select("team"))


def odds_sheet_checks(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Report each sheet's date range and count rows with a wrong width, missing date or unknown team.

    ``max_step_back`` is the largest backward jump in days between consecutive dated rows. A value close to
    365 indicates an incorrectly inferred year.
    """
    is_undated = F.col("game_date").isNull()
    with_dates = add_game_dates(rows).select(
        "file_name", "row_idx", "game_date", has_known_width().alias("fits")
    )
    with_date_diffs = add_global_row_index(
        with_dates, ["file_name"], [is_undated, "row_idx"]
    ).with_neighbours(
        1,
        lambda window: {
            "step_back": F.datediff(F.lag("game_date").over(window), "game_date")
        },
    )
    sheet_stats = with_date_diffs.rows.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("fits")).alias("wrong_width"),
        F.count_if(is_undated).alias("undated"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.greatest(F.max("step_back"), F.lit(0)).alias("max_step_back"),
    )
    unmapped_counts = (
        _count_unmapped_rows(rows, aliases)
        .groupBy("file_name")
        .agg(F.sum("row_count").alias("unknown"))
    )
    return sheet_stats.join(unmapped_counts, "file_name", "left").select(
        "file_name",
        "row_count",
        "wrong_width",
        "undated",
        F.zeroifnull("unknown").alias("unknown_teams"),
        "first_date",
        "last_date",
        "max_step_back",
    )


def unmapped_team_names(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return team names with no code in the alias list, with their row count, file count and first file."""
    return (
        _count_unmapped_rows(rows, aliases)
        .filter(F.col("team").isNotNull())
        .groupBy("team")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.min("file_name").alias("first_file"),
        )
    )


def _split_names(names: DataFrame, normalized_name: Column) -> DataFrame:
    """Split ``normalized_name`` into ``head`` and ``tail`` at every position, one row per split."""
    return (
        names.withColumn("plain", normalized_name)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("plain"))))
        .withColumns(
            {
                "head": F.left("plain", "cut"),
                "tail": F.substr("plain", F.col("cut") + 1),
            }
        )
    )


def _edit_at_split(replacement: str, num_chars: int) -> Column:
    """Replace ``num_chars`` characters after the split; null if the tail is too short or the name empty."""
    edited = F.concat(
        "head", F.lit(replacement), F.substr("tail", F.lit(num_chars + 1))
    )
    return F.when((F.col("plain") != "") & (F.length("tail") >= num_chars), edited)


def alias_suggestions(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fuzzy-match each ``team`` in ``names`` to the closest known alias within an edit distance of one.

    Case and non-alphanumeric characters are ignored. Known names are indexed unchanged and with each
    character in turn replaced by a wildcard. Unknown names are looked up unchanged, with one character
    deleted, and with a wildcard substituted or inserted. This finds every match without a cross join, and
    only the best alias per pattern is kept.
    """
    normalized_name = F.lower(F.regexp_replace("team", "[^A-Za-z0-9]", ""))
    exact_pattern = F.when(F.col("tail") == "", _edit_at_split("", 0))
    alias_index = (
        _split_names(complete_cases(aliases), normalized_name)
        .groupBy(
            F.coalesce(exact_pattern, _edit_at_split(WILDCARD, 1)).alias("pattern")
        )
        .agg(
            F.min(F.struct(F.col("team").alias("known_team"), "team_abbr")).alias(
                "alias"
            )
        )
        .filter(F.col("pattern").isNotNull())
    )
    variants = [
        (exact_pattern, 0),
        (_edit_at_split("", 1), 1),
        (_edit_at_split(WILDCARD, 1), 1),
        (_edit_at_split(WILDCARD, 0), 1),
    ]
    patterns = F.array(
        *(
            F.struct(pattern.alias("pattern"), F.lit(distance).alias("edits"))
            for pattern, distance in variants
        )
    )
    # Skip long free text in the team cell: it cannot match and would generate variants for every character.
    max_alias_length = aliases.agg(F.max(F.length("team"))).scalar()
    matchable_name = F.when(
        F.length(normalized_name) <= max_alias_length + 1, normalized_name
    ).otherwise("")
    probes = _split_names(names.select("team"), matchable_name).select(
        "team", F.inline(patterns)
    )
    candidate = F.when(F.col("alias").isNotNull(), F.struct("edits", "alias"))
    return (
        join_summary(probes, alias_index, ["pattern"], "left")
        .groupBy("team")
        .agg(F.min(candidate).alias("best"))
        .select("team", "best.alias.known_team", "best.alias.team_abbr", "best.edits")
    )
