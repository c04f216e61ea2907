"""Data quality audits of scores against betting lines: dropped rows, score mismatches and incorrect dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.operators.bets import GAME_TEAM_KEYS, join_rest
from rinkbook.operators.lines import closing_lines
from rinkbook.operators.rest import TEAM_DAY_KEYS, rest_days
from rinkbook.operators.skew import join_summary, semi_join, anti_join
from rinkbook.operators.tables import complete_cases, is_complete, union_fill

# Maps each sportsbook score column to the box-score column it should equal.
SCORE_FIELDS = {"q1": "q1", "q2": "q2", "q3": "q3", "total": "total_goals"}


def dropped_rows_audit(
    scoring: DataFrame, games: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count each year's scoring rows by outcome: kept as settled bets, or the first check they fail."""
    matchups = (
        join_rest(games, rest_days(scoring))
        .groupBy(*GAME_TEAM_KEYS)
        .agg(
            F.count("team_days_off").alias("team_rests"),
            F.count("opp_days_off").alias("opp_rests"),
        )
    )
    prices = closing_lines(lines)
    line_status = prices.groupBy(*TEAM_DAY_KEYS).agg(
        F.bool_or(is_complete(prices.columns)).alias("line_complete")
    )
    audit_df = scoring.select(
        "game_id", *TEAM_DAY_KEYS, is_complete(scoring.columns).alias("score_complete")
    )
    audit_df = join_summary(
        join_summary(audit_df, matchups, GAME_TEAM_KEYS, "left"),
        line_status,
        TEAM_DAY_KEYS,
        "left",
    )
    reason = (
        F.when(~F.col("score_complete"), "incomplete_score")
        .when(F.col("team_rests").isNull(), "no_opponent")
        .when(F.col("team_rests") == 0, "no_team_rest")
        .when(F.col("opp_rests") == 0, "no_opp_rest")
        .when(F.col("line_complete").isNull(), "no_line")
        .when(~F.col("line_complete"), "incomplete_line")
        .otherwise("kept")
    )
    year_total = F.sum("row_count").over(Window.partitionBy("game_year"))
    return (
        audit_df.groupBy(F.year("game_date").alias("game_year"), reason.alias("reason"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("year_share", F.col("row_count") / year_total)
    )


def score_reconciliation(scoring: DataFrame, lines: DataFrame) -> DataFrame:
    """Return period and final scores that differ between the sportsbook and box score for a team and date."""
    box_scores = scoring.select(
        "game_id",
        *TEAM_DAY_KEYS,
        *(F.col(name).alias(f"box_{field}") for field, name in SCORE_FIELDS.items()),
    )
    book_scores = lines.select(*TEAM_DAY_KEYS, *SCORE_FIELDS)
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            F.col(f"box_{field}").alias("box_goals"),
            F.col(field).alias("book_goals"),
        )
        for field in SCORE_FIELDS
    )
    return (
        box_scores.distinct()
        .join(book_scores.distinct(), TEAM_DAY_KEYS)
        .select("game_id", "game_date", "team_abbr", F.inline(F.array(*comparisons)))
        .filter(F.col("box_goals") != F.col("book_goals"))
        .distinct()
    )


def unmatched_lines(lines: DataFrame, scoring: DataFrame) -> DataFrame:
    """For each team and date with a line but no game, find the team's nearest game that has no line.

    Lines and games are unioned into one timeline per team, and games without a line are forward- and
    backward-filled to find the nearest. Ties go to the earlier date.
    """
    timeline = (
        union_fill(
            complete_cases(lines.select(*TEAM_DAY_KEYS)),
            scoring.select(*TEAM_DAY_KEYS, "game_id"),
        )
        .groupBy(*TEAM_DAY_KEYS)
        .agg(
            F.min("game_id").alias("game_id"),
            F.bool_or(F.col("game_id").isNull()).alias("has_line"),
        )
        .filter(F.col("game_id").isNull() | ~F.col("has_line"))
    )
    unmatched_game = F.when(~F.col("has_line"), F.struct("game_id", "game_date"))
    team_window = Window.partitionBy("team_abbr")
    neighbours = timeline.select(
        "team_abbr",
        "has_line",
        F.col("game_date").alias("line_date"),
        F.last(unmatched_game, ignorenulls=True)
        .over(team_window.orderBy(F.asc("game_date")))
        .alias("earlier"),
        F.last(unmatched_game, ignorenulls=True)
        .over(team_window.orderBy(F.desc("game_date")))
        .alias("later"),
    )
    days_to_next = F.datediff("later.game_date", "line_date")
    days_since_prev = F.datediff("line_date", "earlier.game_date")
    nearest = F.when(days_to_next < days_since_prev, F.col("later")).otherwise(
        F.coalesce("earlier", "later")
    )
    return (
        neighbours.filter("has_line")
        .withColumn("nearest", nearest)
        .select("team_abbr", "line_date", "nearest.game_id", "nearest.game_date")
        .withColumn("gap_days", F.datediff("game_date", "line_date"))
    )


def line_date_repairs(lines: DataFrame, scoring: DataFrame) -> DataFrame:
    """Infer corrected dates for lines that match no game, using the sportsbook's scores.

    Dates in the source sheets can be off by a day or a year, giving four candidate dates. A line is corrected
    if on exactly one of them its team has a game without a line, with matching period and final scores.
    """
    orphan_lines = anti_join(
        complete_cases(lines.select(*TEAM_DAY_KEYS, *SCORE_FIELDS)),
        scoring.select(*TEAM_DAY_KEYS),
    )
    box_scores = scoring.select(*TEAM_DAY_KEYS, *SCORE_FIELDS.values()).toDF(
        *TEAM_DAY_KEYS, *SCORE_FIELDS
    )
    unmatched_games = anti_join(box_scores, lines.select(*TEAM_DAY_KEYS))
    candidate_dates = [F.date_add("line_date", days) for days in (-1, 1)]
    candidate_dates += [F.add_months("line_date", months) for months in (-12, 12)]
    candidates = orphan_lines.withColumnRenamed("game_date", "line_date").withColumn(
        "game_date", F.explode(F.array(*candidate_dates))
    )
    return (
        semi_join(candidates, unmatched_games)
        .groupBy("team_abbr", "line_date")
        .agg(
            F.when(F.min("game_date") == F.max("game_date"), F.min("game_date")).alias(
                "game_date"
            )
        )
        .filter(F.col("game_date").isNotNull())
        .withColumn("gap_days", F.datediff("game_date", "line_date"))
    )
