"""Output tables of the streaming queries after all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook.sources.catalog import table_path
from rinkbook.staging import scratch_folder
from rinkbook.streaming import games, lines, pages


def ingest_new_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the tables from every available fetch into an append-only archive."""
    return pages.ingest_new_pages(
        spark, table_path(folder, "site_pages"), scratch_folder(spark)
    ).result()


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetches and failures per hour."""
    return pages.watch_fetches(
        spark, table_path(folder, "site_pages"), scratch_folder(spark)
    ).result()


def stream_scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the scoring table as raw tables and their corrections arrive."""
    return games.maintain_scoring(
        spark, table_path(folder, "raw_tables"), scratch_folder(spark)
    ).result()


def stream_rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rest days before every game except a team's first, handling out-of-order arrivals."""
    stream = games.maintain_rest_days(
        spark, table_path(folder, "team_scoring"), scratch_folder(spark)
    )
    return stream.result().dropna(subset="team_days_off")


def stream_goalie_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update goalies' career totals as their games arrive."""
    stream = games.maintain_goalie_totals(
        spark, table_path(folder, "goalie_games"), scratch_folder(spark)
    )
    return stream.result()


def stream_workbook_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compile the betting lines from each workbook as it arrives."""
    input_paths = table_path(folder, "odds_workbooks"), table_path(
        folder, "team_aliases"
    )
    return lines.compile_landed_workbooks(
        spark, *input_paths, scratch_folder(spark)
    ).result()


def stream_settle_moneyline(spark: SparkSession, folder: str) -> DataFrame:
    """Settle each moneyline bet as soon as both its score and its line have arrived."""
    input_paths = table_path(folder, "team_scoring"), table_path(folder, "book_lines")
    return lines.settle_as_they_arrive(
        spark, *input_paths, scratch_folder(spark)
    ).result()
