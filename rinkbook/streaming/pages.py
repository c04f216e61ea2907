"""Streaming ingestion and monitoring of scraped pages."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook import schemas
from rinkbook.operators.crawl import fetch_health, fetch_log
from rinkbook.operators.pages import extract_tables, successful_fetches
from rinkbook.operators.skew import semi_join
from rinkbook.sources.partitioned import PartitionedTable, by_day, by_utc_month
from rinkbook.staging import staged
from rinkbook.streaming.landing import (
    StreamingTable,
    TriggerConfig,
    feed,
    read_parquet_stream,
)


def ingest_new_pages(
    spark: SparkSession,
    pages_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Append each new fetch's tables to an archive partitioned by game date, deduplicating by fetch ID.

    Duplicate fetches share a game date, so only the batch's partitions are scanned for existing fetch IDs.
    """
    pages = read_parquet_stream(spark, pages_path, schemas.SITE_PAGES, pace)
    archive = PartitionedTable(spark, output, schemas.PAGE_TABLES, by_day("game_date"))

    def append_tables(batch: DataFrame) -> None:
        existing_ids = archive.beside(batch).select("fetch_id").distinct()
        archive.append(
            extract_tables(
                successful_fetches(batch).join(existing_ids, "fetch_id", "left_anti")
            )
        )

    return feed(archive, pages, append_tables, pace)


def watch_fetches(
    spark: SparkSession,
    pages_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Maintain hourly fetch and failure counts.

    Fetches are deduplicated into a narrow log table, from which the hours affected by a batch are recomputed.
    """
    pages = read_parquet_stream(spark, pages_path, schemas.SITE_PAGES, pace)
    partitioning = by_utc_month("hour_start")
    log_table = PartitionedTable(
        spark, f"{output}/fetch_log", fetch_log(pages).schema, partitioning
    )
    hourly_table = PartitionedTable(
        spark, f"{output}/hours", fetch_health(log_table.read()).schema, partitioning
    )

    def upsert_hourly_counts(batch: DataFrame) -> None:
        with staged(fetch_log(batch)) as fetches:
            log_table.append_unseen(fetches, ["fetch_id"])
            affected_hours = fetches.select("hour_start")
            with staged(
                fetch_health(
                    semi_join(log_table.beside(affected_hours), affected_hours)
                )
            ) as counts:
                hourly_table.upsert(counts, affected_hours)

    return feed(hourly_table, pages, upsert_hourly_counts, pace)
