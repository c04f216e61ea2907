"""Queries that build the raw archive from crawl requests and fetched pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from rinkbook.operators import crawl, raw
from rinkbook.sources.archive import write_raw_daily
from rinkbook.sources.catalog import read_table, table_path
from rinkbook.staging import materialize, scratch_folder

# The first and last game date of the full backfill.
BACKFILL_RANGE = ("2013-04-11", "2021-01-01")


def _archive_volume() -> dict[str, Column]:
    return {
        "games": F.count_distinct("boxscore_url"),
        "table_count": F.count("*"),
        "failed_tables": F.count_if(raw.grid_failed()),
        "index_pages": F.count_distinct("query_url"),
        "grid_rows": F.sum(F.size("grid")),
        "last_fetch_id": F.max("fetch_id"),
    }


def _summarise_archive(
    archive_df: DataFrame, keys: list[str], metrics: list[str]
) -> DataFrame:
    agg_exprs = _archive_volume()
    return archive_df.groupBy(*keys).agg(
        *(agg_exprs[name].alias(name) for name in metrics)
    )


def raw_archive_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the archive's volume, duplicates and failures by day and table kind."""
    return raw.raw_archive_health(read_table(spark, folder, "raw_tables"))
