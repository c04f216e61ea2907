"""Individual scraping steps, for debugging missing pages or dates."""

from pyspark.sql import DataFrame, SparkSession

from rinkbook import schemas
from rinkbook.operators import crawl, pages
from rinkbook.sources import archive
from rinkbook.sources.catalog import read_table, table_path
from rinkbook.staging import scratch_folder


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested dates for each site."""
    return crawl.date_spine(read_table(spark, folder, "crawl_requests"))


def index_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Build index page URLs for each request's start and end dates, where those dates are valid."""
    requests_df = read_table(spark, folder, "crawl_requests")
    bounds_df = requests_df.unpivot(
        ["request_id", "site"], ["date_from", "date_to"], "range_end", "game_date"
    )
    return crawl.index_urls(bounds_df)


def discover_table_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find the target element ids on every current page, including unlinked pages."""
    pages_df = pages.current_pages(read_table(spark, folder, "site_pages"))
    return pages.discover_table_ids(pages_df).select("boxscore_url", "xpath")


def extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the cell grids from every current page, including unlinked pages."""
    pages_df = pages.current_pages(read_table(spark, folder, "site_pages"))
    return pages.extract_tables(pages_df).select(*schemas.PAGE_TABLES.names)


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read all daily partitions of the raw archive into one DataFrame."""
    return archive.read_raw(spark, table_path(folder, "raw_tables"))


def write_raw_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw tables partitioned by game date and read them back."""
    archive_path = scratch_folder(spark)
    archive.write_raw_daily(read_raw(spark, folder), archive_path)
    return archive.read_raw(spark, archive_path)


def archived_goalie_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily archive and read back only the goalie tables."""
    archive_path = scratch_folder(spark)
    archive.write_raw_daily(read_raw(spark, folder), archive_path)
    return archive.read_raw(spark, archive_path, "goalies")
