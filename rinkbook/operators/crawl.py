"""Backfill planning: expand requested date ranges and find pages that are still missing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.functions.dates import parse_iso_date
from rinkbook.functions.locators import index_url, is_index_url
from rinkbook.operators.raw import grid_failed
from rinkbook.operators.tables import union_all

SECONDS_PER_HOUR = 3600


def _invalid_request_reason() -> Column:
    start_date = parse_iso_date(F.col("date_from"))
    end_date = parse_iso_date(F.col("date_to"))
    return (
        F.when(start_date.isNull(), "bad_date_from")
        .when(end_date.isNull(), "bad_date_to")
        .when(end_date < start_date, "ends_before_it_starts")
    )


def skipped_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with an invalid date range, along with the reason."""
    return requests.withColumn("reason", _invalid_request_reason()).filter(
        F.col("reason").isNotNull()
    )


def date_spine(requests: DataFrame) -> DataFrame:
    """Expand inclusive date ranges to one row per site and day, with the number of ``requests`` covering it.

    Ranges are merged by their endpoints before being exploded, so overlapping requests add no exploded rows
    and each site's window partition holds at most one row per calendar day.
    """
    start_event = F.struct(
        parse_iso_date(F.col("date_from")).alias("day"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.date_add(parse_iso_date(F.col("date_to")), 1).alias("day"),
        F.lit(-1).alias("change"),
    )
    site_window = Window.partitionBy("site").orderBy("day")
    return (
        requests.filter(_invalid_request_reason().isNull())
        .select("site", F.inline(F.array(start_event, end_event)))
        .groupBy("site", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "requests": F.sum("change").over(site_window),
                "until": F.date_sub(F.lead("day").over(site_window), 1),
            }
        )
        .filter(F.col("requests") > 0)
        .select(
            "site", F.explode(F.sequence("day", "until")).alias("game_date"), "requests"
        )
    )


def index_urls(days: DataFrame) -> DataFrame:
    """Add ``query_url``, the index page for each ``site`` and ``game_date``. Drop rows without a valid date."""
    return (
        days.withColumn("game_date", parse_iso_date(F.col("game_date").cast("string")))
        .filter(F.col("game_date").isNotNull())
        .withColumn("query_url", index_url(F.col("site"), F.col("game_date")))
    )


def backfill_day_plan(requests: DataFrame) -> DataFrame:
    """Return the index pages to fetch for a backfill of the requested date ranges."""
    return index_urls(date_spine(requests)).select(
        "site", "game_date", "query_url", "requests"
    )


def crawl_gaps(day_plan: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the planned index pages and linked game pages that have never been fetched successfully."""
    expected_pages = (
        union_all(
            day_plan.select(
                F.lit("index").alias("kind"),
                F.col("query_url").alias("url"),
                "game_date",
            ),
            links.select(
                F.lit("game").alias("kind"),
                F.col("boxscore_url").alias("url"),
                "game_date",
            ),
        )
        .groupBy("kind", "url")
        .agg(F.min("game_date").alias("game_date"))
    )
    fetch_stats = pages.groupBy("url").agg(
        F.bool_or(F.col("html").isNotNull()).alias("fetched"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.max("fetched_at").alias("last_tried"),
    )
    return (
        expected_pages.join(fetch_stats, "url", "left")
        .filter(~F.col("fetched").eqNullSafe(True))
        .select(
            "kind",
            "url",
            "game_date",
            F.zeroifnull("fetches").alias("failed_fetches"),
            "last_tried",
        )
    )


def request_progress(
    day_plan: DataFrame, pages: DataFrame, links: DataFrame, archive: DataFrame
) -> DataFrame:
    """Report crawl status per planned site and day, with counts of linked games and stored games and tables."""
    index_fetches = pages.filter(is_index_url(F.col("url")) & F.col("html").isNotNull())
    index_fetches = index_fetches.groupBy(F.col("url").alias("query_url")).agg(
        F.count("*").alias("fetches")
    )
    link_counts = links.groupBy("query_url").agg(F.count("*").alias("linked_games"))
    archive_counts = archive.groupBy("query_url").agg(
        F.count_distinct("boxscore_url").alias("stored_games"),
        F.count("*").alias("table_count"),
        F.count_if(grid_failed()).alias("failed_tables"),
    )
    status = (
        F.when(F.col("fetches") == 0, "not_fetched")
        .when(F.col("linked_games") == 0, "no_games")
        .when(F.col("stored_games") < F.col("linked_games"), "partial")
        .otherwise("stored")
    )
    for counts in (index_fetches, link_counts, archive_counts):
        day_plan = day_plan.join(counts, "query_url", "left")
    return day_plan.fillna(0).select(
        "site",
        "game_date",
        "query_url",
        status.alias("status"),
        "linked_games",
        *archive_counts.columns[1:]
    )


def fetch_log(pages: DataFrame) -> DataFrame:
    """Return one narrow row per fetch with its UTC hour, size in bytes (null on failure) and index-page flag."""
    epoch_seconds = F.unix_seconds("fetched_at")
    return pages.select(
        "fetch_id",
        F.timestamp_seconds(
            epoch_seconds - F.pmod(epoch_seconds, SECONDS_PER_HOUR)
        ).alias("hour_start"),
        F.octet_length("html").alias("html_bytes"),
        is_index_url(F.col("url")).alias("is_index"),
    ).distinct()


def fetch_health(log: DataFrame) -> DataFrame:
    """Aggregate a :func:`fetch_log` into hourly totals of fetches, failures and bytes."""
    return log.groupBy("hour_start").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("html_bytes").isNull()).alias("failed"),
        F.count_if("is_index").alias("index_fetches"),
        F.zeroifnull(F.sum("html_bytes")).alias("html_bytes"),
    )
