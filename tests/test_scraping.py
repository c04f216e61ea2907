"""Tests for scraping against a single-machine reference, and for job interruptions and reruns."""

from datetime import UTC, datetime

import pytest
from rinkbook.plans.scraping import steps
from rinkbook.sources.archive import read_raw
from tests import by_hand
from tests.support import (
    assert_same_rows,
    day,
    normalize_errors,
    stored_rows,
    write_table,
)


def site_day(
    site: str, date: str, scorers: dict[str, str], first_id: int
) -> list[tuple]:
    """Build fetch rows for a day's index page and one page per game, whose only table names the scorer."""
    fetched_at = datetime(2021, 6, 1, tzinfo=UTC)
    anchors = "".join(f'<a href="/boxscores/{game}.html">' for game in scorers)
    query = "month={0.month}&day={0.day}&year={0.year}".format(day(date))
    pages = {f"{site}/boxscores/index.fcgi?{query}": anchors}
    pages |= {
        f"{site}/boxscores/{game}.html": f"<table id=scoring><td>{name}"
        for game, name in scorers.items()
    }
    return [
        (first_id + i, fetched_at, day(date), *page)
        for i, page in enumerate(pages.items())
    ]


def scorers(archive) -> list[str]:
    return sorted(row.grid[0][0] for row in archive.collect())


def test_table_and_id_extraction_includes_unlinked_pages(spark, tables):
    current_pages = by_hand.current_pages(stored_rows(tables, "site_pages"))
    expected = [
        (fetch["fetch_id"], fetch["game_date"], url, *table)
        for url, fetch in current_pages.items()
        for table in by_hand.extract_tables(fetch)
    ]
    assert_same_rows(normalize_errors(steps.extract_tables(spark, tables)), expected)
    assert_same_rows(
        steps.discover_table_ids(spark, tables), [row[2:4] for row in expected]
    )
