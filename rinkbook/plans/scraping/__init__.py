"""Queries for crawl requests, fetched pages and the raw archive."""
