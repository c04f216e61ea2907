"""Queries that compile and validate the sportsbook's season sheets."""
