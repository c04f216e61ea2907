"""Queries that merge late-arriving games and lines into stored tables."""
