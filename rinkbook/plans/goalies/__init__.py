"""Queries for goalie career statistics and betting returns."""
