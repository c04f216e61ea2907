"""Queries for team rest, results, form and ratings."""
