"""Queries for settled bets and their returns."""
