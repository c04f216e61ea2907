"""Queries that parse the raw archive into games, goals, players and penalties."""
