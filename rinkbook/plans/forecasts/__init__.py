"""Queries that fit, apply and backtest models."""
