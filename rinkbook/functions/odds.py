"""Betting odds conversions and returns.

American odds of -150 stake 150 to win 100, and +130 stake 100 to win 130. Decimal odds are the payout per
unit staked, including the stake.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def american_to_decimal(odds: Column) -> Column:
    """Convert American odds to decimal: -200 gives 1.5 and 130 gives 2.3. Odds of 0 give 1 (no profit)."""
    return F.when(odds < 0, (100 - odds) / -odds).otherwise(1 + odds / 100)


def implied_probability(decimal_odds: Column) -> Column:
    """Return the break-even win probability, which includes the bookmaker's margin."""
    return 1 / decimal_odds


def has_edge(win_probability: Column, decimal_odds: Column, min_edge: float) -> Column:
    """Return whether the win probability exceeds the implied probability by more than ``min_edge``."""
    return win_probability - implied_probability(decimal_odds) > min_edge


def probability_band(american_odds: Column, num_bins: int) -> Column:
    """Return the implied probability's zero-based index among ``num_bins`` equal-width bins over [0, 1].

    Multiplying before the single division prevents boundary values, such as -150 at 0.6, from being rounded
    into the bin below.
    """
    stake = F.when(american_odds < 0, -american_odds).otherwise(100)
    bin_index = F.floor(num_bins * stake / (F.abs(american_odds) + 100))
    return F.when(bin_index >= num_bins, num_bins - 1).otherwise(bin_index).cast("int")


def net_return(won: Column, decimal_odds: Column) -> Column:
    """Return the profit on a one-unit stake, where ``won`` is 1 or 0."""
    return won * decimal_odds - 1


def clamp_probability(probability: Column, epsilon: float) -> Column:
    """Clamp a probability to ``[epsilon, 1 - epsilon]``."""
    low, high = epsilon, 1 - epsilon
    return (
        F.when(probability < low, low)
        .when(probability > high, high)
        .otherwise(probability)
    )
