"""Probabilities for sums and differences of Poisson goal counts."""

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tail cutoff: this many standard deviations plus this many goals from the mean. The tail mass is below 1e-13.
REACH_DEVIATIONS, REACH_GOALS = 8, 16
# Later terms of the series are below 1e-11 for any rates.
MAX_TERMS = 40


def skellam_survival(rate_x: Column, rate_y: Column, threshold: Column) -> Column:
    """Return ``P(X - Y > threshold)`` for independent Poisson counts with rates ``rate_x`` and ``rate_y``.

    Summing over scores would get slower as the rates grow, or require a cap on goals. This instead inverts
    the characteristic function of the difference (Davies, 1973), which needs a bounded number of terms.
    """
    mean = rate_x - rate_y
    variance = rate_x + rate_y
    boundary = F.floor(threshold) + 0.5
    cutoff = F.rint(REACH_DEVIATIONS * F.sqrt(variance)) + REACH_GOALS

    def add_term(acc: Column, index: Column) -> Column:
        angle = (index - 0.5) * pi / acc["reach"]
        amplitude = F.exp(-2 * acc["variance"] * F.sin(angle / 2) ** 2) / F.sin(
            angle / 2
        )
        term = (
            amplitude
            * F.sin(acc["mean"] * F.sin(angle) - acc["edge"] * angle)
            / (2 * acc["reach"])
        )
        return acc.withField("chance", acc["chance"] + term)

    fields = {
        "mean": mean,
        "variance": variance,
        "edge": boundary,
        "reach": cutoff,
        "chance": F.lit(0.5),
    }
    initial_state = F.struct(*(value.alias(name) for name, value in fields.items()))
    term_indices = F.sequence(F.lit(1), F.least(cutoff, F.lit(MAX_TERMS)).cast("int"))
    probability = F.aggregate(term_indices, initial_state, add_term)["chance"]
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), probability))
    return (
        F.when(mean - boundary >= cutoff, 1.0)
        .when(boundary - mean >= cutoff, 0.0)
        .when(boundary - mean < cutoff, clamped)
    )
