"""Matrix-free conjugate gradient solvers for positive definite systems too large to store as a matrix.

Both solvers stop once the residual norm is at most ``tolerance`` times the norm of the right-hand side.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.models.newton import iterate_with_limit
from rinkbook.operators.skew import Transform
from rinkbook.staging import materialize, relay

MAX_ITERATIONS = 10_000


def solve_local(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for ``x`` in memory."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    error = initial_error = rhs @ rhs
    for _ in iterate_with_limit(MAX_ITERATIONS, "the linear system"):
        if error <= initial_error * tolerance**2:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        previous_error, error = error, residual @ residual
        direction = residual + error / previous_error * direction


def solve_distributed(
    matvec: Transform, rhs: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Solve as in :func:`solve_local`, with vectors stored as DataFrames of ``keys`` and ``value``."""
    solution, residual, direction, product = map(
        F.col, ["solution", "residual", "direction", "value"]
    )
    with relay() as checkpoint:
        state = checkpoint(rhs).select(*keys, F.lit(0.0), "value", "value")
        state = state.toDF(*keys, "solution", "residual", "direction")
        error = initial_error = state.agg(F.zeroifnull(F.sum(residual**2))).first()[0]
        for _ in iterate_with_limit(MAX_ITERATIONS, "the linear system"):
            if error <= initial_error * tolerance**2:
                return materialize(state.select(*keys, solution.alias("value")))
            state = checkpoint(
                state.join(
                    matvec(state.select(*keys, direction.alias("value"))), list(keys)
                )
            )
            step = error / state.agg(F.sum(direction * product)).first()[0]
            updates = {
                "solution": solution + step * direction,
                "residual": residual - step * product,
            }
            state = state.withColumns(updates).drop("value")
            previous_error, error = error, state.agg(F.sum(residual**2)).first()[0]
            state = state.withColumn(
                "direction", residual + error / previous_error * direction
            )
