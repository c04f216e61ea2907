"""Newton's method with step halving, for fitting a single regression or a batch of them.

Solver state is a matrix with one row per model, so the same update works for models fitted within a task
and for models whose sums are aggregated by Spark. Every model must pass the same convergence test.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# A model has converged when the predicted relative loss reduction from a full step is below this threshold.
TOLERANCE = 1e-14
# Relative increase in loss that is tolerated as floating-point error.
ROUNDING_TOLERANCE = 1e-11
MAX_STEPS = 200

# State columns for the best loss and convergence flag. They follow the candidate coefficients and the last step.
LOWEST, SETTLED = -2, -1


def iterate_with_limit(max_iterations: int, description: str) -> Iterator[int]:
    """Yield iteration indices, then raise ``ArithmeticError`` so that an unconverged result is never returned."""
    yield from range(max_iterations)
    raise ArithmeticError(f"{description} did not settle in {max_iterations} passes")


def binomial(score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log partition function, mean and variance of a binary outcome, given its log odds."""
    log_partition = np.logaddexp(0, score)
    return (
        log_partition,
        np.exp(score - log_partition),
        np.exp(score - 2 * log_partition),
    )


def poisson(score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log partition function, mean and variance of a Poisson count, given its log mean."""
    return (np.exp(score),) * 3


def likelihood_terms(
    groups: pa.Table | pa.RecordBatch,
    columns: Sequence[str],
    beta: np.ndarray,
    family: Callable,
) -> np.ndarray:
    """Return each row's contribution to the negative log-likelihood, gradient and Hessian, stacked column-wise.

    ``columns`` lists the outcome sum column, the observation count column, and then the feature columns.
    """
    total, size, *features = (
        groups[name].to_numpy().astype(float)[:, None] for name in columns
    )
    inputs = np.hstack([np.ones_like(size), *features])
    score = (inputs * beta).sum(axis=1, keepdims=True)
    log_partition, mean, variance = family(score)
    outer_products = (inputs[:, :, None] * inputs[:, None, :]).reshape(len(inputs), -1)
    loss = size * log_partition - total * score
    return np.hstack(
        [loss, (size * mean - total) * inputs, size * variance * outer_products]
    )


def start(num_models: int, terms: int) -> np.ndarray:
    """Return the initial solver state, with all coefficients set to 0."""
    state = np.zeros((num_models, 2 * terms + 2))
    state[:, LOWEST] = np.inf
    return state


def coefficients(state: np.ndarray) -> np.ndarray:
    """Return the coefficients to evaluate next, which are the final estimates once a model has converged."""
    return state[:, : state.shape[1] // 2 - 1]


def take_newton_step(
    state: np.ndarray, sums: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Take a Newton step for models whose penalised loss improved, and backtrack by half a step for the rest.

    Coefficients are not updated along directions that are unidentifiable due to collinear features.
    """
    num_terms = len(penalty)
    beta = coefficients(state)
    step = state[:, num_terms:LOWEST] / 2
    best_loss = state[:, LOWEST]
    loss = sums[:, 0] + beta**2 @ penalty / 2
    improved = np.isfinite(sums).all(axis=1) & (
        loss <= best_loss + ROUNDING_TOLERANCE * (1 + np.abs(best_loss))
    )

    gradient = (sums[:, 1 : 1 + num_terms] + penalty * beta)[improved]
    hessian = sums[improved, 1 + num_terms :].reshape(
        -1, num_terms, num_terms
    ) + np.diag(penalty)
    scale = np.sqrt(hessian.diagonal(axis1=1, axis2=2)).clip(
        min=np.finfo(float).tiny ** 0.5
    )
    inverse = np.linalg.pinv(
        hessian / scale[:, :, None] / scale[:, None, :], 1e-13, hermitian=True
    )
    step[improved] = np.einsum("mij,mj->mi", inverse, gradient / scale) / scale

    converged = improved.copy()
    converged[improved] = (gradient * step[improved]).sum(axis=1) <= TOLERANCE * (
        1 + np.abs(loss[improved])
    )
    beta = np.where(improved[:, None], beta - step, beta + step)
    next_state = np.column_stack(
        [beta, step, np.where(improved, loss, best_loss), converged]
    )
    return np.where(state[:, SETTLED:] > 0, state, next_state)


def minimise(
    compute_sums: Callable[[np.ndarray], np.ndarray],
    num_models: int,
    penalty: np.ndarray,
) -> np.ndarray:
    """Return each model's optimal coefficients. ``compute_sums`` must sum :func:`likelihood_terms` per model."""
    state = start(num_models, len(penalty))
    for _ in iterate_with_limit(MAX_STEPS, "the regression"):
        state = take_newton_step(state, compute_sums(coefficients(state)), penalty)
        if state[:, SETTLED].all():
            return coefficients(state)
