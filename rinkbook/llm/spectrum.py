"""Leading eigenvalues and eigenvectors of an integer scatter matrix, via its characteristic polynomial.

The polynomial is exact, so the rank and eigenvalue multiplicities are too, and small components are as
accurate as large ones regardless of the difference in scale. Work is parallelized over primes and then over
components. Each costs the cube of the dimension, independent of the number of vectors.

Matrices are NumPy arrays of Python integers. Polynomials are lists of integer coefficients, constant first.
"""

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from math import isqrt, prod
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# A root's interval is narrowed until it is this many times smaller than its distance to 0 or any other root.
ROOT_SEPARATION_FACTOR = 1 << 64
# Each inverse iteration step shrinks the components along other eigenvectors by about the separation factor.
ITERATIONS = 2
GUARD_DIGITS = 30
# For double precision: the shift's offset from the root as a fraction of the trace, and the maximum vector
# precision in bits.
DOUBLE_OFFSET = 2e-10
DOUBLE_BITS = 512


class Root(NamedTuple):
    """A root in (``low``, ``high``] with multiplicity ``times``; ``greater`` counts the roots above it."""

    low: Fraction
    high: Fraction
    greater: int
    times: int


def prime_limit(size: int) -> int:
    """Return the prime bound below which modular matrix-vector products of this size are exact in doubles."""
    return isqrt(2**53 // (size + 1))


def _residues(values: np.ndarray, prime: int) -> np.ndarray:
    return (values.astype(np.int64) % prime).astype(float)


def hessenberg_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix to a similar upper Hessenberg matrix modulo a prime (Wilkinson, 1965, chapter 6).

    Builds a triangular basis by eliminating the earlier vectors from the image of the latest one. The matrix
    is only multiplied by vectors and never updated, so each step reduces vectors rather than every entry.
    """
    matrix_mod = (matrix % prime).astype(float)
    size = len(matrix)
    basis = np.eye(size)
    inverse = np.eye(size)
    hessenberg = np.zeros((size, size))
    for prev, curr in pairwise(range(size + 1)):
        image = _residues(matrix_mod[:, prev:] @ basis[prev, prev:], prime)
        hessenberg[:curr, prev] = weights = _residues(
            inverse[:curr, :curr] @ image[:curr], prime
        )
        if curr == size:
            break
        residual = _residues(image[curr:] - weights @ basis[:curr, curr:], prime)
        if len(pivots := np.flatnonzero(residual)):
            hessenberg[curr, prev] = residual[pivots[0]]
            basis[curr, curr:] = _residues(
                residual * pow(int(residual[pivots[0]]), -1, prime), prime
            )
            if pivots[0]:
                swap = [curr, curr + pivots[0]]
                for view in (matrix_mod, matrix_mod.T, basis[: curr + 1]):
                    view[:, swap] = view[:, swap[::-1]]
        inverse[curr, :curr] = _residues(
            -basis[:curr, curr] @ inverse[:curr, :curr], prime
        )
    return hessenberg


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime below :func:`prime_limit`.

    Uses the recurrence over leading principal submatrices of the Hessenberg form (Cohen, 1993).
    """
    hessenberg = hessenberg_modulo(matrix, prime)
    size = len(matrix)
    polynomials = np.eye(size + 1)
    subdiag_products = np.empty(0)
    for prev, curr in pairwise(range(size + 1)):
        subdiag_products = np.append(
            _residues(subdiag_products * hessenberg[prev, prev - 1], prime), 1
        )
        weights = _residues(hessenberg[:curr, prev] * subdiag_products, prime)
        shifted = np.append(0, polynomials[prev, :prev])
        polynomials[curr, :curr] = _residues(
            shifted - weights @ polynomials[:curr, :curr], prime
        )
    return polynomials[size].astype(np.int64)


def _generate_primes(limit: int, min_product: int) -> Iterator[int]:
    """Yield primes below ``limit`` in descending order until their product exceeds ``min_product``."""
    divisors = np.arange(2, isqrt(limit) + 1)
    while min_product:
        limit -= 1
        if limit < 2:
            raise OverflowError(
                "the matrix is too large for the primes that doubles can work with"
            )
        if (limit % divisors).all():
            min_product //= limit
            yield limit


def _map_on_executors(
    spark: SparkSession, inputs: Sequence[int], solve: Callable, element: str
) -> list[list]:
    """Apply ``solve`` to each input on the executors and collect the short result lists in input order."""

    @F.arrow_udf(f"array<{element}>")
    def solve_udf(indices: pa.Array) -> pa.Array:
        return pa.array([solve(inputs[i]) for i in indices.to_pylist()])

    n_tasks = min(len(inputs), spark.sparkContext.defaultParallelism)
    results_df = spark.range(len(inputs), numPartitions=max(n_tasks, 1)).select(
        "id", solve_udf("id")
    )
    return [result for _, result in sorted(results_df.collect())]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Compute the exact polynomial by Chinese remaindering. The matrix must have no negative eigenvalues."""
    size = len(scatter)
    # The absolute coefficients sum to prod(1 + eigenvalue), which is largest when all eigenvalues are equal.
    bound = (2 + scatter.trace() // size) ** size
    primes = list(_generate_primes(prime_limit(size), 2 * bound))
    remainders = _map_on_executors(
        spark, primes, lambda prime: polynomial_modulo(scatter, prime), "long"
    )
    modulus = prod(primes)
    crt_basis = np.array(
        [modulus // prime * pow(modulus // prime, -1, prime) for prime in primes],
        object,
    )
    return (
        (crt_basis @ np.array(remainders, object) + bound) % modulus - bound
    ).tolist()


def _taylor_signs(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield the signs of the polynomial and its successive derivatives at ``point``."""
    coeffs = [
        coeff * point.denominator**power
        for power, coeff in enumerate(reversed(polynomial))
    ]
    while coeffs:
        *coeffs, value = accumulate(
            coeffs, lambda acc, coeff: acc * point.numerator + coeff
        )
        yield (value > 0) - (value < 0)


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots above ``point`` using Descartes' rule of signs, which is exact if all roots are real."""
    return sum(
        prev != curr
        for prev, curr in pairwise(filter(None, _taylor_signs(polynomial, point)))
    )


def isolate_root(polynomial: Sequence[int], number: int) -> Root:
    """Isolate the ``number``-th largest root (1-based, counting multiplicity). The root must be positive."""
    low, high = Fraction(0), Fraction(1 << polynomial[-2].bit_length())
    n_above_low, n_above_high = count_roots_above(polynomial, low), 0

    def is_isolated() -> bool:
        margin = (high - low) * ROOT_SEPARATION_FACTOR
        counts = (
            count_roots_above(polynomial, point)
            for point in (low - margin, high + margin)
        )
        return margin < low and tuple(counts) == (n_above_low, n_above_high)

    while not is_isolated():
        for _ in range(ROOT_SEPARATION_FACTOR.bit_length()):
            mid = (low + high) / 2
            if n_above_low - n_above_high > 1:
                n_above_mid = count_roots_above(polynomial, mid)
            else:
                # With one root left, the polynomial's sign is enough to tell which half contains it.
                sign = next(_taylor_signs(polynomial, mid))
                n_above_mid = (
                    n_above_low if sign == (-1) ** n_above_low else n_above_high
                )
            if n_above_mid >= number:
                low, n_above_low = mid, n_above_mid
            else:
                high, n_above_high = mid, n_above_mid
    return Root(low, high, n_above_high, n_above_low - n_above_high)


def _make_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize a Decimal matrix in place and return a function that solves for a right-hand side."""
    size = len(matrix)
    permutation = np.arange(len(matrix))
    for row in range(size - 1):
        swap = [row, row + np.abs(matrix[row:, row]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )

    def solve(rhs: np.ndarray) -> np.ndarray:
        vector = rhs[permutation]
        for row in range(size):
            vector[row + 1 :] -= matrix[row + 1 :, row] * vector[row]
        for row in reversed(range(size)):
            vector[row] /= matrix[row, row]
            vector[:row] -= matrix[:row, row] * vector[row]
        return vector

    return solve


def _inverse_iterate_in_doubles(matrix: np.ndarray, root: Root) -> np.ndarray | None:
    """Run inverse iteration, using double precision only to solve for the corrections (Neumaier, 1985).

    Residuals are exact, so one as small as the root's interval proves the vector accurate to about
    ``1 / ROOT_SEPARATION_FACTOR``. Returns None if double precision cannot distinguish the root from another.
    """
    size = len(matrix)
    trace = matrix.trace()
    width = root.high - root.low
    if root.times > 1 or (bits := int(size * trace / width).bit_length()) > DOUBLE_BITS:
        return None
    numerator, denominator = root.high.as_integer_ratio()
    shifted = matrix * denominator - numerator * np.eye(size, dtype=object)
    scale = trace * denominator
    inverse = np.linalg.inv(
        (shifted / scale).astype(float) + DOUBLE_OFFSET * np.eye(size)
    )
    initial = inverse @ np.random.default_rng(0).uniform(-1, 1, size)
    round_to_int = np.frompyfunc(round, 1, 1)
    vector = round_to_int(np.ldexp(initial / np.linalg.norm(initial), bits))
    prev_error = None
    while vector.any():
        residual = shifted @ vector
        squared_norm = vector @ vector
        error = Fraction(residual @ residual, squared_norm * denominator**2)
        if error <= (2 * width) ** 2:
            return (vector / isqrt(squared_norm)).astype(float)
        if prev_error and 4 * error > prev_error:
            break
        vector = vector - round_to_int(inverse @ (residual / scale).astype(float))
        prev_error = error
    return None


def _iterated_in_decimals(matrix: np.ndarray, root: Root, number: int) -> np.ndarray:
    width = root.high - root.low
    with localcontext(
        prec=int(matrix.trace() / width).bit_length() // 3 + GUARD_DIGITS
    ):
        shift = root.low - width
        shifted = matrix * Decimal(1)
        shifted[np.diag_indices(len(matrix))] -= (
            Decimal(shift.numerator) / shift.denominator
        )
        solve, basis = _make_solver(shifted), []
        for rng in map(Random, range(root.greater, number)):
            vector = np.array([Decimal(rng.uniform(-1, 1)) for _ in matrix])
            for _ in range(ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt()
            basis.append(vector)
    return basis[-1].astype(float)


def null_vector(matrix: np.ndarray, root: Root, number: int) -> np.ndarray:
    """Compute a unit eigenvector for the ``number``-th largest root by inverse iteration.

    The entry of largest magnitude is positive. The occurrences of a repeated root get deterministic,
    mutually orthogonal vectors from its eigenspace.
    """
    if (eigenvector := _inverse_iterate_in_doubles(matrix, root)) is None:
        eigenvector = _iterated_in_decimals(matrix, root, number)
    return eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])


def leading_components(
    spark: SparkSession, scatter: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues in descending order, and their unit eigenvectors as rows."""
    polynomial = characteristic_polynomial(spark, scatter) if len(scatter) else [1]
    count = min(count, count_roots_above(polynomial, Fraction(0)))

    def compute_eigenpair(number: int) -> list[float]:
        root = isolate_root(polynomial, number)
        return [float(root.high), *null_vector(scatter, root, number)]

    eigenpairs = np.array(
        _map_on_executors(spark, range(1, count + 1), compute_eigenpair, "double")
    )
    eigenpairs = eigenpairs.reshape(count, len(scatter) + 1)
    return eigenpairs[:, 0], eigenpairs[:, 1:]
