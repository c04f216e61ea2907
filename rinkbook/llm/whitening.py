"""PCA whitening of integer embeddings: project onto the principal components and scale to unit variance.

All sums over the vectors are exact integers, so the components don't depend on partitioning or on the
vectors' distance from the origin. Each task reduces its rows to one matrix, and Spark sums the matrices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.llm.spectrum import leading_components
from rinkbook.staging import staged

# The difference of two entries below this magnitude fits in 64 bits.
ENTRY_LIMIT = 1 << 62
# A double can exactly represent a sum of 2^17 products of such digits, which bounds a block's dimensions.
DIGIT_BITS = 18
BLOCK_ENTRIES = 1 << 17

_WIDE, _WIDE_LIMIT = pa.decimal128(38), 10**38
_MODEL_SCHEMA = pa.schema(
    {
        "n": pa.int64(),
        **dict.fromkeys(["origin", "remainder"], pa.list_(pa.int64())),
        "components": pa.list_(pa.list_(pa.float64())),
        **dict.fromkeys(["variances", "explained"], pa.list_(pa.float64())),
        "identity_error": pa.float64(),
    }
)


def quantise_vector(embedding: Column, scale: int) -> Column:
    """Quantise each entry ``x`` to ``floor(scale * x)``, or null if that is not finite or exceeds 62 bits."""
    values = embedding.cast("array<double>")
    return F.transform(
        values, lambda x: F.when(F.abs(x * scale) < ENTRY_LIMIT, F.floor(x * scale))
    )


def _split_digits(values: np.ndarray) -> list[np.ndarray]:
    low_digit = np.fmod(values, 1 << DIGIT_BITS)
    high_digits = (values - low_digit) >> DIGIT_BITS
    return [
        low_digit.astype(float),
        *(_split_digits(high_digits) if high_digits.any() else ()),
    ]


def exact_product(subscripts: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute an exact ``np.einsum`` of two blocks as Python integers, using per-digit doubles for speed."""
    right_digits = _split_digits(right)
    return sum(
        np.einsum(subscripts, lhs, rhs, optimize=True).astype(np.int64).astype(object)
        << DIGIT_BITS * power
        for left_power, lhs in enumerate(_split_digits(left))
        for power, rhs in enumerate(right_digits, left_power)
    )


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``n`` vectors, represented as ``origin + remainder / n``."""

    n: int
    origin: np.ndarray
    remainder: np.ndarray

    def offsets(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Yield the vectors minus ``origin``, in blocks of rows."""
        rows = vectors.flatten().to_numpy().reshape(len(vectors), len(self.origin))
        block_size = BLOCK_ENTRIES // len(self.origin)
        return (
            rows[start : start + block_size] - self.origin
            for start in range(0, len(rows), block_size)
        )

    def deviations(self, offsets: np.ndarray) -> np.ndarray:
        """Return the squared norm of ``n * (vector - mean)`` for each vector."""
        squares = exact_product("ri,ri->r", offsets, offsets)
        cross_terms = exact_product("ri,i->r", offsets, self.remainder)
        return (
            self.n**2 * squares
            - 2 * self.n * cross_terms
            + sum(x**2 for x in self.remainder.tolist())
        )


@dataclass(frozen=True)
class Whitening:
    """A PCA model: unit ``components`` as rows, by descending ``variances``, and explained variance ratios.

    ``identity_error`` is the maximum absolute difference between the covariance of the whitened training
    vectors and the identity matrix.
    """

    centre: ExactMean
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, offsets: np.ndarray) -> np.ndarray:
        """Whiten a block produced by :meth:`ExactMean.offsets`."""
        return (
            (offsets - self.centre.remainder / self.centre.n)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single row, so later vectors can be whitened into the same space."""
        fields = vars(self.centre) | vars(self)
        row = {name: np.asarray(fields[name]).tolist() for name in _MODEL_SCHEMA.names}
        return spark.createDataFrame(pa.Table.from_pylist([row], _MODEL_SCHEMA))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model serialised by :meth:`to_table`. Raises ``ValueError`` unless given exactly one row."""
        (row,) = table.take(2)
        mean = ExactMean(
            row.n, np.array(row.origin, np.int64), np.array(row.remainder, np.int64)
        )
        components = np.reshape(row.components, (len(row.variances), len(row.origin)))
        return cls(
            mean,
            components,
            np.array(row.variances),
            np.array(row.explained),
            row.identity_error,
        )


def _is_valid_vector(vector: Column) -> Column:
    in_range = F.forall(
        vector, lambda x: x.isNotNull() & x.between(1 - ENTRY_LIMIT, ENTRY_LIMIT - 1)
    )
    return (F.size(vector) > 0) & in_range


def _compute_mean(vectors: DataFrame, n: int) -> ExactMean:
    entries = vectors.select(F.posexplode("vector"))
    sums = sorted(
        entries.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38)"))).collect()
    )
    divmod_pairs = np.array(
        [divmod(int(total), n) for _, total in sums], np.int64
    ).reshape(-1, 2)
    return ExactMean(n, *divmod_pairs.T)


def _compute_scatter_matrix(vectors: DataFrame, mean: ExactMean) -> np.ndarray:
    """Compute the covariance matrix scaled by ``n**2``, which has only integer entries."""
    dim = len(mean.origin)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in mean.offsets(batch["vector"]))
        total = sum(
            (exact_product("ri,rj->ij", b, b) for b in blocks),
            np.zeros((dim, dim), object),
        )
        indices = np.flatnonzero(np.triu(total))
        high = pa.array(total.flat[indices] >> 64, _WIDE)
        low = pa.array(total.flat[indices] % 2**64, _WIDE)
        yield pa.record_batch({"place": indices, "high": high, "low": low})

    partial_sums = vectors.mapInArrow(
        sum_partition, "place long, high decimal(38), low decimal(38)"
    )
    products = np.zeros((dim, dim), object)
    for index, high, low in partial_sums.groupBy("place").sum("high", "low").collect():
        products.flat[index] = products.T.flat[index] = (int(high) << 64) + int(low)
    remainder = mean.remainder.astype(object)
    return mean.n * products - np.outer(remainder, remainder)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    dim = len(model.variances)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim))
        for batch in batches:
            for whitened in map(model.project, model.centre.offsets(batch["vector"])):
                total += np.vstack([whitened.sum(axis=0), whitened.T @ whitened])
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    sums = (
        vectors.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    means = np.array(
        [value / model.centre.n for _, value in sorted(sums.collect())]
    ).reshape(dim + 1, dim)
    return float(
        np.abs(means[1:] - np.outer(means[0], means[0]) - np.eye(dim)).max(initial=0)
    )


def fit_whitening(
    df: DataFrame, vector_col: str = "vector", components: int = 16
) -> Whitening:
    """Fit a whitening model on deduplicated integer vectors, so duplicates add no weight.

    A vector is excluded if it is null or empty, has an entry that is null or exceeds 62 bits, or is not of
    the most common length (ties go to the longest). Zero-variance directions can't be scaled, so the number
    of components is capped at the rank, which is zero for fewer than two distinct vectors. Components with
    equal variance form a deterministic orthonormal basis of their eigenspace.
    """
    vectors = df.select(F.col(vector_col).cast("array<long>").alias("vector"))
    with staged(
        vectors.filter(_is_valid_vector(F.col("vector"))).distinct()
    ) as distinct_vectors:
        length_counts = distinct_vectors.groupBy(
            F.size("vector").alias("length")
        ).count()
        length, n = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (0, 0)
        training_vectors = distinct_vectors.filter(F.size("vector") == length)
        mean = _compute_mean(training_vectors, n)
        scatter = _compute_scatter_matrix(training_vectors, mean)
        eigvals, eigvecs = leading_components(df.sparkSession, scatter, components)
        model = Whitening(
            mean, eigvecs, eigvals / float(n) ** 2, eigvals / float(scatter.trace())
        )
        return replace(model, identity_error=_identity_error(training_vectors, model))


def whiten(
    df: DataFrame,
    model: Whitening,
    keep_cols: Sequence[str] = ("vec_id",),
    vector_col: str = "vector",
) -> DataFrame:
    """Return each row's ``keep_cols``, ``deviation`` and ``whitened`` vector, without a shuffle.

    Rows whose vector would be excluded from the fit are dropped, and duplicates are kept. The deviation
    comes from :meth:`ExactMean.deviations` and is null if it exceeds 38 digits.
    """

    def whiten_block(offsets: np.ndarray) -> pa.Array:
        exact_deviations = model.centre.deviations(offsets)
        values = model.project(offsets)
        whitened = pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * values.shape[1], values.ravel()
        )
        deviations = pa.array(
            np.where(exact_deviations < _WIDE_LIMIT, exact_deviations, None), _WIDE
        )
        return pa.StructArray.from_arrays(
            [deviations, whitened], ["deviation", "whitened"]
        )

    @F.arrow_udf("struct<deviation: decimal(38), whitened: array<double>>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(whiten_block, model.centre.offsets(vectors))))

    vectors = df.select(
        F.struct(*keep_cols).alias("kept"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = vectors.filter(
        _is_valid_vector(F.col("vector"))
        & (F.size("vector") == len(model.centre.origin))
    )
    result = whiten_vectors.asNondeterministic()("vector")
    return valid_df.select("kept", result.alias("found")).select("kept.*", "found.*")


def explode_components(whitened: DataFrame, model: Whitening) -> DataFrame:
    """Explode the output of :func:`whiten` to one row per 1-based ``component``, with model statistics."""
    other_cols = [
        name for name in whitened.columns if name not in ("deviation", "whitened")
    ]
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    exploded = whitened.select(
        *other_cols, "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    return exploded.select(
        *other_cols,
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
