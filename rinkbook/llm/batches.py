"""Helpers for processing rows in Python workers in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rinkbook.session import small_batches
from rinkbook.staging import materialize

# Processing a chunk of text takes tens of times its size in memory.
CHUNK_BYTES = 1 << 21


def ensure_batch_size(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if its session has a batch size set; otherwise materialize it with a temporary one."""
    with small_batches(df.sparkSession) as is_overridden:
        return materialize(df) if is_overridden else df


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` indices of consecutive chunks, each exceeding ``limit`` by at most its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def text_chunk_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield :func:`chunk_ranges` of about ``CHUNK_BYTES`` each. ``texts`` must not contain nulls."""
    yield from chunk_ranges(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    release_memory()


def sanitize_text(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    convert: Callable[[pa.Array], pa.Array],
    text: str | Column,
    return_type: DataType | str,
) -> Column:
    """Apply ``convert`` to a text column in chunks using an Arrow UDF. Individual texts are never split."""

    @F.arrow_udf(return_type)
    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [convert(texts[start:end]) for start, end in text_chunk_ranges(texts)]
        )

    # Mark the UDF nondeterministic so Spark doesn't inline it into filters and evaluate it twice per row.
    return convert_batch.asNondeterministic()(sanitize_text(text))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each group of a partition sorted by integer keys, avoiding a UDF call per group."""

    def iter_key_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for _, slices in groupby(iter_key_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in slices])
    release_memory()
