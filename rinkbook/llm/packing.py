"""Pack documents into fixed-length training sequences, splitting only those that exceed the length."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook.llm.batches import (
    lengths_to_offsets,
    small_batches,
    text_chunk_ranges,
    sanitize_text,
)
from rinkbook.llm.bin_completion import complete_bins
from rinkbook.llm.tokens import pack_ids, worker_encoder
from rinkbook.staging import materialize


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces of ``capacity`` tokens.

    Returns ``key``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    The last piece may be shorter. A null or empty text yields one piece containing only the end id. Each row
    is treated as a separate document, even if its key is duplicated or null.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = worker_encoder(tokenizer, end_id)
            keys, texts = batch.columns
            for start, end in text_chunk_ranges(texts):
                ids, offsets = encoder.encode(texts[start:end])
                piece_counts = -(-np.diff(offsets) // capacity)
                doc_indices = np.repeat(np.arange(end - start), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(piece_counts)[doc_indices]
                )
                bounds = np.append(
                    offsets[doc_indices] + piece_indices * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        key: keys.take(start + doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(bounds),
                        "ids": pack_ids(ids, bounds),
                    }
                )

    texts = docs.select(key, sanitize_text(text).alias(text))
    added_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(split_batches, StructType([texts.schema[0], *added_fields]))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    lot_pieces: int = 8192,
    search_steps: int = 200_000,
) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as it can, adding ``sequence_id`` and ``offset``.

    Rows are hashed into buckets of about ``lot_pieces``, so each bucket follows the corpus's length
    distribution, and each is packed by :func:`~rinkbook.llm.bin_completion.complete_bins`. Bucketing wastes
    about half a sequence per bucket. ``search_steps`` limits only the search for a better packing, never the
    number of rows packed.

    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Duplicate rows
    are each packed. Rows whose length is null, below 1 or above ``capacity`` get nulls in both columns.
    """
    pieces = pieces.drop("sequence_id", "offset")
    passthrough_cols = [f"column_{index}" for index in range(len(pieces.columns))]
    # Materialize the generated row ids so they stay stable across task retries.
    indexed = pieces.select("*", "length", F.monotonically_increasing_id())
    with small_batches(pieces.sparkSession):
        indexed = materialize(indexed.toDF(*passthrough_cols, "length", "serial"))
    num_buckets = max(1, -(-indexed.count() // lot_pieces))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("serial")
        rows_by_length = defaultdict(list)
        for row_index, length in enumerate(bucket["length"].to_pylist()):
            if length is not None and 0 < length <= capacity:
                rows_by_length[length].append(row_index)
        lengths = [
            length
            for length, row_indices in rows_by_length.items()
            for _ in row_indices
        ]
        first_id = bucket["lot"][0].as_py()
        sequence_ids = [None] * len(bucket)
        offsets = [None] * len(bucket)
        for sequence_index, sequence in enumerate(
            complete_bins(lengths, capacity, search_steps)
        ):
            offset = 0
            for length in sequence:
                row_index = rows_by_length[length].pop()
                sequence_ids[row_index], offsets[row_index] = (
                    first_id + sequence_index * num_buckets,
                    offset,
                )
                offset += length
        assignments = {
            "sequence_id": pa.array(sequence_ids, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
        return pa.table({name: bucket[name] for name in passthrough_cols} | assignments)

    bucketed = indexed.withColumn(
        "lot", F.pmod(F.xxhash64("serial"), F.lit(num_buckets))
    )
    added_fields = StructType.fromDDL("sequence_id long, offset long")
    packed = bucketed.groupBy("lot").applyInArrow(
        pack_bucket,
        StructType([*indexed.select(*passthrough_cols).schema, *added_fields]),
    )
    return packed.toDF(*pieces.columns, *added_fields.names)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``offsets`` where attention resets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
