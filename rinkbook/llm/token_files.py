"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

Each file holds a range of document ids, in ascending order::

    concatenated token ids                  little-endian; 16 bits if the vocabulary allows, else 32
    document boundaries                     Elias-Fano: 0, then the end offset of each document
    document ids                            Elias-Fano: offset from the first id; nulls sort last, not stored
    footer                                  see ``_FOOTER``

Each task attempt writes to a unique file name, and Spark then commits ``manifest.parquet``, which lists the
files in order. Orphaned files from lost executors never appear in a manifest and are never read. The output
directory must also be accessible to PyArrow: a shared mount, HDFS or an object store.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkbook import filesystem
from rinkbook.llm.batches import (
    lengths_to_offsets,
    chunk_ranges,
    small_batches,
    text_chunk_ranges,
    sanitize_text,
)
from rinkbook.llm.elias_fano import EliasFano
from rinkbook.llm.tokens import Encoder, pack_ids, worker_encoder
from rinkbook.operators.sequences import add_global_row_index
from rinkbook.sources.releases import current_release, new_release
from rinkbook.staging import staged

# A read task loads the boundaries of READ_DOCS documents and about READ_TOKENS token ids at a time.
READ_DOCS = 1 << 16
READ_TOKENS = 1 << 20

MAGIC = b"TOKENEF1"
# Token count, bytes per token, first document id, byte sizes of the boundaries and document ids, magic.
_FOOTER = "<QBqII8s"
_MANIFEST_SCHEMA = "file string, part long, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


class TokenFile:
    """Random-access reader for the documents in an open token file. Loads only the compact index."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        footer = file.read_at(footer_bytes, max(0, file.size() - footer_bytes))
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_tokens, width, self._first_doc_id, boundary_bytes, doc_id_bytes, _ = (
            struct.unpack(_FOOTER, footer)
        )
        index = file.read_at(boundary_bytes + doc_id_bytes, n_tokens * width)
        self._file, self._width = file, width
        self._boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index[boundary_bytes:])

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token ids of the document at index ``place``."""
        return self.ids(*self.offsets([place, place + 1]))

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the token offsets of the documents at ``indices``; ``len(self)`` gives the token count."""
        return self._boundaries.select(indices).astype(np.int64)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ids of the documents at ``indices``, with null for documents that have no id."""
        indices = np.asarray(indices)
        has_id = indices < self._doc_ids.count
        doc_ids = np.zeros(len(indices), np.int64)
        doc_ids[has_id] = (
            self._doc_ids.select(indices[has_id]).astype(np.int64) + self._first_doc_id
        )
        return pa.array(doc_ids, mask=~has_id)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range [start, end)."""
        content = self._file.read_at(
            int(end - start) * self._width, int(start) * self._width
        )
        return np.frombuffer(content, f"<u{self._width}")


def _write_file(
    file: pa.NativeFile, batches: Iterable[pa.RecordBatch], encoder: Encoder, width: int
) -> dict[str, int | None]:
    """Tokenize sorted documents, stream them to a file and return its manifest metadata."""
    doc_ids, lengths = [], []
    for batch in batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        for start, end in text_chunk_ranges(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][start:end])
            file.write(token_ids.astype(f"<u{width}"))
            lengths.append(np.diff(offsets))
    doc_ids, offsets = np.concatenate(doc_ids), lengths_to_offsets(
        np.concatenate(lengths)
    )
    first_id, last_id = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
    base_id = first_id or 0
    n_tokens = int(offsets[-1])
    index = [
        EliasFano.encode(values.astype(np.uint64)).to_bytes()
        for values in (offsets, doc_ids - base_id)
    ]
    file.write(
        b"".join(
            [
                *index,
                struct.pack(_FOOTER, n_tokens, width, base_id, *map(len, index), MAGIC),
            ]
        )
    )
    return {
        "first_doc_id": first_id,
        "last_doc_id": last_id,
        "n_docs": len(offsets) - 1,
        "n_tokens": n_tokens,
    }


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_json: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Write each document's token ids plus ``end_id`` to a new ``output_dir`` release, sorted by integer key.

    A null or empty text is stored as just ``end_id``. Rows with duplicate keys are all stored, in a
    deterministic order, and null keys sort last. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    width = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    texts_df = docs_df.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    # Including the partition id lets even a heavily duplicated row be split across files.
    tiebreakers = {"content": F.xxhash64("text"), "origin": F.spark_partition_id()}
    # Sort before tokenizing so that range partition sampling does not tokenize everything a second time.
    sorted_df = texts_df.withColumns(tiebreakers).orderBy(
        F.asc_nulls_last("doc_id"), *tiebreakers
    )

    with new_release(spark, output_dir) as release:
        release_uri = filesystem.qualify_path(spark, release)
        # Fail fast, before sorting, if PyArrow does not support the file system.
        filesystem.arrow_location(release_uri)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            partition_id = TaskContext.get().partitionId()
            encoder = worker_encoder(tokenizer_json, end_id)
            filename = f"part-{partition_id:06d}-{uuid.uuid4().hex}.tokens"
            fs, path = filesystem.arrow_location(release_uri)
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{filename}") as file:
                metadata = _write_file(
                    file, chain([first_batch], batches), encoder, width
                )
            schema = pa.schema(
                {"file": pa.string(), **dict.fromkeys(["part", *metadata], pa.int64())}
            )
            yield pa.RecordBatch.from_pylist(
                [{"file": filename, "part": partition_id, **metadata}], schema
            )

        with small_batches(spark), staged(
            sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        ) as files_df:
            offsets_df = (
                add_global_row_index(files_df, [], ["part"])
                .with_running_sum("end", F.col("n_tokens"))
                .rows
            )
        manifest_df = offsets_df.select(
            *files_df.columns, (F.col("end") - F.col("n_tokens")).alias("start")
        )
        manifest_df.write.parquet(f"{release}/manifest.parquet")


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current release's manifest: ``folder``, ``file``, document id range and ``start`` offset."""
    release = current_release(spark, output_dir)
    if release is None:
        raise FileNotFoundError(f"no token files have been published in {output_dir}")
    manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{release}/manifest.parquet"
    )
    return manifest_df.withColumn(
        "folder", F.lit(filesystem.qualify_path(spark, release))
    )


def _read_document_batches(
    token_file: TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for first_doc in range(0, len(token_file), READ_DOCS):
        indices = np.arange(first_doc, min(first_doc + READ_DOCS, len(token_file)) + 1)
        offsets = token_file.offsets(indices)
        for start, end in chunk_ranges(np.diff(offsets), READ_TOKENS):
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids(indices[start:end]),
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_ids(
                        token_file.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )


def read_token_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read every stored document as ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = filesystem.arrow_location(entry["folder"])
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_document_batches(TokenFile(file), entry["start"])

    manifest_df = read_manifest(spark, output_dir)
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
