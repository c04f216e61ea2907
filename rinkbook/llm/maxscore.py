"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

A vector is a map from term to weight, so the search supports both term impacts and quantised embeddings.
Weights may be negative. Each task indexes its candidates one bounded-size shard at a time and streams the
stored queries against that index in blocks, so each vector is shuffled and indexed once regardless of the
number of queries. Shard results are then merged per query. ``spark.checkpoint.dir`` must be accessible to
PyArrow.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook import filesystem
from rinkbook.llm.batches import chunk_ranges
from rinkbook.staging import scratch_folder

# A shard is searched in geometrically growing segments, so a small segment sets the initial threshold.
FIRST_SEGMENT = 1024
SEGMENT_GROWTH = 8
READ_ROWS = 1024

# Sums below this magnitude cannot overflow int64. Queries that could exceed it are scored with Python ints.
_MAX_SAFE_SUM = 2.0**62
_RESULT_SCHEMA = "query_id long, id long, score long, overflow long"


def quantise(embedding: Column, scale: int) -> Column:
    """Map each index of a dense vector to ``floor(scale * x)``; null if any ``x`` is null or non-finite."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    indices = F.transform(values, lambda _, i: i.cast("long"))
    return F.when(
        all_finite,
        F.map_from_arrays(indices, F.transform(values, lambda x: F.floor(x * scale))),
    )


class Vectors:
    """Rows of ``id``, ``terms`` and ``weights``, sorted by id and stored as flat arrays."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        terms = rows["terms"].combine_chunks()
        weights = rows["weights"].combine_chunks()
        self.ids = rows["id"].to_numpy()
        self.offsets = terms.offsets.to_numpy()
        self.terms = terms.values.to_numpy()
        self.weights = weights.values.to_numpy()
        self.owners = np.repeat(np.arange(len(rows)), np.diff(self.offsets))


class Segment:
    """An inverted index over consecutive candidates, with each term's minimum and maximum weight."""

    def __init__(self, vectors: Vectors, start: int, end: int):
        first = vectors.offsets[start]
        last = vectors.offsets[end]
        term_order = first + np.argsort(vectors.terms[first:last], kind="stable")
        docs = vectors.owners[term_order] - start
        weights = vectors.weights[term_order]
        self.ids = vectors.ids[start:end]
        self.terms, starts = np.unique(vectors.terms[term_order], return_index=True)
        self.postings = list(
            zip(np.split(docs, starts[1:]), np.split(weights, starts[1:]))
        )
        self.highest = np.maximum.reduceat(weights, starts)
        self.lowest = np.minimum.reduceat(weights, starts)

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of exactly those candidates that score above ``threshold``."""
        term_indices = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, side="right") > term_indices
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        max_abs_impacts = np.maximum(
            np.fabs(self.highest[term_indices]), np.fabs(self.lowest[term_indices])
        )
        if np.fabs(weights) @ max_abs_impacts >= _MAX_SAFE_SUM:
            weights = weights.astype(object)
        bounds = np.maximum(
            weights * self.highest[term_indices], weights * self.lowest[term_indices]
        ).clip(min=0)
        bound_order = np.argsort(bounds)
        sorted_terms = list(
            zip(term_indices[bound_order].tolist(), weights[bound_order].tolist())
        )
        # Terms are non-essential as long as their cumulative upper bound does not exceed the threshold.
        cumulative_bounds = np.concatenate([[0], np.cumsum(bounds[bound_order])])
        num_non_essential = np.count_nonzero(cumulative_bounds[1:] <= threshold)

        scores = np.zeros(len(self.ids), weights.dtype)
        for term, weight in sorted_terms[num_non_essential:]:
            docs, impacts = self.postings[term]
            np.add.at(scores, docs, weight * impacts.astype(scores.dtype, copy=False))
        candidates = np.flatnonzero(
            scores + cumulative_bounds[num_non_essential] > threshold
        )
        scores = scores[candidates]

        for i in reversed(range(num_non_essential)):
            if not len(candidates):
                break
            term, weight = sorted_terms[i]
            scores += weight * self._probe(term, candidates).astype(
                scores.dtype, copy=False
            )
            is_competitive = scores + cumulative_bounds[i] > threshold
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.ids[candidates], scores

    def _probe(self, term: int, wanted: np.ndarray) -> np.ndarray:
        """Look up the term's weight for each candidate in ``wanted``, or 0 where the term is absent."""
        docs, impacts = self.postings[term]
        if len(docs) == len(self.ids):
            return impacts[wanted]
        positions = np.minimum(docs.searchsorted(wanted), len(docs) - 1)
        return impacts[positions] * (docs[positions] == wanted)


class Shard:
    """An index over a subset of the candidates, split into segments in ascending id order."""

    def __init__(self, candidates: Vectors):
        offsets = [0]
        while offsets[-1] < len(candidates.ids):
            offsets.append(
                min(
                    len(candidates.ids),
                    max(FIRST_SEGMENT, offsets[-1] * SEGMENT_GROWTH),
                )
            )
        self.segments = [
            Segment(candidates, start, end) for start, end in pairwise(offsets)
        ]

    def search(self, queries: Vectors, k: int, skip_own_id: bool) -> pa.RecordBatch:
        """Return the top ``k`` candidates per query as ``query_id``, ``id``, ``score`` and ``overflow``.

        Scores outside the int64 range are clamped, with ``overflow`` set to 1 or -1.
        """
        results = [np.empty((4, 0), np.int64)]
        limits = np.iinfo(np.int64)
        for query_id, (first, last) in zip(queries.ids, pairwise(queries.offsets)):
            terms = queries.terms[first:last]
            weights = queries.weights[first:last]
            ids = scores = np.empty(0, np.int64)
            for segment in self.segments:
                # Later segments have higher ids, so their candidates lose ties with the k-th best.
                threshold = int(scores[-1]) if len(scores) == k else -np.inf
                new_ids, new_scores = segment.above(terms, weights, threshold)
                allowed = (new_ids != query_id) | (not skip_own_id)
                ids = np.append(ids, new_ids[allowed])
                scores = np.append(scores, new_scores[allowed])
                top_indices = np.argsort(-scores, kind="stable")[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
            clamped = scores.clip(limits.min, limits.max)
            result = (
                np.full(len(ids), query_id),
                ids,
                clamped,
                np.sign(scores - clamped),
            )
            results.append(np.array(result, np.int64))
        return pa.record_batch(
            list(np.hstack(results)), ["query_id", "id", "score", "overflow"]
        )


def _deduplicate_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Drop invalid rows and return one row of ``terms`` and ``weights`` per ``id``."""
    entries = F.col(vector).cast("map<long, long>")
    parts = F.struct(
        F.map_keys(entries).alias("terms"), F.map_values(entries).alias("weights")
    )
    valid_parts = F.when(
        F.forall(F.map_values(entries), lambda weight: weight.isNotNull()), parts
    )
    deduplicated = rows.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.max(valid_parts).alias("parts")
    )
    return deduplicated.dropna().select("id", "parts.*")


def _rebatch_by_postings(
    batches: Iterator[pa.RecordBatch], target_postings: int
) -> Iterator[Vectors]:
    """Regroup rows into batches of one to two times ``target_postings``, unless a single vector is larger."""
    buffer, size = [], 0
    for batch in batches:
        sizes = pc.list_value_length(batch["terms"]).to_numpy() + 1
        for start, end in chunk_ranges(sizes, target_postings):
            buffer.append(batch[start:end])
            if (size := size + sizes[start:end].sum()) >= target_postings:
                yield Vectors(pa.Table.from_batches(buffer))
                buffer, size = [], 0
    if buffer:
        yield Vectors(pa.Table.from_batches(buffer))


def _read_parquet_batches(folder: str) -> Iterator[pa.RecordBatch]:
    fs, path = filesystem.arrow_location(folder)
    for entry in fs.get_file_info(FileSelector(path)):
        if entry.extension == "parquet":
            with fs.open_input_file(entry.path) as file:
                yield from pq.ParquetFile(file).iter_batches(
                    READ_ROWS, use_threads=False
                )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
    shard_postings: int = 1 << 19,
    block_postings: int = 1 << 18,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` and a ``vector`` that maps integers to integers. Ties go to the
    smaller key. Vectors with no common term, including empty ones, score 0. Rows with a null key, vector or
    weight are ignored. Rows with the same key are deduplicated by keeping the greatest vector.
    Weights may have any magnitude; the job fails only if a returned score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    folder = filesystem.qualify_path(
        queries.sparkSession, scratch_folder(queries.sparkSession)
    )
    if not filesystem.is_arrow_accessible(folder):
        raise OSError(f"PyArrow can't reach {folder}")
    _deduplicate_vectors(queries, key, vector).write.parquet(
        queries_path := f"{folder}/queries"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in map(Shard, _rebatch_by_postings(batches, shard_postings)):
            for block in _rebatch_by_postings(
                _read_parquet_batches(queries_path), block_postings
            ):
                yield shard.search(block, k, skip_own_id)

    shard_results = _deduplicate_vectors(candidates, key, vector).mapInArrow(
        search_partition, _RESULT_SCHEMA
    )
    window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("overflow"), "id"
    )
    ranked = shard_results.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    overflow_error = F.raise_error(
        F.format_string("a score of query %d does not fit into 64 bits", "query_id")
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(overflow_error)
    return ranked.select(
        "query_id", "rank", F.col("id").alias(key), score.alias("score")
    )
