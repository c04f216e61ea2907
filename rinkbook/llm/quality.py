"""Text quality filters based on word counts, repetition and compression ratio bands.

The Zstandard compression ratio of prose decreases with length. A ratio far below the expected value indicates
repetition, and one far above it indicates noise, such as encoded data. Fixed-size chunks are checked too,
since a text that is half repetition and half noise has a normal overall ratio.

Metrics are computed in one pass without a shuffle. The rules are column expressions, so stored metrics can be
re-evaluated against different bands without rereading the text.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rinkbook.llm.batches import ensure_batch_size, map_texts
from rinkbook.schemas import DOUBLE, LONG, struct

WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"
CHUNK_BYTES = 1024
LEVEL = 3
# Approximate number of n-grams processed per bucket for very long texts.
LOT_WINDOWS = 1 << 19

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS_SCHEMA = struct(
    **dict.fromkeys(COUNT_COLUMNS, LONG),
    n_bytes=LONG,
    ratio=DOUBLE,
    chunks=ArrayType(DOUBLE),
)


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-original size ratios for a text of ``length`` bytes."""

    length: int
    lowest: float
    highest: float


# The lower bound is about half the ratio of typical prose. The upper bound is just under the ratio of base64
# for short texts and of random letters for long ones; below 128 bytes even prose may not compress.
PROSE_BANDS = (
    CompressionBand(128, 0.40, 1.00),
    CompressionBand(256, 0.33, 0.89),
    CompressionBand(1024, 0.26, 0.75),
    CompressionBand(4096, 0.21, 0.65),
    CompressionBand(16384, 0.18, 0.57),
    CompressionBand(65536, 0.15, 0.56),
)


def _flag_repeated_words(doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    N-gram ids are built one word at a time, pruning unique prefixes at each step. Identical n-grams start
    with the same word, so they can be bucketed by that word and processed one bucket at a time.
    """
    last_offset = WINDOW_WORDS - 1
    num_buckets = len(codes) // LOT_WINDOWS + 1
    bucket_ids = np.where(
        doc_indices[:-last_offset] == doc_indices[last_offset:],
        codes[:-last_offset] % num_buckets,
        -1,
    )
    is_repeated = np.zeros(len(codes), bool)
    for bucket in range(num_buckets):
        starts = np.flatnonzero(bucket_ids == bucket)
        prefix_ids = doc_indices[starts]
        for offset in range(WINDOW_WORDS):
            prefix_keys = prefix_ids * len(codes) + codes[starts + offset]
            _, prefix_ids, counts = np.unique(
                prefix_keys, return_inverse=True, return_counts=True
            )
            is_duplicate = counts[prefix_ids] > 1
            starts = starts[is_duplicate]
            prefix_ids = prefix_ids[is_duplicate]
        for offset in range(WINDOW_WORDS):
            is_repeated[starts + offset] = True
    return is_repeated


def _encode_nonblank_parts(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Flatten split texts and return the document index, dictionary code and value of each non-blank part."""
    flat = parts.flatten()
    is_nonblank = pc.and_not(pc.not_equal(flat, ""), pc.ascii_is_space(flat))
    doc_indices = pc.list_parent_indices(parts).filter(is_nonblank)
    nonblank = flat.filter(is_nonblank)
    return (
        doc_indices.to_numpy(),
        nonblank.dictionary_encode().indices.to_numpy(),
        nonblank,
    )


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    def count_per_doc(
        doc_indices: np.ndarray, weights: pa.Array | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    doc_indices, codes, words = _encode_nonblank_parts(pc.ascii_split_whitespace(texts))
    line_doc_indices, line_codes, _ = _encode_nonblank_parts(
        pc.split_pattern(texts, "\n")
    )
    _, first_indices = np.unique(
        line_doc_indices * len(line_codes) + line_codes, return_index=True
    )
    return [
        count_per_doc(doc_indices),
        count_per_doc(doc_indices, pc.utf8_length(words)),
        pc.count_substring_regex(texts, SYMBOLS).to_numpy().astype(np.int64),
        count_per_doc(line_doc_indices)
        - count_per_doc(line_doc_indices[first_indices]),
        count_per_doc(doc_indices[_flag_repeated_words(doc_indices, codes)]),
    ]


def _compute_metrics(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(LEVEL, write_content_size=False).compress
    frame_bytes = len(compress(b""))

    def compute_ratio(text: bytes) -> float | None:
        return (
            min((len(compress(text)) - frame_bytes) / len(text), 1.0) if text else None
        )

    def compute_chunk_ratios(text: bytes) -> list[float]:
        last_start = len(text) - CHUNK_BYTES
        starts = (
            [*range(0, last_start, CHUNK_BYTES), last_start] if last_start > 0 else []
        )
        return [compute_ratio(text[start : start + CHUNK_BYTES]) for start in starts]

    encoded = texts.cast(pa.large_binary()).to_pylist()
    sizes = pa.array(map(len, encoded), pa.int64())
    ratios = pa.array(map(compute_ratio, encoded), pa.float64())
    chunks = pa.array(map(compute_chunk_ratios, encoded), pa.list_(pa.float64()))
    return pa.StructArray.from_arrays(
        [*_compute_counts(texts), sizes, ratios, chunks], METRICS_SCHEMA.names
    )


def compute_text_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Return each row's ``keep`` columns with metrics for its full text. Null text is treated as empty.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated
    5-gram. ``ratio`` is the compressed size, excluding frame overhead, divided by the UTF-8 size ``n_bytes``,
    and is null for empty text. ``chunks`` lists the per-chunk ratios of texts longer than one chunk; the last
    chunk overlaps the previous one so that all have the same size.
    """
    metrics = map_texts(_compute_metrics, text, METRICS_SCHEMA)
    metrics_df = docs.select(F.struct(*keep).alias("kept"), metrics.alias("found"))
    return ensure_batch_size(metrics_df).select("kept.*", "found.*")


def _interpolate_limit(
    length: Column, bands: Sequence[CompressionBand], side: str
) -> Column:
    """Interpolate a limit linearly between bands over log length, clamping beyond the first and last band."""
    points = sorted((log2(band.length), getattr(band, side)) for band in bands)
    log_length = F.log2(length)
    segments = (
        F.when(log_length < x1, y0 + (y1 - y0) * (log_length - x0) / (x1 - x0))
        for (x0, y0), (x1, y1) in pairwise(points)
    )
    return F.coalesce(
        F.when(log_length <= points[0][0], points[0][1]),
        *segments,
        F.lit(points[-1][1]),
    )


def apply_quality_rules(
    metrics: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    min_words: int = 10,
    max_repeat_pct: int = 20,
    max_outlier_chunk_pct: int = 25,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the rejection ``reason`` to :func:`compute_text_metrics` output.

    The base rules reject texts with too few words or too many repeated words. The bands reject texts whose
    compression ratio is out of range for their length, or that have too many out-of-range chunks. Limits are
    inclusive. If several rules fail, the first is reported.
    """

    def check_bounds(ratio: Column, length: Column) -> tuple[Column, Column]:
        return ratio < _interpolate_limit(
            length, bands, "lowest"
        ), ratio > _interpolate_limit(length, bands, "highest")

    def is_outlier(chunk_ratio: Column) -> Column:
        too_low, too_high = check_bounds(chunk_ratio, F.lit(CHUNK_BYTES))
        return too_low | too_high

    too_short = F.col("n_words") < min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")
    repetitive, incompressible = check_bounds(F.col("ratio"), F.col("n_bytes"))
    rejection_rules = {
        "too few words": too_short,
        "repeated words": too_many_repeats,
        "repetitive": repetitive,
        "incompressible": incompressible,
        "odd chunks": 100 * F.size(F.filter("chunks", is_outlier))
        > max_outlier_chunk_pct * F.size("chunks"),
    }
    reason = F.coalesce(
        *(F.when(condition, label) for label, condition in rejection_rules.items())
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return metrics.withColumns(result_cols)


def _interpolate_band(length: int, bands: Sequence[CompressionBand]) -> CompressionBand:
    lengths, *sides = zip(*sorted(bands))
    return CompressionBand(
        length,
        *(float(np.interp(log2(length), np.log2(lengths), side)) for side in sides),
    )


def fit_bands(
    reference_metrics: DataFrame,
    fallback: Sequence[CompressionBand] = (),
    tail: float = 0.005,
    lower_margin: float = 0.02,
    upper_margin: float = 0.1,
    min_texts: int = 50,
) -> tuple[CompressionBand, ...]:
    """Fit bands for one text domain from the :func:`compute_text_metrics` output of all its good examples.

    Fitted bands are much narrower than generic prose bands, so they also catch menus and runs of symbols.
    Each power-of-two length bucket with at least ``min_texts`` examples gets a band from the ``tail`` to the
    ``1 - tail`` quantile, widened by the margins. Other lengths use the ``fallback`` limits. Raises
    ``ValueError`` if no band can be fitted and there is no fallback. Ratios are rounded to three decimals, so
    counts are partially aggregated before the shuffle and stay few for any corpus size.
    """
    length = F.pow(2, F.round(F.log2("n_bytes"))).cast("long").alias("length")
    counts = (
        reference_metrics.filter(F.col("n_bytes") > 1)
        .groupBy(length, F.round("ratio", 3).alias("ratio"))
        .count()
    )
    quantiles = F.percentile("ratio", [tail, 1 - tail], F.col("count"))
    fitted = {
        length: CompressionBand(
            length, lowest * (1 - lower_margin), highest * (1 + upper_margin)
        )
        for length, num_texts, (lowest, highest) in counts.groupBy("length")
        .agg(F.sum("count"), quantiles)
        .collect()
        if num_texts >= min_texts
    }
    if not fitted and not fallback:
        raise ValueError(f"no length has {min_texts} texts to fit a band to")
    adjacent_lengths = {
        adjacent
        for length in fitted
        for adjacent in (length // 2, length * 2)
        if fallback
    }
    defaults = {
        length: _interpolate_band(length, fallback)
        for length in adjacent_lengths | {band.length for band in fallback}
    }
    return tuple(sorted((defaults | fitted).values()))
