"""Word shingles for a batch of texts: hashed for MinHash signatures, and exact for verification.

Texts are lowercased and split on whitespace. A shingle is ``width`` consecutive words. A text with fewer
words yields a single shingle containing all of them, and a text with no words yields none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rinkbook.llm.batches import lengths_to_offsets

# MinHash values per label (a path in one trie). Each takes one byte, so a label fits in a long.
LEVELS = 8

# Shingles found in more texts than this are counted by matrix multiplication, PRODUCT_COLUMNS at a time.
COMMON_SHINGLE = 16
PRODUCT_COLUMNS = 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """All shingles in a batch of texts, including duplicates, in text order.

    ``owners`` holds each shingle's text index, and ``offsets`` the index of each text's first shingle.
    """

    def __init__(self, texts: pa.Array, width: int):
        # Arrow reads one character past trailing whitespace, so append a valid sentinel character.
        padded_texts = pa.concat_arrays(
            [pc.utf8_lower(texts), pa.array(["."], texts.type)]
        )
        tokens = pc.utf8_split_whitespace(padded_texts[:-1])
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
        n_words = np.bincount(text_indices, minlength=len(texts))

        # Pad each text with -1 so that a short text still fills one shingle.
        self._codes = np.full(len(text_indices) + width * len(texts), -1, np.int32)
        self._codes[np.arange(len(text_indices)) + width * text_indices] = (
            encoded.indices.to_numpy()[is_word]
        )
        self._vocabulary = encoded.dictionary
        self._width = width
        counts = np.maximum(n_words - width + 1, n_words > 0)
        self.offsets = lengths_to_offsets(counts)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self._starts = (
            np.arange(len(self.owners))
            + (lengths_to_offsets(n_words + width) - self.offsets)[self.owners]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, consistent across texts and batches."""
        words = self._vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.array([*map(xxh3_64_intdigest, words), 0], np.uint64)[
            self._codes
        ]
        window_hashes = np.zeros(len(word_hashes) - self._width + 1, np.uint64)
        for i in range(self._width):
            window_hashes = (
                window_hashes ^ word_hashes[i : i + len(window_hashes)]
            ) * _HASH_MULTIPLIER
            window_hashes ^= window_hashes >> np.uint64(32)
        return window_hashes[self._starts]

    def numbers(self) -> np.ndarray:
        """Return a collision-free id for each shingle, assigned in order of first appearance."""
        codes = np.column_stack(
            [self._codes[self._starts + i] for i in range(self._width)]
        )
        packed = pa.Array.from_buffers(
            pa.binary(4 * self._width), len(codes), [None, pa.py_buffer(codes)]
        )
        return packed.dictionary_encode().indices.to_numpy().astype(np.int64)

    def spelt(self, indices: np.ndarray) -> pa.Array:
        """Return the shingles at the given indices as space-separated strings."""
        codes = (self._codes[self._starts[indices] + i] for i in range(self._width))
        words = (self._vocabulary.take(pa.array(code, mask=code < 0)) for code in codes)
        separator = pa.scalar(" ", self._vocabulary.type)
        return pc.binary_join_element_wise(*words, separator, null_handling="skip")

    def postings(self, shingle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle id, text index) pairs as two arrays, sorted by shingle id."""
        n_texts = len(self.offsets) - 1
        sorted_keys = np.sort(shingle_ids * n_texts + self.owners)
        return np.divmod(sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], n_texts)


def compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_trees: int
) -> np.ndarray:
    """Compute each text's MinHash signature as one label per tree. Texts with no shingles get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = hashes.astype(np.uint32) | np.uint32(1)
    starts = offsets[non_empty]
    permuted = np.empty_like(values)
    labels = np.zeros((n_trees, len(offsets) - 1), np.uint64)
    for tree in range(n_trees):
        label = np.zeros(len(non_empty), np.uint64)
        for level in range(LEVELS):
            # The hashes are already random, so multiplying by an odd factor is a sufficient permutation.
            factor = np.uint32(xxh3_64_intdigest(b"%d/%d" % (tree, level)) >> 32 | 1)
            min_hashes = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
            label = label << np.uint64(8) | min_hashes.astype(
                np.uint64
            ) * _HASH_MULTIPLIER >> np.uint64(56)
        labels[tree, non_empty] = label
    return labels.T


def count_shared_shingles(shingles: Shingles) -> np.ndarray:
    """Count exactly how many distinct shingles each pair of texts shares; the diagonal has per-text totals."""
    n_texts = len(shingles.offsets) - 1
    shingle_ids, text_indices = shingles.postings(shingles.numbers())
    is_common = np.bincount(shingle_ids)[shingle_ids] > COMMON_SHINGLE

    overlaps = np.zeros((n_texts, n_texts), np.int32)
    left = np.flatnonzero(~is_common)
    padded_ids = np.append(shingle_ids, -1)
    for offset in range(1, COMMON_SHINGLE):
        left = left[padded_ids[left + offset] == shingle_ids[left]]
        if not len(left):
            break
        np.add.at(
            overlaps.reshape(-1),
            text_indices[left] * n_texts + text_indices[left + offset],
            np.int32(1),
        )
    overlaps = overlaps + overlaps.T

    if is_common.any():
        columns = np.unique(shingle_ids[is_common], return_inverse=True)[1]
        rows = text_indices[is_common]
        for start in range(0, columns[-1] + 1, PRODUCT_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + PRODUCT_COLUMNS]))
            incidence = np.zeros((n_texts, columns[chunk][-1] - start + 1), np.float32)
            incidence[rows[chunk], columns[chunk] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, np.bincount(text_indices, minlength=n_texts))
    return overlaps
