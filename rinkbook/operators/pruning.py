"""Prune rows at scan time so that downstream joins don't read or shuffle unneeded data."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.operators.skew import Transform, semi_join, anti_join
from rinkbook.staging import materialize

# A key sets one bit in each 64-bit word of one block. At this load, the false positive rate is about 0.1%.
BLOCK_WORDS = 8
KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 64 MB. Additional keys raise the load per block until the filter saturates.
MAX_BLOCKS = 1 << 20
MAX_KEYS_PER_BLOCK = 160
# Up to this many keys are inlined in an IN predicate, which is pushed down to Parquet's indexes.
NAMED_KEYS = 500


def _block_and_bits(key: str, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and a one-bit mask per word, each chosen by six bits of a second hash."""
    mask_template = "shiftleft(1L, int(shiftright(xxhash64(xxhash64(`{}`)), {}) & 63))"
    masks = [
        F.expr(mask_template.format(key, 6 * word_idx))
        for word_idx in range(BLOCK_WORDS)
    ]
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)), masks


class BloomFilter:
    """A Bloom filter over the single key column of ``wanted``, used to split rows without shuffling them.

    This is a split-block Bloom filter (Putze, Sanders and Singler, 2007), built by aggregating to one row per
    block. Its size is bounded, so it can be broadcast even when the keys cannot. ``wanted`` is re-read on each
    use unless ``stored`` materializes the bitset. Filtered rows must have a key of the same name and type.
    """

    def __init__(self, wanted: DataFrame, stored: bool = False):
        (key,), key_count = wanted.columns, wanted.count()
        self._is_overfull = key_count > MAX_BLOCKS * MAX_KEYS_PER_BLOCK
        block_idx, masks = _block_and_bits(
            key, min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        )
        words = F.array(*map(F.bit_or, masks)).alias("_words")
        blocks = wanted.groupBy(block_idx.alias("_block")).agg(words)
        self._blocks = F.broadcast(
            materialize(blocks) if stored and not self._is_overfull else blocks
        )
        bit_checks = (
            F.col("_words")[word_idx].bitwiseAND(mask) != 0
            for word_idx, mask in enumerate(masks)
        )
        self._passes = reduce(and_, bit_checks, block_idx == F.col("_block"))

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return (
            rows
            if self._is_overfull
            else rows.join(self._blocks, self._passes, "left_semi")
        )

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the complement of :meth:`passed`: rows whose key definitely does not match."""
        return (
            rows.limit(0)
            if self._is_overfull
            else rows.join(self._blocks, self._passes, "left_anti")
        )


def possibly_matching(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``rows`` with a :class:`BloomFilter` of ``wanted``, cast to the key type of ``rows``."""
    (key,) = wanted.columns
    return BloomFilter(
        wanted.select(F.col(key).cast(rows.schema[key].dataType))
    ).passed(rows)


def exclude_keys(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on the single column of ``excluded_keys``, shuffling only Bloom filter matches."""
    bloom_filter = BloomFilter(excluded_keys)
    return bloom_filter.stopped(rows).unionByName(
        anti_join(bloom_filter.passed(rows), excluded_keys)
    )


def build_key_filter(wanted: DataFrame, exact: bool = True) -> Transform:
    """Build a transform that keeps the rows whose key is in the single column of ``wanted``.

    A small key set becomes a pushdown predicate, so scans can skip files, row groups and pages. A large set
    would skip little, so it uses a :class:`BloomFilter` followed by a semi join. If ``exact`` is false, that
    join is omitted: no rows are shuffled, but all rows of false positive keys are kept too. Null keys also
    match. They use a separate scan, because a Bloom filter cannot prune on a predicate that accepts
    nulls.
    """
    (key,) = wanted.columns
    key_values = [value for (value,) in wanted.distinct().take(NAMED_KEYS + 1)]
    if len(key_values) > NAMED_KEYS:
        prefilter = partial(possibly_matching, wanted=wanted)
        return (lambda rows: semi_join(prefilter(rows), wanted)) if exact else prefilter
    matches_key = F.col(key).isin([value for value in key_values if value is not None])
    if None in key_values:
        return lambda rows: rows.filter(matches_key).unionByName(
            rows.filter(F.isnull(key))
        )
    return lambda rows: rows.filter(matches_key)
