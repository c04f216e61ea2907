"""Count all similarity links within dense clusters of texts, shuffling each text only once.

A small sample of each cluster determines its *consensus*, the ``c`` shingles found in most sampled texts.
Every text is then stored as a *diff*: the consensus shingles it lacks and the extra shingles it adds. If it
contains ``a`` consensus shingles, its ``lead`` is ``2a - c``. The intersection size of two texts is exactly
the mean of their leads plus the intersection size of their diffs.

1. An added shingle that is unique to one text only affects its size. Texts that are otherwise identical
   are grouped into one *pattern*.
2. Patterns so close to the consensus that any two must be linked form a *clique*, counted by an aggregation.
3. The rest are compared block by block with all patterns in their cluster, using short integer-encoded diffs.
"""

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.llm.batches import lengths_to_offsets, concat_ranges, iter_sorted_groups
from rinkbook.llm.shingles import Shingles
from rinkbook.operators.skew import join_summary
from rinkbook.operators.tables import union_fill
from rinkbook.staging import materialize, staged

# Texts sampled per consensus. Each is replicated to every block of its cluster, so a cluster has more blocks than this.
CONSENSUS_SAMPLE_SIZE = 5
# Pattern blocks are sized by their number of diff entries. Each pattern counts as at least this many.
MIN_ENTRIES = 16
SMALLEST_BLOCK_ENTRIES = 1 << 11
LARGEST_BLOCK_ENTRIES = 1 << 18

_DIFF_SCHEMA = "home long, leaf long, copies long, size long, lead long, lacks array<long>, adds array<string>"
_BLOCK_KEYS = ["home", "slice"]
_PATTERN_KEYS = ["home", "size", "lead", "entries"]
_TILE_KEYS = ["home", "one_block", "other_block"]


def add_consensus_samples(members: DataFrame) -> DataFrame:
    """Append each cluster's (``home``) consensus sample to every ``slice``, flagged by ``votes``."""
    first_slices = members.filter(F.col("slice") < CONSENSUS_SAMPLE_SIZE).groupBy(
        "home", "slice", "slices"
    )
    samples = first_slices.agg(F.min_by("leaf", F.xxhash64("leaf")).alias("leaf"))
    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    return union_fill(
        members.select("home", "slice", "leaf", "copies", F.lit(False).alias("votes")),
        samples.select("home", all_slices, "leaf", F.lit(True).alias("votes")),
    )


def diff_against_consensus(
    texts: pa.Array, num_samples: int, width: int
) -> dict[str, pa.Array | np.ndarray]:
    """Return each text's ``size``, ``lead``, missing consensus indices (``lacks``) and extra shingles (``adds``).

    The first ``num_samples`` texts define the consensus. The same samples in the same order give the same indices.
    """

    def to_list_array(text_ids: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), values
        )

    shingles = Shingles(texts, width)
    all_shingle_ids = shingles.numbers()
    shingle_ids, text_ids = shingles.postings(all_shingle_ids)
    has_majority = 2 * np.bincount(shingle_ids, text_ids < num_samples) > num_samples
    in_consensus = has_majority[shingle_ids]
    is_present = np.zeros((len(texts), has_majority.sum()), bool)
    is_present[
        text_ids[in_consensus], has_majority.cumsum()[shingle_ids[in_consensus]] - 1
    ] = True

    added = np.flatnonzero(~in_consensus)[np.argsort(text_ids[~in_consensus])]
    _, first_indices = np.unique(all_shingle_ids, return_index=True)
    return {
        "size": np.bincount(text_ids, minlength=len(texts)),
        "lead": 2 * is_present.sum(axis=1) - has_majority.sum(),
        "lacks": to_list_array(*np.nonzero(~is_present)),
        "adds": to_list_array(
            text_ids[added], shingles.spelt(first_indices[shingle_ids[added]])
        ),
    }


def _compute_diffs(cluster_texts: DataFrame, width: int) -> DataFrame:
    def diff_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_sorted_groups(batches, _BLOCK_KEYS):
            num_samples = np.count_nonzero(block["votes"])
            columns = {
                name: block[name].combine_chunks()
                for name in ("home", "leaf", "copies")
            }
            yield pa.record_batch(
                columns
                | diff_against_consensus(
                    block["text"].combine_chunks(), num_samples, width
                )
            )[num_samples:]

    blocks = cluster_texts.repartition(*_BLOCK_KEYS).sortWithinPartitions(
        *_BLOCK_KEYS, F.desc("votes"), "leaf"
    )
    return blocks.mapInArrow(diff_blocks, _DIFF_SCHEMA)


def _encode_diffs(diffs: DataFrame) -> DataFrame:
    """Encode diffs as ``entries``: missing consensus indices, plus negative IDs for recurring added shingles."""
    added = diffs.select("home", "leaf", F.explode("adds").alias("shingle"))
    recurring = added.groupBy("home", "shingle").count().filter(F.col("count") > 1)
    with staged(
        recurring.withColumn("number", -1 - F.monotonically_increasing_id())
    ) as shingle_ids:
        sorted_ids = F.sort_array(F.collect_list("number")).alias("numbers")
        ids_by_leaf = (
            join_summary(added, shingle_ids, ["home", "shingle"])
            .groupBy("leaf")
            .agg(sorted_ids)
        )
        entries = F.concat(F.coalesce("numbers", F.array()), "lacks").alias("entries")
        joined = diffs.join(ids_by_leaf, "leaf", "left")
        return materialize(
            joined.select("home", "leaf", "copies", "size", "lead", entries)
        )


def in_clique(lead: Column, size: Column, threshold: float) -> Column:
    """Return whether a text satisfies its half of the link condition, regardless of any overlap between diffs.

    Texts of sizes ``x`` and ``y`` reach the threshold ``t`` if they share ``(x + y) * t / (1 + t)`` shingles.
    """
    # The strict inequality and epsilon prevent false positives from rounding.
    return lead / 2 > size * threshold / (1 + threshold) + 1e-6


def _clique_links(patterns: DataFrame) -> DataFrame:
    members = patterns.filter("in_clique")
    cliques = members.groupBy("home").agg(
        F.min("pattern").alias("leader"), F.sum("documents").alias("all")
    )
    links = F.col("all") - F.col("documents")
    return join_summary(members, cliques, ["home"]).select(
        "pattern", "leader", links.alias("links")
    )


def _build_tiles(patterns: DataFrame, num_tasks: int) -> DataFrame:
    """Replicate each pattern to every tile (pair of blocks) in which it is compared.

    Clique blocks come last and are never paired with each other. Blocks are as large as possible while
    still producing a tile for every task.
    """
    weight = F.greatest(F.size("entries"), F.lit(MIN_ENTRIES))
    outside_clique = ~F.col("in_clique")
    target_size = patterns.agg(F.sum(weight)).first()[0] // isqrt(2 * num_tasks)
    capacity = min(LARGEST_BLOCK_ENTRIES, max(target_size, SMALLEST_BLOCK_ENTRIES))

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, weight)) / capacity), F.count_if(condition)
        )

    counts = patterns.groupBy("home").agg(
        count_blocks(outside_clique), count_blocks(~outside_clique)
    )
    with_counts = join_summary(
        patterns, counts.toDF("home", "loose", "tight").filter("loose > 0"), ["home"]
    )
    non_clique_blocks = F.col("loose")
    clique_blocks = F.col("tight")
    pattern_hash = F.xxhash64("pattern")
    block = F.when(outside_clique, F.pmod(pattern_hash, non_clique_blocks)).otherwise(
        non_clique_blocks + F.pmod(pattern_hash, clique_blocks)
    )
    num_tiles = F.when(outside_clique, non_clique_blocks + clique_blocks).otherwise(
        non_clique_blocks
    )
    replicated = with_counts.withColumn(
        "met", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    paired_block = F.col("met")
    tile = (
        F.col("home"),
        F.least(block, paired_block).alias("one_block"),
        F.greatest(block, paired_block).alias("other_block"),
    )
    sides = (block <= paired_block).alias("asks"), (block >= paired_block).alias(
        "answers"
    )
    return replicated.select(
        *tile, *sides, "pattern", "documents", "size", "lead", "entries"
    )


def compare_patterns(tile: pa.Table, threshold: float) -> pa.RecordBatch:
    """Compare a tile's probe side (``asks``) with its build side (``answers``).

    Returns each linked ``pattern`` with its ``leader`` and number of ``links``. Patterns probe an inverted
    index of the build side's entries one at a time, so memory is linear in the tile size.
    """
    columns = ("asks", "answers", "pattern", "documents", "size", "lead")
    is_probe, is_build, pattern_ids, doc_counts, sizes, leads = (
        tile[name].to_numpy() for name in columns
    )
    entries, entry_rows = (
        func(tile["entries"]).to_numpy()
        for func in (pc.list_flatten, pc.list_parent_indices)
    )
    index = np.flatnonzero(is_build[entry_rows])
    index = index[np.argsort(entries[index])]
    starts, ends = (
        entries[index].searchsorted(entries, side) for side in ("left", "right")
    )
    postings = entry_rows[index]
    offsets = lengths_to_offsets(np.bincount(entry_rows, minlength=len(tile)))

    links = np.zeros(len(tile), np.int64)
    leaders = np.arange(len(tile))
    for row in np.flatnonzero(is_probe):
        span = slice(offsets[row], offsets[row + 1])
        diff_overlap = np.bincount(
            postings[concat_ranges(starts[span], ends[span])], minlength=len(tile)
        )
        overlap = (leads[row] + leads) // 2 + diff_overlap
        linked = np.flatnonzero(
            is_build & (overlap / (sizes[row] + sizes - overlap) >= threshold)
        )
        linked = linked[linked != row]
        links[row] += doc_counts[linked].sum()
        links[linked[~is_probe[linked]]] += doc_counts[row]
        if (leaders[linked] != leaders[row]).any():
            leaders[np.isin(leaders, leaders[linked], kind="table")] = leaders[row]
    return pa.record_batch(
        {"pattern": pattern_ids, "leader": pattern_ids[leaders], "links": links}
    ).filter(links > 0)


def _compute_pairwise_links(patterns: DataFrame, threshold: float) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compare_patterns(tile, threshold)
            for tile in iter_sorted_groups(batches, _TILE_KEYS)
        )

    # Tiles are small but compute-heavy, so fix the partition count to stop Spark from coalescing them by size.
    num_tasks = int(patterns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        _build_tiles(patterns, num_tasks)
        .repartitionByRange(num_tasks, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return tiles.mapInArrow(compare_tiles, "pattern long, leader long, links long")


def find_dense_cluster_links(
    cluster_texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return edges from each ``leaf`` to a connected ``leader``, with ``links`` summing to the leaf's total.

    ``cluster_texts`` is the output of :func:`add_consensus_samples` for at least one cluster, with each leaf's
    ``text``. A link counts once for each of the other leaf's ``copies``.
    """
    with staged(_compute_diffs(cluster_texts, width)) as diffs:
        leaves = _encode_diffs(diffs)
    grouped = leaves.groupBy(*_PATTERN_KEYS).agg(
        F.min("leaf").alias("pattern"), F.sum("copies").alias("documents")
    )
    patterns = materialize(
        grouped.withColumn(
            "in_clique", in_clique(F.col("lead"), F.col("size"), threshold)
        )
    )
    pattern_links = materialize(
        _compute_pairwise_links(patterns, threshold).unionByName(
            _clique_links(patterns)
        )
    )

    totals = pattern_links.groupBy("pattern").agg(F.sum("links").alias("links"))
    overlap = F.col("lead") + F.size("entries")
    internal_links = F.when(
        overlap / (2 * F.col("size") - overlap) >= threshold,
        F.col("documents") - F.col("copies"),
    )
    links = (F.zeroifnull("links") + F.zeroifnull(internal_links)).alias("links")
    leaf_patterns = join_summary(
        leaves, patterns.join(totals, "pattern", "left"), _PATTERN_KEYS
    )
    linked = leaf_patterns.select(
        "leaf", F.col("pattern").alias("leader"), links
    ).filter(F.col("links") > 0)
    return union_fill(
        linked, pattern_links.select(F.col("pattern").alias("leaf"), "leader")
    )
