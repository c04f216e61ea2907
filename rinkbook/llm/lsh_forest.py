"""Jaccard similarity self-join on word shingles, using an LSH forest (Bawa, Condie and Ganesan, 2005).

1. Identical texts are deduplicated into one *leaf*, whose MinHash signature gives it a label in each tree.
2. Sorting a tree's leaves by label forms a prefix trie in which leaves of the same *branch* are adjacent. The
   required prefix starts as the full label and is shortened until the target recall is met, both in theory
   for a pair exactly at the threshold and as measured against brute force on a sample of documents.
3. Boilerplate can produce oversized branches of dissimilar texts. Texts with enough distinctive content are
   rebucketed into small branches keyed by :mod:`~rinkbook.llm.rare_shingles`, without losing any links.
4. Leaves that share a branch are verified exactly. They are grouped into *blocks* of bounded size, and a task
   compares two blocks as a similarity matrix, a *tile*. It emits each leaf's link count and a spanning forest
   of the links, so the list of pairs is never materialized.
5. Pairs within a *dense cluster*, which spans many blocks, bypass the tiles. :mod:`~rinkbook.llm.crowds`
   counts their links from each text's differences from the cluster consensus.
6. The connected components of the link graph are the duplicate classes.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.llm.batches import (
    map_texts,
    concat_ranges,
    small_batches,
    iter_sorted_groups,
    sanitize_text,
)
from rinkbook.llm.crowds import (
    CONSENSUS_SAMPLE_SIZE,
    find_dense_cluster_links,
    add_consensus_samples,
)
from rinkbook.llm.rare_shingles import find_rarest_shingles
from rinkbook.llm.sampling import sample_rows
from rinkbook.llm.shingles import (
    LEVELS,
    Shingles,
    compute_minhash_signatures,
    count_shared_shingles,
)
from rinkbook.operators.graph import temporary_components
from rinkbook.operators.pruning import BloomFilter
from rinkbook.operators.skew import join_summary, semi_join
from rinkbook.staging import materialize, staged

log = logging.getLogger(__name__)

# Minimum length counted per text when sizing blocks, which bounds the dimensions of the similarity matrix.
MIN_CHARS = 2048
MIN_BLOCK_CHARS = 1 << 18
# Most tiles hold only two or three texts, so their results are returned to Spark in batches.
TILES_PER_BATCH = 256
# Sentinel tree id for branches keyed by rare shingles.
RARE_TREE = -1

_BRANCH_KEYS = ["tree", "prefix"]
_TILE_KEYS = ["one_home", "one_slice", "other_home", "other_slice"]


@dataclass(frozen=True)
class ForestConfig:
    """Similarity, recall and partitioning settings for the LSH forest.

    Recall is measured on a sample of ``probe_docs`` documents of any length. The longest are dropped if the
    sample's total size exceeds ``probe_bytes``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.9999
    probe_docs: int = 200
    probe_bytes: int = 1 << 21
    branch_leaves: int = 128
    block_chars: int = 1 << 20

    def recall_bound(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at this depth in at least one tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def depth_for(self, links_by_length: Mapping[int, int]) -> int:
        """Return the maximum depth that meets the target recall, given true link counts by longest match."""
        total_links = sum(links_by_length.values())
        for depth in range(LEVELS, 0, -1):
            found = sum(
                count for length, count in links_by_length.items() if length >= depth
            )
            if (
                self.recall_bound(depth) >= self.target_recall
                and found >= self.target_recall * total_links
            ):
                log.info(
                    "prefixes of length %d find %d of the sample's %d links",
                    depth,
                    found,
                    total_links,
                )
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )


class RecallProbes:
    """Sample documents whose true links are found by brute force while corpus signatures are computed."""

    def __init__(self, texts: list[str], config: ForestConfig):
        shingles = Shingles(pa.array([*texts, ""]), config.shingle_words)
        hashes = shingles.hashes()
        self._threshold = config.threshold
        self._labels = compute_minhash_signatures(
            hashes, shingles.offsets, config.trees
        )
        postings = np.unique(
            np.column_stack([hashes, shingles.owners.astype(np.uint64)]), axis=0
        )
        self._hashes = postings[:, 0].copy()
        self._owners = postings[:, 1].astype(np.int64)
        self._sizes = np.bincount(self._owners, minlength=len(self._labels))

    def matched_lengths(
        self, shingles: Shingles, hashes: np.ndarray, labels: np.ndarray
    ) -> list[list[int]]:
        """Return, per text, the longest common prefix length with each linked but non-identical probe."""
        # The bitmap filter has no false negatives, so texts with too few hits can skip the exact comparison.
        bitmap = np.zeros(1 << 22, bool)
        bitmap[self._hashes >> np.uint64(42)] = True
        hits = np.bincount(
            shingles.owners[bitmap[hashes >> np.uint64(42)]], minlength=len(labels)
        )
        lengths = []
        for doc_hashes, label, max_shared in zip(
            np.split(hashes, shingles.offsets[1:-1]), labels, hits
        ):
            doc_hashes = np.sort(doc_hashes)
            doc_hashes = np.append(
                doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]
            )
            is_candidate = (
                max_shared and max_shared / len(doc_hashes) >= self._threshold
            )
            lengths.append(self._linked(doc_hashes, label) if is_candidate else [])
        return lengths

    def _linked(self, hashes: np.ndarray, label: np.ndarray) -> list[int]:
        postings = concat_ranges(
            *(self._hashes.searchsorted(hashes, side) for side in ("left", "right"))
        )
        overlap = np.bincount(self._owners[postings], minlength=len(self._sizes))
        similarity = overlap / (self._sizes + len(hashes) - overlap)
        linked_labels = self._labels[(similarity >= self._threshold) & (similarity < 1)]
        return [
            (64 - int(min_xor).bit_length()) // 8
            for min_xor in (linked_labels ^ label).min(axis=1)
        ]


def sample_probe_texts(texts: DataFrame, config: ForestConfig) -> list[str]:
    """Sample the texts used to measure recall from a DataFrame with ``id`` and ``text`` columns."""
    sample = sample_rows(texts.select("id", "text"), config.probe_docs).withColumn(
        "text", sanitize_text("text")
    )
    shortest_first = Window.orderBy(F.octet_length("text"), "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative = sample.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(shortest_first)
    )
    return [
        row.text
        for row in cumulative.filter(F.col("bytes") <= config.probe_bytes).collect()
    ]


def _compute_signatures(texts: DataFrame, config: ForestConfig) -> DataFrame:
    """Compute each row's ``labels`` (null if it has no words) and ``matched`` probe prefix lengths."""
    probes = RecallProbes(sample_probe_texts(texts, config), config)

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        shingles = Shingles(batch, config.shingle_words)
        hashes = shingles.hashes()
        labels = compute_minhash_signatures(hashes, shingles.offsets, config.trees)
        offsets = np.arange(len(labels) + 1, dtype=np.int32) * config.trees
        is_empty = pa.array(np.diff(shingles.offsets) == 0)
        label_lists = pa.ListArray.from_arrays(
            offsets, labels.ravel().view(np.int64), mask=is_empty
        )
        match_lengths = pa.array(
            probes.matched_lengths(shingles, hashes, labels), pa.list_(pa.int32())
        )
        return pa.StructArray.from_arrays(
            [label_lists, match_lengths], ["labels", "matched"]
        )

    signature = map_texts(
        compute_batch_signatures,
        "text",
        "struct<labels: array<long>, matched: array<int>>",
    )
    signatures = texts.select(
        "id", "digest", F.length("text").alias("chars"), signature.alias("signature")
    )
    return signatures.select("id", "digest", "chars", "signature.*")


def _find_shared_branches(leaves: DataFrame, depth: int) -> DataFrame:
    """Return ``tree``, ``prefix`` and ``leaf`` for leaves that may share a branch at this depth.

    The tries are sorted globally, so even a huge branch is spread across tasks. A leaf is dropped if both
    adjacent rows have other prefixes. Leaves at a batch boundary are kept, as they may match across it.
    """

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tree = batch["tree"].to_numpy()
            prefix = batch["label"].to_numpy() >> 8 * (LEVELS - depth)
            matches = np.concatenate(
                [[True], (prefix[1:] == prefix[:-1]) & (tree[1:] == tree[:-1]), [True]]
            )
            branches = pa.record_batch(
                {"tree": tree, "prefix": prefix, "leaf": batch["leaf"]}
            )
            yield branches.filter(matches[:-1] | matches[1:])

    tries = leaves.select(F.posexplode("labels").alias("tree", "label"), "leaf")
    return tries.orderBy(*tries.columns).mapInArrow(
        drop_singletons, "tree int, prefix long, leaf long"
    )


def _flag_oversized_branches(branches: DataFrame, max_leaves: int) -> DataFrame:
    """Keep the rows of branches with multiple leaves and add a ``congested`` flag.

    Texts in an oversized branch also collide by chance in many small ones, so all their branches are flagged.
    """
    oversized = (
        branches.groupBy(*_BRANCH_KEYS)
        .count()
        .filter(F.col("count") > max_leaves)
        .drop("count")
    )
    flagged_leaves = (
        semi_join(branches, oversized)
        .select("leaf", F.lit(True).alias("jammed"))
        .distinct()
    )
    summary = (
        branches.join(flagged_leaves, "leaf", "left")
        .groupBy(*_BRANCH_KEYS)
        .agg(F.count("*").alias("count"), (F.count("jammed") > 0).alias("congested"))
    )
    return join_summary(
        branches, summary.filter(F.col("count") > 1).drop("count"), _BRANCH_KEYS
    )


def _get_candidate_texts(
    branches: DataFrame, leaves: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``leaf`` in ``branches`` and whether any of its branches is ``congested``.

    Duplicates and non-candidate texts are filtered out before the shuffle.
    """
    candidates = (
        branches.groupBy("leaf")
        .agg(F.max("congested").alias("congested"))
        .join(leaves, "leaf")
    )
    candidates = materialize(
        candidates.select("leaf", "congested", "digest", F.col("first_id").alias("id"))
    )
    filtered_texts = BloomFilter(candidates.select("id")).passed(texts)
    with_text = candidates.join(
        filtered_texts.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )
    return with_text.select("leaf", "congested", sanitize_text("text").alias("text"))


def _rebucket_distinctive_leaves(
    branches: DataFrame, candidates: DataFrame, config: ForestConfig
) -> DataFrame:
    """Move distinctive leaves from ``congested`` branches to branches keyed by rare shingles."""
    texts = candidates.filter("congested").select("leaf", "text")
    rarest = find_rarest_shingles(
        texts, config.shingle_words, config.threshold, config.branch_leaves
    )
    distinctive = rarest.filter("distinctive").select(
        "leaf", F.lit(True).alias("congested")
    )
    retained = branches.join(distinctive, ["leaf", "congested"], "left_anti").drop(
        "congested"
    )
    added = rarest.select(
        F.lit(RARE_TREE).alias("tree"), F.explode("shingles").alias("prefix"), "leaf"
    )
    return added.unionByName(retained)


def _assign_clusters(branches: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign a cluster id (``home``) to each leaf with candidates. Similar texts usually get the same id.

    Each leaf points to its candidate with the lowest hash and takes that candidate's pointer as its cluster.
    """
    leaf_hash = F.xxhash64("leaf")
    summary = branches.groupBy(*_BRANCH_KEYS).agg(
        F.count("*").alias("count"), F.min(leaf_hash).alias("lowest")
    )
    shared_branches = join_summary(
        branches, summary.filter(F.col("count") > 1), _BRANCH_KEYS
    )
    pointers = shared_branches.groupBy("leaf").agg(F.min("lowest").alias("pointer"))
    next_hops = pointers.select(leaf_hash, "pointer").toDF("pointer", "home")
    clusters = join_summary(pointers, next_hops, ["pointer"]).drop("pointer")
    chars = F.greatest("chars", F.lit(MIN_CHARS)).alias("chars")
    return clusters.join(leaves.select("leaf", "copies", chars), "leaf")


def _blocks(clusters: DataFrame, max_chars: int) -> DataFrame:
    """Split each cluster into ``slices`` blocks and add each leaf's block index as ``slice``.

    Larger blocks replicate texts less, but no block should be much larger than one task's share of the data.
    """
    num_partitions = int(clusters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chars_per_task = (
        clusters.agg(F.zeroifnull(F.sum("chars"))).first()[0] // num_partitions
    )
    num_slices = F.ceil(
        F.sum("chars") / min(max_chars, max(chars_per_task, MIN_BLOCK_CHARS))
    )
    sizes = clusters.groupBy("home").agg(
        F.least(num_slices, F.count("*")).alias("slices")
    )
    return join_summary(clusters, sizes, ["home"]).withColumn(
        "slice", F.pmod(F.xxhash64("leaf"), "slices")
    )


def _join_texts(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the ``text`` of each row's leaf."""
    # Force a sort-merge join: near-duplicates compress so well that Spark might try to broadcast them.
    return df.join(candidates.select("leaf", "text").hint("merge"), "leaf")


def _build_tiles(branches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each leaf for every block that may hold a candidate, except within its own dense cluster.

    Each pair of leaves is compared in at most one tile.
    """
    clustered = branches.join(blocks.select("leaf", "home", "slices"), "leaf")
    branch_clusters = clustered.select(
        *_BRANCH_KEYS, F.col("home").alias("visited"), "slices"
    ).distinct()
    replicas = join_summary(branches, branch_clusters, _BRANCH_KEYS).select(
        "leaf", "visited", "slices"
    )
    replicas = replicas.distinct().join(blocks.drop("slices"), "leaf")
    replicas = replicas.filter(
        (F.col("slices") <= CONSENSUS_SAMPLE_SIZE) | (F.col("visited") != F.col("home"))
    )
    replicas = replicas.withColumn(
        "visited_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )

    source = F.struct("home", "slice")
    target = F.struct(
        F.col("visited").alias("home"), F.col("visited_slice").alias("slice")
    )
    left = F.least(source, target)
    right = F.greatest(source, target)
    tile_cols = dict(
        zip(_TILE_KEYS, [left["home"], left["slice"], right["home"], right["slice"]])
    )
    side = F.when(source < target, 1).when(source > target, 2).otherwise(0)
    return replicas.withColumns({**tile_cols, "side": side}).select(
        *_TILE_KEYS, "side", "leaf", "copies"
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def verify_tile(tile: pa.Table, config: ForestConfig) -> np.ndarray:
    """Return (leaf, component root, linked document count) for each leaf with a link in the tile."""
    side, leaves, copies = (
        tile[name].to_numpy() for name in ("side", "leaf", "copies")
    )
    overlap = count_shared_shingles(
        Shingles(tile["text"].combine_chunks(), config.shingle_words)
    )
    sizes = overlap.diagonal()
    adjacency = overlap / (sizes[:, None] + sizes - overlap) >= config.threshold
    # Leaves of the same block are compared only in the tile that pairs that block with itself.
    adjacency &= (side[:, None] != side) | (side == 0)
    np.fill_diagonal(adjacency, False)
    link_counts = np.array([copies[row].sum() for row in adjacency])
    return np.column_stack(
        [leaves, leaves[_find_component_roots(adjacency)], link_counts]
    )[link_counts > 0]


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, config: ForestConfig
) -> DataFrame:
    """Verify each tile and return ``leaf``, its component root (``leader``) and link count (``links``)."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            verify_tile(tile, config)
            for tile in iter_sorted_groups(batches, _TILE_KEYS)
        )
        while chunk := list(islice(results, TILES_PER_BATCH)):
            yield pa.record_batch(
                list(np.vstack(chunk).T.copy()), ["leaf", "leader", "links"]
            )

    sorted_tiles = (
        _join_texts(tiles, candidates)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return sorted_tiles.mapInArrow(
        verify_partition, "leaf long, leader long, links long"
    )


def _assign_duplicate_classes(leaves: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``n_links`` for each text with near or exact duplicates."""
    links = verified.groupBy("leaf").agg(F.sum("links").alias("links"))
    with temporary_components(
        verified.filter("leaf != leader"), "leaf", "leader"
    ) as components:
        joined = leaves.join(links, "leaf", "left").join(
            components.toDF("leaf", "component"), "leaf", "left"
        )
        members = materialize(
            joined.select(
                "digest",
                "first_id",
                F.coalesce("component", "leaf").alias("component"),
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            ).filter(F.col("n_links") > 0)
        )
    class_ids = members.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return join_summary(members, class_ids, ["component"]).select(
        "digest", "class_id", "n_links"
    )


def find_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Group near-duplicates and return ``key``, ``class_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their :mod:`~rinkbook.llm.shingles` sets is at least
    the threshold. A class is a connected component of the link graph, identified by its smallest non-null
    key. There are no false positives, and a link is missed with probability at most ``1 - target_recall``.

    A text that is null or has no words has no links and forms a singleton class. Every row counts as a
    document, so duplicate rows are linked to each other. Cost is linear in the number of exact duplicates,
    lightly edited copies and texts that share only boilerplate. More heavily edited copies are compared
    pairwise, but as short integer lists, and only once for all copies edited at the same positions.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    texts = texts.withColumn(
        "digest", F.coalesce(F.unhex(F.sha2("text", 256)), F.lit(b""))
    )
    with small_batches(docs.sparkSession):
        signatures = materialize(_compute_signatures(texts, config))
    deduplicated = (
        signatures.filter(F.col("labels").isNotNull())
        .groupBy("digest", "chars", "labels", "matched")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    leaves = materialize(
        deduplicated.withColumn("leaf", F.monotonically_increasing_id())
    )

    links_by_length = (
        leaves.select(F.explode("matched").alias("length")).groupBy("length").count()
    )
    depth = config.depth_for(dict(links_by_length.collect()))
    with (
        small_batches(docs.sparkSession),
        staged(_find_shared_branches(leaves, depth)) as shared_branches,
        staged(
            _flag_oversized_branches(shared_branches, config.branch_leaves)
        ) as flagged_branches,
        staged(_get_candidate_texts(flagged_branches, leaves, texts)) as candidates,
        staged(
            _rebucket_distinctive_leaves(flagged_branches, candidates, config)
        ) as branches,
        staged(_assign_clusters(branches, leaves)) as clusters,
        staged(_blocks(clusters, config.block_chars)) as blocks,
    ):
        verified = materialize(
            _verify_candidates(_build_tiles(branches, blocks), candidates, config)
        )
        if not (
            dense_clusters := blocks.filter(F.col("slices") > CONSENSUS_SAMPLE_SIZE)
        ).isEmpty():
            with_samples = _join_texts(
                add_consensus_samples(dense_clusters), candidates
            )
            dense_links = find_dense_cluster_links(
                with_samples, config.shingle_words, config.threshold
            )
            verified = verified.unionByName(materialize(dense_links))

    return join_summary(
        signatures, _assign_duplicate_classes(leaves, verified), ["digest"], "left"
    ).select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
