"""Group rare spelling variants with a frequent word at edit distance 1.

A sorted word list acts as a flattened trie. Each word is compared with the words after it by extending the
edit distance matrix one row per letter. A word reuses the rows for the prefix it shares with its predecessor,
and once a prefix reaches distance 2, all words with that prefix are skipped (Shang and Merrett, 1996).

Neighbours (words at edit distance 1) differ at only one position. The vocabulary is therefore bucketed into
lists of words that match outside a window of positions, initially the first or second half of the word, and
Spark sorts and scans each list. Oversized lists are split by repeatedly halving their window. A pair is
counted only in the window where its words first differ, so tasks return additive counts and never emit pairs.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.llm.batches import lengths_to_offsets, concat_ranges
from rinkbook.operators.skew import join_summary, semi_join, anti_join
from rinkbook.operators.tables import union_all, union_fill
from rinkbook.staging import materialize, relay

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# Approximate number of words, across lists, to scan in one batch.
PORTION_WORDS = 50_000
# Scans with more than this many letters remaining skip runs of matching letters in one step.
GLIDE_LETTERS = 32

# A list covers the pairs whose shorter word has ``length`` letters and that first differ in [start, end).
_LIST_KEYS = ["list", "length", "start", "end"]
_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(
    docs_df: DataFrame,
    min_length: int = 7,
    keep: Sequence[str] = (),
    text: str = "text",
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Return the ``keep`` columns and a ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. A null text produces no rows.
    """
    matches = F.explode(
        F.regexp_extract_all(text, F.lit(f"{letter_pattern}{{{min_length},}}+"), 0)
    )
    # translate() is slow, so use it only where non-ASCII letters must be preserved.
    translated = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")
    ).otherwise(translated)
    return docs_df.select(*keep, matches.alias("word")).withColumn("word", lowercased)


def count_words(
    words_df: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its row count as ``n``."""
    counts_df = (
        words_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.filter(F.col("n") >= min_count)


class SortedLists:
    """Concatenated sorted lists of distinct words. ``is_list_start`` marks the first word of each list.

    Letter ``d`` of a word (1-based) is stored at its start offset plus ``d``, and the padding around a word
    matches no letter. ``shared`` holds the length of each word's longest common prefix (LCP) with the
    previous word, or -1 at list boundaries.
    """

    def __init__(self, words: pa.Array, is_list_start: np.ndarray):
        self.lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(self.lengths + 4)
        self.starts = offsets[:-1]
        self.letters = np.full(offsets[-1], -1, np.int32)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<i4"
        )
        self.letters[concat_ranges(self.starts, self.starts + self.lengths) + 1] = (
            code_points
        )

        self.shared = np.full(len(words) + 1, -1)
        non_first = np.flatnonzero(~is_list_start)
        self.shared[non_first] = self._agreeing(
            self.starts[non_first] + 1, self.starts[non_first - 1] + 1
        )

    def _agreeing(
        self, left_offsets: np.ndarray, right_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of offsets, doubling the compared span each pass."""
        lcp, active, span = (
            np.zeros(len(left_offsets), np.int64),
            np.arange(len(left_offsets)),
            1,
        )
        while len(active):
            window = np.arange(span - 1, 2 * span - 1)
            left, right = (
                self.letters.take(pos[active, None] + window, mode="clip")
                for pos in (left_offsets, right_offsets)
            )
            matches = (left == right) & (left >= 0)
            all_match = matches.all(axis=1)
            lcp[active] += np.where(all_match, span, matches.argmin(axis=1))
            active, span = active[all_match], 2 * span
        return lcp

    def _glide(
        self, rows: list, queries: np.ndarray, place: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        """Copy each scan's row forward while letters match on every viable diagonal; return the new depths."""
        row = self.starts[queries] + depth
        letter_offsets = self.starts[place] + depth + 1
        steps = self.lengths[place] - depth - 1
        for diagonal, distances in enumerate(rows):
            viable = np.flatnonzero(distances[row] <= 1)
            steps[viable] = np.minimum(
                steps[viable],
                self._agreeing(letter_offsets[viable], row[viable] + diagonal),
            )
        skipped_rows = concat_ranges(row + 1, row + 1 + steps)
        for distances in rows:
            distances[skipped_rows] = np.repeat(distances[row], steps)
        return depth + steps

    def _range_ends(self) -> np.ndarray:
        """Return, for each word, the index of the next word with a smaller LCP value."""
        ends = np.arange(len(self.shared)) + 1
        active = np.flatnonzero(self.shared >= 0)
        while len(active := active[self.shared[ends[active]] >= self.shared[active]]):
            ends[active] = ends[ends[active]]
        return ends

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices and common prefix lengths of all pairs at edit distance 1 within each list.

        Each word is a query against the words after it. All scans advance in lockstep.
        """
        letters = self.letters
        starts = self.starts
        lengths = self.lengths
        lcp = self.shared
        # Row d of a query holds the edit distances between the candidate's first d letters and the query's
        # first d - 1, d and d + 1. Each scan starts from the query compared with itself.
        rows = [np.full(len(letters), distance, np.int8) for distance in (1, 0, 1)]
        queries = np.flatnonzero(lcp[1:] >= 0)
        range_ends = self._range_ends()
        candidates = queries + 1
        depth = lcp[queries + 1]
        pair_lcp = lcp[queries + 1]
        while len(queries):
            if len(
                long_scans := np.flatnonzero(
                    lengths[candidates] - depth > GLIDE_LETTERS
                )
            ):
                depth[long_scans] = self._glide(
                    rows, queries[long_scans], candidates[long_scans], depth[long_scans]
                )
            depth = depth + 1
            letter, row = letters[starts[candidates] + depth], starts[queries] + depth
            subdiag, diag, superdiag = (distances[row - 1] for distances in rows)
            subdiag = np.minimum(subdiag + (letter != letters[row - 1]), diag + 1)
            diag = np.minimum(
                diag + (letter != letters[row]), np.minimum(subdiag, superdiag) + 1
            )
            superdiag = np.minimum(superdiag + (letter != letters[row + 1]), diag + 1)
            for distances, updated in zip(rows, (subdiag, diag, superdiag)):
                distances[row] = updated

            finished = np.flatnonzero(depth == lengths[candidates])
            length_diff = lengths[queries[finished]] - depth[finished]
            final_row = [
                distances[finished] for distances in (subdiag, diag, superdiag)
            ]
            matches = finished[
                np.select(
                    [length_diff == -1, length_diff == 0, length_diff == 1], final_row
                )
                == 1
            ]
            yield queries[matches], candidates[matches], pair_lcp[matches]

            should_advance = (subdiag > 1) & (diag > 1) & (superdiag > 1)
            pruned = np.flatnonzero(should_advance)
            should_advance[finished] = True
            candidates = candidates + should_advance
            while len(pruned := pruned[lcp[candidates[pruned]] >= depth[pruned]]):
                candidates[pruned] = range_ends[candidates[pruned]]
            depth = np.where(should_advance, lcp[candidates], depth)
            active = np.flatnonzero(depth >= 0)
            queries = queries[active]
            candidates = candidates[active]
            depth = depth[active]
            pair_lcp = np.minimum(pair_lcp[active], depth)


def _find_neighbours(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return each matched word's neighbour count and most frequent neighbour, for the pairs its list covers."""
    _, length, start, end = keys = np.array([entries[name] for name in _LIST_KEYS])
    lists = SortedLists(entries["word"], np.append(True, np.diff(keys).any(axis=0)))
    by_rank = np.argsort(-entries["n"].to_numpy(), kind="stable")
    ranks = np.argsort(by_rank)
    counts = np.zeros_like(by_rank)
    best_ranks = np.full_like(by_rank, len(entries))
    for left, right, lcp in lists.near_pairs():
        shorter_length = np.minimum(lists.lengths[left], lists.lengths[right])
        is_covered = (
            (shorter_length == length[left]) & (start[left] <= lcp) & (lcp < end[left])
        )
        pairs = np.array([left, right])[:, is_covered]
        np.add.at(counts, pairs.ravel(), 1)
        np.minimum.at(best_ranks, pairs.ravel(), ranks[pairs[::-1].ravel()])
    matched = np.flatnonzero(counts)
    best_neighbours = entries.take(by_rank[best_ranks[matched]])
    columns = (
        entries["word"].take(matched),
        counts[matched],
        best_neighbours["word"],
        best_neighbours["n"],
    )
    return pa.record_batch(list(columns), ["word", "n_near", "best", "best_n"])


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        # The last list in a batch may continue in the next batch.
        last_list_start = np.searchsorted(batch["list"], batch["list"][-1].as_py())
        if (
            last_list_start
            and sum(map(len, buffered)) + last_list_start >= PORTION_WORDS
        ):
            yield _find_neighbours(
                pa.concat_batches([*buffered, batch[:last_list_start]])
            )
            buffered, batch = [], batch[last_list_start:]
        buffered.append(batch)
    if buffered:
        yield _find_neighbours(pa.concat_batches(buffered))


def _split_windows(entries_df: DataFrame) -> DataFrame:
    """Emit an entry for each half of a word's window, keyed by the letters outside that half."""
    length = F.col("length")
    start = F.col("start")
    end = F.col("end")
    mid = F.shiftright(start + end, 1)
    halves = F.array(
        F.struct(start, mid.alias("end")), F.struct(mid.alias("start"), end)
    )
    affixes = F.left("word", start), F.right("word", length - end)
    split_df = entries_df.select("word", "n", length, F.inline(halves)).filter(
        start < end
    )
    return split_df.select(
        F.xxhash64(length, start, end, *affixes).alias("list"),
        *_LIST_KEYS[1:],
        "word",
        "n",
    )


def build_word_lists(vocabulary_df: DataFrame, list_words: int) -> DataFrame:
    """Bucket the vocabulary into lists, splitting those with more than ``list_words`` entries.

    A list can exceed the limit only if its window is a single position, so the alphabet bounds its size.
    """
    lengths = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("length")
    initial_df = vocabulary_df.select("*", lengths).withColumns(
        {"start": F.lit(0), "end": F.col("length") + 1}
    )
    entries_df = _split_windows(initial_df)
    finished_dfs = []
    while True:
        sizes_df = (
            entries_df.filter(F.col("end") - F.col("start") > 1).groupBy("list").count()
        )
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > list_words).select("list")
        )
        if oversized_df.isEmpty():
            return union_all(entries_df, *finished_dfs)
        finished_dfs.append(anti_join(entries_df, oversized_df))
        entries_df = materialize(_split_windows(semi_join(entries_df, oversized_df)))


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hops each pass."""
    links_df = forms_df.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    with relay() as checkpoint:
        while True:
            next_hop_df = links_df.select(
                F.col("word").alias("root"), F.col("root").alias("further")
            )
            joined_df = checkpoint(
                join_summary(links_df, next_hop_df, ["root"], "left")
            )
            links_df = joined_df.select(
                "word", F.coalesce("further", "root").alias("root")
            )
            if joined_df.filter(F.col("further").isNotNull()).isEmpty():
                return materialize(links_df)


def group_variants(
    vocabulary_df: DataFrame,
    word: str = "word",
    count: str = "n",
    dominance: int = 10,
    list_words: int = 2048,
) -> DataFrame:
    """Return one row per ``word`` with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` counts
    them. ``form`` is the most frequent neighbour, with ties broken by code-point order, if its count
    ``form_n`` is at least ``dominance`` times the word's count ``n``; otherwise it is null. ``root`` is the
    end of the chain of forms, or the word itself if it has no form. Rows with a null or a non-positive count
    are ignored, and counts for duplicate words are summed.
    """
    if dominance < 2:
        raise ValueError(
            "dominance must be at least 2, or words could be each other's form"
        )
    counts_df = vocabulary_df.select(
        F.make_valid_utf8(word).alias("word"), F.col(count).cast("long").alias("n")
    )
    counts_df = counts_df.filter(F.col("word").isNotNull() & (F.col("n") > 0))
    words_df = materialize(counts_df.groupBy("word").agg(F.sum("n").alias("n")))

    lists_df = (
        build_word_lists(words_df, list_words)
        .repartition("list")
        .sortWithinPartitions(*_LIST_KEYS, "word")
    )
    sort_key = F.when(
        F.col("best").isNotNull(),
        F.struct((-F.col("best_n")).alias("rarity"), "best", "best_n"),
    )
    neighbours_df = (
        union_fill(words_df, lists_df.mapInArrow(_scan_lists, _NEIGHBOURS_SCHEMA))
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            F.min(sort_key).alias("near"),
        )
    )
    form = F.when(
        F.col("near.best_n") >= F.try_multiply("n", F.lit(dominance)), F.col("near")
    )
    forms_df = materialize(
        neighbours_df.withColumns(
            {"form": form["best"], "form_n": form["best_n"]}
        ).drop("near")
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
