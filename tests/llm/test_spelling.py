"""Test spelling variants against a brute-force comparison of all word pairs."""

import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rinkbook.llm import queries, spelling
from rinkbook.llm.spelling import (
    SortedLists,
    count_words,
    group_variants,
    build_word_lists,
    extract_words,
)
from tests.llm.support import make_corpus, run_corpus_sql, edge_case_texts
from tests.support import assert_same_rows, make_df

VOCABULARY = "word string, n long"


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    lengths_differ_by_one = len(longer) == len(shorter) + 1
    return lengths_differ_by_one and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: max(sorted(candidates), key=counts.get)
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


@given(
    st.lists(
        st.sets(st.text("abé\0\U0001f642", max_size=5), min_size=1, max_size=60),
        max_size=3,
    )
)
def test_scan_finds_exactly_the_pairs_at_edit_distance_one(word_lists):
    list_ids = np.repeat(range(len(word_lists)), list(map(len, word_lists)))
    words = [word for word_list in word_lists for word in sorted(word_list)]
    batches = SortedLists(
        pa.array(words, pa.string()), np.diff(list_ids, prepend=-1) > 0
    ).near_pairs()
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b, len(commonprefix([words[a], words[b]])))
        for a, b in combinations(range(len(words)), 2)
        if list_ids[a] == list_ids[b] and one_edit_apart(words[a], words[b])
    ]


def test_scan_skips_ranges_and_reuses_rows():
    class ReadCountingArray:
        reads = 0

        def __len__(self):
            return len(letters)

        def __getitem__(self, indices):
            self.reads += len(indices)
            return letters[indices]

    words = [
        "x" * 20 + "".join(2 * letter for letter in suffix)
        for suffix in product("abcd", repeat=5)
    ]
    word_lists = SortedLists(pa.array(words), np.arange(len(words)) == 0)
    letters, word_lists.letters = word_lists.letters, ReadCountingArray()
    assert not any(len(left_indices) for left_indices, *_ in word_lists.near_pairs())
    # Each candidate letter is compared with three letters of the query word, so it costs four reads.
    assert word_lists.letters.reads / 4 < 100 * len(words)


def scan_near_pairs(words: list[str]) -> tuple[list[tuple], int]:
    """Return a sorted list's one-edit pairs with their common prefix lengths, and the scan's step count."""
    batches = list(
        SortedLists(pa.array(words), np.arange(len(words)) == 0).near_pairs()
    )
    return sorted(pair for batch in batches for pair in zip(*batch)), len(batches)


@pytest.mark.parametrize("glide_letters", [0, 3, spelling.GLIDE_LETTERS])
def test_skipping_matching_letters_finds_all_pairs(monkeypatch, glide_letters):
    monkeypatch.setattr(spelling, "GLIDE_LETTERS", glide_letters)
    rng = random.Random(glide_letters)
    for _ in range(60):
        pattern = "".join(rng.choices("ab", k=rng.choice([1, 2, 5, 70])))
        words = [(70 * pattern)[: rng.randint(1, 70)]]
        for _ in range(30):
            position = rng.randint(0, len(word := rng.choice(words)))
            words.append(
                word[:position]
                + rng.choice(["", "a", "b"])
                + word[position + rng.randint(0, 1) :]
            )
        words = sorted(set(words))
        assert scan_near_pairs(words)[0] == [
            (a, b, len(commonprefix([words[a], words[b]])))
            for a, b in combinations(range(len(words)), 2)
            if one_edit_apart(words[a], words[b])
        ]


def test_million_letter_words_are_scanned_in_few_steps():
    word = "".join(random.Random(2).choices("acgt", k=1_000_000))
    words = sorted([word, word[:10] + word[11:], word[:900_000] + "n" + word[900_001:]])
    pairs, n_steps = scan_near_pairs(words)
    assert (
        len(pairs) == 2
        and all(words.index(word) in pair[:2] for pair in pairs)
        and n_steps < 20
    )


def test_word_lists_are_not_split_across_batches(spark, monkeypatch):
    words = [("".join(letters), 2) for letters in product("abc", repeat=5)]
    entries = (
        build_word_lists(make_df(spark, VOCABULARY, words), list_words=2048)
        .orderBy("list", "word")
        .toArrow()
    )
    expected = pa.Table.from_batches(
        spelling._scan_lists(entries.combine_chunks().to_batches())
    )
    monkeypatch.setattr(spelling, "PORTION_WORDS", 20)
    batches = list(spelling._scan_lists(entries.to_batches(max_chunksize=7)))
    assert len(batches) > 20 and pa.Table.from_batches(batches) == expected


@pytest.mark.parametrize("list_words", [2048, 8])
def test_dense_vocabulary_with_common_prefix_matches_brute_force(spark, list_words):
    rng = random.Random(1)
    suffixes = ("".join(rng.choices("abß", k=rng.randint(0, 6))) for _ in range(900))
    counts = {
        rng.choice(["", "international"]) + suffix: 10 ** rng.randint(0, 5)
        for suffix in suffixes
    }
    variants_df = group_variants(
        make_corpus(spark, counts.items(), VOCABULARY), list_words=list_words
    )
    assert_same_rows(variants_df, brute_force_corrections(counts))


def test_skewed_prefix_does_not_exceed_list_size_limit(spark):
    words = [
        ("international" + "".join(suffix), 2) for suffix in product("abcdef", repeat=4)
    ]
    word_lists_df = build_word_lists(make_df(spark, VOCABULARY, words), list_words=50)
    assert word_lists_df.groupBy("list").count().agg(F.max("count")).first()[0] <= 50


def test_handles_chains_ties_nulls_and_duplicate_rows(spark):
    chain = [("a" * length, 10**length) for length in range(1, 8)]
    tied = [
        ("colour", 2),
        ("color", 20),
        ("colours", 10),
        ("colours", 10),
        ("dolor", 3),
    ]
    ignored = [(None, 5), ("colon", None), ("colors", 0)]
    variants_df = group_variants(
        make_corpus(spark, [*chain, *tied, *ignored, ("b", 2**62)], VOCABULARY)
    )
    rows = {row.word: row for row in variants_df.collect()}
    assert rows["aa"][1:3] == ("aaa", "aaaaaaa") and rows["a"][1:3] == ("b", "b")
    assert rows["colour"] == ("colour", "color", "color", 2, 2, 20)
    assert rows["dolor"] == ("dolor", None, "dolor", 3, 1, None)
    assert rows["colours"].n == 20 and len(rows) == 12


def test_edge_case_texts_and_empty_corpus(spark):
    docs = [*edge_case_texts(), (9, "ÉCLAIRAGE Éclairage éclairage×2 éclairage×3")]
    docs += [(10, "y" * 20_000), (11, "y" * 19_999)]
    words = (
        word for _, text in docs for word in re.findall("[A-Za-zÀ-ÿ]{7,}", text or "")
    )
    counts = Counter(
        re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words
    )
    word_counts_df = count_words(extract_words(make_corpus(spark, docs)))
    assert_same_rows(
        word_counts_df, [entry for entry in counts.items() if entry[1] > 1]
    )

    long_variants_df = group_variants(
        count_words(extract_words(make_corpus(spark, docs), 100), min_count=1)
    )
    assert_same_rows(
        long_variants_df.select(F.length("word"), "n", "n_near"),
        [(20_000, 2, 1), (19_999, 1, 1)],
    )
    assert group_variants(count_words(extract_words(make_corpus(spark, [])))).isEmpty()


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_corpus_sql(queries.SPELLING_VARIANTS_SQL, sample_tables)
    assert any(correction for _, correction, *_ in expected)
    assert_same_rows(queries.spelling_variants(spark, sample_tables), expected)
