"""Test bin completion against exhaustive search and packed sequences against the documents' token ids."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rinkbook.llm import queries
from rinkbook.llm.bin_completion import (
    SearchState,
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from rinkbook.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rinkbook.llm.tokens import ID_TYPE, read_tokenizer
from tests.llm.support import make_corpus, edge_case_texts, prose
from tests.support import assert_same_rows, make_df, collect_rows, stored_rows

TOKENIZER_FILE = "word_bpe_49k.json"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def min_bins(item_index: int, loads: tuple[int, ...]) -> int:
        if item_index == len(sizes):
            return len(loads)
        options = [
            (*loads[:i], load + sizes[item_index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            min_bins(item_index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return min_bins(0, ())


def reference_chunks(docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def collect_contiguous_sequences(packed_rows, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(5, 14), max_size=11))
def test_bin_completion_is_optimal(sizes):
    bins = complete_bins(sizes, 30, steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 30 for bin_items in bins
    )
    assert (
        bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == optimal_bin_count(sorted(sizes, reverse=True), 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_when_out_of_steps():
    rng = random.Random(0)
    sizes = [rng.randint(400, 900) for _ in range(3000)]
    best_fit_bins = best_fit_decreasing(sizes, 2048)
    assert complete_bins(sizes, 2048, steps=0) == best_fit_bins
    assert len(complete_bins(sizes, 2048, steps=200_000)) < 0.97 * len(best_fit_bins)


def test_dominated_completions_are_pruned():
    assert list(
        SearchState([60, 40, 30, 10, 25, 15], 100, steps=1000).completions(100)
    ) == [[60, 40]]
    assert list(SearchState([60, 35, 20, 19], 100, steps=1000).completions(100)) == [
        [60, 20, 19],
        [60, 35],
    ]
    assert list(SearchState([60, 35, 20, 19], 100, steps=1000).completions(4)) == [
        [60, 20, 19]
    ]


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = edge_case_texts() + [(100 + seed, prose(seed, seed)) for seed in range(60)]
    pieces_df = split_into_pieces(
        make_corpus(spark, docs), read_tokenizer(TOKENIZER_FILE), end_id=0, capacity=128
    )
    packed_df = pack_pieces(pieces_df, 128, lot_pieces=300)
    assert_same_rows(packed_df.select(*pieces_df.columns), reference_chunks(docs, 128))
    expected = [
        (
            sequence_id,
            b"".join(piece.ids for piece in pieces),
            [piece.offset for piece in pieces],
        )
        for sequence_id, pieces in collect_contiguous_sequences(
            packed_df.collect(), 128
        ).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_extra_columns_are_preserved_and_invalid_lengths_are_unassigned(spark):
    rows = [(length, "a", "b", 7) for length in (6, 4, None, 0, 11)]
    pieces_df = make_df(
        spark, "length long, lot string, again string, offset long", rows
    )
    packed_df = pack_pieces(pieces_df.withColumnRenamed("again", "lot"), 10)
    placements = [
        (6, 0, 0),
        (4, 0, 6),
        (None, None, None),
        (0, None, None),
        (11, None, None),
    ]
    assert_same_rows(
        packed_df, [(length, "a", "b", *placement) for length, *placement in placements]
    )


def test_empty_corpus(spark):
    assert collect_rows(queries.pack_documents(make_corpus(spark, []))) == []


def test_sample_documents_pack_into_minimum_sequence_count(spark, small_tables):
    docs = [
        (row["doc_id"], row["text"]) for row in stored_rows(small_tables, "documents")
    ]
    packed_rows = queries.packed_sequences(spark, small_tables).collect()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_chunks(docs, 2048)
    ]
    assert_same_rows([piece[:5] for piece in packed_rows], expected)
    assert len(
        collect_contiguous_sequences(packed_rows, 2048)
    ) == bin_count_lower_bound([piece.length for piece in packed_rows], 2048)
