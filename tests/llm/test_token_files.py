"""Round-trip tests for Elias-Fano sequences and token files."""

import zlib
from math import log2
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rinkbook.llm import queries
from rinkbook.llm.elias_fano import EliasFano
from rinkbook.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from rinkbook.llm.tokens import ID_TYPE, read_tokenizer
from tests import support
from tests.llm.support import make_corpus, edge_case_texts, prose
from tests.support import assert_same_rows, collect_rows, stop_at_release, stored_rows

TOKENIZER_FILE = "byte_bpe_50k.json"


def encode_texts(texts, end_id: int = 2) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    ids_per_text = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, end_id], ID_TYPE) for ids in ids_per_text]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**64 - 1)
    ).map(sorted)
)
def test_elias_fano_round_trips_every_value(values):
    restored = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_encoded_offsets_use_near_optimal_space():
    lengths = np.random.default_rng(0).lognormal(6, 1.5, 100_000).astype(np.uint64)
    offsets = np.cumsum(np.append(lengths, np.uint64(10**7)))
    encoded = EliasFano.encode(offsets)
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < log2(offsets[-1] / len(offsets)) + 2.5
    )


def test_invalid_input_raises():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select([2])
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(b"cut off"))


@pytest.mark.parametrize("files", [1, 8])
def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path, files):
    docs = edge_case_texts() + [
        (1000 - 7 * seed, prose(seed, seed)) for seed in range(50)
    ]
    docs += [(None, prose(seed, 3)) for seed in range(30)]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": files,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with support.settings(spark, shuffle_conf):
        write_token_files(
            make_corpus(spark, docs),
            f"{tmp_path}/with space",
            read_tokenizer(TOKENIZER_FILE),
            end_id=2,
        )
    assert read_manifest(spark, f"{tmp_path}/with space").count() == files

    rows = read_token_files(spark, f"{tmp_path}/with space").orderBy("start").collect()
    doc_ids, texts = zip(*docs)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        zip(doc_ids, map(bytes, encode_texts(texts))),
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    end_offsets = np.cumsum([row.n_tokens for row in rows]).tolist()
    assert [row.start + row.n_tokens for row in rows] == end_offsets


def test_memory_mapped_file_yields_documents_with_token_ids_over_16_bits(
    spark, tmp_path
):
    texts = [prose(seed, 5 * seed) for seed in range(9)]
    write_token_files(
        make_corpus(spark, enumerate(texts)),
        str(tmp_path),
        read_tokenizer(TOKENIZER_FILE),
        end_id=70_000,
    )
    (path,) = tmp_path.glob("*/*.tokens")
    with pa.memory_map(str(path)) as file:
        assert [ids.tolist() for ids in TokenFile(file)] == [
            ids.tolist() for ids in encode_texts(texts, 70_000)
        ]


def test_orphan_files_from_aborted_runs_and_lost_tasks_are_ignored(spark, tmp_path):
    output_dir = str(tmp_path)
    tokenizer_json = read_tokenizer(TOKENIZER_FILE)
    write_token_files(make_corpus(spark, []), output_dir, tokenizer_json, end_id=2)
    with stop_at_release(1):
        write_token_files(
            make_corpus(spark, [(1, "lost")]), output_dir, tokenizer_json, end_id=2
        )
    (orphan,) = tmp_path.glob("*/*.tokens")
    Path(output_dir, "release=00000001", orphan.name).write_bytes(orphan.read_bytes())
    assert collect_rows(read_token_files(spark, output_dir)) == []


def test_stored_sample_tokens_match_reference_tokenizer(spark, small_tables):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in stored_rows(small_tables, "documents")
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(docs, encode_texts(text for _, text in docs)):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_tables), expected)
