"""Test hash-index deduplication against a reference implementation, including hash collisions and skew."""

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from rinkbook.llm import exact_dedup, queries
from rinkbook.llm.exact_dedup import exact_duplicates
from rinkbook.operators import pruning
from tests.llm.support import (
    make_corpus,
    corpus_with_few_duplicates,
    edge_case_texts,
    prose,
    measure_shuffle_ratio,
)
from tests.support import assert_same_rows, collect_rows

VARIANTS = [
    (20, "a b"),
    (21, "a \t b"),
    (22, "\va\fb\n"),
    (23, "ab"),
    (24, "a\xa0b"),
    (25, "A b"),
    (None, "a  \rb"),
]


def reference_dedup(docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    ]


def skewed_docs() -> list[tuple]:
    base_docs = [(1000 + seed, prose(seed % 350, 6)) for seed in range(400)]
    return base_docs + [(2000 + i, "the same" + " " * (i % 7)) for i in range(200)]


def test_handles_edge_case_documents(spark):
    docs = edge_case_texts() + VARIANTS
    assert_same_rows(exact_duplicates(make_corpus(spark, docs)), reference_dedup(docs))


def test_splits_buckets_and_spreads_hot_key_across_pages(spark, tmp_path):
    result = exact_duplicates(
        make_corpus(spark, skewed_docs()), index=str(tmp_path), bucket_keys=8
    )
    assert_same_rows(result, reference_dedup(skewed_docs()))

    directory, pages = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("directory", "pages")
    )
    slots = directory.orderBy("slot").collect()
    depth = max(slot.local_depth for slot in slots)
    assert [slot.slot for slot in slots] == list(range(2**depth))
    assert min(slot.local_depth for slot in slots) < depth
    assert all(
        slot.bucket == (slot.slot + 2**depth) >> (depth - slot.local_depth)
        for slot in slots
    )
    assert (
        max(
            n_keys
            for _, n_keys in pages.groupBy("bucket")
            .agg(F.count_distinct("hash"))
            .collect()
        )
        <= 8
    )
    assert (
        max(n_rows for *_, n_rows in pages.groupBy("bucket", "page").count().collect())
        <= 32
    )


@pytest.mark.parametrize("hashes", [1, 16])
def test_resolves_hash_collisions_by_comparing_bytes(spark, hashes):
    def weak_hash(content):
        return F.shiftleft(F.pmod(F.xxhash64(content), F.lit(hashes)), 60)

    docs = skewed_docs() + VARIANTS
    assert_same_rows(
        exact_duplicates(make_corpus(spark, docs), hash_of=weak_hash, bucket_keys=4),
        reference_dedup(docs),
    )


def test_buckets_grow_when_directory_reaches_max_depth(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MAX_DEPTH", 3)
    result = exact_duplicates(
        make_corpus(spark, skewed_docs()), index=str(tmp_path), bucket_keys=1
    )
    assert_same_rows(result, reference_dedup(skewed_docs()))
    assert spark.read.parquet(f"{tmp_path}/directory.parquet").count() <= 8


def test_unique_texts_are_not_shuffled(spark):
    assert (
        measure_shuffle_ratio(corpus_with_few_duplicates(spark), exact_duplicates) < 0.2
    )


@pytest.mark.parametrize("max_blocks", [2, 0])
def test_weak_or_disabled_prefilter_does_not_change_results(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(pruning, "MAX_BLOCKS", max_blocks)
    assert_same_rows(
        exact_duplicates(make_corpus(spark, skewed_docs()), bucket_keys=8),
        reference_dedup(skewed_docs()),
    )


def test_handles_empty_input(spark):
    assert collect_rows(exact_duplicates(make_corpus(spark, []))) == []


def test_matches_sql_on_sample_documents(spark, sample_tables):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_tables}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert_same_rows(queries.exact_copies(spark, sample_tables), expected)
