"""Test MaxScore top-k retrieval against brute-force scoring."""

import random
from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rinkbook.llm import maxscore, queries
from rinkbook.llm.maxscore import Segment, Shard, Vectors, quantise, top_k
from tests.llm.support import make_corpus
from tests.support import assert_same_rows, make_df, collect_rows
from tests.traffic import traffic

VECTORS = "vec_id long, vector map<long, long>"
SPARSE_VECTORS = st.dictionaries(st.integers(0, 6), st.integers(-4, 9))
EXTREME_WEIGHT_VECTORS = st.dictionaries(
    st.integers(0, 3), st.sampled_from([-(2**63), -(2**31), -1, 3, 2**32, 2**62])
)


def reference_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    ranked = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        ranked += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return ranked


def make_vectors(vectors: dict) -> Vectors:
    list_type = pa.list_(pa.int64())
    terms = pa.array([list(vector) for vector in vectors.values()], list_type)
    weights = pa.array(
        [list(vector.values()) for vector in vectors.values()], list_type
    )
    return Vectors(
        pa.table(
            {
                "id": pa.array(list(vectors), pa.int64()),
                "terms": terms,
                "weights": weights,
            }
        )
    )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(-50, 50), SPARSE_VECTORS), st.integers(1, 4))
def test_shard_search_matches_reference(vectors, k):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maxscore, "FIRST_SEGMENT", 2)
        patch.setattr(maxscore, "SEGMENT_GROWTH", 2)
        result = Shard(make_vectors(vectors)).search(
            make_vectors(vectors), k, skip_own_id=True
        )
    expected = [
        (query_id, vec_id, score, 0)
        for query_id, _, vec_id, score in reference_top_k(vectors, vectors, k)
    ]
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected)


def test_non_essential_term_is_probed_only_for_competitive_candidates(monkeypatch):
    vectors = {vec_id: {0: 1} for vec_id in range(100)} | {
        7: {0: 1, 1: 50},
        8: {0: 1, 1: 3},
    }
    segment = Segment(make_vectors(vectors), 0, 100)
    probed = []
    original_probe = segment._probe
    monkeypatch.setattr(
        segment,
        "_probe",
        lambda term, docs: probed.append(docs.tolist()) or original_probe(term, docs),
    )
    ids, scores = segment.above(np.array([0, 1]), np.array([1, 1]), threshold=10)
    assert (ids.tolist(), scores.tolist(), probed) == ([7], [51], [[7]])


def test_merges_shards_and_blocks_and_ignores_invalid_rows(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: {
            term: rng.randint(-3, 3)
            for term in rng.sample(range(12), rng.randint(0, 6))
        }
        for vec_id in range(300)
    }
    vectors[300] = dict.fromkeys(range(5000), 1)
    dirty_rows = [
        (None, {1: 99}),
        (400, None),
        (410, {1: 99, 2: None}),
        (10, vectors[10]),
    ]
    df = make_corpus(spark, [*vectors.items(), *dirty_rows], VECTORS)
    result = top_k(
        df.filter("vec_id % 10 = 0"), df, k=7, shard_postings=1000, block_postings=2000
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0
    }
    assert_same_rows(result, reference_top_k(query_vectors, vectors, 7))


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    dense = [[0.5, -0.001], [], None, [1, None], [1, nan], [-inf, 1]]
    vectors = make_df(spark, "x array<float>", zip(dense)).select(
        quantise(F.col("x"), 1024)
    )
    assert [vector for (vector,) in vectors.collect()] == [
        {0: 512, 1: -2},
        {},
        None,
        None,
        None,
        None,
    ]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(0, 20), EXTREME_WEIGHT_VECTORS), st.integers(1, 3))
def test_ranking_is_exact_with_extreme_weights(vectors, k):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maxscore, "FIRST_SEGMENT", 2)
        patch.setattr(maxscore, "SEGMENT_GROWTH", 2)
        result = Shard(make_vectors(vectors)).search(
            make_vectors(vectors), k, skip_own_id=True
        )
    expected = sorted(reference_top_k(vectors, vectors, k))
    for row, (query_id, _, vec_id, score) in zip(
        result.to_pylist(), expected, strict=True
    ):
        clipped = min(max(score, -(2**63)), 2**63 - 1)
        assert tuple(row.values()) == (
            query_id,
            vec_id,
            clipped,
            (score > clipped) - (score < clipped),
        )


def test_overflow_raises_only_for_returned_scores(spark):
    vectors = {
        0: {0: 2**40, 1: 102},
        1: {0: 512, 1: 204},
        2: {0: 102, 1: 921},
        3: {0: -(2**40)},
    }
    df = make_corpus(spark, vectors.items(), VECTORS)
    result = top_k(df.filter("vec_id = 0"), df, 2, shard_postings=1)
    assert_same_rows(result, reference_top_k({0: vectors[0]}, vectors, 2))
    with pytest.raises(PySparkException, match="query 0 does not fit"):
        top_k(df.filter("vec_id = 0"), df, 3).collect()


def test_candidates_are_shuffled_once_regardless_of_block_count(spark):
    df = spark.range(5000).selectExpr(
        "id AS vec_id", "map(id % 7, id, 7L, -id) AS vector"
    )
    with traffic(spark) as metrics:
        assert (
            len(top_k(df.filter("vec_id < 100"), df, k=1, block_postings=3).collect())
            == 100
        )
    assert metrics.rows_shuffled < 1.5 * 5000


def test_handles_empty_queries_or_candidates(spark):
    df = make_corpus(spark, [(1, {1: 1})], VECTORS)
    empty_df = make_corpus(spark, [], VECTORS)
    assert collect_rows(top_k(empty_df, df)) == collect_rows(top_k(df, empty_df)) == []
    assert collect_rows(top_k(df, df, skip_own_id=False)) == [(1, 1, 1, 1)]


def test_matches_sql_on_sample_embeddings(spark, sample_tables):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_tables}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, sample_tables), expected)
