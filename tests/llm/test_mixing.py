"""Test source targets against hand-computed values and the schedule against reference fair queueing."""

import heapq
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rinkbook.llm import queries
from rinkbook.llm.mixing import (
    mix_sources,
    assign_cyclic_weights,
    compute_source_targets,
)
from tests.llm.support import make_corpus, edge_case_texts
from tests.support import assert_same_rows, make_df, collect_rows, stored_rows

DOCS_WITH_SOURCE = "doc_id long, text string, source string"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark, "source string", zip([None, "b", "é", "B", "a10", "a9", "b"])
    )
    expected = [
        ("B", 3.0),
        ("a10", 1.0),
        ("a9", 2.0),
        ("b", 3.0),
        ("é", 1.0),
        (None, 2.0),
    ]
    assert_same_rows(assign_cyclic_weights(docs_df, (3, 1, 2)), expected)


@pytest.mark.parametrize(
    "budget, targets",
    [
        (30, [15, 10, 5, 0]),
        (130, [20, 60, 50, 0]),
        (5000, [20, 60, 2000, 0]),
        (0, [0] * 4),
    ],
)
def test_excess_budget_is_redistributed_within_epoch_cap(spark, budget, targets):
    sources_df = make_df(
        spark,
        "source_size long, weight double",
        [(10, 3), (30, 2), (1000, 1), (2000, 0)],
    )
    actual = (
        compute_source_targets(sources_df, budget, max_epochs=2)
        .orderBy("source_size")
        .collect()
    )
    assert [row.target for row in actual] == pytest.approx(targets)


def test_schedule_is_fair_at_every_position_and_deterministic(spark):
    rows = [
        (doc_id, "hot" if doc_id % 4 else "ab"[doc_id % 8 > 0], 1 + doc_id % 9)
        for doc_id in range(4000)
    ]
    docs_df = make_df(spark, "doc_id long, source string, tokens long", rows)
    weights_df = make_df(
        spark,
        "source string, weight int",
        [("hot", 1), ("hot", 1), ("a", 1), ("unseen", 5)],
    )

    def collect_schedule(df, seed=0):
        mix = mix_sources(
            df, weights_df, share=0.6, max_epochs=2, seed=seed, size=F.col("tokens")
        )
        return mix.schedule.orderBy("position").collect()

    schedule = collect_schedule(docs_df)
    budget = 0.6 * sum(size for *_, size in rows)
    tokens_by_source = Counter()
    for position, entry in enumerate(schedule):
        tokens_by_source[entry.source] += entry.size
        target = budget * {"hot": 2 / 3, "a": 1 / 3}[entry.source]
        assert entry.position == position and entry.finish_time == pytest.approx(
            tokens_by_source[entry.source] / target
        )
        assert abs(tokens_by_source["hot"] / 2 - tokens_by_source["a"]) <= 9
    assert budget - 9 < tokens_by_source.total() <= budget
    epochs = [entry.epoch for entry in schedule if entry.source == "a"]
    assert epochs == sorted(epochs) and epochs.count(0) == 500 and epochs[-1] == 1
    assert (
        collect_schedule(docs_df.repartition(5))
        == schedule
        != collect_schedule(docs_df, seed=1)
    )


def test_schedule_matches_single_server_fair_queueing(spark):
    def sort_hash(doc_id: int, epoch: int) -> int:
        """Return Spark's xxhash64 of (id, epoch, seed), with the sign bit flipped to match its sort order."""
        digest = 42
        for value, width in ((doc_id, 8), (epoch, 4), (7, 4)):
            digest = xxh64_intdigest(value.to_bytes(width, "little"), digest)
        return digest ^ 1 << 63

    def build_queue(source: str, target: int) -> list[tuple]:
        source_docs = [
            (doc_id, size) for doc_id, doc_source, size in rows if doc_source == source
        ]
        entries = sorted(
            (epoch, sort_hash(doc_id, epoch), doc_id, size)
            for doc_id, size in source_docs
            for epoch in (0, 1)
        )
        finish_times = (
            total / target for total in accumulate(size for *_, size in entries)
        )
        return [
            (time, source, doc_id, size, epoch)
            for time, (epoch, _, doc_id, size) in zip(finish_times, entries)
        ]

    rows = [
        (doc_id, "abbbcccccc"[doc_id % 10], 1 + doc_id // 10 % 19)
        for doc_id in range(1900)
    ]
    # The weights split the 28,500 budget 3/6, 1/6 and 2/6, but "a" is capped at two epochs of 1,900 tokens.
    targets = {"a": 3800, "b": 24_700 / 3, "c": 49_400 / 3}
    merged = list(
        heapq.merge(*(build_queue(*source_target) for source_target in targets.items()))
    )
    n_within_budget = sum(
        total <= 28_500 for total in accumulate(entry[3] for entry in merged)
    )

    docs_df = make_df(spark, "doc_id long, source string, tokens long", rows)
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    schedule_df = mix_sources(
        docs_df, weights_df, share=1.5, max_epochs=2, seed=7, size=F.col("tokens")
    ).schedule
    actual_df = schedule_df.select(
        "position", "finish_time", "source", "doc_id", "size", "epoch"
    )
    assert_same_rows(
        actual_df,
        [(position, *entry) for position, entry in enumerate(merged[:n_within_budget])],
    )


def test_edge_case_documents(spark):
    docs = [(*doc, [None, "a", ""][i % 3]) for i, doc in enumerate(edge_case_texts())]
    docs.append((9, None, "empty"))
    usage = queries.mix_documents(
        make_corpus(spark, docs, DOCS_WITH_SOURCE)
    ).usage.collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in docs
    ]
    assert_same_rows([(row.doc_id, row.size) for row in usage], expected_sizes)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in usage)
    assert all(row.target <= 2 * row.source_size for row in usage)
    assert [row.taken for row in usage if row.doc_id == 6] == [80, 80, 80]


def test_empty_corpus(spark):
    mix = queries.mix_documents(make_corpus(spark, [], DOCS_WITH_SOURCE))
    assert collect_rows(mix.usage) == collect_rows(mix.schedule) == []


def test_each_sample_source_is_within_one_document_of_target(spark, sample_tables):
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in stored_rows(sample_tables, "documents")
    }
    usage = queries.source_mix(spark, sample_tables).collect()
    usage_by_source = defaultdict(list)
    for row in usage:
        usage_by_source[source_by_doc_id[row.doc_id]].append(row)
    assert len(usage) == len(source_by_doc_id)
    budget = 1.5 * sum(row.size for row in usage)
    assert sum(rows[0].target for rows in usage_by_source.values()) == pytest.approx(
        budget
    )
    for rows in usage_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
