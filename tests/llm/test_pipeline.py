"""Test each corpus pipeline stage on synthetic and edge-case rows, and the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS,
    make_corpus,
    corpus_with_few_duplicates,
    edge_case_texts,
    prose,
    measure_shuffle_ratio,
)
from tests.support import assert_same_rows, collect_rows, stored_rows

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOCS = [
    (100 + seed, prose(100 + seed, 100), "aa", f"source{seed % 3}", None)
    for seed in range(30)
]
EDGE_CASE_DOCS = [(doc_id, text, None, None, 7) for doc_id, text in edge_case_texts()]


def run_stage(spark, stage: str, docs):
    return STAGES[stage](spark, make_corpus(spark, docs, DOCUMENTS), "")


def test_language_id_drops_documents_in_unknown_languages(spark):
    unknown_language_docs = [
        (200, "это совсем другой язык", None, "a", 0),
        (201, "12 34 56", "aa", "a", 0),
    ]
    assert_same_rows(
        run_stage(
            spark, "language_id", CLEAN_DOCS + EDGE_CASE_DOCS + unknown_language_docs
        ),
        CLEAN_DOCS + EDGE_CASE_DOCS[4:9],
    )


def test_language_id_keeps_documents_when_one_language_has_two_labels(spark):
    docs = CLEAN_DOCS + [
        (doc_id + 100, text, "aa-GB", *rest) for doc_id, text, _, *rest in CLEAN_DOCS
    ]
    assert_same_rows(run_stage(spark, "language_id", docs), docs)


def test_language_id_passes_through_unlabelled_corpus_with_warning(spark, caplog):
    assert_same_rows(run_stage(spark, "language_id", EDGE_CASE_DOCS), EDGE_CASE_DOCS)
    assert "none is dropped" in caplog.text


def test_exact_dedup_keeps_one_document_per_duplicate_group(spark):
    padded_doc = (200, CLEAN_DOCS[0][1] + "\n", "aa", "a", 0)
    deduped_df = run_stage(
        spark,
        "exact_dedup",
        [*CLEAN_DOCS, *EDGE_CASE_DOCS, padded_doc, (201, *CLEAN_DOCS[1][1:])],
    )
    assert_same_rows(
        deduped_df,
        [padded_doc, *CLEAN_DOCS[1:], *EDGE_CASE_DOCS[2:6], *EDGE_CASE_DOCS[7:]],
    )


def test_near_dedup_keeps_one_document_per_cluster(spark):
    near_duplicates = [
        (1 + 199 * i, f"{CLEAN_DOCS[0][1]} extra{i}", "aa", "a", 0) for i in range(3)
    ]
    deduped_df = run_stage(
        spark, "near_dedup", CLEAN_DOCS + EDGE_CASE_DOCS + near_duplicates
    )
    assert_same_rows(
        deduped_df,
        [near_duplicates[0], *CLEAN_DOCS[1:], *EDGE_CASE_DOCS[:6], *EDGE_CASE_DOCS[7:]],
    )


def test_near_dedup_keeps_rows_that_differ_only_in_null_position(spark):
    docs = [(1, "", "aa", None, 0), (1, "", None, "aa", 0)]
    assert_same_rows(run_stage(spark, "near_dedup", docs), docs)


def test_source_mixing_upsamples_and_downsamples_whole_rows(spark):
    docs = CLEAN_DOCS + EDGE_CASE_DOCS[:4] + EDGE_CASE_DOCS[5:]
    output_counts = Counter(collect_rows(run_stage(spark, "source_mixing", docs)))
    input_counts = Counter(docs)
    assert all(count <= 2 * input_counts[row] for row, count in output_counts.items())
    assert {output_counts[row] for row in CLEAN_DOCS} == {0, 1, 2} and not any(
        output_counts[row] for row in EDGE_CASE_DOCS[:3]
    )
    word_totals = [
        sum(len((row[1] or "").encode().split()) for row in counts.elements())
        for counts in (output_counts, input_counts)
    ]
    assert 0 <= 1.5 * word_totals[1] - word_totals[0] < 100


@pytest.mark.parametrize(
    "stage, share", [("exact_dedup", 0.3), ("near_dedup", 0.6), ("source_mixing", 0.6)]
)
def test_shuffle_ratio_stays_below_limit(spark, stage, share):
    assert (
        measure_shuffle_ratio(
            corpus_with_few_duplicates(spark), lambda df: STAGES[stage](spark, df, "")
        )
        < share
    )


def test_every_row_is_packed(spark):
    first_pieces_df = run_stage(spark, "packing", CLEAN_DOCS + EDGE_CASE_DOCS).filter(
        "piece = 0"
    )
    assert_same_rows(
        first_pieces_df.select("doc_id"),
        [row[:1] for row in CLEAN_DOCS + EDGE_CASE_DOCS],
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_corpus(spark, stage):
    assert collect_rows(run_stage(spark, stage, [])) == []


def test_end_to_end_run_packs_each_text_under_one_doc_id(spark, small_tables):
    text_by_doc_id = {
        row["doc_id"]: "".join(row["text"].split())
        for row in stored_rows(small_tables, "documents")
    }
    spark.conf.unset(corpus_pipeline.VECTORED_READS)
    conf_before = spark.conf.getAll
    packed_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, small_tables)
        .filter("piece = 0")
        .collect()
    )
    assert len(set(text_by_doc_id.values())) < len(text_by_doc_id) and set(
        packed_counts.values()
    ) == {1, 2}
    assert (
        len({text_by_doc_id[doc_id] for doc_id in packed_counts})
        == len(packed_counts)
        > 0.7 * len(text_by_doc_id)
    )
    assert spark.conf.getAll == conf_before
