"""Test that counts match a Python reference and compression bands separate prose from repetition and noise."""

import base64
import os
import random
import re
import shutil
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from rinkbook.llm import quality, queries
from rinkbook.llm.quality import (
    COUNT_COLUMNS,
    METRICS_SCHEMA,
    PROSE_BANDS,
    CompressionBand,
    fit_bands,
    apply_quality_rules,
    compute_text_metrics,
)
from rinkbook.staging import materialize
from tests.llm.support import make_corpus, run_corpus_sql, edge_case_texts, prose
from tests.support import assert_same_rows, make_df, explain_plan, stored_rows


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def noise(seed: int, words: int) -> str:
    """Generate random Base85-encoded data as 20-character words."""
    rng = random.Random(seed)
    return " ".join(base64.b85encode(rng.randbytes(16)).decode() for _ in range(words))


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b\t",
        "é#",
        "\n",
        "\n",
        "\r\n",
        "\x0b\x0c",
        "\x1c",
        " ",
        "<|>",
        "\x00",
    ]
    docs = edge_case_texts() + [
        (n, "".join(rng.choices(fragments[: 2 + n % 11], k=n % 70))) for n in range(600)
    ]
    actual_df = compute_text_metrics(make_corpus(spark, docs)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual_df, [(doc_id, *plain_counts(text or "")) for doc_id, text in docs]
    )


@pytest.mark.parametrize("lot_windows", [7, 500])
def test_counts_are_independent_of_ngram_batch_size(monkeypatch, lot_windows):
    monkeypatch.setattr(quality, "LOT_WINDOWS", lot_windows)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcd"[: 1 + n % 4], k=n)) for n in range(80)]
    texts.append(f"{prose(1, 200)} {prose(2, 50)} {prose(1, 200)}")
    assert list(zip(*quality._compute_counts(pa.array(texts)))) == list(
        map(plain_counts, texts)
    )


def test_compression_ratios_cover_full_text_and_every_chunk(spark):
    text = (prose(1, 500) + noise(1, 100))[:4500]
    compress = zstandard.ZstdCompressor(3, write_content_size=False).compress
    parts = [
        text,
        *(text[start : start + 1024] for start in (0, 1024, 2048, 3072, 3476)),
    ]
    ratio, *chunk_ratios = [
        (len(compress(part.encode())) - 9) / len(part) for part in parts
    ]
    metrics_df = compute_text_metrics(
        make_corpus(spark, [(1, text), (2, "short"), (3, None)])
    )
    expected = [(4500, ratio, chunk_ratios), (5, 1.0, []), (0, None, [])]
    assert_same_rows(metrics_df.select("n_bytes", "ratio", "chunks"), expected)


def test_compression_bands_reject_low_quality_texts_that_pass_count_rules(spark):
    # Deliberately low-quality texts. The listing contains no repeated word 5-gram.
    listing = "\n".join(
        f"Buy-our-cheap-product-today no-{n} in-stock-and-ready-to-ship"
        for n in range(150)
    )
    texts_by_reason = {
        "too few words": [None, "", prose(1, 9)],
        "repeated words": [f"{prose(2, 50)} {prose(2, 50)}"],
        "repetitive": [listing, prose(3, 20) + "!" * 900],
        "incompressible": [noise(1, 20), noise(2, 5000)],
        "odd chunks": [listing + noise(3, 400), prose(4, 20_000) + noise(4, 3000)],
        None: [
            prose(5, 10),
            prose(6, 300),
            prose(7, 50_000),
            prose(8, 2000) + noise(5, 60),
        ],
    }
    rows = [
        (reason, text)
        for reason, examples in texts_by_reason.items()
        for text in examples
    ]
    docs_df = make_corpus(spark, rows, "expected string, text string")
    verdicts_df = apply_quality_rules(compute_text_metrics(docs_df, keep=["expected"]))
    base_reasons = ("too few words", "repeated words")
    expected = [
        (reason, reason, reason in base_reasons, reason is None) for reason, _ in rows
    ]
    assert_same_rows(
        verdicts_df.select("expected", "reason", "base_failed", "kept"), expected
    )


def test_thresholds_depend_on_length_and_are_inclusive(spark):
    cases = [
        (4, 0.5, True),
        (4, 0.49, False),
        (64, 0.39, True),
        (64, 0.36, False),
        (64, 0.76, False),
    ]
    cases += [(256, 0.25, True), (10**9, 0.5, True), (10**9, 0.51, False)]
    passing_metrics = {"n_words": 10, "n_repeat_words": 2, "chunks": []}
    metrics_df = make_df(
        spark,
        METRICS_SCHEMA,
        [{"n_bytes": n, "ratio": ratio, **passing_metrics} for n, ratio, _ in cases],
    )
    verdicts_df = apply_quality_rules(
        metrics_df, [CompressionBand(256, 0.25, 0.5), CompressionBand(16, 0.5, 1.0)]
    )
    assert_same_rows(verdicts_df.select("n_bytes", "ratio", "kept"), cases)


def test_fitted_bands_accept_only_in_distribution_held_out_texts(spark):
    training_df = compute_text_metrics(
        make_corpus(
            spark, [(0, None), *((n, noise(n, 10 + n % 200)) for n in range(1200))]
        )
    )
    held_out = [
        (n, make_text(5000 + n, n))
        for n in (20, 60, 180)
        for make_text in (noise, prose)
    ]
    verdicts_df = apply_quality_rules(
        compute_text_metrics(make_corpus(spark, held_out)), fit_bands(training_df)
    )
    assert verdicts_df.filter(
        F.col("kept") != (F.col("word_chars") == 20 * F.col("n_words"))
    ).isEmpty()
    with pytest.raises(ValueError, match="no length"):
        fit_bands(compute_text_metrics(make_corpus(spark, [])))


def test_lengths_without_examples_use_fallback_bands(spark):
    training_df = compute_text_metrics(
        make_corpus(spark, [(n, prose(n, 280 + n)) for n in range(100)])
    )
    bands = fit_bands(training_df, PROSE_BANDS)
    assert [band.length for band in set(bands) - set(PROSE_BANDS)] == [2048]
    texts = [" | ".join(prose(0, 250).split()), prose(0, 330), prose(0, 9000)]
    verdicts_df = apply_quality_rules(
        compute_text_metrics(make_corpus(spark, enumerate(texts))), bands
    )
    assert_same_rows(
        verdicts_df.select("doc_id", "reason"), enumerate(["repetitive", None, None])
    )
    assert fit_bands(training_df.limit(0), PROSE_BANDS) == PROSE_BANDS


def test_fitted_bands_separate_held_out_documents_by_quality(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    passed_df = materialize(
        apply_quality_rules(compute_text_metrics(docs_df))
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    bands = fit_bands(passed_df.filter("quality = 1 AND doc_id % 3 > 0"), PROSE_BANDS)
    held_out_df = apply_quality_rules(passed_df.filter("doc_id % 3 = 0"), bands)
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.4


def test_empty_input_returns_no_rows_with_one_udf_pass_and_no_shuffle(spark):
    verdicts_df = apply_quality_rules(
        compute_text_metrics(
            materialize(make_corpus(spark, []).select("doc_id", "text"))
        )
    )
    assert verdicts_df.count() == 0
    assert (
        "Exchange" not in explain_plan(verdicts_df)
        and explain_plan(verdicts_df).count(") ArrowEvalPython") == 1
    )


def test_query_matches_reference_sql_and_bands_accept_good_documents(
    spark, sample_tables, tmp_path
):
    shutil.copy(f"{sample_tables}/documents.parquet", tmp_path)
    good_doc_ids = {
        row["doc_id"]
        for row in stored_rows(sample_tables, "labels")
        if row["quality"] == 1
    }
    for data_dir in (sample_tables, str(tmp_path)):
        rows = queries.quality_verdicts(spark, data_dir).collect()
        assert_same_rows(
            [row[:7] for row in rows],
            run_corpus_sql(queries.BASE_QUALITY_SQL, sample_tables),
        )
        assert all(
            row.kept or row.base_failed for row in rows if row.doc_id in good_doc_ids
        )
