"""Test the suffix automata against naive substring search, and check accuracy on held-out documents."""

import zlib
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkbook.llm import language, queries
from rinkbook.llm.language import (
    LanguageModel,
    SuffixAutomaton,
    Windows,
    identify_languages,
    train_language_model,
)
from tests.llm.support import make_corpus, edge_case_texts, prose
from tests.support import assert_same_rows, make_df, collect_rows, stored_rows

LABELLED = "doc_id long, text string, lang string"
# Synthetic languages that share an alphabet but differ in letter order.
SYLLABLES = {
    "aa": "ka lo mi ra tu sen",
    "bb": "ak ol im ar ut nes",
    "cc": "kla mor its uan ne",
}


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    phrase_count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in sample:
            length += 1
        text = text[length:]
        phrase_count = phrase_count + 1
    return phrase_count


@settings(max_examples=300, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
)
def test_phrase_counts_use_longest_matches(sample, texts):
    with patch.object(language, "WINDOW_BYTES", 3):
        windows = Windows([text.encode() for text in texts])
    expected = [
        reference_phrase_count(text.encode(), sample.encode()) for text in texts
    ]
    assert SuffixAutomaton.build(sample.encode()).phrases(windows).tolist() == expected


def test_predictions_and_scores_match_reference_on_long_texts():
    samples = {
        lang: f" {prose(1, 400, syllables)} ".encode()
        for lang, syllables in SYLLABLES.items()
    }
    model = LanguageModel(
        {lang: SuffixAutomaton.build(sample) for lang, sample in samples.items()}
    )
    # The first text is a single phrase spanning many windows; the second is one repeated pattern.
    texts = [prose(1, 400, SYLLABLES["bb"]), "ka" * 3000]
    texts += [prose(2, 900, syllables) for syllables in SYLLABLES.values()]
    expected = []
    for encoded in (f" {text} ".encode() for text in texts):
        (best_entropy, lang), (second_entropy, _), _ = sorted(
            (
                reference_phrase_count(encoded, sample)
                * (np.log2(len(sample)) + 8)
                / len(encoded),
                lang,
            )
            for lang, sample in samples.items()
        )
        expected.append((lang, 1 - best_entropy / min(second_entropy, 8), best_entropy))
    assert_same_rows(
        [row.values() for row in model.identify(pa.array(texts)).to_pylist()], expected
    )


def test_training_sample_ignores_empty_and_duplicate_texts(spark):
    valid_rows = [(seed, prose(seed, 40, SYLLABLES["bb"]), "bb") for seed in range(30)]
    noise = spark.range(200_000).selectExpr(
        "id", f"if(id % 2 = 0, '', '{valid_rows[0][1]}')", "'bb'"
    )
    docs = make_df(spark, LABELLED, valid_rows)
    baseline, with_noise = (
        train_language_model(df).automata["bb"] for df in (docs, docs.union(noise))
    )
    assert with_noise.specimen_bytes == baseline.specimen_bytes


def test_handles_rare_languages_long_texts_and_edge_cases(spark):
    labels = ["aa"] * 300 + ["bb"] * 20 + ["cc"]
    training = [
        (seed, prose(seed, 60, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(labels)
    ]
    training += [
        (None, None, "aa"),
        (900, "12 34", "dd"),
        (901, prose(0, 50, "zy xw"), None),
        training[0],
    ]
    model = train_language_model(
        make_corpus(spark, training, LABELLED), sample_docs=50, specimen_bytes=10_000
    )
    assert (
        list(model.automata) == ["aa", "bb", "cc"]
        and model.automata["aa"].specimen_bytes == 10_000
    )

    expected = {
        prose(1000, 25, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
    }
    expected[
        prose(1, 2000, SYLLABLES["aa"]) + " " + prose(2, 400_000, SYLLABLES["bb"])
    ] = "bb"
    expected |= {
        None: "und",
        "": "und",
        "12 + 3 \u0301\0": "und",
        "это другой язык": "cc",
    }
    result = (
        identify_languages(make_corpus(spark, enumerate(expected)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in result] == list(expected.values())
    assert all(0.1 < row.score < 1 for row in result[:4]) and all(
        row.score == 0 for row in result[4:]
    )
    scored = identify_languages(make_corpus(spark, edge_case_texts()), model).filter(
        "score BETWEEN 0 AND 1"
    )
    assert scored.count() == len(edge_case_texts())


def test_breaks_ties_alphabetically(spark):
    docs = make_corpus(
        spark, [(1, prose(0, 50), "zz"), (2, prose(0, 50), "aa")], LABELLED
    )
    result = identify_languages(docs, train_language_model(docs))
    assert_same_rows(
        result.filter("entropy < 1").drop("entropy"), [(1, "aa", 0.0), (2, "aa", 0.0)]
    )


def test_handles_empty_training_set(spark):
    model = train_language_model(make_corpus(spark, [], LABELLED))
    assert collect_rows(identify_languages(make_corpus(spark, []), model)) == []
    assert collect_rows(
        identify_languages(make_corpus(spark, [(1, "words")]), model)
    ) == [(1, "und", 0.0, None)]


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_tables, "documents")
    }
    result = queries.document_languages(spark, sample_tables).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(key, zlib.crc32(b"%d" % key) % 3 == 1) for key in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
