"""Test that word-by-word encoding matches the ids the tokenizers library produces for whole texts."""

import json
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rinkbook.llm import tokens
from rinkbook.llm.tokens import Encoder, read_tokenizer, worker_encoder
from tests.llm.support import edge_case_texts, prose

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aqZé9'.,;!?-<|> \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\0Σİ中",
    "'s",
    "  ",
    "<|endoftext|>",
]


@cache
def loaded(file: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(read_tokenizer(file), 2), Tokenizer.from_str(read_tokenizer(file))


def assert_matches_library(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_library_on_arbitrary_texts(file, texts):
    assert loaded(file)[0].by_words
    assert_matches_library(*loaded(file), texts)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encoder_handles_edge_case_texts_and_full_cache(file, monkeypatch):
    assert_matches_library(*loaded(file), [text or "" for _, text in edge_case_texts()])
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 0)
    for seed in range(3):
        assert_matches_library(*loaded(file), [prose(seed, 200, "zu qi wy xo")])


def test_worker_encoder_is_cached_until_tokenizer_changes():
    for file in TOKENIZER_FILES:
        encoder = worker_encoder(read_tokenizer(file), 2)
        assert worker_encoder(read_tokenizer(file), 2) is encoder
        assert_matches_library(encoder, loaded(file)[1], [prose(1, 200)])


def test_trailing_spaces_are_not_split():
    config = json.loads(read_tokenizer("byte_bpe_50k.json"))
    config["model"]["vocab"]["ĠĠ"] = 50_257
    config["model"]["merges"].append(["Ġ", "Ġ"])
    encoder = Encoder(json.dumps(config), 2)
    assert encoder.by_words
    assert_matches_library(
        encoder, Tokenizer.from_str(json.dumps(config)), ["one  ", "two   three"]
    )


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(read_tokenizer("byte_bpe_50k.json"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config), 2)
    assert not encoder.by_words
    assert_matches_library(
        encoder, Tokenizer.from_str(json.dumps(config)), ["One, two q; three.", ""]
    )
