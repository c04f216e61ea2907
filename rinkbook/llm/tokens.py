"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are stored in Spark as binary values of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, ID_TYPE)`` reads without a copy.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from rinkbook.llm.batches import lengths_to_offsets, chunk_ranges

ID_TYPE = np.dtype("<u4")

# Size limit of an encoder's word cache. Once exceeded, the cache is reset to the latest batch's words.
REMEMBERED_BYTES = 1 << 23
# Input bytes per tokenizer call. The library needs a few hundred bytes of memory for each input byte.
CALL_BYTES = 1 << 11

_LATIN = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Cannot occur inside a word, because texts are always split between these two characters.
_SEPARATOR = "q;"
# Sample text used to check that a tokenizer encodes words independently.
_PROBE_TEXT = "A  few words, it's said:\n\nÉté é. 12.5%; x!!y    z \tΟΔΟΣ. 中文 \U0001f642 \r\n end. "


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ENDS_A_WORD = _byte_mask(b".,;:!?\n")
# Control characters and the leading UTF-8 bytes of all whitespace characters.
_MAY_BE_SPACE = _byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")


def read_tokenizer(file: str, directory: str | None = None) -> str:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The content is sent to the executors with the tasks, so they do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], file).read_text(
        encoding="utf-8"
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of consecutive offsets into a binary value."""
    byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Losslessly split texts before each word's leading space and between a letter and punctuation.

    Return the words and the offsets of each text's first word, followed by the end offset of the last text.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & ~_MAY_BE_SPACE[content[1:]]
    # A trailing space never starts a word, regardless of how the next text begins.
    is_boundary[bounds - 1] = False
    after_letter = (content[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= after_letter & _ENDS_A_WORD[content[1:]]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return words, np.searchsorted(offsets, bounds)


class Encoder:
    """Tokenizer wrapper that caches ids per word and returns the same ids as encoding whole texts.

    Caching is exact for tokenizers that split on spaces and punctuation before merging, such as byte-level
    and word-level BPE. Other tokenizers are detected with a probe text and fall back to whole-text encoding.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self._end_id = end_id
        self._library = self._load(tokenizer)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._spelling = [
            self._prepared(char) if char in _LATIN else char
            for char in map(chr, range(0x100))
        ]
        self._spelling[ord(" ")] = self._prepared(" a").removesuffix("a")

        added = self._library.get_added_tokens_decoder().values()
        probes = pa.array(
            [
                _PROBE_TEXT,
                _LATIN,
                *(f"a {token.content} b{token.content}." for token in added),
            ]
        )
        expected = self._by_text(probes)
        is_new_token = self._library.token_to_id(_SEPARATOR) is None
        self._library.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._library.token_to_id(_SEPARATOR)
        self.by_words = is_new_token and all(
            map(np.array_equal, self._by_word(probes), expected)
        )
        if not self.by_words:
            self._library = self._load(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending the end id to each. Return the flat ids and per-text offsets."""
        ids, offsets = self._by_word(texts) if self.by_words else self._by_text(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @staticmethod
    def _load(tokenizer: str) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        hf_tokenizer = Tokenizer.from_str(tokenizer)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a text."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _ask(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ask(text.as_py()) for text in texts]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        encoded = self._recall(dict_array.dictionary).take(dict_array.indices)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the ids of distinct words in the cache, encoding and caching any misses."""
        # Arrow rehashes the second argument on every call, so pass the shorter array there.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            all_ids = pa.concat_arrays([self._word_ids, self._learn(new_words)])
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                all_ids,
            )
        ids = self._word_ids.take(cache_indices)
        if self._words.nbytes > REMEMBERED_BYTES:
            self._words, self._word_ids = words, ids
        return ids

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode each word independently."""
        is_latin = pc.match_substring_regex(words, f"^ ?[{_LATIN}]+$").to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._merged(words.filter(is_latin)),
            self._separated(words.filter(~is_latin)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~is_latin, kind="stable"))
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Encode Latin-letter words directly with the model, since pre-tokenization never splits them."""
        tokenize = self._library.model.tokenize
        joined = "\n".join(words.to_numpy(zero_copy_only=False))
        ids, offsets = [], [0]
        for word in joined.translate(self._spelling).split("\n")[: len(words)]:
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, ID_TYPE)
        )

    def _separated(self, words: pa.Array) -> pa.Array:
        """Encode words with the full tokenizer pipeline, in batches with a special token between words."""
        delimited = pc.binary_join_element_wise(words.cast(pa.string()), _SEPARATOR, "")
        chunk_ends = [
            end
            for _, end in chunk_ranges(
                pc.binary_length(delimited).to_numpy(), CALL_BYTES
            )
        ]
        ids, _ = self._by_text(
            pc.binary_join(pa.ListArray.from_arrays([0, 0, *chunk_ends], delimited), "")
        )
        separator_indices = np.flatnonzero(ids == self._separator_id)
        offsets = np.concatenate(
            [[0], separator_indices - np.arange(len(separator_indices))]
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, separator_indices)
        )


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str, end_id: int) -> Encoder:
    """Return this process's encoder. Spark reuses its workers, so the word cache persists across tasks."""
    return Encoder(tokenizer, end_id)
