"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a sample text drawn from labelled documents. A document is parsed into phrases, each the
longest substring that also occurs in the sample, which a suffix automaton finds in one step per byte.
Fewer phrases mean lower cross-entropy. A longer sample yields longer phrases, so each phrase costs the bits
needed to encode an offset into that sample. The language with the lowest cost is predicted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.llm.batches import ensure_batch_size, map_texts
from rinkbook.llm.sampling import uniform_hash, oversampling_fraction

UNDETERMINED = "und"
# Texts are split into windows of WINDOW_BYTES, which are parsed together in up to PASSES vectorized passes.
WINDOW_BYTES = 256
PASSES = 3
# Number of trailing bytes used for the initial estimate of a window's end state.
WARMUP_BYTES = 48
# Cost in bits of encoding a literal byte or a phrase length.
LITERAL_BITS = 8
# The model is sent to every task, so cap the number of languages and their combined sample size.
MAX_LANGUAGES = 2048
TOTAL_SAMPLE_BYTES = 1 << 22

_PADDING, _UNKNOWN = 0, 1


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as lowercase UTF-8 with one space around each word, or empty if it has no letters."""
    has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    encoded = normalized.cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % text.strip() if any_letter else b""
        for text, any_letter in zip(encoded, has_letter)
    ]


class Windows:
    """Texts split into zero-padded byte windows (``columns``), with each window's text index in ``owners``."""

    def __init__(self, texts: Sequence[bytes]):
        counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * WINDOW_BYTES, b"\0")
            for text, count in zip(texts, counts)
        )
        self.columns = (
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T.copy()
        )
        self.texts = len(texts)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        self.continues = np.diff(self.owners, prepend=-1) == 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a sample text. ``edges`` has rows of (state, byte, next state)."""

    specimen_bytes: int
    edges: np.ndarray

    @classmethod
    def build(cls, sample: bytes) -> Self:
        """Build the automaton online (Blumer et al., 1985), with at most three edges per byte."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0

        def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            lengths.append(length)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_links[target], lengths[state] + 1
                )
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(sample), np.array(edges, np.int32).reshape(-1, 3))

    def _parser(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return a transition table that restarts on mismatch, a byte-to-column map and the start row offset."""
        sources, labels, targets = self.edges.T
        alphabet = labels[sources == 0]
        symbols = np.full(256, _UNKNOWN, np.int32)
        symbols[0], symbols[alphabet] = _PADDING, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        fail_state = int(targets.max(initial=0)) + 1

        # An entry is twice the offset of the next state's row, plus 1 if a phrase begins with this byte.
        restart = (
            np.concatenate([[fail_state, fail_state], targets[sources == 0]])
            * 2
            * width
            + 1
        )
        restart[_PADDING] -= 1
        table = np.tile(restart.astype(np.int32), fail_state + 1)
        table[sources * width + symbols[labels]] = targets * 2 * width
        return table, symbols, fail_state * width

    def phrases(self, windows: Windows) -> np.ndarray:
        """Count the longest-match phrases in each full text. A byte absent from the sample is its own phrase.

        All windows are parsed at once, then reparsed if their start state differs from the previous window's
        end state. Parses of a text converge quickly, so few mismatches remain; those are fixed sequentially.
        """
        table, symbols, start_row = self._parser()

        def parse(
            rows: np.ndarray, columns: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            num_phrases = np.zeros(len(rows), np.int32)
            for step_bytes in columns:
                entries = table.take(rows + symbols.take(step_bytes))
                num_phrases += entries & 1
                rows = entries >> 1
            return num_phrases, rows

        starts = np.full(len(windows.owners), start_row)
        pending = np.arange(len(windows.owners))
        counts, ends = parse(starts, windows.columns[-WARMUP_BYTES:])
        for _ in range(PASSES):
            starts[pending] = np.where(
                windows.continues[pending], ends[pending - 1], start_row
            )
            counts[pending], ends[pending] = parse(
                starts[pending], windows.columns.take(pending, axis=1)
            )
            pending = np.flatnonzero(windows.continues & (starts != np.roll(ends, 1)))

        transitions = memoryview(table)
        for window in pending:
            while (
                window < len(starts)
                and windows.continues[window]
                and starts[window] != ends[window - 1]
            ):
                starts[window] = row = int(ends[window - 1])
                num_phrases = 0
                for symbol in symbols[windows.columns[:, window]].tolist():
                    entry = transitions[row + symbol]
                    num_phrases, row = num_phrases + (entry & 1), entry >> 1
                counts[window], ends[window] = num_phrases, row
                window += 1
        return np.bincount(windows.owners, counts, windows.texts)


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per trained language, ordered by language name."""

    automata: dict[str, SuffixAutomaton]

    def entropies(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the cross-entropy in bits per byte of each text (rows) under each language (columns)."""
        windows = Windows(texts)
        bits = np.empty((len(texts), len(self.automata)))
        for column, automaton in enumerate(self.automata.values()):
            bits[:, column] = automaton.phrases(windows) * (
                log2(automaton.specimen_bytes) + LITERAL_BITS
            )
        return bits / np.array([max(len(text), 1) for text in texts])[:, None]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return structs of ``lang_pred``, ``score`` and ``entropy``, each based solely on the full text.

        The score is the fraction of bits that the best language saves over the runner-up, or over literal
        encoding if that is cheaper. It is 0 for ties, which go to the first language by name, and for scripts
        absent from every sample. A text without letters, or an empty model, gives ``und`` with a score of 0.
        The entropy is the best language's bits per byte, or null for ``und``. Unlike the score, it indicates
        whether a text is in any trained language, even when two of those languages are very similar.
        """
        normalized = normalize_texts(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        min_entropies = np.full(len(texts), np.nan)
        if self.automata and len(rows := np.flatnonzero(list(map(len, normalized)))):
            entropies = self.entropies([normalized[row] for row in rows])
            labels[rows] = np.array(list(self.automata), object)[
                entropies.argmin(axis=1)
            ]
            entropies.sort(axis=1)
            baseline = entropies[:, 1:].min(axis=1, initial=LITERAL_BITS)
            scores[rows] = (1 - entropies[:, 0] / baseline).clip(min=0)
            min_entropies[rows] = entropies[:, 0]
        fields = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(min_entropies, mask=np.isnan(min_entropies)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "entropy"])


def _build_sample_text(texts: Sequence[bytes], limit: int) -> bytes:
    """Concatenate up to ``limit`` bytes, split evenly across distinct texts. Long texts supply their middle."""
    excerpts = []
    texts = sorted(set(texts), key=lambda text: (len(text), text))
    for i, text in enumerate(texts):
        length = min(len(text), limit // (len(texts) - i))
        start = (len(text) - length) // 2
        excerpts.append(text[start : start + length])
        limit -= length
    return b"".join(excerpts)


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_docs: int = 256,
    specimen_bytes: int = 1 << 16,
) -> LanguageModel:
    """Train on ``sample_docs`` sampled documents per label, keeping up to ``specimen_bytes`` bytes per label.

    Rows with no label or no letters are dropped and texts are deduplicated, without reducing the sample size.
    The model uses at most 36 bytes per byte of sample text, regardless of corpus size. Raises ``ValueError``
    if there are more than ``MAX_LANGUAGES`` labels.
    """
    columns = (
        uniform_hash(text).alias("ticket"),
        F.col(label).alias("lang"),
        F.col(text).alias("text"),
    )
    labelled = docs.select(*columns).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    label_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("ticket"))
        .take(MAX_LANGUAGES + 1)
    )
    if not label_counts:
        return LanguageModel({})
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    specimen_bytes = min(specimen_bytes, TOTAL_SAMPLE_BYTES // len(label_counts))
    fractions = [
        F.lit(item)
        for lang, count in label_counts
        for item in (lang, oversampling_fraction(sample_docs, count))
    ]
    candidates = labelled.filter(
        F.col("ticket") < F.create_map(*fractions)[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    sample = candidates.withColumn("turn", rank).filter(F.col("turn") <= sample_docs)

    def build_automaton(group: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.build(
            _build_sample_text(normalize_texts(group["text"]), specimen_bytes)
        )
        serialized = {
            "size": [automaton.specimen_bytes],
            "edges": [automaton.edges.tobytes()],
        }
        return pa.table({"lang": group["lang"][:1], **serialized})

    texts = sample.select("lang", F.make_valid_utf8("text").alias("text"))
    automata = texts.groupBy("lang").applyInArrow(
        build_automaton, "lang string, size long, edges binary"
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton(size, np.frombuffer(edges, np.int32).reshape(-1, 3))
            for lang, size, edges in sorted(automata.collect())
            if size
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns of every row, plus the fields from :meth:`LanguageModel.identify`.

    Null text is treated as empty. No shuffle is required.
    """
    prediction = map_texts(
        model.identify,
        text,
        "struct<lang_pred: string, score: double, entropy: double>",
    )
    scored = docs.select(F.struct(*keep).alias("kept"), prediction.alias("found"))
    return ensure_batch_size(scored).select("kept.*", "found.*")
