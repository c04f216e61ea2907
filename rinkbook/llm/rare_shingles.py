"""Prefix filtering on rare shingles, to separate texts that share boilerplate (Chaudhuri et al., 2006).

Order all shingles by ascending document frequency. A text's prefix length (``quota``) is one more than the
number of its shingles that a similar text may lack, so two similar texts must share a shingle in both
prefixes. A text is ``distinctive`` if its prefix consists entirely of rare shingles: however much boilerplate
it shares, only the few texts containing one of those shingles can be similar to it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkbook.llm.batches import text_chunk_ranges
from rinkbook.llm.shingles import Shingles
from rinkbook.operators.skew import join_summary
from rinkbook.staging import materialize, staged


def _postings(
    batch: pa.RecordBatch, width: int, threshold: float, max_doc_freq: int
) -> pa.RecordBatch:
    """Return a row per text and distinct shingle, collapsing a common shingle into one ``holders`` count."""
    shingles = Shingles(batch["text"], width)
    hashes, shingle_ids = np.unique(shingles.hashes(), return_inverse=True)
    shingle_ids, doc_indices = shingles.postings(shingle_ids)
    # Add an epsilon so floating-point error cannot shorten a prefix.
    prefix_lengths = (np.bincount(doc_indices) * (1 - threshold) + 1e-6).astype(
        np.int32
    ) + 1
    doc_freqs = np.bincount(shingle_ids)[shingle_ids]
    is_common = doc_freqs > max_doc_freq
    is_first = np.diff(shingle_ids, prepend=-1) > 0
    postings = {
        "shingle": hashes.view(np.int64)[shingle_ids],
        "leaf": batch["leaf"].take(doc_indices),
        "quota": prefix_lengths[doc_indices],
        "holders": np.where(is_common, doc_freqs, 1),
    }
    return pa.record_batch(postings).filter(~is_common | is_first)


def find_rarest_shingles(
    texts: DataFrame, width: int, threshold: float, max_doc_freq: int
) -> DataFrame:
    """Return each ``leaf`` with its ``distinctive`` flag and the rare prefix ``shingles`` other texts share.

    ``texts`` has one ``text`` per ``leaf``. A shingle is rare if it occurs in at most ``max_doc_freq`` texts.
    Texts with no rare shingles are omitted.
    """

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_chunk_ranges(batch["text"]):
                yield _postings(batch[start:end], width, threshold, max_doc_freq)

    with staged(
        texts.mapInArrow(
            generate_postings, "shingle long, leaf long, quota int, holders long"
        )
    ) as postings:
        doc_freqs = postings.groupBy("shingle").agg(F.sum("holders").alias("total"))
        rare_postings = join_summary(
            postings, doc_freqs.filter(F.col("total") <= max_doc_freq), ["shingle"]
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("total", "shingle")))
        prefixes = rare_postings.groupBy("leaf", "quota").agg(
            F.slice(sorted_shingles, 1, F.col("quota")).alias("rarest")
        )
        shared = F.filter("rarest", lambda entry: entry["total"] > 1)["shingle"]
        is_distinctive = F.size("rarest") == F.col("quota")
        return materialize(
            prefixes.select(
                "leaf", is_distinctive.alias("distinctive"), shared.alias("shingles")
            )
        )
