"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. It reads the columns of the documents table, ignores
extra columns, and returns an empty result for empty input. All but the last return the documents schema.

:func:`run` restores the session config on exit. Callers that apply stages individually trigger the actions
themselves, so for that case the first stage sets ``VECTORED_READS`` on the session if it is unset.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.llm.batches import small_batches
from rinkbook.llm.exact_dedup import exact_duplicates
from rinkbook.llm.language import identify_languages, train_language_model
from rinkbook.llm.lsh_forest import find_near_duplicates
from rinkbook.llm.queries import mix_documents, pack_documents, read_corpus_table
from rinkbook.operators.pruning import BloomFilter
from rinkbook.operators.tables import union_fill
from rinkbook.session import lent_setting
from rinkbook.staging import materialize, relay

log = logging.getLogger(__name__)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# In bits per byte. A text matches a language if its entropy is at least 5% below the uncompressed 8 bits.
MAX_LANGUAGE_ENTROPY = 7.6
VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def _wants_vectored_reads(docs: DataFrame) -> str:
    """Return the vectored I/O setting: off for local files, where each thread would retain off-heap data."""
    return str(not any(file.startswith("file:") for file in docs.inputFiles()))


def _add_unique_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` that sorts by ``doc_id``, with a content hash to distinguish rows that share an id."""
    # xxhash64 skips nulls, so hash the null indicators as well.
    content_hash = F.xxhash64(*COLUMNS, *map(F.isnull, COLUMNS))
    return docs.select(
        *COLUMNS, F.struct("doc_id", content_hash.alias("content")).alias("key")
    )


def _repeat_documents(
    keyed_df: DataFrame, decisions_df: DataFrame, num_copies: Column
) -> DataFrame:
    """Repeat each document ``num_copies`` times, evaluating that aggregate per key over ``decisions_df``.

    Documents with the most common copy count bypass the shuffle. A Bloom filter routes the remaining
    documents, and rows with duplicate keys, to a join with their copy counts.
    """
    counts_df = materialize(
        decisions_df.groupBy("key").agg(
            num_copies.alias("times"), F.count("*").alias("rows")
        )
    )
    (default_copies,) = counts_df.agg(
        F.zeroifnull(F.mode("times", deterministic=True))
    ).first()
    overrides_df = counts_df.filter(
        (F.col("times") != default_copies) | (F.col("rows") > 1)
    )
    bloom = BloomFilter(overrides_df.select("key.doc_id"))

    # Flat, non-null join keys let the deduplication and the join share one shuffle.
    join_keys = {"number": F.zeroifnull("key.doc_id"), "content": F.col("key.content")}
    deduped_df = (
        bloom.passed(keyed_df)
        .withColumns(join_keys)
        .drop("key")
        .dropDuplicates(list(join_keys))
    )
    joined_df = deduped_df.join(
        overrides_df.withColumns(join_keys), list(join_keys), "left"
    )
    copies = F.array_repeat(
        F.lit(True), F.coalesce("times", F.lit(default_copies)).cast("int")
    )
    return (
        union_fill(bloom.stopped(keyed_df), joined_df)
        .select(*COLUMNS, F.explode(copies))
        .select(*COLUMNS)
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Null texts and texts without letters are dropped. A tie between two languages or a null ``lang`` does
    not exclude a document. If there are no usable training rows, log a warning and return all rows.
    """
    spark.conf.set(
        VECTORED_READS, spark.conf.get(VECTORED_READS, _wants_vectored_reads(docs))
    )
    model = train_language_model(docs)
    if not model.automata:
        log.warning(
            "no document has both a language and a letter, so none is dropped for its language"
        )
        return docs.select(*COLUMNS)
    identified_df = identify_languages(docs, model, keep=COLUMNS)
    return identified_df.filter(F.col("entropy") <= MAX_LANGUAGE_ENTROPY).select(
        *COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    keyed_df = _add_unique_key(docs)
    return _repeat_documents(
        keyed_df, exact_duplicates(keyed_df, key="key"), F.count_if("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are kept."""
    keyed_df = _add_unique_key(docs)
    is_representative = F.bool_or(F.col("key") == F.col("class_id"))
    return _repeat_documents(
        keyed_df,
        find_near_duplicates(keyed_df, key="key"),
        is_representative.cast("int"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the source mix. Texts without words are dropped."""
    keyed_df = _add_unique_key(docs)
    num_copies = F.zeroifnull(F.sum(F.try_divide("taken", "size")))
    return _repeat_documents(
        keyed_df, mix_documents(keyed_df, key="key").usage, num_copies
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row into sequences. A document sampled twice is packed twice."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping each result until the next is materialized."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    read_conf_override = lent_setting(
        spark, VECTORED_READS, _wants_vectored_reads(docs)
    )
    with read_conf_override, small_batches(spark), relay() as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
