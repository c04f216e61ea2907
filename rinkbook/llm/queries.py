"""Queries that run each corpus operator with its production settings, as functions of ``(spark, folder)``.

``folder`` contains the tables in ``TABLE_SCHEMAS`` as ``NAME.parquet``. Where an operator produces large
values, such as token ids, the query returns their checksum instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import filesystem
from rinkbook.llm import mixing
from rinkbook.llm.batches import small_batches
from rinkbook.llm.exact_dedup import exact_duplicates
from rinkbook.llm.language import identify_languages, train_language_model
from rinkbook.llm.lsh_forest import find_near_duplicates
from rinkbook.llm.main_text import extract_main_text, fit_token_weights
from rinkbook.llm.maxscore import quantise, top_k
from rinkbook.llm.packing import split_into_pieces, pack_pieces
from rinkbook.llm.quality import (
    COUNT_COLUMNS,
    PROSE_BANDS,
    fit_bands,
    apply_quality_rules,
    compute_text_metrics,
)
from rinkbook.llm.secret_ledger import BASE_RULES, scan_for_secrets
from rinkbook.llm.spelling import count_words, group_variants, extract_words
from rinkbook.llm.token_files import read_token_files, write_token_files
from rinkbook.llm.tokens import read_tokenizer
from rinkbook.llm.url_rules import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    url_path,
)
from rinkbook.llm.whitening import (
    explode_components,
    fit_whitening,
    quantise_vector,
    whiten,
)
from rinkbook.sources.catalog import table_path
from rinkbook.staging import materialize, scratch_folder

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

SEQUENCE_TOKENS = 2048
LISTED_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

# Reference implementations of some queries in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.weights, other.weights)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY normalised ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size, doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""
# SQL fragment that must follow a ``runs`` CTE with one row per ``word`` occurrence.
VARIANTS_OF_RUNS_SQL = """
words AS (
    SELECT word, count(*) AS n FROM runs WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), near AS (
    SELECT one.word, other.word AS other
    FROM gaps AS one JOIN gaps AS other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS form, max(n) AS form_n
    FROM near JOIN words ON words.word = other
    GROUP BY near.word
), forms AS (
    SELECT word, if(form_n >= 10 * n, form, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(form_n >= 10 * n, form_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), paths AS (
    SELECT word, word AS root, form AS further FROM forms
    UNION ALL SELECT paths.word, forms.word, forms.form FROM paths JOIN forms ON forms.word = further
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN paths USING (word) WHERE further IS NULL
"""
WORD_RUNS_SQL = """
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
"""
SPELLING_VARIANTS_SQL = (
    f"WITH RECURSIVE runs AS ({WORD_RUNS_SQL}), {VARIANTS_OF_RUNS_SQL}"
)
# SQL can't compute compression ratios, so this covers only the base quality rules.
BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS places FROM repeated, range(5) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack document pieces into 2048-token sequences, replacing their token ids with a checksum."""
    pieces = split_into_pieces(
        docs, read_tokenizer("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mix_documents(docs: DataFrame, key: str = "doc_id") -> mixing.Mix:
    """Mix sources to 150% of the corpus word count, with cyclic weights 3, 1, 2 and at most two epochs."""
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    return mixing.mix_sources(docs, weights, share=1.5, max_epochs=2, key=key)


def whitened_components(vectors: DataFrame) -> DataFrame:
    """Return the first 16 components of each integer ``vector``. ``deviation`` is null on 64-bit overflow."""
    model = fit_whitening(vectors, components=16)
    whitened = whiten(vectors, model).withColumn(
        "deviation", F.col("deviation").try_cast("long")
    )
    return explode_components(whitened, model)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_corpus_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 inner-product matches of every hundredth embedding, quantised to steps of 1/1024."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 1024).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained after exact deduplication, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The last number in a URL path is the page's document id. Rules are mined from pages with a labelled
    document, treating toxic or low-quality documents as blocked.
    """
    pages = read_corpus_table(spark, folder, "pages")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    blocked = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = read_corpus_table(spark, folder, "labels").select(
        "doc_id", blocked.alias("blocked")
    )
    labelled = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(pages, LISTED_RULES, mine_rules(labelled))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at 0.8 similarity on 5-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for credentials, returning base-rule counts and a checksum, plus all rules' spans."""
    findings = scan_for_secrets(
        read_corpus_table(spark, folder, "documents"), scratch_folder(spark)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(
        pages, fit_token_weights(pages), keep=("page_id", "url")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, excluding the third marked ``held_out`` from model training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model, keep=("doc_id", "held_out"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    output = scratch_folder(spark)
    write_token_files(docs, output, read_tokenizer("byte_bpe_50k.json"), end_id=2)
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mix_documents(read_corpus_table(spark, folder, "documents")).usage


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each recurring word of at least seven letters to the much more frequent word it may misspell."""
    return group_variants(
        count_words(extract_words(read_corpus_table(spark, folder, "documents")))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise embeddings to steps of 1/64 and return their leading principal components at unit variance."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return whitened_components(
        embeddings.withColumn("vector", quantise_vector(F.col("embedding"), 64))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the word count, repetition and compression ratio rules.

    The generic prose bands are refitted on the deduplicated texts that pass them and are labelled good. They
    are used unchanged for lengths with too few examples, or if the folder has no labels table.
    """
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "digest", F.xxhash64("text")
    )
    with small_batches(spark):
        metrics, bands = (
            materialize(compute_text_metrics(docs, keep=("doc_id", "digest"))),
            PROSE_BANDS,
        )
    if filesystem.exists(spark, table_path(folder, "labels")):
        good_labels = read_corpus_table(spark, folder, "labels").filter(
            F.col("quality") == 1
        )
        reference_metrics = (
            apply_quality_rules(metrics)
            .filter("kept")
            .join(good_labels, "doc_id", "left_semi")
        )
        bands = fit_bands(
            reference_metrics.dropDuplicates(["digest"]), fallback=PROSE_BANDS
        )
    return apply_quality_rules(metrics, bands).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "reason", "ratio"
    )
