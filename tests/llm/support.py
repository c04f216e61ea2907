"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook.llm.queries import TABLE_SCHEMAS
from rinkbook.staging import materialize
from tests.support import make_df, collect_rows, settings
from tests.traffic import traffic, measure_io

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = "doc_id long, text string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = """id hash bytes slot bucket page link blob path holder spans size row serial lot position target
    weight digest labels leaf tree kept found score rank terms block shard host rule verdict list
    length start end form root ratio chunks reason component deviation whitened""".split()


def prose(
    seed: int, words: int, syllables: str = "ka lo mi ra tu sen vo di pe nu sha ri"
) -> str:
    """Generate text in which each word has one to four random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts, with duplicate rows and IDs and a null ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (
            4,
            "It's 12.5% — naïve \U0001f642 中文\u00a0text.\n\n  <|endoftext|> done; q; ",
        ),
        (5, prose(5, 30_000)),
        (6, prose(6, 40)),
        (6, prose(6, 40)),
        (6, prose(7, 40)),
        (None, prose(8, 40)),
        (-(2**63), "x"),
        (2**63 - 1, "y" * 20_000),
    ]


def corpus_with_few_duplicates(spark: SparkSession) -> DataFrame:
    """Build a corpus of random words, far larger than any sample size, with 5% duplicate documents."""
    doc_id = F.col("id")
    words = F.transform(
        F.sequence(F.lit(1), F.lit(500)), lambda i: F.hex(F.xxhash64(doc_id % 3800, i))
    )
    columns = (
        doc_id,
        F.array_join(words, " "),
        F.lit("aa"),
        (doc_id % 3).cast("string"),
        doc_id,
    )
    return (
        spark.range(4000)
        .select(*columns)
        .toDF("doc_id", "text", "lang", "source", "n_chars")
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, including one duplicate name."""
    extra_columns = [name for name in COLLIDING_COLUMNS if name not in df.columns]
    return df.select(
        "*",
        *(F.lit("clash").alias(name) for name in [*extra_columns, extra_columns[0]]),
    )


def make_corpus(spark: SparkSession, rows, schema: str = TEXTS) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, with extra colliding columns."""
    return with_colliding_columns(make_df(spark, schema, rows).repartition(3))


def measure_shuffle_ratio(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> float:
    """Return the bytes shuffled by ``transform`` relative to one full shuffle of the documents."""
    spark = docs.sparkSession
    materialized = materialize(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        collect_rows(transform(materialized))
    return (
        metrics.bytes_shuffled / measure_io(materialized.repartition(2)).bytes_shuffled
    )


def run_corpus_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return conn.sql(query).fetchall()
