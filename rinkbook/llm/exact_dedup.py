"""Exact deduplication using an extendible hash index (Fagin et al., 1979), built from DataFrame operations.

The leading bits of a text's hash select a *directory* slot, which points to a *bucket* covering a range of
hashes. While any bucket holds too many hashes, the directory doubles and those buckets split. Each bucket is
processed by one task, which chains texts with the same hash and compares their bytes, so a hash collision
never merges different texts. A text with a unique hash needs no comparison, so it is indexed without its
bytes.

Duplicates share a hash, so splitting cannot separate them. A bucket with too many rows gets overflow *pages*
instead. Each page is processed independently, then one row per page and text is compared across pages.

The index is stored as two tables in a shared folder: ``directory.parquet`` and ``pages.parquet``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkbook.operators.pruning import BloomFilter
from rinkbook.operators.skew import join_summary, semi_join
from rinkbook.operators.tables import union_fill
from rinkbook.sources.catalog import save_tables
from rinkbook.staging import scratch_folder, staged

# The directory has at most 2 ** MAX_DEPTH slots, so it can be broadcast. Buckets grow with larger corpora.
MAX_DEPTH = 20

_LINK_KEYS = ["bucket", "page", "hash", "link"]


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from the text."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _hash_slot(depth: int) -> Column:
    """Return the leading ``depth`` bits of ``hash`` as the directory slot."""
    return (
        F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")
    ).alias("slot")


def build_directory(hash_counts: DataFrame, bucket_keys: int) -> tuple[DataFrame, int]:
    """Return the directory and its global depth, given distinct ``hash`` values and their row ``count``.

    Each ``slot`` has its bucket's ``local_depth``, number of ``pages`` and ``bucket`` ID, which is a 1 bit
    followed by the bucket's hash prefix.
    """
    num_keys = hash_counts.count()
    capacity = max(bucket_keys, num_keys >> (MAX_DEPTH - 1))
    # With fewer slots than this, the average bucket would exceed its capacity.
    depth = max(0, (num_keys // capacity).bit_length() - 1)
    slot = F.col("slot")
    directory = (
        hash_counts.sparkSession.range(1 << depth)
        .toDF("slot")
        .withColumn("local_depth", F.lit(depth))
    )

    while depth < MAX_DEPTH:
        overfull = (
            hash_counts.groupBy(_hash_slot(depth))
            .count()
            .filter(F.col("count") > capacity)
        )
        if overfull.isEmpty():
            break
        directory = directory.join(overfull, "slot", "left").select(
            F.explode(F.array(2 * slot, 2 * slot + 1)).alias("slot"),
            (F.col("local_depth") + F.col("count").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1

    bucket = F.call_function(
        "shiftright", slot + (1 << depth), depth - F.col("local_depth")
    )
    slot_counts = hash_counts.groupBy(_hash_slot(depth)).agg(
        F.sum("count").alias("rows")
    )
    bucket_rows = F.sum("rows").over(Window.partitionBy("bucket"))
    num_pages = F.greatest(F.lit(1), F.ceil(bucket_rows / (2 * capacity)))
    directory = directory.withColumn("bucket", bucket).join(slot_counts, "slot", "left")
    return (
        directory.select("slot", "local_depth", "bucket", num_pages.alias("pages")),
        depth,
    )


def _assign_to_pages(entries: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Repartition rows by page and mark duplicates within each. ``link`` numbers a hash's distinct texts."""
    bucketed = entries.withColumn("slot", _hash_slot(depth)).join(
        F.broadcast(directory), "slot"
    )
    # Salting with the partition ID spreads rows even if they share an ID, and is stable across task retries.
    page = F.pmod(F.xxhash64("id", F.spark_partition_id()), "pages")
    partitioned = bucketed.withColumn("page", page).repartition("bucket", "page")

    chain_window = Window.partitionBy("bucket", "page", "hash").orderBy("bytes")
    # Keep the row that sorts first: most code points, then non-null ID, then smallest ID.
    sort_key = F.struct(
        (-F.col("chars")).alias("shortness"),
        F.col("id").isNull().alias("unnamed"),
        "id",
    )
    chained = partitioned.select(
        "bucket",
        "page",
        "hash",
        F.dense_rank().over(chain_window).alias("link"),
        sort_key.alias("claim"),
        "text_sha256",
        (F.col("pages") > 1).alias("overflows"),
        F.when(F.col("pages") > 1, F.col("bytes")).alias("bytes"),
    )
    rank_window = Window.partitionBy(*_LINK_KEYS).orderBy("claim")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = chained.withColumns(
        {
            "keep_id": F.first("claim.id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    return flagged.withColumn("bytes", F.when(F.col("kept"), F.col("bytes")))


def _merge_overflow(pages: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages by comparing the bytes of each page's kept rows."""
    representatives = pages.filter("kept")
    sort_key = F.struct("claim", "page")
    groups = representatives.groupBy("hash", "bytes").agg(
        F.min(sort_key).alias("best"), F.sum("group_size").alias("total")
    )
    merged = join_summary(representatives, groups, ["hash", "bytes"]).select(
        *_LINK_KEYS,
        F.col("best.claim.id").alias("keep_id"),
        F.col("total").alias("group_size"),
        (sort_key == F.col("best")).alias("wins"),
    )
    joined = pages.drop("keep_id", "group_size").join(merged, _LINK_KEYS)
    return joined.withColumn("kept", F.col("kept") & F.col("wins")).drop("wins")


def exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    index: str | None = None,
    normalise: Callable[[Column], Column] = without_white_space,
    hash_of: Callable[[Column], Column] = F.xxhash64,
    bucket_keys: int = 128,
) -> DataFrame:
    """Return one row per document with ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if their normalized bytes match; null is treated as empty. Exactly one row per group
    is kept, even among identical rows: the one with the most code points, then the smallest key, nulls last.

    The index is written to the new folder ``index``, by default a scratch folder. ``hash_of`` maps bytes to a
    long and, like ``bucket_keys``, affects only the layout. The texts are read twice, and only those that a
    :class:`~rinkbook.operators.pruning.BloomFilter` flags as possible duplicates are shuffled.
    """
    spark = docs.sparkSession
    index = index or scratch_folder(spark)
    texts = docs.select(
        F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )

    def hash_texts(df: DataFrame) -> DataFrame:
        content = normalise(F.col("text")).cast("binary")
        normalized = df.select(
            "id", F.length("text").alias("chars"), content.alias("bytes")
        )
        return normalized.withColumns(
            {"hash": hash_of(F.col("bytes")), "text_sha256": F.sha2("bytes", 256)}
        )

    with (
        staged(hash_texts(texts).drop("bytes")) as fingerprints,
        staged(fingerprints.groupBy("hash").count()) as hash_counts,
        staged(
            semi_join(
                fingerprints, hash_counts.filter(F.col("count") > 1).select("hash")
            ).select("id")
        ) as candidate_ids,
    ):
        directory, depth = build_directory(hash_counts, bucket_keys)
        directory = save_tables(spark, {"directory": directory}, index)["directory"]
        bloom_filter = BloomFilter(candidate_ids)
        entries = union_fill(
            hash_texts(bloom_filter.passed(texts)), bloom_filter.stopped(fingerprints)
        )
        pages = save_tables(
            spark, {"pages": _assign_to_pages(entries, directory, depth)}, index
        )["pages"]

    flagged = pages.filter(~F.col("overflows")).unionByName(
        _merge_overflow(pages.filter("overflows"))
    )
    return flagged.select(
        F.col("claim.id").alias(key), "keep_id", "group_size", "kept", "text_sha256"
    )
