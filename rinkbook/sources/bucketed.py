"""Bucketed, sorted Spark tables stored in plain folders, with no need for a persistent metastore.

Tables with the same bucket keys and bucket count can be joined on those keys without a shuffle. Spark only
reads bucket specs from its catalog, so each folder stores its spec in a metadata file and is registered in
the catalog only while it is being written or opened.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkbook import filesystem
from rinkbook.session import lent_setting

BUCKET_METADATA_FILE = "_buckets.json"
ROWS_PER_BUCKET = 4_000_000


def bucket_count(spark: SparkSession, row_count: int) -> int:
    """Choose enough buckets to use every core and sort each bucket in memory, capped at Spark's limit."""
    target_buckets = max(
        spark.sparkContext.defaultParallelism, -(-row_count // ROWS_PER_BUCKET)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def bucket_load_factor(row_count: int, num_buckets: int) -> float:
    """Return the ratio of the average bucket size to the target size."""
    return row_count / num_buckets / ROWS_PER_BUCKET


def force_bucketed_scans(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use bucketed scans even where no join needs them, unless configured otherwise."""
    return lent_setting(
        spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"rinkbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    bucketed_df: DataFrame | None = None,
) -> None:
    """Write a new folder with one file per bucket, sorted by ``keys``.

    ``bucketed_df`` holds additional rows from an identically bucketed table, which are not shuffled. Under
    :func:`force_bucketed_scans`, both inputs share one task and one file per bucket.
    """
    spark = df.sparkSession
    shuffled_df = df.repartition(num_buckets, *keys)
    writer = (
        shuffled_df if bucketed_df is None else shuffled_df.unionByName(bucketed_df)
    ).write.bucketBy(num_buckets, *keys)
    with _temp_table_name(spark) as name:
        writer.sortBy(*keys).saveAsTable(
            name, format="parquet", path=filesystem.qualify_path(spark, path)
        )
    metadata = {
        "keys": list(keys),
        "buckets": num_buckets,
        "schema": df.schema.jsonValue(),
    }
    filesystem.create_text(
        spark, f"{path}/{BUCKET_METADATA_FILE}", json.dumps(metadata)
    )


def read_bucket_metadata(spark: SparkSession, path: str) -> dict:
    """Read a bucketed table's metadata: its ``keys``, number of ``buckets`` and ``schema``."""
    return json.loads(filesystem.read_text(spark, f"{path}/{BUCKET_METADATA_FILE}"))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in any session, even if it has since been moved."""
    location = filesystem.qualify_path(spark, path)
    metadata = read_bucket_metadata(spark, path)
    columns = StructType.fromJson(metadata["schema"]).toNullable().toDDL()
    keys = ", ".join(metadata["keys"])
    with _temp_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({columns}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata["buckets"]:d} BUCKETS LOCATION :location""",
            args={"location": location},
        )
        return spark.table(name)
