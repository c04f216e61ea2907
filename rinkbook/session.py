"""Spark session setup and the configuration that the library is tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # An archive has one partition per day; scheduling a task for each would cost more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Each bucket is one sorted file, so a sort-merge join can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Push file name filters down to the workbook source so it can skip files without opening them.
    "spark.sql.python.filterPushdown.enabled": "true",
    # A task holds several off-heap copies of a batch, and batches of pages or text reach 64 MB by default.
    ARROW_BATCH_BYTES: "4m",
    # Streams keep one state entry per game or goalie, so store state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs and loops reuse more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("rinkbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def lent_setting(spark: SparkSession, key: str, value: str) -> Iterator[bool]:
    """Temporarily set a config key if it is unset, and yield whether the value was applied."""
    with ExitStack() as stack:
        if was_unset := spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        yield was_unset


def small_batches(spark: SparkSession) -> AbstractContextManager[bool]:
    """Temporarily use the library's Arrow batch size if none is set, and yield whether it was applied."""
    return lent_setting(spark, ARROW_BATCH_BYTES, SETTINGS[ARROW_BATCH_BYTES])
