"""Read landing folders as streams and write streams to partitioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from rinkbook import filesystem, schemas
from rinkbook.sources.partitioned import PartitionedTable
from rinkbook.sources.workbooks import is_workbook_table, named_files


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a file stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available files and then stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: PartitionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def _file_stream(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="100000d"
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    if filesystem.is_file(spark, path):
        # File streams accept only directories and globs, so use a glob that matches just this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        _file_stream(spark, trigger_config)
        .schema(schema)
        .parquet(path)
        .select(*schema.names)
    )


def read_workbook_stream(
    spark: SparkSession, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream binary workbook files from a folder or from a ``.parquet`` table that contains them."""
    if is_workbook_table(path):
        return read_parquet_stream(spark, path, schemas.ODDS_WORKBOOKS, trigger_config)
    reader = (
        _file_stream(spark, trigger_config)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return named_files(reader.schema(schema).load(path), path)


def feed(
    table: PartitionedTable,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_config: TriggerConfig,
) -> StreamingTable:
    """Start a query that calls ``process_batch`` with the new or updated rows of each micro-batch.

    The checkpoint is stored in the table's folder.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", f"{table.folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    return StreamingTable(query, table)
