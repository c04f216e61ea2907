"""Parquet tables with incremental, partition-level updates.

An update writes only the affected partitions as a new release, along with a manifest of the folders that
now make up the table. Updates are therefore atomic, and their cost scales with the affected partitions
rather than the table size.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook import filesystem
from rinkbook.operators.skew import semi_join, anti_join
from rinkbook.sources.clustering import Clustering
from rinkbook.sources.releases import all_releases, current_release, new_release

FOLDER_MANIFEST = "_folders.json"
KEY_MANIFEST = "_keys.json"
MAX_PIECES = 32
DAY_SECONDS = 86_400

# Maps each partition to its fragments (data folders), oldest first and relative to the table root.
Folders = dict[str, list[str]]


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column ``name`` holds ``value``, an expression over ``source``."""

    name: str
    source: str
    value: Column


def by_day(column: str) -> Partitioning:
    """Partition by a date column, which must not be null."""
    return Partitioning(column, column, F.col(column))


def by_month(column: str) -> Partitioning:
    """Partition by calendar month, with a separate partition for null dates."""
    null_sentinel = F.lit("0001-01-01").cast("date")
    return Partitioning(
        "month", column, F.coalesce(F.trunc(column, "month"), null_sentinel)
    )


def by_utc_month(column: str) -> Partitioning:
    """Partition by the UTC month of a timestamp, regardless of the session time zone."""
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / DAY_SECONDS).cast("int")
    )
    return Partitioning("month", column, F.trunc(day, "month"))


def by_hash(column: str, buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables without a date column."""
    return Partitioning("bucket", column, F.pmod(F.xxhash64(column), F.lit(buckets)))


def _live_folders(spark: SparkSession, table: str) -> Folders:
    release = current_release(spark, table)
    return (
        json.loads(filesystem.read_text(spark, f"{release}/{FOLDER_MANIFEST}"))
        if release
        else {}
    )


def _read_folders(
    spark: SparkSession, table: str, schema: StructType, folders: Folders
) -> DataFrame:
    paths = [
        f"{table}/{fragment}"
        for fragments in folders.values()
        for fragment in fragments
    ]
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    rows = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    key_manifest_path = f"{paths[0].rpartition('/')[0]}/{KEY_MANIFEST}"
    if len(paths) > len(folders) and filesystem.exists(spark, key_manifest_path):
        keys = json.loads(filesystem.read_text(spark, key_manifest_path))
        values = F.struct(*(name for name in schema.names if name not in keys))
        rows = rows.groupBy(*keys).agg(F.max_by(values, "release").alias("_latest"))
        rows = rows.select(*keys, "_latest.*")
    return rows.select(*schema.names)


def read_partitioned(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read a snapshot of a table or of the given partitions. Later updates don't affect the result."""
    manifest = _live_folders(spark, table)
    selected = {
        partition: manifest[partition]
        for partition in manifest
        if partitions is None or partition in partitions
    }
    return _read_folders(spark, table, schema, selected)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table stored in ``folder``. It reads as empty until the first write.

    Updates that compare their input with existing rows evaluate it twice, so stage expensive inputs first.
    A table with ``keys`` is merge-on-read: reads return only the latest row for each key, so an update only
    needs to append the changed rows.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partitioning: Partitioning
    keys: Sequence[str] = ()
    clustering: Clustering | None = None

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(_live_folders(self.spark, self.folder))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: at most one per calendar day or bucket."""
        partition_values = rows.select(
            self.partitioning.value.cast("string")
        ).distinct()
        return {partition for (partition,) in partition_values.collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return read_partitioned(self.spark, self.folder, self.schema, partitions)

    def beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``rows`` belong to."""
        return self.read(self.partitions_of(rows) if self.partitions() else ())

    def append(self, rows: DataFrame) -> None:
        """Append rows, then compact the newest fragments of any partition with more than ``MAX_PIECES``."""
        folders = self._write(rows, _live_folders(self.spark, self.folder))
        to_compact = {
            partition: self._newer(fragments)
            for partition, fragments in folders.items()
            if len(fragments) > MAX_PIECES
        }
        if to_compact:
            retained = {
                partition: folders[partition][: -len(fragments)]
                for partition, fragments in to_compact.items()
            }
            self._write(
                _read_folders(self.spark, self.folder, self.schema, to_compact),
                folders | retained,
            )

    def _newer(self, fragments: list[str]) -> list[str]:
        """Select the trailing fragments to compact.

        Leading fragments that are each larger than all later ones combined are skipped to limit write
        amplification.
        """
        sizes = [
            filesystem.size(self.spark, f"{self.folder}/{fragment}")
            for fragment in fragments
        ]
        start_candidates = (
            index
            for index, size in enumerate(sizes[:-2])
            if size <= sum(sizes[index + 1 :])
        )
        return fragments[next(start_candidates, -2) :]

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in their partitions, making the write idempotent."""
        self.append(anti_join(rows, self.beside(rows).select(*keys)))

    def replace_partitions(
        self, rows: DataFrame, emptied: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others listed in ``emptied``."""
        manifest = _live_folders(self.spark, self.folder)
        self._write(
            rows,
            {
                partition: manifest[partition]
                for partition in manifest
                if partition not in emptied
            },
            extend=False,
        )

    def upsert(self, rows: DataFrame, delete_keys: DataFrame) -> set[str]:
        """Delete existing rows that match ``delete_keys`` on all of its columns, and insert ``rows``.

        The operation is idempotent. Returns the affected partitions.
        """
        has_partition_source = self.partitioning.source in delete_keys.columns
        to_delete = (
            delete_keys if has_partition_source else semi_join(self.read(), delete_keys)
        )
        affected = self.partitions_of(to_delete) | self.partitions_of(rows)
        if affected:
            retained = anti_join(self.read(affected), delete_keys)
            self.replace_partitions(
                retained.unionByName(rows.select(*self.schema.names)), emptied=affected
            )
        return affected

    def _write(self, rows: DataFrame, folders: Folders, extend: bool = True) -> Folders:
        """Commit a release of ``folders`` plus ``rows``, appending to or overwriting their partitions."""
        partition_col = self.partitioning.name
        with_partition = rows.select(*self.schema.names).withColumn(
            partition_col, self.partitioning.value
        )
        with new_release(self.spark, self.folder) as release:
            # Rebalance so that a small partition gets one file and a skewed one is split across tasks.
            rebalanced = with_partition.hint("rebalance", partition_col)
            writer = (
                self.clustering.writer(rebalanced, within=partition_col)
                if self.clustering
                else rebalanced.write
            )
            writer.partitionBy(partition_col).parquet(release)
            for partition_dir in filesystem.list_names(
                self.spark, release, f"{partition_col}="
            ):
                partition = partition_dir.partition("=")[2]
                existing_fragments = folders.get(partition, []) if extend else []
                folders[partition] = [
                    *existing_fragments,
                    f"{release.rpartition('/')[2]}/{partition_dir}",
                ]
            filesystem.create_text(
                self.spark, f"{release}/{FOLDER_MANIFEST}", json.dumps(folders)
            )
            if self.keys:
                filesystem.create_text(
                    self.spark, f"{release}/{KEY_MANIFEST}", json.dumps(list(self.keys))
                )
        return folders


def superseded_releases(spark: SparkSession, output: str) -> list[str]:
    """List the older releases of an output or table that the current release no longer references.

    The library never deletes them; a retention job can, once any queries still reading them have finished.
    """
    current = current_release(spark, output)
    if not current:
        return []
    manifest = (
        _live_folders(spark, output)
        if filesystem.exists(spark, f"{current}/{FOLDER_MANIFEST}")
        else {}
    )
    referenced = {
        folder.partition("/")[0] for folders in manifest.values() for folder in folders
    }
    older_releases = (
        folder for folder in all_releases(spark, output) if folder < current
    )
    return sorted(
        folder
        for folder in older_releases
        if folder.rpartition("/")[2] not in referenced
    )
