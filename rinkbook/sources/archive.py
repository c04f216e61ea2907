"""The raw archive: scraped tables stored as cell grids and partitioned by game date.

Most jobs need one kind of table. Partitioning by kind would multiply the file count, so each day's files are
clustered by a derived ``shelf`` column instead, which lets scans skip the row groups and pages of other kinds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook import schemas
from rinkbook.functions.locators import SHARED_KINDS, TEAM_KINDS
from rinkbook.operators.raw import is_of_kind, route_tables
from rinkbook.operators.tables import union_fill
from rinkbook.sources.catalog import read_path
from rinkbook.sources.clustering import Clustering
from rinkbook.sources.partitioned import PartitionedTable, by_day
from rinkbook.staging import staged

# The ``shelf`` value for team tables whose id matches several kinds, or none.
UNCLASSIFIED = "unsorted"
# The ``shelf`` values to scan for each table kind or scope.
PARTITIONS_BY_KIND = {
    **{kind: [kind] for kind in SHARED_KINDS},
    **{kind: [kind, UNCLASSIFIED] for kind in TEAM_KINDS},
    "shared": [*SHARED_KINDS],
    "team": [*TEAM_KINDS, UNCLASSIFIED],
}
ARCHIVE_SCHEMA = StructType([*schemas.RAW_TABLES, *schemas.struct(shelf=schemas.TEXT)])


def _kind_partition() -> Column:
    kinds = (*SHARED_KINDS, *TEAM_KINDS)
    matched_kinds = F.concat_ws(
        " ", *(F.when(is_of_kind(kind), kind) for kind in kinds)
    )
    return F.when(matched_kinds.isin(*kinds), matched_kinds).otherwise(UNCLASSIFIED)


def raw_archive(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the partitioned archive table in ``folder``."""
    clustering = Clustering(
        ["shelf", "boxscore_url"], derived={"shelf": _kind_partition()}
    )
    return PartitionedTable(
        spark, folder, schemas.RAW_TABLES, by_day("game_date"), clustering=clustering
    )


def write_raw_daily(raw_df: DataFrame, folder: str) -> None:
    """Upsert raw tables, replacing each site and date in the input. Other sites' rows are preserved."""
    archive = raw_archive(raw_df.sparkSession, folder)
    if not archive.partitions():
        archive.replace_partitions(raw_df)
        return
    with staged(raw_df) as staged_df:
        archive.upsert(staged_df, staged_df.select("game_date", "query_url"))


def read_raw(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Read all stored dates, optionally filtered to one of the kinds in ``PARTITIONS_BY_KIND``.

    ``path`` is an archive or a plain Parquet export of one. Files without a ``shelf`` column are fully scanned.
    """
    if kind is None:
        return read_path(spark, path, schemas.RAW_TABLES)
    cluster_key = F.col("shelf")
    pruned_df = read_path(spark, path, ARCHIVE_SCHEMA).filter(
        cluster_key.isin(PARTITIONS_BY_KIND[kind]) | cluster_key.isNull()
    )
    return route_tables(pruned_df, kind).drop("shelf")


def read_score_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the inputs for game scoring: the scoring tables, plus all other tables without their grids."""
    non_scoring_df = read_raw(spark, path).filter(~is_of_kind("scoring")).drop("grid")
    return union_fill(read_raw(spark, path, "scoring"), non_scoring_df)
