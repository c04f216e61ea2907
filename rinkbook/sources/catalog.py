"""Named tables stored in a folder as ``NAME.parquet`` or ``NAME.csv``, always read with an explicit schema."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkbook import schemas
from rinkbook.sources.delimited import fail_on_malformed, scan_csv, write_csv
from rinkbook.sources.headers import MissingColumnError
from rinkbook.sources.partitioned import read_partitioned
from rinkbook.sources.releases import all_releases
from rinkbook.staging import run_concurrently

BOXSCORE_TABLES = ("team_games", "team_scoring", "goalie_games")


def table_path(folder: str, name: str, extension: str = "parquet") -> str:
    """Return the path of the named table in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{extension}"


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read CSV files, resolving columns per file header; see :class:`~rinkbook.sources.delimited.CsvFolder`.

    A missing column raises immediately, and a malformed row fails the job that reads it. Use ``scan_csv``
    directly to quarantine malformed rows instead.
    """
    return fail_on_malformed(scan_csv(spark, path, schema, multi_line))


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table as CSV if its path ends in ``.csv``, otherwise as plain or release-versioned Parquet."""
    if path.rstrip("/").endswith(".csv"):
        return read_csv_table(spark, path, schema)
    if any(all_releases(spark, path)):
        return read_partitioned(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`rinkbook.schemas.TABLES` from a folder of Parquet tables."""
    return read_path(spark, table_path(folder, name), schemas.TABLES[name])


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read the team aliases. A two-column CSV with unrecognised headers is read as alias and abbreviation."""
    expected_columns = schemas.TEAM_ALIASES.names
    try:
        return read_path(spark, path, schemas.TEAM_ALIASES)
    except MissingColumnError as error:
        header_schema = schemas.struct(
            **dict.fromkeys(filter(None, error.found), schemas.TEXT)
        )
        if len(header_schema) != len(expected_columns) or set(
            header_schema.names
        ) & set(expected_columns):
            raise
        return read_csv_table(spark, path, header_schema).toDF(*expected_columns)


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table as ``NAME.csv``: a folder of part files, each with a header."""
    write_tasks = [
        partial(write_csv, df, table_path(folder, name, "csv"))
        for name, df in tables.items()
    ]
    run_concurrently(spark, write_tasks)


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each table as ``NAME.parquet`` and return the saved copies.

    If ``folder`` belongs to a new release, the tables become visible to readers together, atomically.
    """
    paths = {name: table_path(folder, name) for name in tables}
    run_concurrently(
        spark, [partial(df.write.parquet, paths[name]) for name, df in tables.items()]
    )
    return {
        name: read_path(spark, paths[name], df.schema) for name, df in tables.items()
    }


def load_tables(
    spark: SparkSession, folder: str, lines_path: str
) -> dict[str, DataFrame]:
    """Load the analysis inputs: the three saved box-score tables and the compiled lines."""
    tables = {name: read_table(spark, folder, name) for name in BOXSCORE_TABLES}
    return {**tables, "book_lines": read_path(spark, lines_path, schemas.BOOK_LINES)}
