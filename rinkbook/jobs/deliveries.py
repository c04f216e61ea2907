"""Load a directory of CSV exports with differing column layouts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkbook.sources.catalog import save_tables, table_path
from rinkbook.sources.delimited import (
    CsvFolder,
    malformed_rows,
    valid_rows,
    drop_valid_raw_cells,
)
from rinkbook.sources.quarantine import set_aside
from rinkbook.sources.releases import new_release
from rinkbook.staging import staged

log = logging.getLogger(__name__)


def load_csv_folder(
    spark: SparkSession,
    csv_path: str,
    schema: StructType,
    output: str,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Load CSV files into one typed table, resolving schema columns against each file's header.

    Raises ``MissingColumnError`` before writing anything if a file lacks a schema column. Returns the release's
    ``rows`` (each with the number of ``ignored_columns`` in its source file), ``files`` (the positions and
    headers of those columns) and the quarantined ``malformed_rows``.
    """
    csv_folder = CsvFolder(spark, csv_path, schema)
    df = drop_valid_raw_cells(csv_folder.scan(multi_line))
    with staged(df) as scanned, new_release(spark, output) as release_dir:
        tables = {
            "rows": valid_rows(scanned, "ignored_columns"),
            "files": csv_folder.report(),
        }
        saved = save_tables(spark, tables, release_dir)
        if (
            num_files_with_extra_columns := saved["files"]
            .filter(F.size("ignored") > 0)
            .count()
        ):
            log.warning(
                "%d files have columns that were ignored: %s",
                num_files_with_extra_columns,
                table_path(release_dir, "files"),
            )
        return saved | {
            "malformed_rows": set_aside(
                malformed_rows(scanned), release_dir, "malformed_rows"
            )
        }
