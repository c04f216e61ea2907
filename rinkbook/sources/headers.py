"""Read the header of each CSV file in a folder and resolve the positions of a schema's columns.

Only the start of each file is read. Spark's native reader applies the first file's header to all files, and
renames blank or duplicate columns.
"""

import csv
import io
from collections.abc import Sequence
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import filesystem
from rinkbook.staging import run_concurrently

# Up to this many files are read on the driver. Above that, each task reads roughly this many.
FILES_PER_TASK = 64
# These codecs use Hadoop-specific framing, so the files must be read through Hadoop.
HADOOP_CODECS = (".deflate", ".lz4", ".snappy")

Header = tuple[str, ...]


class MissingColumnError(ValueError):
    """Raised when the CSV ``file`` lacks ``column``. ``found`` lists its column names in lower case."""

    def __init__(self, file: str, column: str, found: list[str]):
        super().__init__(f"{file} has no column {column}")
        self.file = file
        self.column = column
        self.found = found


class Layout(NamedTuple):
    """A file's column count and the position of each schema column."""

    width: int
    places: tuple[int, ...]

    @property
    def ignored(self) -> list[int]:
        """The positions that do not map to a schema column."""
        return [
            position for position in range(self.width) if position not in self.places
        ]


def resolve_layout(header: Header, columns: Sequence[str], file: str) -> Layout:
    """Find each column by name, ignoring case and surrounding whitespace. Duplicates resolve to the first."""
    names = [cell.strip().lower() for cell in header]
    for column in columns:
        if column.lower() not in names:
            raise MissingColumnError(file, column, names)
    return Layout(len(names), tuple(names.index(column.lower()) for column in columns))


def _read_header(stream: BinaryIO) -> Header:
    with io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline=""
    ) as text:
        return tuple(next(filter(None, csv.reader(text)), ()))


def _read_headers_on_executors(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, Header]]:
    @F.arrow_udf("array<string>")
    def read_headers(paths: pa.Array) -> pa.Array:
        locations = map(filesystem.arrow_location, paths.to_pylist())
        headers = [_read_header(fs.open_input_stream(path)) for fs, path in locations]
        return pa.array(headers, pa.list_(pa.string()))

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        len(files) // FILES_PER_TASK + 1
    )
    return [
        (file, tuple(cells))
        for file, cells in files_df.select("file", read_headers("file")).collect()
    ]


def _read_through_hadoop(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, Header]]:
    def read_file_header(file: str) -> tuple[str, Header]:
        return file, _read_header(filesystem.open_uncompressed(spark, file))

    return run_concurrently(spark, [partial(read_file_header, file) for file in files])


def list_input_files(rows: DataFrame) -> list[str]:
    """Return the URL-decoded paths of a DataFrame's input files."""
    return [unquote(file) for file in rows.inputFiles()]


def files_by_header(scan_df: DataFrame) -> dict[Header, list[str]]:
    """Group a scan's input files by header, in sorted order, skipping empty files.

    As with Spark's own file listing, memory use scales with the number of files, not the number of rows.
    """
    spark = scan_df.sparkSession
    files = list_input_files(scan_df)
    use_executors = len(files) > FILES_PER_TASK and not any(
        file.endswith(HADOOP_CODECS) for file in files
    )
    reader = (
        _read_headers_on_executors
        if use_executors and filesystem.is_arrow_accessible(files[0])
        else _read_through_hadoop
    )
    grouped_files = {}
    for file, header in sorted(reader(spark, files)):
        if header:
            grouped_files.setdefault(header, []).append(file)
    return grouped_files
