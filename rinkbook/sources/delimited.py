"""Read and write CSV files, resolving columns by name from each file's own header."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from rinkbook import filesystem, schemas
from rinkbook.functions.dates import parse_iso_date
from rinkbook.operators.tables import union_all
from rinkbook.sources.headers import (
    Layout,
    resolve_layout,
    files_by_header,
    list_input_files,
)
from rinkbook.sources.records import large_files, read_records

# CSV with a header, NA for null and quotes escaped by doubling. Whitespace and line breaks are preserved.
DIALECT = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Keep output files small, since a large file needs an extra pass before it can be split across tasks.
ROWS_PER_FILE = 1_000_000
# How many of the most common layouts get a dedicated scan. The rest share scans to limit planning overhead.
OWN_SCANS = 8
# Size limit for the broadcast lookup of file names and column positions. Caps the files per shared scan.
SHARED_SCAN_BYTES = 8 << 20

FILE_REPORT = schemas.struct(
    file=schemas.TEXT,
    width=schemas.INT,
    ignored=ArrayType(schemas.struct(place=schemas.INT, header=schemas.TEXT)),
)

# Per-row metadata that a scan returns alongside the data columns.
_METADATA_COLUMNS = ("_file", "_ignored_columns", "_cells", "_reason")
_RAW_LINE_COLUMN = "_unsplit_line"
# Spark uses ``file:///`` in file listings but ``file:/`` in scan metadata.
_SCHEME = "^[^/]*/+"
_COLUMN_POSITIONS_SCHEMA = schemas.struct(
    _name=schemas.TEXT, _places=ArrayType(schemas.INT)
)
# Decimal or scientific notation: pandas writes 3.0 in a column that has nulls, and R writes 1e+05.
_DECIMAL = r"^\s*[+-]?\d++(?=[.eE])(\.\d{0,18})?([eE]\+?\d\d?)?\s*$"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a folder of part files, each with a header."""
    rows.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _try_cast_text(text: Column, kind: DataType) -> Column:
    if isinstance(kind, IntegralType):
        decimal_value = text.try_cast("decimal(38, 18)")
        integer_value = F.when(decimal_value % 1 == 0, decimal_value).try_cast(kind)
        return F.when(text.rlike(_DECIMAL), integer_value).otherwise(
            text.try_cast(kind)
        )
    return parse_iso_date(text) if kind == schemas.DATE else text.try_cast(kind)


def _strip_scheme(file: Column) -> Column:
    return F.regexp_replace(file, _SCHEME, "")


class CsvFolder:
    """Reader that combines the CSV files at ``path`` into one table with the given ``schema``.

    Column order and case may differ between files. Unnamed and unknown columns are ignored, as are duplicates
    of an earlier name. A file that lacks a declared column raises ``MissingColumnError`` immediately.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._lines = spark.read.text(path)
        self._files = files_by_header(self._lines)
        self._layouts = {
            header: resolve_layout(header, schema.names, files[0])
            for header, files in self._files.items()
        }

    @cached_property
    def _is_plain(self) -> dict[str, bool]:
        """Map each large file to whether it has one record per line."""
        return {
            re.sub(_SCHEME, "", file): is_splittable
            for file, is_splittable in large_files(self._lines).items()
        }

    def report(self) -> DataFrame:
        """Report each ``file`` with its ``width`` and its ``ignored`` headers with their zero-based positions."""
        rows = [
            {
                "file": file,
                "width": layout.width,
                "ignored": [(index, header[index]) for index in layout.ignored],
            }
            for header, layout in self._layouts.items()
            for file in self._files[header]
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(FILE_REPORT))
        )

    def scan(self, multi_line: bool = True) -> DataFrame:
        """Return all rows of the files whose headers were read. Use :func:`valid_rows` to drop malformed ones.

        Empty cells and ``NA`` are null, and an integer may be written as ``3.0`` or ``1e+05``. Spark's native
        reader parses the rows, so none pass through Python. Large files take an extra pass so they can be split
        across tasks, and are shuffled only if they contain multiline values. Disable ``multi_line`` to skip
        that pass when no file contains such values.
        """
        files_by_layout = {}
        for header, layout in self._layouts.items():
            files_by_layout.setdefault(layout, []).extend(self._files[header])
        files_by_layout = files_by_layout or {
            Layout(len(self.schema), tuple(range(len(self.schema)))): []
        }
        layouts = sorted(
            files_by_layout, key=lambda layout: -len(files_by_layout[layout])
        )
        scans = [
            self._bound(
                self._cells(
                    layout.width,
                    files_by_layout[layout],
                    multi_line,
                    len(files_by_layout) == 1,
                ),
                layout.places,
            )
            for layout in layouts[:OWN_SCANS]
        ]
        positions_by_width = {}
        for layout in layouts[OWN_SCANS:]:
            positions_by_width.setdefault(layout.width, {}).update(
                dict.fromkeys(files_by_layout[layout], layout.places)
            )
        for width, positions_by_file in positions_by_width.items():
            scans.extend(self._shared_scans(width, positions_by_file, multi_line))
        return union_all(*scans)

    def _cells(
        self,
        width: int,
        files: Sequence[str],
        multi_line: bool,
        is_full_scan: bool = False,
    ) -> DataFrame:
        """Read files with the same column count into rows with ``_file`` and ``_cells``."""
        cell_columns = [f"_cell_{index}" for index in range(width)]
        raw_schema = schemas.struct(
            **dict.fromkeys([*cell_columns, _RAW_LINE_COLUMN], schemas.TEXT)
        )
        options = DIALECT | {
            "columnNameOfCorruptRecord": _RAW_LINE_COLUMN,
            "columnPruning": False,
        }

        def read_files(paths: Sequence[str], whole_file: bool) -> DataFrame:
            reader = self.spark.read.schema(raw_schema).options(
                **options, multiLine=whole_file
            )
            # Listing a folder is much faster than looking up each file, but new files may have arrived.
            if not (
                is_full_scan
                and set(list_input_files(df := reader.csv(self.path))) == set(paths)
            ):
                df = reader.csv([filesystem.escape_glob(file) for file in paths])
            return df.select(
                F.col("_metadata.file_path").alias("_file"), *raw_schema.names
            )

        def read_multiline_files(paths: Sequence[str]) -> DataFrame:
            # The generator blocks predicate pushdown, so filters cannot reparse records or see partial ones.
            parsed = F.inline(F.array(F.from_csv("text", raw_schema.toDDL(), options)))
            return read_records(self.spark, paths).select(
                F.col("file").alias("_file"), parsed
            )

        small_files = []
        splittable_files = []
        multiline_files = []
        for file in files:
            is_splittable = (
                self._is_plain.get(re.sub(_SCHEME, "", file)) if multi_line else True
            )
            (
                small_files
                if is_splittable is None
                else splittable_files if is_splittable else multiline_files
            ).append(file)
        scans = (
            [read_files(small_files, whole_file=True)]
            if small_files or not files
            else []
        )
        if splittable_files:
            scans.append(read_files(splittable_files, whole_file=False))
        if multiline_files:
            scans.append(read_multiline_files(multiline_files))
        return union_all(*scans).select(
            "_file", F.array(*cell_columns).alias("_cells"), _RAW_LINE_COLUMN
        )

    def _shared_scans(
        self, width: int, places: Mapping[str, tuple], multi_line: bool
    ) -> Iterator[DataFrame]:
        """Yield scans of files with equal width but mixed layouts, broadcasting each file's column positions."""
        entries = [
            {"_name": file, "_places": positions} for file, positions in places.items()
        ]
        entry_bytes = max(len(file.encode()) for file in places) + 4 * len(self.schema)
        batch_size = max(SHARED_SCAN_BYTES // entry_bytes, 1)
        decoded_path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
        join_condition = _strip_scheme(decoded_path) == _strip_scheme(F.col("_name"))
        positions = F.coalesce(
            "_places", F.raise_error(F.concat("_file", F.lit(" was not listed")))
        )
        for batch in (
            entries[start : start + batch_size]
            for start in range(0, len(entries), batch_size)
        ):
            lookup_df = self.spark.createDataFrame(
                pa.Table.from_pylist(batch, to_arrow_schema(_COLUMN_POSITIONS_SCHEMA))
            )
            cells_df = self._cells(
                width, [entry["_name"] for entry in batch], multi_line
            )
            joined_df = cells_df.join(
                F.broadcast(lookup_df), join_condition, "left"
            ).withColumn("_places", positions)
            yield self._bound(
                joined_df,
                [F.col("_places")[index] for index in range(len(self.schema))],
            )

    def _bound(self, rows: DataFrame, places: Sequence[int | Column]) -> DataFrame:
        """Select cells by position, cast them to the schema's types and add the metadata columns."""
        values = []
        errors = [F.when(F.col(_RAW_LINE_COLUMN).isNotNull(), "wrong number of cells")]
        for field, position in zip(self.schema, places):
            text = F.col("_cells")[position]
            values.append(_try_cast_text(text, field.dataType).alias(field.name))
            cast_failed = values[-1].isNull() & ~F.trim(text).isin(
                "", DIALECT["nullValue"]
            )
            errors.append(
                F.when(
                    cast_failed, f"{field.name} is no {field.dataType.simpleString()}"
                )
            )
        metadata = (
            F.col("_file"),
            F.size("_cells") - len(places),
            F.col("_cells"),
            F.coalesce(*errors),
        )
        return rows.select(
            *values,
            *(column.alias(name) for column, name in zip(metadata, _METADATA_COLUMNS)),
        )


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Scan a file, folder or glob pattern with :meth:`CsvFolder.scan`."""
    return CsvFolder(spark, path, schema).scan(multi_line)


def drop_valid_raw_cells(scan_df: DataFrame) -> DataFrame:
    """Null out the raw cells of valid rows to save storage. Malformed rows keep theirs."""
    return scan_df.withColumn(
        "_cells", F.when(F.col("_reason").isNotNull(), F.col("_cells"))
    )


def valid_rows(scan_df: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return the rows that match the schema. ``metadata_columns`` may add ``file`` and ``ignored_columns``."""
    annotated_df = scan_df.withColumns(
        {name: F.col(f"_{name}") for name in metadata_columns}
    )
    return annotated_df.where(F.col("_reason").isNull()).drop(*_METADATA_COLUMNS)


def malformed_rows(scan_df: DataFrame) -> DataFrame:
    """Return the ``file``, raw ``cells`` and failure ``reason`` of each malformed row."""
    malformed_df = scan_df.where(F.col("_reason").isNotNull())
    return malformed_df.select("_file", "_cells", "_reason").toDF(
        "file", "cells", "reason"
    )


def fail_on_malformed(scan_df: DataFrame) -> DataFrame:
    """Return all scanned rows. A malformed row fails the job that reads it, reporting its file and cells."""
    message = F.concat_ws(": ", "_file", "_reason", F.col("_cells").cast("string"))
    return scan_df.where(
        F.assert_true(F.col("_reason").isNull(), message).isNull()
    ).drop(*_METADATA_COLUMNS)
