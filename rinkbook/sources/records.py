"""Read large CSV files in parallel, even when quoted fields contain line breaks.

A task that starts mid-file can't know whether it is inside quotes, so Spark reads a multiline CSV file in a
single task. Most files have one record per line and can be split at any line. The rest use speculative
parsing: each block of lines is parsed from both possible quote states, and a second pass over one summary
row per block resolves the actual state (Ge et al., 2019).
"""

import io
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rinkbook import filesystem
from rinkbook.operators.tables import union_all
from rinkbook.staging import materialize, run_concurrently

# Files up to this size are read by a single task, which avoids a pre-scan.
WHOLE_FILE_BYTES = 256 << 20

# These compression codecs are not splittable.
_UNSPLITTABLE = r"(?i)\.(gz|gzip|zst|zstd|deflate|lz4|snappy)$"
# A quote opens a quoted field only as its first character. Elsewhere in an unquoted field it is a literal.
_OPEN_CELL = r'"(?:[^"]++|"")*+'
_LEAVES_OPEN = rf'\A(?:(?:{_OPEN_CELL}"|(?!"))[^,]*+,)*+{_OPEN_CELL}\z'
# In single-line mode, Spark skips whitespace-only lines instead of treating them as records.
_ONLY_SPACES = r"\A[\x00-\x20]++\z"

_BLOCK = ["file", "block"]


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_LEAVES_OPEN)


def large_files(lines: DataFrame) -> dict[str, bool]:
    """Map each large, splittable file in a text scan to whether it has exactly one record per line.

    Other files are pruned without being opened.
    """
    file = F.col("_metadata.file_path")
    line = F.col("value")
    splittable = lines.filter(F.col("_metadata.file_size") > WHOLE_FILE_BYTES).filter(
        ~file.rlike(_UNSPLITTABLE)
    )
    file_flags = splittable.groupBy(file).agg(
        ~F.bool_or(_has_unclosed_quote(line) | line.rlike(_ONLY_SPACES))
    )
    return {
        unquote(path): is_line_delimited
        for path, is_line_delimited in file_flags.collect()
    }


def _detect_line_separator(spark: SparkSession, file: str) -> str:
    with io.TextIOWrapper(
        filesystem.open_uncompressed(spark, file), "latin-1", newline=""
    ) as reader:
        return "\r" if reader.readline().endswith("\r") else "\n"


def _lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read each ``line`` with its ``file``, input split (``block``) and order within the split (``place``)."""
    paths_by_sep = {}
    for file, sep in zip(
        files,
        run_concurrently(
            spark, [partial(_detect_line_separator, spark, file) for file in files]
        ),
    ):
        paths_by_sep.setdefault(sep, []).append(filesystem.escape_glob(file))
    columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    )
    scans = (
        spark.read.text(paths, lineSep=sep).select(*columns)
        for sep, paths in paths_by_sep.items()
    )
    return union_all(*(scan.toDF(*_BLOCK, "place", "line") for scan in scans))


def _propagate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote-state transitions cumulatively over ``window``.

    On input, ``from_outside`` and ``from_inside`` indicate whether a step ends inside quotes for each start
    state. On output, they indicate the same for all steps up to the current row. A step preserves, toggles
    or resets the state, so only the last reset and the number of toggles since then matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    toggled = F.col("turned")
    with_parity = steps.withColumn(
        "turned", F.count_if(outside & ~inside).over(running_window) % 2 == 1
    )
    last_reset = F.last(
        F.when(outside == inside, outside != toggled), ignorenulls=True
    ).over(running_window)
    end_states = {
        "from_outside": F.coalesce("fixed", F.lit(False)) != toggled,
        "from_inside": F.coalesce("fixed", F.lit(True)) != toggled,
    }
    return (
        with_parity.withColumn("fixed", last_reset)
        .withColumns(end_states)
        .drop("turned", "fixed")
    )


def _parse_speculatively(lines: DataFrame) -> DataFrame:
    """Compute each line's parse state for both possible start states of its block.

    The state holds whether the line starts (``continues``) and ends (``open``) inside quotes, and its
    ``record`` index within the block.
    """
    window = Window.partitionBy(*_BLOCK).orderBy("place")
    line = F.col("line")
    stays_open = ~line.contains('"') | _has_unclosed_quote(F.concat(F.lit('"'), line))
    steps = lines.withColumns(
        {"from_outside": _has_unclosed_quote(line), "from_inside": stays_open}
    )

    def build_state(is_open: Column, starts_inside: bool) -> Column:
        record_index = F.count_if(~is_open).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_continuation = F.lag(is_open, 1, starts_inside).over(window)
        return F.struct(
            is_continuation.alias("continues"),
            is_open.alias("open"),
            record_index.alias("record"),
        )

    start_states = {"from_outside": False, "from_inside": True}
    return _propagate_quote_state(steps, window).withColumns(
        {name: build_state(F.col(name), start_states[name]) for name in start_states}
    )


def _select_by_start_state(outside_col: str, inside_col: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(inside_col)).otherwise(
        F.col(outside_col)
    )


def _resolve_block_start_states(line_states: DataFrame) -> DataFrame:
    """Resolve whether each block ``starts_inside`` quotes, and its ``first_record`` index (the header is 0)."""
    window = Window.partitionBy("file").orderBy("block")
    is_non_empty = ~F.col("line").isin("", "\r")
    blocks = line_states.groupBy(*_BLOCK).agg(
        F.max_by("from_outside", "place").alias("last_outside"),
        F.max_by("from_inside", "place").alias("last_inside"),
        F.min(F.when(is_non_empty, F.col("from_outside.record"))).alias("first_filled"),
    )
    steps = {
        "from_outside": F.col("last_outside.open"),
        "from_inside": F.col("last_inside.open"),
    }
    propagated = _propagate_quote_state(blocks.withColumns(steps), window)
    with_start_state = propagated.withColumn(
        "starts_inside", F.lag("from_outside", 1, False).over(window)
    )

    end_state = _select_by_start_state("last_outside", "last_inside")
    completed_count = end_state["record"] + (~end_state["open"]).cast("long")
    with_offsets = with_start_state.withColumn(
        "before", F.sum(completed_count).over(window) - completed_count
    )
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    header_index = F.first(
        F.col("before") + F.col("first_filled"), ignorenulls=True
    ).over(file_window)
    return with_offsets.select(
        *_BLOCK, "starts_inside", (F.col("before") - header_index).alias("first_record")
    )


def read_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return the ``file`` and ``text`` of every CSV record, excluding headers and empty records.

    Lines are shuffled and materialized once, in blocks of ``spark.sql.files.maxPartitionBytes``. After that,
    only the lines of multiline records are regrouped. As in Spark's CSV reader, embedded line breaks that
    match the record's terminator are normalized to line feeds.
    """
    line_states = materialize(_parse_speculatively(_lines(spark, files)))
    state = _select_by_start_state("from_outside", "from_inside")
    record_index = F.col("first_record") + state["record"]
    is_multiline = state["continues"] | state["open"]
    lines = line_states.join(
        materialize(_resolve_block_start_states(line_states)), _BLOCK
    ).filter(record_index > 0)

    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))[
        "line"
    ]
    merged = (
        lines.filter(is_multiline)
        .groupBy("file", record_index)
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    records = union_all(
        *(rows.select("file", "line") for rows in (lines.filter(~is_multiline), merged))
    )
    line = F.col("line")
    text = F.when(
        line.endswith("\r"), F.regexp_replace(line, r"\r(?=\n|\z)", "")
    ).otherwise(line)
    return records.select("file", text.alias("text")).filter(F.col("text") != "")
