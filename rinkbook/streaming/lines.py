"""Ingest odds workbooks as they arrive, and settle bets once both the score and the line are available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkbook import schemas
from rinkbook.functions.dates import WORKBOOK_TITLE
from rinkbook.operators.bets import (
    moneyline_prices,
    moneyline_results,
    settle_moneyline,
)
from rinkbook.operators.lines import faulty_sheets, lines_table, unreadable_seasons
from rinkbook.operators.rest import TEAM_DAY_KEYS
from rinkbook.operators.skew import semi_join, anti_join, ensure_parallelism
from rinkbook.operators.tables import complete_cases, union_all, union_fill
from rinkbook.sources.catalog import read_aliases
from rinkbook.sources.partitioned import PartitionedTable, by_hash, by_month
from rinkbook.sources.workbooks import scan_workbooks, sheet_rows, unreadable_files
from rinkbook.staging import staged
from rinkbook.streaming.landing import (
    StreamingTable,
    TriggerConfig,
    feed,
    read_parquet_stream,
    read_workbook_stream,
)


def quarantined_files(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table of files that yielded no dated lines in :func:`compile_landed_workbooks`, with reasons."""
    schema = schemas.struct(file_name=schemas.TEXT, reason=schemas.TEXT)
    return PartitionedTable(
        spark, f"{output}/set_aside", schema, by_hash("file_name", 1)
    )


def compile_landed_workbooks(
    spark: SparkSession,
    workbooks_path: str,
    aliases_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    title: str = WORKBOOK_TITLE,
) -> StreamingTable:
    """Append the betting lines of each new workbook. Years are inferred per file, so the stream is stateless."""
    aliases = read_aliases(spark, aliases_path)
    table = PartitionedTable(
        spark, f"{output}/lines", schemas.SHEET_LINES, by_month("game_date")
    )

    def append_lines(files: DataFrame) -> None:
        with staged(scan_workbooks(ensure_parallelism(files))) as scanned:
            rows = sheet_rows(scanned)
            column_count_reason = F.format_string("%d columns wide", "n_cols").alias(
                "reason"
            )
            rejected_files = union_all(
                unreadable_files(scanned),
                faulty_sheets(rows).select("file_name", column_count_reason),
                unreadable_seasons(rows, title).select(
                    "file_name", F.lit("no season").alias("reason")
                ),
            )
            quarantined_files(spark, output).append_unseen(
                rejected_files, ["file_name"]
            )
            with staged(lines_table(rows, aliases, title)) as lines:
                table.append_unseen(lines, ["file_name"])

    return feed(
        table, read_workbook_stream(spark, workbooks_path, pace), append_lines, pace
    )


def settle_as_they_arrive(
    spark: SparkSession,
    scoring_path: str,
    lines_path: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Append a settled moneyline bet once both the score and the line for a team and date have arrived.

    Both streams are buffered in one table, where rows are retained indefinitely so that late matches still
    join. Each micro-batch settles only the teams and dates it contains, reading just their month partitions.
    """
    results = moneyline_results(
        read_parquet_stream(spark, scoring_path, schemas.TEAM_SCORING, pace)
    )
    prices = moneyline_prices(
        read_parquet_stream(spark, lines_path, schemas.BOOK_LINES, pace)
    )
    combined = union_fill(results, prices)
    partitioning = by_month("game_date")
    join_buffer = PartitionedTable(
        spark, f"{output}/arrivals", combined.schema, partitioning
    )
    bets = PartitionedTable(
        spark, f"{output}/bets", settle_moneyline(results, prices).schema, partitioning
    )

    def settle_batch(batch: DataFrame) -> None:
        with staged(batch.distinct()) as incoming:
            join_buffer.append_unseen(incoming, incoming.columns)
            candidates = semi_join(
                join_buffer.beside(incoming), incoming.select(*TEAM_DAY_KEYS)
            )
            join_sides = (
                complete_cases(candidates.select(*side.columns))
                for side in (results, prices)
            )
            settled = settle_moneyline(*join_sides)
            bets.append(anti_join(settled, bets.beside(incoming)))

    return feed(bets, combined, settle_batch, pace)
