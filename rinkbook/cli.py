"""Command-line interface: run ``python -m rinkbook COMMAND`` or pass the arguments via ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rinkbook import schemas
from rinkbook.functions.hockey import PERIOD_HEADERS, PERIODS
from rinkbook.jobs import (
    analysis,
    boxscores,
    deliveries,
    end_to_end,
    features,
    ledger,
    lines,
    merge,
    scrape,
    training,
)
from rinkbook.operators.goalies import REPORT_YEAR
from rinkbook.operators.players import GOALIE_COLUMNS, GOALIE_MEASURES, GridColumns
from rinkbook.plans.registry import all_queries
from rinkbook.session import build_session
from rinkbook.sources.partitioned import superseded_releases
from rinkbook.streaming import games as game_streams
from rinkbook.streaming import lines as line_streams
from rinkbook.streaming import pages as page_streams
from rinkbook.streaming.forecasts import serve_win_model
from rinkbook.streaming.landing import TriggerConfig

# Help text for the required options, keyed by job parameter name.
OPTIONS = {
    "requests_path": "table of crawl requests",
    "pages_path": "table of fetched pages",
    "workbooks_path": "folder of season workbooks, or a .parquet table of such files",
    "aliases_path": "list of team spellings, as .csv or Parquet",
    "raw_path": "folder in which raw tables land",
    "scoring_path": "folder in which scoring rows land",
    "goalies_path": "folder in which goalie rows land",
    "lines_path": "betting lines",
    "sheets_path": "table of the rows of odds sheets",
    "games_path": "schedule, as a table of team games",
    "csv_path": "CSV file, or folder of them",
    "columns": "name of a known table, or columns such as 'team string, goals int'",
    "model_folder": "folder of the saved model",
    "ledger": "folder of the bucketed scores, matchups and lines",
    "tables_folder": "folder of NAME.parquet tables",
    "archive": "folder of the raw archive",
    "store": "folder of the tables that hold all history",
    "output": "folder of the output",
    "first_day": "first game day, as yyyy-mm-dd",
    "last_day": "last game day, as yyyy-mm-dd",
}


def _parse_period_headers(listed: str) -> dict[str, str]:
    extra_headers = dict(entry.rsplit("=", 1) for entry in listed.split(","))
    if not set(extra_headers.values()) <= set(PERIODS):
        raise argparse.ArgumentTypeError(f"periods are {', '.join(PERIODS)}")
    return PERIOD_HEADERS | extra_headers


def _parse_goalie_columns(listed: str) -> GridColumns:
    selected_columns = {*GOALIE_COLUMNS, *listed.split(",")}
    if not selected_columns <= GOALIE_MEASURES.keys():
        raise argparse.ArgumentTypeError(
            f"goalie columns are {', '.join(GOALIE_MEASURES)}"
        )
    return {
        name: column
        for name, column in GOALIE_MEASURES.items()
        if name in selected_columns
    }


# Optional settings shared by several commands. Omitted settings fall back to the job's default.
SETTINGS = {
    "title": (str, "text before the season in the workbooks' names"),
    "only": (
        str,
        "open only the workbooks whose path holds this text, such as a league or season",
    ),
    "banners": (
        _parse_period_headers,
        "further period banners, such as 'OT Period=OT,Penalty Shots=SHTOUT'",
    ),
    "goalie_columns": (
        _parse_goalie_columns,
        "further goalie measures, such as 'sv,so,pim'",
    ),
}


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def run_query(
    spark: SparkSession, name: str, tables_folder: str, output: str | None
) -> None:
    """Run a query by name, and show its first rows or write all of them as Parquet."""
    result_df = all_queries()[name](spark, tables_folder)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def load_csv(
    spark: SparkSession, csv_path: str, columns: str, output: str, multi_line: bool
) -> None:
    """Load CSV files into one typed table, resolving columns from each file's header."""
    schema = schemas.TABLES.get(columns) or StructType.fromDDL(columns)
    deliveries.load_csv_folder(spark, csv_path, schema, output, multi_line)


def list_superseded(spark: SparkSession, output: str) -> None:
    """List the superseded releases in an output folder."""
    for folder in superseded_releases(spark, output):
        print(folder)


def show_workbook_yield(spark: SparkSession, output: str) -> None:
    """Print the counts of lines, dated lines and settled bets per workbook for the last complete run."""
    for row in (
        end_to_end.account_for_workbooks(spark, output)
        .orderBy("file_name")
        .toLocalIterator()
    ):
        print(*row, sep="\t")


def _make_blocking_command(start_stream: Callable) -> Callable:
    def run_stream(
        spark: SparkSession, files_per_batch: int, every: str | None, **options
    ) -> None:
        start_stream(
            spark, **options, pace=TriggerConfig(files_per_batch, every)
        ).query.awaitTermination()

    run_stream.__doc__ = start_stream.__doc__
    return run_stream


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="rinkbook", description="Box scores and betting lines on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *parameters: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_get_docstring_summary(job),
        )
        subparser.set_defaults(job=job)
        for parameter in parameters:
            flag = (
                parameter.removesuffix("_path")
                .removesuffix("_folder")
                .replace("_", "-")
            )
            if parameter in SETTINGS:
                parse, help_text = SETTINGS[parameter]
                subparser.add_argument(
                    f"--{flag}", type=parse, default=argparse.SUPPRESS, help=help_text
                )
            else:
                subparser.add_argument(
                    f"--{flag}", dest=parameter, required=True, help=OPTIONS[parameter]
                )
        return subparser

    def add_stream_command(name: str, start_stream: Callable, *parameters: str) -> None:
        subparser = add_command(
            name, _make_blocking_command(start_stream), *parameters, "output"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        subparser.add_argument(
            "--every",
            help="keep running, and look for files this often, e.g. '1 minute'",
        )

    add_command("plan-backfill", scrape.plan_backfill, "requests_path", "output")
    add_command("scrape", scrape.scrape_pages, "pages_path", "archive")
    add_command(
        "backfill",
        scrape.backfill_archive,
        "pages_path",
        "first_day",
        "last_day",
        "archive",
    )
    add_command(
        "serve", scrape.serve_requests, "requests_path", "pages_path", "archive"
    )
    add_command("rerun", scrape.rerun_days, "pages_path", "archive")
    add_command("split", boxscores.split_archive, "archive", "output")
    parsing_params = ("banners", "goalie_columns")
    publish_parser = add_command(
        "publish", boxscores.publish_boxscores, "archive", "output", *parsing_params
    )
    publish_parser.add_argument(
        "--strict", action="store_true", help="stop if a game has more than two teams"
    )
    add_command(
        "publish-goalies",
        boxscores.publish_goalies,
        "archive",
        "output",
        "goalie_columns",
    )
    add_command(
        "publish-checked",
        boxscores.publish_checked_scores,
        "archive",
        "output",
        "banners",
    )
    add_command(
        "publish-measures", boxscores.publish_player_measures, "archive", "output"
    )
    workbook_params = ("workbooks_path", "aliases_path", "title")
    add_command(
        "compile-lines", lines.compile_lines, *workbook_params, "only", "output"
    )
    history_params = ("archive", "sheets_path", "aliases_path", "title")
    add_command("link-lines", lines.link_lines, *history_params, "output")
    load_parser = add_command("load-csv", load_csv, "csv_path", "columns", "output")
    settle_parser = add_command(
        "settle", analysis.settle_delivery, "tables_folder", "lines_path", "output"
    )
    for csv_subparser in (load_parser, settle_parser):
        csv_subparser.add_argument(
            "--single-line",
            dest="multi_line",
            action="store_false",
            help="promise: no text spans lines",
        )
    add_command(
        "build-ledger", ledger.build_ledger, "tables_folder", "lines_path", "ledger"
    )
    add_command(
        "update-ledger", ledger.update_ledger, "tables_folder", "lines_path", "ledger"
    )
    ledger_parser = add_command(
        "settle-ledger", ledger.publish_bets, "ledger", "output"
    )
    ledger_parser.add_argument(
        "--lines", dest="lines_path", help="lines to settle instead of the ledger's own"
    )
    add_command("train", training.train_win_model, *history_params, "model_folder")
    reports_parser = add_command(
        "reports", analysis.deliver_reports, "tables_folder", "lines_path", "output"
    )
    reports_parser.add_argument("--goalie-year", type=int, default=REPORT_YEAR)
    tune_parser = add_command(
        "tune", analysis.tune_win_model, "tables_folder", "lines_path", "output"
    )
    tune_parser.add_argument("--holdout-year", type=int, default=analysis.HOLDOUT_YEAR)
    add_command("features", features.build_feature_table, "tables_folder", "output")
    add_command("update", merge.update_store, "tables_folder", "lines_path", "store")
    add_command(
        "build",
        end_to_end.build_from_sources,
        "pages_path",
        *workbook_params,
        "output",
        *parsing_params,
    )
    add_command("workbook-yield", show_workbook_yield, "output")

    add_stream_command("stream-pages", page_streams.ingest_new_pages, "pages_path")
    add_stream_command("stream-fetches", page_streams.watch_fetches, "pages_path")
    add_stream_command(
        "stream-scoring", game_streams.maintain_scoring, "raw_path", "banners"
    )
    add_stream_command("stream-rest", game_streams.maintain_rest_days, "scoring_path")
    add_stream_command(
        "stream-goalies", game_streams.maintain_goalie_totals, "goalies_path"
    )
    add_stream_command(
        "stream-workbooks", line_streams.compile_landed_workbooks, *workbook_params
    )
    add_stream_command(
        "stream-bets", line_streams.settle_as_they_arrive, "scoring_path", "lines_path"
    )
    add_stream_command(
        "stream-forecasts", serve_win_model, "model_folder", "games_path", "lines_path"
    )

    add_command("superseded", list_superseded, "output")
    query_parser = add_command("query", run_query, "tables_folder")
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query_parser.add_argument("--output", help="new folder for the whole result")
    subparsers.add_parser("queries", help="List the queries.").set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    if job is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name:26}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rinkbook").setLevel(logging.INFO)
    job(build_session(master), **options)
