"""Command-line entry point: ``python -m rinkbook.llm QUERY --tables FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from rinkbook.llm import queries
from rinkbook.session import build_session

QUERIES = (
    queries.page_texts,
    queries.url_verdicts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.spelling_variants,
    queries.exact_copies,
    queries.near_copies,
    queries.source_mix,
    queries.packed_sequences,
    queries.stored_tokens,
    queries.whitened_embeddings,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rinkbook.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
