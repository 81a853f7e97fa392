"""Command-line interface for the corpus queries: `python -m reelwise.llm QUERY WAREHOUSE OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from reelwise.llm import queries
from reelwise.session import build_session

QUERIES = (
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.best_matches,
    queries.document_languages,
    queries.toxicity_scores,
    queries.personal_data,
    queries.source_schedule,
    queries.packed_pieces,
    queries.document_shards,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m reelwise.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("warehouse", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        build_session(f"reelwise {args.query.__name__}"), args.warehouse
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
