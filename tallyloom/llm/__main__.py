"""Run with ``python -m tallyloom.llm <query> --tables <folder> --output <table>``, or through ``spark-submit``."""

import argparse
from collections.abc import Sequence

from tallyloom.llm import queries
from tallyloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.secret_spans,
        queries.exact_copies,
        queries.near_copies,
        queries.embedding_near_copies,
        queries.repeated_lines,
        queries.repeated_substrings,
        queries.text_fingerprints,
        queries.whitened_embeddings,
        queries.repaired_conversations,
        queries.source_mix,
        queries.packed_pieces,
        queries.ring_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallyloom.llm",
        description="\n".join(
            f"{name:24}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="one of the above"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="the new Parquet table for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(args.master), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
