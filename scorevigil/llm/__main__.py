"""CLI for the corpus queries: ``python -m scorevigil.llm <query> --source <tables> --output <folder>``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from scorevigil.llm import queries
from scorevigil.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.balanced_shards,
    queries.benchmark_contamination,
    queries.simhash_components,
    queries.license_labels,
    queries.deduplicated_passages,
    queries.deduplicated_lines,
    queries.embedding_neighbours,
    queries.packed_documents,
    queries.archived_pages,
    queries.embedding_codes,
    queries.deduplicated_bytes,
    queries.infilling_examples,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query in the active Spark session, creating one if needed, and write the result as Parquet."""
    parser = ArgumentParser(
        "scorevigil.llm", description="Prepare training data with Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--source", required=True, help="a folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
