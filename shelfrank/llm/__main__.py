"""Run a corpus operator on its input table: ``python -m shelfrank.llm <query> --data tables --output results``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfrank.llm import queries
from shelfrank.session import build_session
from shelfrank.sources.tables import write_table

QUERIES = (
    queries.bm25_search,
    queries.packed_pieces,
    queries.license_scan,
    queries.toxicity_scores,
    queries.language_id,
    queries.secret_scan,
    queries.benchmark_contamination,
    queries.warc_round_trip,
    queries.url_verdicts,
    queries.jaccard_components,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Run a corpus operator over its whole table."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the location of the input tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the result is written, under the query's name",
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfrank {options.query}"
    )
    write_table(
        queries_by_name[options.query](spark, options.data),
        options.output,
        options.query,
    ).show(truncate=60)


if __name__ == "__main__":
    main()
