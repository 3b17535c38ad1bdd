"""Run a corpus query on a data directory: ``python -m furrow.llm --help``."""

import argparse
from collections.abc import Sequence

from furrow.llm import queries
from furrow.session import build_session
from furrow.sources.tables import write_parquet

QUERIES = (
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.corpus_languages,
    queries.document_languages,
    queries.license_findings,
    queries.near_duplicate_classes,
    queries.packed_sequences,
    queries.page_texts,
    queries.quality_scores,
    queries.similar_documents,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result as Parquet if ``--output`` is set."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="furrow.llm", description="Prepare text corpora for language models."
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per input table"
    )
    parser.add_argument(
        "--output", help="folder in which to save the result as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.name](build_session(args.master), args.data_dir)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
