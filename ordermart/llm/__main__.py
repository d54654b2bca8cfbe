"""Run one text operator, with its production settings, on a corpus folder."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from ordermart.llm import queries
from ordermart.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.substring_dedup,
        queries.line_run_dedup,
        queries.simhash_components,
        queries.benchmark_contamination,
        queries.toxicity_predictions,
        queries.quality_predictions,
        queries.nearest_vectors,
        queries.token_file_round_trip,
        queries.packed_sequences,
        queries.warc_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m ordermart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in _QUERIES.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=_QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("corpus_dir", help="folder with the corpus's Parquet tables")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    _QUERIES[args.query](build_session("ordermart-llm"), args.corpus_dir).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
