"""Run a corpus query on a directory of Parquet tables and write the full result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm import queries
from tillmark.session import build_session


def get_corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in :mod:`tillmark.llm.queries`, keyed by name."""
    return {
        name: member
        for name, member in vars(queries).items()
        if inspect.getmodule(member) is queries
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    query_help = "\n".join(
        f"  {name:26}{inspect.getdoc(query)}"
        for name, query in get_corpus_queries().items()
    )
    parser = argparse.ArgumentParser(
        prog="tillmark.llm",
        description=__doc__,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=get_corpus_queries(), metavar="QUERY")
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet, and labels and benchmark where needed",
    )
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    get_corpus_queries()[args.query](
        build_session(), args.data_dir.rstrip("/")
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
