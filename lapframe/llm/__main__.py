"""Run a text operator on a directory of tables: ``python -m lapframe.llm <command> <data_dir> <output_dir>``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from lapframe.llm import queries
from lapframe.session import build_session

COMMANDS = {
    "filter-urls": queries.url_verdicts,
    "score-quality": queries.quality_scores,
    "scan-secrets": queries.secret_findings,
    "dedup-exact": queries.exact_duplicate_groups,
    "dedup-near": queries.near_duplicate_classes,
    "dedup-lines": queries.line_removals,
    "dedup-substrings": queries.substring_removals,
    "decontaminate": queries.benchmark_contamination,
    "tokenize": queries.token_round_trip,
    "shard": queries.document_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and write its report as Parquet."""
    parser = ArgumentParser(
        prog="lapframe.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables, each as <name>.parquet"
        )
        subparser.add_argument("output_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
