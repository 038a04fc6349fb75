"""Run one corpus operator with its default settings on a data folder and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from wearcast.llm import reports
from wearcast.session import build_session

_REPORTS = (
    reports.page_texts,
    reports.languages,
    reports.quality_scores,
    reports.line_dedup,
    reports.exact_dedup,
    reports.simhash_groups,
    reports.substring_dedup,
    reports.benchmark_contamination,
    reports.packed_pieces,
    reports.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line. The output folder must not already exist."""
    parser = ArgumentParser(prog="wearcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in _REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("data_dir", metavar="DATA_DIR")
        subparser.add_argument("output", metavar="OUTPUT")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
