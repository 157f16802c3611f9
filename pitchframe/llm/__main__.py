"""Write one corpus report as a Parquet table: `python -m pitchframe.llm REPORT TABLES OUT`."""

import argparse
from collections.abc import Sequence

from pitchframe import filesystem, get_session
from pitchframe.llm import queries

REPORTS = (
    queries.benchmark_contamination,
    queries.near_duplicate_components,
    queries.license_report,
    queries.repeated_span_removal,
    queries.token_report,
    queries.url_verdicts,
    queries.source_mix,
    queries.language_predictions,
    queries.personal_data_report,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m pitchframe.llm", description="Write one corpus report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "data_dir", metavar="TABLES", help="folder with the input tables"
        )
        subparser.add_argument("out", metavar="OUT", help="new folder for the report")
        if report is queries.token_report:
            subparser.add_argument(
                "--tokenizer-dir", help=f"folder with {queries.TOKENIZER_FILE}"
            )
            subparser.add_argument(
                "--cache-dir", help="table of counts that later runs reuse and extend"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    report = options.pop("report")
    output_dir = options.pop("out")
    spark = get_session()
    # Fail fast: most reports run eagerly, so the write would only detect an existing path after the work is done.
    if filesystem.exists(spark, output_dir):
        parser.error(f"{output_dir} exists already")
    report(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
