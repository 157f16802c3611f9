"""Load, audit and analyse football match events with Spark."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchframe import queries
from pitchframe.operators.catalog import UnknownSeason
from pitchframe.operators.merge import build_load_report, xg_coverage
from pitchframe.operators.records import XG_KEY_SETTING, get_session_xg_key
from pitchframe.plans import end_to_end, maintenance, quality, views
from pitchframe.plans.ingest import WAS_WRITTEN, LoadStopped, ingest
from pitchframe.plans.landing import plan_downloads
from pitchframe.plans.xg import publish_xg_reports
from pitchframe.schema import Landing
from pitchframe.session import get_session
from pitchframe.sources.data_folder import DataFolder
from pitchframe.sources.published import PublishedTables
from pitchframe.sources.raw_folder import read_catalog, read_raw_folder
from pitchframe.sources.store import MatchStore
from pitchframe.workspace import write_new_table


class BatchFailed(Exception):
    """Loading the batch would make some match worse."""


def _read_landing(spark: SparkSession, args: Namespace) -> Landing:
    return (
        read_raw_folder(spark, args.raw)
        if args.raw
        else DataFolder(spark, args.tables).landing
    )


def _open_existing_store(spark: SparkSession, args: Namespace) -> MatchStore:
    """A mistyped path must not read as an empty store, which would pass every check."""
    store = MatchStore(spark, args.store)
    if not store.version:
        raise FileNotFoundError(f"There is no store at {args.store}")
    return store


def manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files that seasons need, and write those still to fetch."""
    catalog = (
        read_catalog(spark, args.raw)
        if args.raw
        else DataFolder(spark, args.tables).read("competitions")
    )
    return plan_downloads(
        catalog,
        _read_landing(spark, args),
        PublishedTables(spark, args.out),
        args.season,
    )


def fill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset a store and fill it from typed tables."""
    store = MatchStore(spark, args.store)
    maintenance.reset_store(DataFolder(spark, args.tables).tables, store)
    return build_load_report(store.tables)


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed files into a new or existing store, and count the matches and the shots without xG per outcome."""
    store = MatchStore(spark, args.store)
    verdicts = ingest(_read_landing(spark, args), store, args.strict)
    if args.scorecard:
        quality.refresh_scorecard_after_load(
            store, PublishedTables(spark, args.scorecard)
        )
    written = verdicts.where(WAS_WRITTEN)
    outcomes = verdicts.join(
        xg_coverage(written, store.seasons_of(written).events), "match_id", "left"
    )
    shots = (F.sum(name).alias(name) for name in ("shots", "shots_without_xg"))
    return (
        outcomes.groupBy("status", "unchanged")
        .agg(count("*").alias("matches"), *shots)
        .orderBy("status")
    )


def release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load only the landed matches that get no worse in any check, and hold the others back."""
    return quality.release_batch(
        _read_landing(spark, args), MatchStore(spark, args.store)
    ).orderBy("released", "match_id")


def try_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check what loading landed files would break, and fail if any match would get worse."""
    output = PublishedTables(spark, args.out)
    result = quality.check_batch(
        _read_landing(spark, args), _open_existing_store(spark, args).tables, output
    )
    if not result.passed:
        result.summary.show(truncate=False)
        raise BatchFailed(
            f"Some matches would get worse; see the table 'regressions' in {args.out}"
        )
    return result.summary


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove withdrawn matches from a store."""
    withdrawals = DataFolder(spark, args.tables).read("withdrawn_matches")
    return maintenance.withdraw_matches(
        withdrawals, _open_existing_store(spark, args)
    ).where("deleted")


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the failures of each quality check in a store."""
    return views.register_check_views(_open_existing_store(spark, args).tables)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the matches that pass every check as a store of their own."""
    return quality.publish_validated(
        _open_existing_store(spark, args).tables, MatchStore(spark, args.out)
    )


def ppda(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show each team's pressing intensity."""
    tables = _open_existing_store(spark, args).tables
    return views.register_ppda_view(tables.matches, tables.events)


def xg(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate the expected-goals model, and write its reports."""
    tables = _open_existing_store(spark, args).tables
    return publish_xg_reports(
        tables.events, tables.lineups, PublishedTables(spark, args.out)
    )


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset a store, load landed files into it, and write every report."""
    store = MatchStore(spark, args.store)
    output = PublishedTables(spark, args.out)
    return end_to_end.raw_files_to_reports(_read_landing(spark, args), store, output)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over a store's store_*, qa_* and analytics_* views."""
    tables = _open_existing_store(spark, args).tables
    if args.save:
        return views.export_query(
            tables, args.statement, PublishedTables(spark, args.save)
        )
    return views.run_query(tables, args.statement)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a published table, such as a report or a store's quarantine."""
    result = PublishedTables(spark, args.root).read(args.table)
    return write_new_table(result, args.save) if args.save else result


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables or on a store."""
    result = queries.get_query_registry()[args.name](spark, args.tables)
    return write_new_table(result, args.save) if args.save else result


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming query, let it catch up with its input, and stop."""
    return queries.get_query_registry()[args.name](spark, args.tables, args.out)


_PATH_OPTIONS = {
    "--raw": "folder of raw JSON files",
    "--tables": "folder of Parquet input tables",
    "--store": "folder of the match store",
    "--out": "folder in which to publish the results",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable, *locations: str, landed: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if landed:
            source = command.add_mutually_exclusive_group(required=True)
            for option in ("--raw", "--tables"):
                source.add_argument(option, help=_PATH_OPTIONS[option])
        for option in locations:
            command.add_argument(option, required=True, help=_PATH_OPTIONS[option])
        command.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to print"
        )
        command.add_argument(
            "--xg-key",
            help="the key of the provider's xG in a shot, wherever payloads are read",
        )
        return command

    names = sorted(queries.get_query_registry())
    add(manifest, "--out", landed=True).add_argument(
        "--season", nargs=2, metavar=("COMPETITION", "SEASON")
    )
    add(fill, "--tables", "--store")
    loading = add(load, "--store", landed=True)
    loading.add_argument(
        "--strict", action="store_true", help="stop at the first bad match"
    )
    loading.add_argument("--scorecard", help="folder of a scorecard to keep current")
    add(release, "--store", landed=True)
    add(try_batch, "--store", "--out", landed=True)
    add(withdraw, "--tables", "--store")
    add(check, "--store")
    add(validate, "--store", "--out")
    add(ppda, "--store")
    add(xg, "--store", "--out")
    add(run_all, "--store", "--out", landed=True)
    asking = add(sql, "--store")
    asking.add_argument("statement")
    asking.add_argument(
        "--save",
        help="folder in which to publish the whole result, as the table 'result'",
    )
    showing = add(show)
    showing.add_argument("root")
    showing.add_argument("table")
    querying = add(query)
    querying.add_argument(
        "--tables",
        "--store",
        required=True,
        help="folder of Parquet input tables, or of a store",
    )
    querying.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    for command in (showing, querying):
        command.add_argument(
            "--save", help="new folder for the whole result, as Parquet"
        )
    streams = [name for name in names if name.startswith("stream_")]
    add(stream, "--tables", "--out").add_argument("name", choices=streams)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its result. Returns 1 if the data stopped the job."""
    args = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or get_session()
    usual_key = get_session_xg_key(spark)
    spark.conf.set(XG_KEY_SETTING, args.xg_key or usual_key)
    try:
        args.job(spark, args).show(args.rows, truncate=False)
    except (
        FileNotFoundError,
        UnknownSeason,
        LoadStopped,
        BatchFailed,
        maintenance.ConstraintViolation,
    ) as problem:
        print(problem, file=sys.stderr)
        if isinstance(problem, UnknownSeason):
            for row in problem.available.toLocalIterator():
                print(f"  {row.label}", file=sys.stderr)
        return 1
    finally:
        spark.conf.set(XG_KEY_SETTING, usual_key)
    return 0
