"""Command-line interface: `python -m daybook <command>`."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import defaults
from daybook.operators.filters import published_range
from daybook.operators.normalize import typed_events
from daybook.plans import batches, daily_load, maintenance, merge, report, weekly
from daybook.plans.live_load import LiveFeed, fetch_load_publish, incomplete_requests
from daybook.plans.resume import resume
from daybook.queries import (
    analysis,
    dashboard,
    estimates,
    feed,
    geography,
    loads,
    revisions,
    steps,
    streams,
)
from daybook.schema import ATTEMPT_SCHEMA, EVENT_SCHEMA, RECORD_SCHEMA, RESPONSE_SCHEMA
from daybook.session import build_session, scratch
from daybook.sources.day_table import DayTable, table_scan
from daybook.sources.http_feed import FeedClient, get_landing_table
from daybook.sources.store import EventStore
from daybook.sources.versioned_table import VersionedTable
from daybook.streaming.records import DistinctRecords, NewestVersions
from daybook.streaming.responses import IncrementalIngest, RequestTracker
from daybook.streaming.runner import read_parquet_stream
from daybook.streaming.totals import ActorWeeks, DailyFatalities, HeadlineNumbers

# Maps each of the feed's credential query parameters to the environment variable that supplies it.
CREDENTIAL_VARIABLES = {"key": "DAYBOOK_FEED_KEY", "email": "DAYBOOK_FEED_EMAIL"}

# Maps each streaming job name to its class and input schema.
STREAMS = {
    "ingest": (IncrementalIngest, RESPONSE_SCHEMA),
    "requests": (RequestTracker, RESPONSE_SCHEMA),
    "distinct": (DistinctRecords, RECORD_SCHEMA),
    "newest": (NewestVersions, RECORD_SCHEMA),
    "headline": (HeadlineNumbers, RECORD_SCHEMA),
    "fatalities": (DailyFatalities, EVENT_SCHEMA),
    "weeks": (ActorWeeks, EVENT_SCHEMA),
}

QUERIES = {
    name: function
    for module in (
        analysis,
        dashboard,
        estimates,
        feed,
        geography,
        loads,
        revisions,
        steps,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Arguments = argparse.Namespace


def run_command(spark: SparkSession, args: Arguments) -> int:
    """Fetch and load a range of run dates, refresh the catalog, and optionally write a report."""
    run_range = args.first_run or args.run_date, args.run_date
    runs, _ = fetch_load_publish(
        _create_feed(spark, args),
        _open_store(spark, args),
        *run_range,
        _build_load_settings(args),
        args.output,
        args.as_of,
    )
    return _report_runs(runs)


def fetch_command(spark: SparkSession, args: Arguments) -> int:
    """Fetch live feed responses for a range of run dates into the landing table."""
    responses = _create_feed(spark, args).fetch(
        args.first_run, args.last_run, _build_load_settings(args)
    )
    incomplete = incomplete_requests(responses, args.page_size)
    if incomplete.isEmpty():
        return 0
    incomplete.show()
    return 1


def ingest_command(spark: SparkSession, args: Arguments) -> int:
    """Load the partition for a single run date."""
    responses = _read_responses(spark, args)
    store = _open_store(spark, args)
    return _report_runs(
        daily_load.ingest_day(
            responses, store, args.run_date, _build_load_settings(args)
        )
    )


def catch_up_command(spark: SparkSession, args: Arguments) -> int:
    """Load a range of run dates, overwriting their existing partitions."""
    responses = _read_responses(spark, args)
    store = _open_store(spark, args)
    return _report_runs(
        daily_load.catch_up(
            responses, store, args.first_run, args.last_run, _build_load_settings(args)
        )
    )


def backfill_command(spark: SparkSession, args: Arguments) -> int:
    """Load only the missing partitions for a range of run dates."""
    responses = _read_responses(spark, args)
    store = _open_store(spark, args)
    return _report_runs(
        daily_load.backfill(
            responses, store, args.first_run, args.last_run, _build_load_settings(args)
        )
    )


def resume_command(spark: SparkSession, args: Arguments) -> int:
    """Retry the runs that the scheduler's log shows as unfinished."""
    attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(args.attempts)
    responses = _read_responses(spark, args)
    store = _open_store(spark, args)
    return _report_runs(
        resume(
            attempts,
            responses,
            store,
            args.first_run,
            args.last_run,
            _build_load_settings(args),
        )
    )


def publish_command(spark: SparkSession, args: Arguments) -> int:
    """Run all loads up to the as-of date, then write the dashboard report for that date."""
    responses = _read_responses(spark, args)
    store = _open_store(spark, args)
    runs, dashboard_report = report.feed_to_dashboard(
        responses,
        store,
        args.as_of,
        args.output,
        args.first_run,
        _build_load_settings(args),
    )
    dashboard_report.headline.show()
    return _report_runs(runs)


def report_command(spark: SparkSession, args: Arguments) -> None:
    """Write every dashboard dataset for a date range."""
    start, end = published_range(args.as_of)
    events = table_scan(spark, args.table)
    dashboard_report = report.write_report(
        events, args.start or start, args.end or end, args.output, args.as_of
    )
    dashboard_report.headline.show()


def append_command(spark: SparkSession, args: Arguments) -> None:
    """Append valid records from weekly updates and quarantine invalid ones."""
    store = _open_store(spark, args)
    batches.validate_and_append(store, spark.read.parquet(args.records))
    store.refresh_catalog()


def merge_command(spark: SparkSession, args: Arguments) -> None:
    """Upsert corrections and late-arriving records from weekly updates."""
    store = _open_store(spark, args)
    version = store.events.writes.version()
    changes = merge.merge_revisions(store, spark.read.parquet(args.records))
    store.refresh_catalog(changed=store.events.writes.written_since(version))
    changes.groupBy("origin").count().show()


def weekly_command(spark: SparkSession, args: Arguments) -> None:
    """Validate and merge all pending weekly updates through a date, and write a new report."""
    store = _open_store(spark, args)
    records = spark.read.parquet(args.records)
    batch_stats = weekly.apply_updates(store, records, args.through, args.output)
    batch_stats.orderBy(F.desc("batch_date")).show()


def load_command(spark: SparkSession, args: Arguments) -> None:
    """Load raw records into a versioned table as a new version."""
    table = VersionedTable(spark, args.table)
    events = typed_events(spark.read.parquet(args.records))
    print(
        f"Wrote version {table.replace(events) if args.replace else table.append(events)}."
    )


def restore_command(spark: SparkSession, args: Arguments) -> None:
    """Restore a versioned table to --version, if given, and show its version history."""
    table = VersionedTable(spark, args.table)
    if args.version is not None:
        table.restore(args.version)
    table.history().show(table.latest())


def faults_command(spark: SparkSession, args: Arguments) -> int:
    """Store invalid responses with their failure reasons, and show unresolved alerts."""
    alerts = batches.record_faults(_read_responses(spark, args), args.output)
    unresolved = alerts.filter(F.col("n_unresolved") > 0).orderBy(
        F.desc("fetch_date"), "problem"
    )
    unresolved.show()
    return int(not unresolved.isEmpty())


def standardize_command(spark: SparkSession, args: Arguments) -> None:
    """Write a new table with canonical actor and category names."""
    maintenance.standardize(
        _open_store(spark, args).events.read_every_column(), args.output
    )


def summarize_command(spark: SparkSession, args: Arguments) -> None:
    """Build the summary table by date and event type. Subsequent merges keep it up to date."""
    merge.build_summary(_open_store(spark, args))


def compact_command(spark: SparkSession, args: Arguments) -> None:
    """Compact date partitions that have too many files."""
    store = _open_store(spark, args)
    compacted_days = maintenance.compact(store.events)
    store.refresh_catalog(changed=compacted_days)
    print(f"Compacted {len(compacted_days)} days.")


def repair_command(spark: SparkSession, args: Arguments) -> None:
    """Write a new, deduplicated table with the latest row for each event."""
    events = _open_store(spark, args).events.read_every_column()
    maintenance.repair(events, DayTable(spark, args.output))


def stream_command(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the files that have landed since it last ran."""
    job_class, schema = STREAMS[args.job]
    job_kwargs = {"name": args.name} if job_class is IncrementalIngest else {}
    job_class(spark, args.output, **job_kwargs).run(
        read_parquet_stream(spark, args.input, schema)
    )


def query_command(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of input tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_load_settings(args: Arguments) -> daily_load.LoadSettings:
    return daily_load.LoadSettings(args.country, args.page_size, args.lag)


def _create_feed(spark: SparkSession, args: Arguments) -> LiveFeed:
    credentials = {
        parameter: os.environ[env_var]
        for parameter, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    client = FeedClient(args.url, credentials, args.page_size, max_pages=args.max_pages)
    return LiveFeed(
        client, get_landing_table(spark, args.responses), args.feeds, args.connections
    )


def _open_store(spark: SparkSession, args: Arguments) -> EventStore:
    return EventStore(spark, args.store, args.name)


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(args.responses)


def _report_runs(runs: DataFrame) -> int:
    """Print one line per run. Return exit code 1 if any failed, so that a scheduler retries."""
    runs.show(runs.count())
    return int(not runs.filter(F.col("status") == daily_load.FAILED).isEmpty())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    iso_date = date.fromisoformat

    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument(
        "--store", required=True, help="root folder of the event store"
    )
    store_parser.add_argument(
        "--name", default="events", help="catalog name of the event table"
    )

    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--responses", required=True, help="Parquet table of saved feed responses"
    )
    load_parser.add_argument(
        "--country", type=int, default=defaults.COUNTRY, help="numeric ISO code"
    )
    load_parser.add_argument("--page-size", type=int, default=defaults.PAGE_SIZE)
    load_parser.add_argument(
        "--lag", type=int, default=defaults.LOAD_LAG_DAYS, help="days a run waits"
    )

    range_parser = argparse.ArgumentParser(add_help=False)
    range_parser.add_argument("--first-run", type=iso_date, default=defaults.FIRST_RUN)
    range_parser.add_argument("--last-run", type=iso_date, required=True)

    feed_parser = argparse.ArgumentParser(add_help=False)
    feed_parser.add_argument(
        "--url", required=True, help="address of the feed; may hold {feed_id}"
    )
    feed_parser.add_argument(
        "--feeds", type=int, nargs="+", default=[1], help="ids of the feeds to ask"
    )
    feed_parser.add_argument(
        "--connections", type=int, default=8, help="most requests at a time"
    )
    feed_parser.add_argument(
        "--max-pages", type=int, help="fail if a request has more pages than this"
    )

    records_parser = argparse.ArgumentParser(add_help=False)
    records_parser.add_argument(
        "--records", required=True, help="Parquet table of raw records"
    )

    versioned_parser = argparse.ArgumentParser(add_help=False)
    versioned_parser.add_argument(
        "--table", required=True, help="folder of the versioned table"
    )

    parser = argparse.ArgumentParser(
        prog="daybook", description="Dates are written yyyy-MM-dd."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        *parents: argparse.ArgumentParser,
        epilog: str | None = None,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("run", run_command, feed_parser, load_parser, store_parser)
    add_arg("run_date", type=iso_date)
    add_arg("--first-run", type=iso_date, help="also do the run dates from this one on")
    add_arg("--output", help="folder of the reports; without it, none is written")
    add_arg(
        "--as-of",
        type=iso_date,
        help="day of the report; by default the one after the run date",
    )

    add_command("fetch", fetch_command, feed_parser, load_parser, range_parser)
    add_command("ingest", ingest_command, load_parser, store_parser)(
        "run_date", type=iso_date
    )
    add_command("catch-up", catch_up_command, load_parser, store_parser, range_parser)
    add_command("backfill", backfill_command, load_parser, store_parser, range_parser)

    add_arg = add_command(
        "resume", resume_command, load_parser, store_parser, range_parser
    )
    add_arg(
        "--attempts",
        required=True,
        help="Parquet table of the scheduler's task attempts",
    )

    add_arg = add_command("publish", publish_command, load_parser, store_parser)
    add_arg("--as-of", type=iso_date, required=True)
    add_arg("--first-run", type=iso_date, default=defaults.FIRST_RUN)
    add_arg("--output", required=True, help="folder of the reports")

    add_arg = add_command("report", report_command)
    add_arg("--table", required=True, help="catalog name or path of the event table")
    add_arg(
        "--as-of",
        type=iso_date,
        default=date.today(),
        help="day whose default range to use",
    )
    add_arg("--start", type=iso_date)
    add_arg("--end", type=iso_date)
    add_arg("--output", required=True, help="folder of the reports")

    add_command("append", append_command, store_parser, records_parser)
    add_command("merge", merge_command, store_parser, records_parser)
    add_command("summarize", summarize_command, store_parser)
    add_command("compact", compact_command, store_parser)
    add_command("repair", repair_command, store_parser)(
        "--output", required=True, help="new table's folder"
    )
    add_command("standardize", standardize_command, store_parser)(
        "--output", required=True, help="new folder"
    )

    add_arg = add_command("weekly", weekly_command, store_parser, records_parser)
    add_arg("through", type=iso_date)
    add_arg("--output", required=True, help="folder of the reports")

    add_arg = add_command("load", load_command, versioned_parser, records_parser)
    add_arg(
        "--replace",
        action="store_true",
        help="replace the records' days instead of appending",
    )
    add_command("restore", restore_command, versioned_parser)("--version", type=int)

    add_arg = add_command("faults", faults_command)
    add_arg("--responses", required=True, help="Parquet table of saved feed responses")
    add_arg("--output", required=True, help="folder of the table of faults")

    add_arg = add_command("stream", stream_command)
    add_arg("job", choices=STREAMS)
    add_arg("--input", required=True, help="folder in which Parquet files land")
    add_arg(
        "--output", required=True, help="folder for the job's tables and its progress"
    )
    add_arg("--name", help="catalog name for the table of the ingest job")

    query_help = "\n".join(
        f"  {name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    add_arg = add_command("query", query_command, epilog=f"queries:\n{query_help}")
    add_arg("name", choices=sorted(QUERIES), metavar="name")
    add_arg("--tables", required=True, help="folder of the input tables")
    add_arg(
        "--output",
        help="new folder for the result; without it, the first rows are printed",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "last_run" in args and args.last_run < args.first_run:
        parser.error("--last-run is before --first-run")
    if args.run is run_command and args.first_run and args.run_date < args.first_run:
        parser.error("the run date is before --first-run")
    spark = spark or build_session()
    with scratch(spark):
        return args.run(spark, args) or 0
