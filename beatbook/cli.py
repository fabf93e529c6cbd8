"""The command line. Each command is a function below; its docstring is its help text."""

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from beatbook.catalog import JOBS, LIVE_JOBS
from beatbook.operators.records import DEFAULT_CSV_FORMAT, CsvFormat
from beatbook.plans.ingest.current import MergedIncidents
from beatbook.plans.ingest.load import load_lines
from beatbook.plans.ingest.preview import preview_feed
from beatbook.plans.ingest.publish import publish_csv
from beatbook.plans.ingest.quarantine import quarantine_lines
from beatbook.plans.plain_text.results import write_plain_results
from beatbook.plans.report.refresh import IncrementalCountStore
from beatbook.plans.report.summary import (
    require_no_existing_results,
    run_report,
    write_results,
)
from beatbook.schema import RECORD_SCHEMA
from beatbook.session import build_session
from beatbook.sources.lines import scan_numbered_lines, scan_text_lines
from beatbook.streaming.apps import run_domestic_and_types, run_years_and_blocks
from beatbook.streaming.job import run_concurrently
from beatbook.streaming.publisher import start_publisher
from beatbook.workspace import temporary_tables

_CSV_HELP = "CSV files, or a table of lines ending in .parquet"
_RESULTS_HELP = "gets the folders domestic, type, block and year"
_TOPICS_HELP = "kafka://host:port, or a folder of messages"


def report(spark: SparkSession, args: Namespace) -> None:
    """Store the four batch results of CSV files and print their summary."""
    run_report(
        spark, args.input, args.output_root, skip_first=args.skip_first, csv=_csv(args)
    )


def plain_results(spark: SparkSession, args: Namespace) -> None:
    """Store the four batch results by the older rules: cut at every comma, validate nothing."""
    write_plain_results(
        scan_text_lines(spark, args.input), args.output_root, args.header_prefix
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add newly delivered CSV files to stored counts, without reading the history again."""
    if args.results:
        require_no_existing_results(spark, args.results)
    counts = IncrementalCountStore(spark, args.counts, _csv(args))
    if args.export:
        counts.start(scan_text_lines(spark, args.export))
    counts.add(scan_text_lines(spark, args.input))
    if args.results:
        write_results(counts.read(), args.results)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a typed table with one folder per year."""
    load_lines(scan_numbered_lines(spark, args.input), args.table, _csv(args))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Sort the records of CSV files into accepted and faulty ones, and count the problems."""
    problems = quarantine_lines(
        scan_numbered_lines(spark, args.input), args.folder, _csv(args)
    )
    problems.groupBy("problem").count().orderBy("problem").show()


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show how the records of CSV files differ from the stored incidents, before any merge."""
    history = spark.read.schema(RECORD_SCHEMA).parquet(args.history)
    changes = preview_feed(spark, args.input, history, _csv(args))
    if args.save:
        changes.write.parquet(args.save)
    changes.groupBy("status").count().orderBy("status").show()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a CSV feed into the table of current incidents."""
    table = MergedIncidents(spark, args.folder, _csv(args))
    if args.history:
        table.start(spark.read.schema(RECORD_SCHEMA).parquet(args.history))
    table.merge(scan_numbered_lines(spark, args.input))


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every record of CSV files as one message on each of the four topics."""
    publish_csv(spark, args.input, args.destination, _csv(args))


def publish_new(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files as they land in a folder."""
    places = (args.landing, args.destination, args.checkpoint)
    start_publisher(
        spark, *places, follow=not args.once, csv=_csv(args)
    ).awaitTermination()


def domestic_and_types(spark: SparkSession, args: Namespace) -> None:
    """Keep the snapshots domesticRT and typeRT, refreshed every 4 seconds."""
    run_domestic_and_types(
        spark,
        args.source,
        args.flag_topic,
        args.type_topic,
        args.output_root,
        follow=not args.once,
    )


def years_and_blocks(spark: SparkSession, args: Namespace) -> None:
    """Keep the snapshots yearRT and blockRT, refreshed every 7 seconds."""
    topics = (args.date_topic, args.record_topic)
    run_years_and_blocks(
        spark, args.source, *topics, args.output_root, follow=not args.once
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run one streaming job on a source until it is stopped."""
    job_class = LIVE_JOBS[args.job]
    if job_class.stored_tables and not args.data_dir:
        raise SystemExit(
            f"{args.job} also reads stored tables; name their folder with --data-dir"
        )
    job = job_class.with_tables(spark, args.folder, args.data_dir)
    run_concurrently([job], args.source, follow=not args.once)
    job.result().show(truncate=False)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run any job on the tables of a data folder, and show or save its result."""
    job, parameters = JOBS[args.job], dict(args.set)
    try:
        inspect.signature(job).bind(spark, args.data_dir, **parameters)
    except TypeError as error:
        raise SystemExit(f"{args.job}: {error}") from error
    result = job(spark, args.data_dir, **parameters)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def describe(args: Namespace) -> None:
    """Tell what a job does and returns, and which parameters it has."""
    job = JOBS[args.job]
    print(inspect.getdoc(job), end="\n\n")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            print(f"--set {parameter.name}={json.dumps(parameter.default)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run their command."""
    args = _build_parser().parse_args(argv)
    if args.action is describe:
        describe(args)
    else:
        spark = build_session(f"beatbook {args.command}")
        with temporary_tables(spark):
            args.action(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "beatbook", description="Analytics over incident records."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(action: Callable, **positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for name, meaning in positionals.items():
            added.add_argument(name, help=meaning)
        if positionals.keys() & {"input", "landing"}:
            added.add_argument(
                "--header-prefix", help="how a header line starts (%(default)s)"
            )
            added.add_argument(
                "--time-format", help="a Spark datetime pattern (%(default)s)"
            )
            added.set_defaults(**DEFAULT_CSV_FORMAT._asdict())
        return added

    def job_command(
        action: Callable, jobs: dict[str, object]
    ) -> argparse.ArgumentParser:
        added = command(action)
        added.add_argument(
            "job", choices=jobs, metavar="job", help="one of the jobs below"
        )
        purposes = (
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        )
        added.epilog = "\n".join(["jobs:", *purposes])
        return added

    sub = command(report, input=_CSV_HELP, output_root=_RESULTS_HELP)
    sub.add_argument(
        "--skip-first", action="store_true", help="list years and types from the 2nd"
    )
    command(plain_results, input=_CSV_HELP, output_root=_RESULTS_HELP)

    sub = command(refresh, input=_CSV_HELP, counts="folder of the stored counts")
    sub.add_argument(
        "--export", help="the history, counted only if no counts are stored yet"
    )
    sub.add_argument("--results", help="a new folder for the four refreshed results")

    command(load, input=_CSV_HELP, table="folder of the typed table")
    command(
        quarantine, input=_CSV_HELP, folder="a new folder for accepted and faulty lines"
    )
    command(publish, input=_CSV_HELP, destination=_TOPICS_HELP)

    sub = command(
        preview, input="CSV files", history="Parquet incidents to compare with"
    )
    sub.add_argument(
        "--save", help="a new folder for the verdict on every record, as Parquet"
    )

    sub = command(merge, input=_CSV_HELP, folder="folder of the current incidents")
    sub.add_argument(
        "--history", help="Parquet incidents to start from, if the table is new"
    )

    snapshots = {"output_root": "gets the snapshots and their checkpoints"}
    first = {"flag_topic": "topic of domestic flags", "type_topic": "topic of types"}
    second = {"date_topic": "topic of times", "record_topic": "topic of whole records"}
    streams = [
        command(
            publish_new,
            landing="CSV folder",
            destination=_TOPICS_HELP,
            checkpoint="state folder",
        ),
        command(domestic_and_types, source=_TOPICS_HELP, **first, **snapshots),
        command(years_and_blocks, source=_TOPICS_HELP, **second, **snapshots),
    ]
    sub = job_command(follow, LIVE_JOBS)
    sub.add_argument("source", help=_TOPICS_HELP)
    sub.add_argument("folder", help="gets the job's results and its checkpoint")
    sub.add_argument(
        "--data-dir", help="data folder with the history and the code list"
    )
    for stream in [*streams, sub]:
        stream.add_argument(
            "--once", action="store_true", help="stop when no input is waiting"
        )

    job_command(describe, JOBS)
    sub = job_command(run, JOBS)
    sub.add_argument("data_dir", help="folder with the Parquet tables")
    sub.add_argument("--save", help="a new folder for the whole result, as Parquet")
    sub.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )
    sub.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as output_root=/out or exclude_years=[2018]",
    )
    return parser


def _csv(args: Namespace) -> CsvFormat:
    return CsvFormat(args.header_prefix, args.time_format)


def _parameter(text: str) -> tuple[str, object]:
    """A name with a JSON value, or with plain text where the value is not JSON."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
