"""Convert web-crawl archives (WARC files) into keyed, single-line HTML pages, and maintain the output."""

import argparse
import signal
from collections.abc import Callable, Sequence
from datetime import timedelta
from threading import Thread

from pyspark.sql import SparkSession

from pagemill import folders
from pagemill.operators.admission import AdmissionPolicy
from pagemill.plans import archive_upkeep, line_files, page_folders, withdrawal
from pagemill.plans.batch import run_batch
from pagemill.plans.crawl_tables import write_crawl_tables
from pagemill.plans.ingest import run_ingest
from pagemill.plans.page_store import read_store, run_upsert
from pagemill.plans.page_table import write_page_table
from pagemill.queries.catalog import all_queries
from pagemill.reports.archives import check_file_integrity, salvaged_pages
from pagemill.scratch import clear_scratch
from pagemill.session import build_session
from pagemill.sinks.page_files import FORMATS, SEQUENCE_CODECS, TAB
from pagemill.sources.files import BATCH_BYTES, list_files
from pagemill.sources.page_files import read_lines
from pagemill.sources.tables import read_table
from pagemill.streaming.archives import start_extraction
from pagemill.streaming.follow import CONSUMER_JOBS, start_consumer
from pagemill.streaming.runner import DEFAULT_INTERVAL

Command = Callable[[SparkSession, argparse.Namespace], None]


def _build_admission_policy(args: argparse.Namespace) -> AdmissionPolicy:
    return AdmissionPolicy(max_age=timedelta(seconds=args.max_age))


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract pages from a folder of archives into SequenceFiles or text."""
    options = {
        "file_format": args.format,
        "separator": args.separator,
        "compression": args.compression,
    }
    run_batch(spark, args.input, args.output, legacy=args.legacy, **options)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder and write pages from new archives as gzip text, until stopped."""
    start_extraction(
        spark,
        args.input,
        args.output,
        separator=args.separator,
        admission=_build_admission_policy(args),
        new_files_only=not args.include_existing,
        delivery_log=args.delivery_log,
        batch_bytes=args.batch_bytes,
        interval=args.interval,
        legacy=args.legacy,
    ).awaitTermination()


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a folder of archives, text output or records, until stopped."""
    options = {
        "admission": _build_admission_policy(args),
        "stream_output": args.stream_output,
        "separator": args.separator,
    }
    start_consumer(
        spark, args.job, args.input, args.output, args.interval, **options
    ).awaitTermination()


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy finished archives to the jobs' input folder, moving each into place only once fully copied."""
    archive_upkeep.deliver_archives(spark, args.input, args.output)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the streaming output from archives that were skipped as too old."""
    decisions = page_folders.read_logged_decisions(spark, args.output)
    page_folders.run_backfill(
        decisions, args.input, args.output, args.separator, args.legacy
    )


def _run_page_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert archives into Parquet tables of pages and rejected records."""
    write_page_table(list_files(spark, args.input), args.output, args.legacy)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally ingest new archives from a folder into a page table."""
    run_ingest(spark, args.input, args.output, args.legacy)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load archives into the record tables of a crawl dataset for querying."""
    write_crawl_tables(list_files(spark, args.input), args.output)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report which archives are empty, unreadable, corrupt or misnamed."""
    check_file_integrity(list_files(spark, args.input)).write.parquet(args.output)


def _run_salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover records and pages at and after the point of corruption in archives."""
    salvaged_pages(list_files(spark, args.input)).write.parquet(args.output)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Index the offset of each page's record in its archive."""
    archive_upkeep.write_offset_index(list_files(spark, args.input), args.output)


def _run_repack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write new archives containing only the records that yield pages."""
    archive_upkeep.repack_pages(list_files(spark, args.input), args.output)


def _run_load_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text output into Parquet tables of pages and malformed lines."""
    line_files.load_lines(read_lines(spark, args.input), args.output, args.separator)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact text output into daily folders, deduplicating lines."""
    line_files.compact_lines(read_lines(spark, args.input), args.output, args.separator)


def _run_convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert text output to SequenceFiles."""
    line_files.convert_lines(read_lines(spark, args.input), args.output, args.separator)


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the pages that differ between the batch and streaming outputs."""
    page_folders.reconcile(
        spark, args.input, args.stream_output, args.separator
    ).write.parquet(args.output)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert pages from a crawl dataset into a page store, creating the store if needed."""
    run_upsert(
        read_store(spark, args.output),
        read_table(spark, args.input, "http_records"),
        args.output,
    )


def _run_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete a site's pages from page stores and text output, and print the folders that still contain them."""
    replaced_paths = [
        withdrawal.delete_site_from_store(spark, folder, args.domain)
        for folder in args.store
    ]
    replaced_paths += [
        withdrawal.delete_site_from_lines(spark, folder, args.domain, args.separator)
        for folder in args.lines
    ]
    for folder in filter(None, replaced_paths):
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a crawl dataset and write its result as Parquet."""
    folders.require_not_exists(spark, args.output)
    all_queries()[args.name](spark, args.input).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        *,
        extracts_pages: bool = False,
        writes_lines: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="folder to read")
        subparser.add_argument("output", help="folder to write")
        if writes_lines:
            subparser.add_argument(
                "separator",
                nargs="?",
                default=TAB,
                help="between key and page in text; TAB if unset",
            )
        if extracts_pages:
            corrected_help = (
                "use stamps that sort by time, and keep words apart at line breaks"
            )
            subparser.add_argument(
                "--corrected", dest="legacy", action="store_false", help=corrected_help
            )
        return subparser

    batch_parser = add_command(
        "batch", _run_batch, extracts_pages=True, writes_lines=True
    )
    batch_parser.add_argument("--format", choices=FORMATS, default="sequence")
    batch_parser.add_argument("--compression", choices=SEQUENCE_CODECS)

    stream_parser = add_command(
        "stream", _run_stream, extracts_pages=True, writes_lines=True
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="of archives in one micro-batch",
    )
    stream_parser.add_argument(
        "--include-existing",
        action="store_true",
        help="also take files from before the start",
    )
    stream_parser.add_argument(
        "--delivery-log", help="folder of Parquet files with the true times of arrival"
    )

    follow_parser = add_command("follow", _run_follow)
    follow_parser.add_argument("--job", required=True, choices=CONSUMER_JOBS)
    follow_parser.add_argument(
        "--stream-output",
        help="output folder of the stream whose view of the archives to share",
    )
    for subparser in (stream_parser, follow_parser):
        subparser.add_argument(
            "--max-age",
            type=float,
            default=AdmissionPolicy.max_age.total_seconds(),
            help="in seconds",
        )
        subparser.add_argument(
            "--interval",
            default=DEFAULT_INTERVAL,
            help="how often to look (default: %(default)s)",
        )
        subparser.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            help="handle what is there, then stop",
        )

    add_command("deliver", _run_deliver)
    add_command("backfill", _run_backfill, extracts_pages=True, writes_lines=True)
    add_command("page-table", _run_page_table, extracts_pages=True)
    add_command("ingest", _run_ingest, extracts_pages=True)
    add_command("load", _run_load)
    add_command("check", _run_check)
    add_command("salvage", _run_salvage)
    add_command("index", _index)
    add_command("repack", _run_repack)
    add_command("merge", _run_merge)

    reconcile_parser = add_command("reconcile", _run_reconcile)
    reconcile_parser.add_argument(
        "--stream-output", required=True, help="the stream's output folder"
    )
    withdraw_parser = subparsers.add_parser(
        "withdraw", help=_run_withdraw.__doc__, description=_run_withdraw.__doc__
    )
    withdraw_parser.set_defaults(run=_run_withdraw)
    withdraw_parser.add_argument(
        "domain", help="host whose pages, and those of its subdomains, are to go"
    )
    withdraw_parser.add_argument(
        "--store", action="append", default=[], help="folder of a page store"
    )
    withdraw_parser.add_argument(
        "--lines",
        action="append",
        default=[],
        help="folder with subfolders of text output",
    )
    text_input_parsers = [
        add_command("load-lines", _run_load_lines),
        add_command("compact", _run_compact),
        add_command("convert", _run_convert),
    ]
    for subparser in (
        *text_input_parsers,
        reconcile_parser,
        withdraw_parser,
        follow_parser,
    ):
        subparser.add_argument(
            "--separator",
            help="the one that the text was written with, unless that is TAB",
        )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "--name",
        required=True,
        choices=all_queries(),
        metavar="NAME",
        help="%(choices)s",
    )
    return parser


def _stop_streams_on_signals(spark: SparkSession) -> None:
    """Register handlers that stop streaming queries gracefully on Ctrl-C or SIGTERM.

    The signal arrives while the main thread is blocked in a JVM call, so another thread must stop them.
    """

    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: Thread(target=stop_streams).start())


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session("pagemill") as spark:
        if args.run in (_run_stream, _run_follow):
            _stop_streams_on_signals(spark)
        try:
            args.run(spark, args)
        finally:
            clear_scratch(spark)
