"""Command-line interface. Run with ``python -m tallyloom <command>`` or through ``spark-submit``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.catalog.export import export_a, export_b
from tallyloom.catalog.export_import import import_exports
from tallyloom.catalog.models import learn_categories, learn_prices
from tallyloom.catalog.saved_pages import extract_saved_pages
from tallyloom.catalog.tables import CurrentCatalog, EnrichedCards, PriceHistory
from tallyloom.crawl.archive import PageArchive, import_page_tree
from tallyloom.crawl.fetch import HttpTransport, fetch_pending_requests
from tallyloom.crawl.monitoring import MAX_PAGES_PER_MINUTE, CrawlHealth
from tallyloom.crawl.schedule import DELAY_SECONDS, write_schedule
from tallyloom.ledger.backfill import apply_changes, run_backfill, undo_changes
from tallyloom.ledger.matching import MatchingRule
from tallyloom.ledger.store import PostingStore, backfill_store
from tallyloom.ledger.stream import PostingStreamSink
from tallyloom.ledger.suggestions import suggest_units
from tallyloom.ledger.tables import Ledger
from tallyloom.ledger.trace import TraceTable
from tallyloom.messages import monitors
from tallyloom.messages.archive import EnvelopeArchive, PollRouter, archive_messages
from tallyloom.messages.folder_import import import_message_folder
from tallyloom.messages.payloads import write_payload_fields
from tallyloom.messages.polls import OUTBOUND_TOPIC, filter_by_topics
from tallyloom.messages.publish import MAX_MESSAGE_BYTES, publish, reconcile_deliveries
from tallyloom.messages.replay import replay_archive
from tallyloom.messages.replies import TicketReplies
from tallyloom.messages.tables import CompactedRecords, HourlyTraffic, LatestValues
from tallyloom.plans.staging import OUTPUT_DIR
from tallyloom.registry import named_queries
from tallyloom.session import build_session
from tallyloom.sources.file_tree import read_file_tree
from tallyloom.sources.tables import validate_table_schemas, read_table, write_table
from tallyloom.sources.topics import KafkaBroker, ParquetTopicSink
from tallyloom.streaming.replay import stream_table
from tallyloom.streaming.runner import RunMode, run_aggregation, run_micro_batches

# Derived tables that ``maintain`` can update incrementally, each with its source table.
_LOADED_TABLES = {
    "compacted-records": ("topic_messages", CompactedRecords),
    "latest-values": ("topic_messages", LatestValues),
    "hourly-traffic": ("topic_messages", HourlyTraffic),
    "ticket-replies": ("topic_messages", TicketReplies),
    "error-bursts": ("topic_messages", monitors.ErrorBurstTable),
    "crawl-health": ("captures", CrawlHealth),
    "enriched-cards": ("captures", EnrichedCards),
    "current-catalog": ("product_records", CurrentCatalog),
    "price-history": ("product_records", PriceHistory),
}
_AGGREGATIONS = {"progress": ("topic_messages", monitors.progress)}

_parser = argparse.ArgumentParser(
    prog="tallyloom", description="Spark jobs for ledgers, messages and catalogues."
)
_parser.add_argument("--master", help="the Spark master, unless spark-submit gives one")
_commands = _parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
_commands.add_parser("list", help="List the named queries.")

Option = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{query.__doc__}")
    elif (summary := args.run(build_session(args.master), args)) is not None:
        summary.show(100, truncate=60)


def _option(name: str, help_text: str, **kwargs: object) -> Option:
    return name, {"help": help_text, **kwargs}


def _key_value_option(
    name: str, help_text: str, form: str, value: Callable[[str], object] = str
) -> Option:
    """Define a repeatable option that takes a ``KEY=VALUE`` pair."""

    def pair(text: str) -> tuple[str, object]:
        key, raw_value = text.split("=", 1)
        return key, value(raw_value)

    return _option(
        name, help_text, type=pair, action="append", default=[], metavar=form
    )


def _command(
    name: str, *options: Option | list[Option]
) -> Callable[[Command], Command]:
    """Register a subcommand. A list of options becomes a required, mutually exclusive group."""

    def register(handler: Command) -> Command:
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for option in options:
            is_exclusive_group = isinstance(option, list)
            target = (
                parser.add_mutually_exclusive_group(required=True)
                if is_exclusive_group
                else parser
            )
            for flag, kwargs in option if is_exclusive_group else [option]:
                target.add_argument(flag, **kwargs)
        return handler

    return register


_TABLES_OPTION = _option("--tables", "the folder of the input tables", required=True)
_OUTPUT_OPTION = _option("--output", "the folder to write to", required=True)
_CUTOFF_OPTION = _option(
    "--cutoff",
    "the first posting date to fill",
    type=date.fromisoformat,
    default=MatchingRule.cutoff,
)
_COMPANIES_OPTION = _option(
    "--companies",
    "the ids of the companies to fill; all by default",
    type=int,
    nargs="+",
)
_TOPIC_OPTION = _option("--topic", "the destination topic", default=OUTBOUND_TOPIC)
_TOPICS_OPTION = _option("--topics", "the topics to consume; all by default", nargs="+")
_BROKERS_OPTION = _option("--brokers", "Kafka bootstrap servers")
_CONNECTOR_OPTION = _key_value_option(
    "--option", "an option of Spark's Kafka or JDBC connector", "NAME=VALUE"
)
_SOURCE_OPTIONS = [
    _option("--tables", "the folder of the input tables"),
    _BROKERS_OPTION,
]
_STREAMING_OPTIONS = (
    _OUTPUT_OPTION,
    _option("--checkpoint", "where the stream keeps its position", required=True),
    _option(
        "--until",
        "how long to run",
        type=RunMode,
        choices=list(RunMode),
        default=RunMode.DRAINED,
    ),
)


@_command(
    "query",
    _option("name", "see the list command", choices=named_queries(), metavar="NAME"),
    _TABLES_OPTION,
    _option(
        "--output",
        "store the result as this Parquet table instead of showing its first rows",
    ),
    _option(
        "--files",
        "the folder for what the query stores on its way, such as exports, logs and models",
    ),
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query."""
    if args.files:
        spark.conf.set(OUTPUT_DIR, args.files)
    result = named_queries()[args.name](spark, args.tables)
    if not args.output:
        return result
    write_table(result, args.output)
    return None


@_command(
    "backfill",
    [
        _SOURCE_OPTIONS[0],
        _option("--jdbc-url", "a database that holds the ledger tables"),
    ],
    _OUTPUT_OPTION,
    _CUTOFF_OPTION,
    _COMPANIES_OPTION,
    _option(
        "--audit-table", "where the log is appended; <output>/audit_log by default"
    ),
    _CONNECTOR_OPTION,
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing balance units, write the new postings table and log the run."""
    source = args.tables or args.jdbc_url
    options = dict(args.option)
    return run_backfill(
        spark,
        source,
        args.output,
        args.cutoff,
        args.companies,
        args.audit_table,
        options,
    ).counts


@_command(
    "backfill-store",
    _TABLES_OPTION,
    _option(
        "--store",
        "the stored copy of the postings, made on the first run",
        required=True,
    ),
    _CUTOFF_OPTION,
    _option("--stop-after", "handle only this many companies", type=int),
    _option(
        "--trace",
        "the folder of the stored trace, made on the first run; that of the store by default",
    ),
    _option(
        "--started-at",
        "the time that the trace lines carry; now by default",
        type=datetime.fromisoformat,
    ),
)
def _backfill_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill a stored copy of the postings, committing and logging one company at a time."""
    ledger = Ledger.read(spark, args.tables, check=True)
    store = PostingStore(spark, args.store)
    trace = TraceTable(spark, args.trace or args.store)
    trace.create(_read_input_table(spark, args, "trace_log"))
    store.create(ledger)
    return backfill_store(
        store,
        ledger,
        MatchingRule(args.cutoff),
        args.stop_after,
        trace,
        args.started_at,
    )


@_command("backfill-stream", _TABLES_OPTION, _CUTOFF_OPTION, *_STREAMING_OPTIONS)
def _backfill_stream(spark: SparkSession, args: Namespace) -> None:
    """Backfill postings as their files arrive."""
    sink = PostingStreamSink(
        spark, args.output, Ledger.read(spark, args.tables), MatchingRule(args.cutoff)
    )
    run_micro_batches(
        stream_table(spark, args.tables, "postings"),
        args.checkpoint,
        sink.load,
        args.until,
    )


@_command(
    "apply-changes",
    _TABLES_OPTION,
    _option(
        "--changes", "the stored result of the query ledger_change_set", required=True
    ),
    _option("--undo", "take the changes back instead", action="store_true"),
    _OUTPUT_OPTION,
)
def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply or undo a reviewed change set, writing a new postings table."""
    update_fn = undo_changes if args.undo else apply_changes
    updated_postings = update_fn(
        _read_input_table(spark, args, "postings"), spark.read.parquet(args.changes)
    )
    write_table(updated_postings, f"{args.output}/postings.parquet")


@_command(
    "publish",
    [
        _option("--tables", "the folder of the payload_files table"),
        _option("--files", "a folder tree of payloads"),
    ],
    [_option("--sink", "a folder that stands in for the broker"), _BROKERS_OPTION],
    _TOPIC_OPTION,
    _option("--report", "where the delivery report is written", required=True),
    _option(
        "--max-bytes",
        "larger files are reported, not sent",
        type=int,
        default=MAX_MESSAGE_BYTES,
    ),
    _option(
        "--publication-id",
        "name the run, so that it can be repeated with the same keys",
    ),
    _CONNECTOR_OPTION,
)
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each file as one message and report its delivery status."""
    files = (
        read_file_tree(spark, args.files)
        if args.files
        else _read_input_table(spark, args, "payload_files")
    )
    sink = (
        KafkaBroker(args.brokers, dict(args.option))
        if args.brokers
        else ParquetTopicSink(args.sink)
    )
    return (
        publish(
            files, sink, args.report, args.topic, args.max_bytes, args.publication_id
        )
        .groupBy("outcome")
        .count()
    )


@_command("reconcile", _TABLES_OPTION, _TOPIC_OPTION, _OUTPUT_OPTION)
def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile payload files against their topic and write a resend list."""
    files = _read_input_table(spark, args, "payload_files")
    polls = _read_input_table(spark, args, "topic_messages")
    return (
        reconcile_deliveries(files, polls, args.output, args.topic)
        .groupBy("outcome")
        .count()
    )


@_command(
    "archive-messages",
    _SOURCE_OPTIONS,
    _CONNECTOR_OPTION,
    _TOPICS_OPTION,
    *_STREAMING_OPTIONS,
)
def _archive_messages(spark: SparkSession, args: Namespace) -> None:
    """Archive topics as raw bytes and JSON envelopes."""
    archive_messages(
        _read_input_stream(spark, args, "topic_messages"),
        args.output,
        args.checkpoint,
        args.topics,
        args.until,
    )


@_command(
    "route-messages",
    _SOURCE_OPTIONS,
    _CONNECTOR_OPTION,
    _TOPICS_OPTION,
    _option(
        "--fail-on-fatal", "stop once a fatal error is stored", action="store_true"
    ),
    *_STREAMING_OPTIONS,
)
def _route_messages(spark: SparkSession, args: Namespace) -> None:
    """Route valid messages, transient events and dead letters to separate outputs."""
    router = PollRouter(spark, args.output, args.fail_on_fatal)
    run_micro_batches(
        _read_input_stream(spark, args, "topic_messages"),
        args.checkpoint,
        router.load,
        args.until,
    )


@_command(
    "import-messages",
    _option("--files", "the folder that a consumer wrote", required=True),
    _OUTPUT_OPTION,
)
def _import_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load key, value and envelope files into a message table, and count partially written messages."""
    return (
        import_message_folder(spark, args.files, args.output)
        .read("set_aside")
        .groupBy("envelope")
        .count()
    )


@_command("parse-payloads", _TABLES_OPTION, _TOPICS_OPTION, _OUTPUT_OPTION)
def _parse_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse XML payloads into a table of fields, and quarantine those that cannot be parsed."""
    polls = filter_by_topics(
        _read_input_table(spark, args, "topic_messages"), args.topics
    )
    return write_payload_fields(polls, args.output).groupBy("state").count()


@_command(
    "replay", _option("--envelopes", "the JSON archive", required=True), _OUTPUT_OPTION
)
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild publishable records from the JSON archive."""
    return (
        replay_archive(EnvelopeArchive(spark, args.envelopes), args.output)
        .groupBy("lossless")
        .count()
    )


@_command(
    "maintain",
    _option("table", "what to keep current", choices=_LOADED_TABLES | _AGGREGATIONS),
    _SOURCE_OPTIONS,
    _CONNECTOR_OPTION,
    _TOPICS_OPTION,
    *_STREAMING_OPTIONS,
)
def _maintain_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a derived table from a stream."""
    if args.table in _AGGREGATIONS:
        source, aggregate = _AGGREGATIONS[args.table]
        return run_aggregation(
            aggregate(_read_input_stream(spark, args, source)),
            args.output,
            args.checkpoint,
            args.until,
        )
    source, table_cls = _LOADED_TABLES[args.table]
    table = table_cls(spark, args.output)
    run_micro_batches(
        _read_input_stream(spark, args, source), args.checkpoint, table.load, args.until
    )
    return table.read()


@_command("archive-pages", _TABLES_OPTION, _OUTPUT_OPTION)
def _archive_pages(spark: SparkSession, args: Namespace) -> None:
    """Append captured pages to the page archive, skipping those already archived."""
    PageArchive(spark, args.output).append(_read_input_table(spark, args, "captures"))


@_command(
    "import-pages",
    _option("--files", "a folder tree of saved pages", required=True),
    _OUTPUT_OPTION,
)
def _import_pages(spark: SparkSession, args: Namespace) -> None:
    """Load saved HTML files into a table."""
    import_page_tree(spark, args.files, args.output)


@_command(
    "extract-saved",
    _option("--files", "a folder tree of saved pages, by run and host", required=True),
    _OUTPUT_OPTION,
)
def _extract_saved_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract products from saved HTML files, and count the rejects by reason."""
    return (
        extract_saved_pages(spark, args.files, args.output)
        .read("rejects")
        .groupBy("problem")
        .count()
    )


@_command(
    "schedule",
    _TABLES_OPTION,
    _OUTPUT_OPTION,
    _option(
        "--delay",
        "the seconds between two requests to a site",
        type=int,
        default=DELAY_SECONDS,
    ),
    _key_value_option(
        "--budget", "the attempts allowed for a kind of page", "KIND=ATTEMPTS", int
    ),
)
def _schedule(spark: SparkSession, args: Namespace) -> DataFrame:
    """Schedule the requests needed to complete unfinished crawls."""
    schedule = write_schedule(
        _read_input_table(spark, args, "captures"),
        args.output,
        args.delay,
        dict(args.budget),
    )
    return schedule.groupBy("decision").count()


@_command(
    "fetch",
    _TABLES_OPTION,
    _option(
        "--pages-per-minute",
        "the ceiling for each shop",
        type=float,
        default=MAX_PAGES_PER_MINUTE,
    ),
    _option(
        "--retries",
        "how often an unusable response is requested again; its budget by default",
        type=int,
    ),
)
def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch pending requests and append the responses to the captures table, which must be a directory."""
    transport = HttpTransport(pause_seconds=60 / args.pages_per_minute)
    captures = _read_input_table(spark, args, "captures")
    captures_path = f"{args.tables}/captures.parquet"
    return fetch_pending_requests(
        captures, captures_path, transport, args.retries
    ).select("run_id", "url", "decision")


@_command(
    "export",
    _option("layout", "the page layout of the runs to export", choices=["a", "b"]),
    _TABLES_OPTION,
    _OUTPUT_OPTION,
    _option("--export-date", "today by default", type=date.fromisoformat),
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export crawl runs as sorted JSON and CSV catalogs, and print the new directory."""
    export_fn = export_a if args.layout == "a" else export_b
    print(
        export_fn(
            _read_input_table(spark, args, "captures"),
            args.output,
            args.export_date or date.today(),
        )
    )


@_command(
    "import-exports",
    _option("--files", "the folder that holds the run folders", required=True),
    _OUTPUT_OPTION,
)
def _import_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load JSON and CSV exports of past crawls as product records, and list the unreadable exports."""
    return import_exports(spark, args.files, args.output).read("set_aside")


@_command(
    "learn",
    _option("model", "what to learn", choices=["units", "categories", "prices"]),
    _TABLES_OPTION,
    _OUTPUT_OPTION,
)
def _train_model(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it with its holdout score and predictions."""
    if args.model == "units":
        predictions = suggest_units(
            Ledger.read(spark, args.tables, check=True), args.output
        )
    else:
        train_fn = learn_categories if args.model == "categories" else learn_prices
        predictions = train_fn(
            _read_input_table(spark, args, "product_records"), args.output
        )
    write_table(predictions, f"{args.output}/predictions")


def _read_input_table(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    validate_table_schemas(spark, args.tables, name)
    return read_table(spark, args.tables, name)


def _read_input_stream(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    if name != "topic_messages" and (args.brokers or args.topics):
        _parser.error(f"this job reads the table {name}, not topics")
    if args.brokers:
        return KafkaBroker(args.brokers, dict(args.option)).subscribe(
            spark, args.topics
        )
    return filter_by_topics(stream_table(spark, args.tables, name), args.topics)
