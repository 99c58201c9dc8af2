"""Command-line interface with one subcommand per job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.prices import THRESHOLD_PCT
from tickloom.jobs import bars, documents, feed, maintenance, serving, setup
from tickloom.market.dashboard import ANOMALY_LIMIT, BAR_LIMIT
from tickloom.market.emissions import MERGE_POLICIES, log_lines, sound_emissions
from tickloom.market.firing import Timing
from tickloom.market.progress import IDLE_TIMEOUT
from tickloom.market.ticks import filter_valid_ticks
from tickloom.plans import all_queries
from tickloom.retrieval.encoders import Encoder, hashed_words, onnx_encoder
from tickloom.retrieval.search import DEFAULT_TOP_K, search_objects
from tickloom.session import build_session
from tickloom.sources.catalog import ANOMALIES
from tickloom.sources.database import Database
from tickloom.sources.file_tree import read_tree
from tickloom.sources.replay import BYTES_PER_DELIVERY
from tickloom.sources.store import Store
from tickloom.sources.tables import SCHEMAS, read_with_schema
from tickloom.sources.topics import BATCH_RECORDS, TOPIC_PARTITIONS, Topic, open_topic
from tickloom.streaming.backlog import process_backlog
from tickloom.streaming.bars import (
    CaptureLateTicks,
    LogFirings,
    IngestRecords,
    aggregate_final_bars,
    detect_sliding_moves,
)
from tickloom.streaming.feed import (
    ARCHIVE_PARTITIONS,
    WatchSilences,
    with_record_date,
    pass_first_arrivals,
)
from tickloom.streaming.questions import AnswerQuestions, with_first_sightings
from tickloom.streaming.runner import Step, start_appending, start_step
from tickloom.streaming.serving import (
    REFRESH_INTERVAL,
    RefreshDashboard,
    update_quote_board,
)
from tickloom.streaming.settling import Settled, PartitionAlignedBuffer

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def seconds(text: str) -> timedelta:
    """Parse an option value in seconds into a timedelta."""
    return timedelta(seconds=float(text))


_OPTIONS = {
    "store": dict(required=True, help="folder of the result store"),
    "topic": dict(required=True, help="kafka://host:port/name, or a folder of records"),
    "partitions": dict(
        type=int, default=TOPIC_PARTITIONS, help="number of partitions of the topic"
    ),
    "batch-records": dict(
        type=int,
        default=BATCH_RECORDS,
        help="most records of the topic in one micro-batch",
    ),
    "batch-bytes": dict(
        type=int,
        default=BYTES_PER_DELIVERY,
        help="most bytes of source files in one micro-batch",
    ),
    "source": dict(required=True, help="Parquet file or folder with the input rows"),
    "checkpoint": dict(
        required=True, help="folder in which the stream remembers its place"
    ),
    "destination": dict(required=True, help="folder to append to"),
    "output": dict(
        help="new Parquet folder for the result; without it the first rows are printed"
    ),
    "every": dict(
        type=seconds, default=REFRESH_INTERVAL, help="seconds between micro-batches"
    ),
    "once": dict(action="store_true", help="catch up with the source and stop"),
    "settle": dict(
        type=seconds,
        default="2",
        help="seconds that a row waits for others that arrived before it",
    ),
    "last-run": dict(
        action="store_true",
        help="as --once, for a source that has ended: no row is left waiting",
    ),
    "window": dict(type=seconds, default=Timing.window, help="bar length in seconds"),
    "disorder": dict(
        type=seconds,
        default=Timing.disorder,
        help="seconds after its end at which a bar fires",
    ),
    "lateness": dict(
        type=seconds,
        default=Timing.lateness,
        help="further seconds in which ticks still correct it",
    ),
    "threshold": dict(
        type=float, default=THRESHOLD_PCT, help="move in percent that raises an alert"
    ),
    "policy": dict(
        choices=MERGE_POLICIES,
        default="latest",
        help="how an emission is merged into its bar",
    ),
    "max-ahead": dict(
        type=seconds,
        help="quarantine ticks dated more than this many seconds after their arrival",
    ),
    "idle": dict(
        type=seconds,
        default=IDLE_TIMEOUT,
        help="seconds after which a silent partition is not awaited",
    ),
    "by-partition": dict(
        action="store_true",
        help="also keep the ticks of a partition that stalled before the broker",
    ),
    "archive": dict(required=True, help="folder of the store that takes expired rows"),
    "cutoff": dict(
        type=datetime.fromisoformat,
        required=True,
        help="bars that start before this time expire",
    ),
    "file-bytes": dict(
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
        help="size that merged files should have",
    ),
    "since": dict(
        type=datetime.fromisoformat, help="leave out records from before this time"
    ),
    "until": dict(
        type=datetime.fromisoformat, help="leave out records from this time on"
    ),
    "of": dict(required=True, metavar="SYMBOL", help="the symbol to look up"),
    "gap": dict(
        type=seconds,
        default=WatchSilences.gap,
        help="seconds without a tick that count as silence",
    ),
    "bar-limit": dict(type=int, default=BAR_LIMIT, help="number of bars to show"),
    "anomaly-limit": dict(
        type=int, default=ANOMALY_LIMIT, help="number of anomalies to show"
    ),
    "start": dict(
        type=datetime.fromisoformat,
        required=True,
        help="start of the range; UTC unless it has an offset",
    ),
    "end": dict(
        type=datetime.fromisoformat, required=True, help="end of the range, exclusive"
    ),
    "symbol": dict(help="only this symbol"),
    "url": dict(required=True, help="JDBC URL of the database"),
    "bars": dict(help="Parquet data to load into the bar table"),
    "anomalies": dict(help="Parquet data to load into the anomaly table"),
    "chunks": dict(help="Parquet data to load into the chunk table"),
    "files": dict(
        action="store_true", help="the source is a folder tree of text files"
    ),
    "skip-indexed": dict(
        action="store_true", help="leave out paths that the chunk table already has"
    ),
    "model": dict(
        help="folder of a pretrained ONNX sentence model; without it words are hashed"
    ),
    "questions": dict(required=True, help="Parquet data with the questions"),
    "question": dict(
        required=True, action="append", help="text of a question; may be repeated"
    ),
    "matches": dict(
        type=int, default=DEFAULT_TOP_K, help="number of matches per question"
    ),
    "name": dict(
        required=True, choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    ),
    "data-dir": dict(required=True, help="folder of the input tables"),
}
_STREAM_OPTIONS = ("checkpoint", "every", "once")
_TOPIC_OPTIONS = ("topic", "partitions", "batch-records")
_FILE_OPTIONS = ("source", "batch-bytes")
_TIMING_OPTIONS = ("window", "disorder", "lateness")
_ORDERED_STREAM_OPTIONS = (
    "store",
    *_STREAM_OPTIONS,
    "settle",
    "last-run",
    *_TIMING_OPTIONS,
)

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name with the given options."""

    def register(func: Command) -> Command:
        _COMMANDS[func] = options
        return func

    return register


def _timing_from_args(args: Namespace) -> Timing:
    return Timing(args.window, args.disorder, args.lateness)


def _topic_from_args(spark: SparkSession, args: Namespace) -> Topic:
    return open_topic(spark, args.topic, args.partitions, args.batch_records)


def _encoder_from_args(args: Namespace) -> Encoder:
    return onnx_encoder(args.model) if args.model else hashed_words


def _trigger_interval(args: Namespace) -> timedelta | None:
    return None if args.once or vars(args).get("last_run") else args.every


def _read_file_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", args.batch_bytes
    )
    return reader.parquet(args.source, recursiveFileLookup=True)


def _run_step(stream_df: DataFrame, step: Step, args: Namespace) -> None:
    store = Store(stream_df.sparkSession, args.store)
    start_step(
        stream_df, step, store, args.checkpoint, _trigger_interval(args)
    ).awaitTermination()
    if isinstance(step, Settled) and args.last_run:
        step.flush(store)


def _run_append_stream(
    stream_df: DataFrame, args: Namespace, partition_by: Sequence[str] = ()
) -> None:
    start_appending(
        stream_df,
        args.destination,
        args.checkpoint,
        _trigger_interval(args),
        partition_by,
    ).awaitTermination()


@_register_command("store", "bars", "anomalies", "chunks")
def set_up(spark: SparkSession, args: Namespace) -> None:
    """Create the store's tables and load existing rows."""
    input_paths = {
        "stored_bars": args.bars,
        "stored_anomalies": args.anomalies,
        "stored_chunks": args.chunks,
    }
    setup.initialize_store(
        Store(spark, args.store),
        *(
            path and read_with_schema(spark, path, table)
            for table, path in input_paths.items()
        ),
    )


@_register_command("source", *_TOPIC_OPTIONS, "store")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish quotes to a topic and track the published quotes in the store."""
    quotes = read_with_schema(spark, args.source, "price_quotes")
    feed.publish_quotes(quotes, _topic_from_args(spark, args), Store(spark, args.store))


@_register_command("source", *_TOPIC_OPTIONS, "since", "until")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay archived records to a topic, unchanged and in their original order."""
    feed.replay_archive(
        read_with_schema(spark, args.source, "tick_records"),
        _topic_from_args(spark, args),
        args.since,
        args.until,
    )


@_register_command(*_TOPIC_OPTIONS, "store")
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode a topic's records into a table of ticks."""
    feed.decode_to_table(Store(spark, args.store), _topic_from_args(spark, args).read())


@_register_command("source", "store", "window", "threshold")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bars and anomalies from archived ticks."""
    bars.backfill(
        Store(spark, args.store),
        read_with_schema(spark, args.source, "ticks"),
        args.window,
        args.threshold,
    )


@_register_command(
    *_TOPIC_OPTIONS,
    *_ORDERED_STREAM_OPTIONS,
    "threshold",
    "policy",
    "max-ahead",
    "idle",
    "by-partition",
)
def stream_bars(spark: SparkSession, args: Namespace) -> None:
    """Run the main job: stream a topic's records into the bar and anomaly tables."""
    idle_timeout = args.idle if args.by_partition else None
    ingest_step = IngestRecords(
        _timing_from_args(args),
        args.threshold,
        MERGE_POLICIES[args.policy],
        args.max_ahead,
        idle_timeout,
    )
    step = PartitionAlignedBuffer(
        ingest_step, wait=args.settle, partitions=args.partitions, idle=args.idle
    )
    _run_step(_topic_from_args(spark, args).stream(), step, args)


@_register_command(
    "source", *_TOPIC_OPTIONS, "store", "checkpoint", *_TIMING_OPTIONS, "threshold"
)
def feed_quotes(spark: SparkSession, args: Namespace) -> None:
    """Publish a backlog of quotes and stream it into bars and anomalies without dropping any as late data."""
    quotes = read_with_schema(spark, args.source, "price_quotes")
    store = Store(spark, args.store)
    process_backlog(
        quotes,
        _topic_from_args(spark, args),
        store,
        args.checkpoint,
        _timing_from_args(args),
        args.threshold,
    )


@_register_command(*_FILE_OPTIONS, *_ORDERED_STREAM_OPTIONS)
def stream_firings(spark: SparkSession, args: Namespace) -> None:
    """Log every window firing and bar correction for a tick stream."""
    step = Settled(
        LogFirings(_timing_from_args(args)), "ticks", "received_at", args.settle
    )
    _run_step(_read_file_stream(spark, args, "ticks"), step, args)


@_register_command(*_FILE_OPTIONS, *_ORDERED_STREAM_OPTIONS)
def stream_late_ticks(spark: SparkSession, args: Namespace) -> None:
    """Capture ticks that arrive after their window's allowed lateness."""
    step = Settled(
        CaptureLateTicks(_timing_from_args(args)), "ticks", "received_at", args.settle
    )
    _run_step(_read_file_stream(spark, args, "ticks"), step, args)


@_register_command(*_FILE_OPTIONS, "destination", *_STREAM_OPTIONS, *_TIMING_OPTIONS)
def stream_final_bars(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a tick stream into bars and append each bar once it is final."""
    _run_append_stream(
        aggregate_final_bars(
            filter_valid_ticks(_read_file_stream(spark, args, "ticks")),
            _timing_from_args(args),
        ),
        args,
    )


@_register_command(
    *_FILE_OPTIONS, "destination", *_STREAM_OPTIONS, *_TIMING_OPTIONS, "threshold"
)
def stream_moves(spark: SparkSession, args: Namespace) -> None:
    """Append large price moves detected in sliding windows over a tick stream."""
    ticks = filter_valid_ticks(_read_file_stream(spark, args, "ticks"))
    _run_append_stream(
        detect_sliding_moves(
            ticks, _timing_from_args(args), args.window / 4, args.threshold
        ),
        args,
    )


@_register_command(*_TOPIC_OPTIONS, "destination", *_STREAM_OPTIONS)
def stream_archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a topic's raw records, partitioned by date."""
    _run_append_stream(
        with_record_date(_topic_from_args(spark, args).stream()),
        args,
        ARCHIVE_PARTITIONS,
    )


@_register_command(*_FILE_OPTIONS, "store", *_STREAM_OPTIONS)
def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a tick stream by message ID."""
    _run_step(_read_file_stream(spark, args, "ticks"), pass_first_arrivals, args)


@_register_command(*_FILE_OPTIONS, "store", *_STREAM_OPTIONS)
def stream_quotes(spark: SparkSession, args: Namespace) -> None:
    """Update the quote board from a tick stream."""
    _run_step(_read_file_stream(spark, args, "ticks"), update_quote_board, args)


@_register_command(*_FILE_OPTIONS, "store", *_STREAM_OPTIONS, "gap")
def stream_silences(spark: SparkSession, args: Namespace) -> None:
    """Detect per-symbol inactivity gaps in a tick stream."""
    _run_step(_read_file_stream(spark, args, "ticks"), WatchSilences(args.gap), args)


@_register_command(*_FILE_OPTIONS, "store", *_STREAM_OPTIONS, "threshold", "policy")
def stream_emissions(spark: SparkSession, args: Namespace) -> None:
    """Merge a stream of bar emissions into the bar and anomaly tables."""
    step = partial(
        bars.apply_emissions,
        policy=MERGE_POLICIES[args.policy],
        threshold_pct=args.threshold,
    )
    _run_step(_read_file_stream(spark, args, "bar_emissions"), step, args)


@_register_command(*_FILE_OPTIONS, "destination", *_STREAM_OPTIONS, "threshold")
def stream_log(spark: SparkSession, args: Namespace) -> None:
    """Log bars and alerts from a stream of emissions as JSON lines."""
    lines = log_lines(
        sound_emissions(_read_file_stream(spark, args, "bar_emissions")), args.threshold
    )
    start_appending(
        lines,
        args.destination,
        args.checkpoint,
        _trigger_interval(args),
        file_format="json",
    ).awaitTermination()


@_register_command(
    *_FILE_OPTIONS, "store", *_STREAM_OPTIONS, "bar-limit", "anomaly-limit", "threshold"
)
def stream_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh both serving tables from a stream of emissions."""
    step = RefreshDashboard(args.bar_limit, args.anomaly_limit, args.threshold)
    _run_step(_read_file_stream(spark, args, "bar_emissions"), step, args)


@_register_command(*_FILE_OPTIONS, "store", *_STREAM_OPTIONS, "model")
def stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Update the live chunk index from a stream of object PUT events."""
    _run_step(
        _read_file_stream(spark, args, "text_objects"),
        partial(documents.index_puts, encoder=_encoder_from_args(args)),
        args,
    )


@_register_command(*_FILE_OPTIONS, "questions", "store", *_STREAM_OPTIONS, "matches")
def stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Update the top-k matches for saved questions from a stream of encoded chunks."""
    step = AnswerQuestions(
        read_with_schema(spark, args.questions, "search_questions"), args.matches
    )
    _run_step(
        with_first_sightings(_read_file_stream(spark, args, "pending_chunks")),
        step,
        args,
    )


@_register_command("store", "bar-limit", "anomaly-limit", "output")
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build both dashboard panels from the store."""
    return serving.dashboard(
        Store(spark, args.store), args.bar_limit, args.anomaly_limit
    )


@_register_command("store", "start", "end", "symbol", "output")
def scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the stored bars within a time range."""
    return serving.scan_range(
        Store(spark, args.store), args.start, args.end, args.symbol
    )


@_register_command("store", "start", "end", "symbol", "output")
def alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the anomalies detected within a time range."""
    return serving.find_anomalies(
        Store(spark, args.store), args.start, args.end, args.symbol
    )


@_register_command("store", "of", "output")
def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a symbol's full anomaly history, latest first."""
    return serving.symbol_anomalies(Store(spark, args.store), args.of)


@_register_command("store", "url")
def sync(spark: SparkSession, args: Namespace) -> None:
    """Copy the store's anomaly log into a relational database."""
    serving.sync_anomalies(
        Store(spark, args.store).read(ANOMALIES), Database(spark, args.url)
    )


@_register_command("source", "files", "store", "model", "skip-indexed")
def index(spark: SparkSession, args: Namespace) -> None:
    """Chunk and encode text objects, and append them to the store's chunk table."""
    store = Store(spark, args.store)
    if args.files:
        objects = read_tree(spark, args.source).selectExpr(
            "path", "0L AS put_no", "body"
        )
    else:
        documents.put_objects(
            store, read_with_schema(spark, args.source, "text_objects")
        )
        objects = documents.current_objects(store.snapshot())
    documents.index_objects(store, objects, _encoder_from_args(args), args.skip_indexed)


@_register_command("store", "question", "matches", "model", "output")
def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the store's chunk table for each question. Use the same model that built the index."""
    questions = spark.createDataFrame(
        list(enumerate(args.question, start=1)), "question_id bigint, question string"
    )
    return documents.search_indexed(
        Store(spark, args.store), questions, _encoder_from_args(args), args.matches
    )


@_register_command("source", "questions", "matches", "model", "output")
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search text objects directly for each question in a table, without persisting an index."""
    questions = read_with_schema(spark, args.questions, "search_questions")
    put_events = read_with_schema(spark, args.source, "text_objects")
    return search_objects(questions, put_events, _encoder_from_args(args), args.matches)


@_register_command("store", "archive", "cutoff")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Move expired bars and their anomalies to an archive, and print unreferenced folders."""
    store = Store(spark, args.store)
    maintenance.expire_bars(store, Store(spark, args.archive), args.cutoff)
    print(*maintenance.find_unreferenced_folders(store), sep="\n")


@_register_command("store", "file-bytes")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Drop superseded documents, compact small files, and print unreferenced folders."""
    store = Store(spark, args.store)
    maintenance.drop_replaced_documents(store)
    maintenance.compact_days(store, args.file_bytes)
    store.compact()
    print(*maintenance.find_unreferenced_folders(store), sep="\n")


@_register_command("name", "data-dir", "output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of input tables."""
    return all_queries()[args.name](spark, args.data_dir)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = ArgumentParser(
        prog="tickloom",
        description="Price-tick analytics and document retrieval on PySpark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand in `argv`, and write or print its result if it has one."""
    args = build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(200, truncate=120)
