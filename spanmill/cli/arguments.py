"""Helpers for declaring CLI commands and building sources, sinks and settings from their arguments."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from spanmill import storage
from spanmill.functions.buckets import DEFAULT_BOUNDS_MS, LatencyBuckets
from spanmill.functions.dimensions import BUILT_IN_DIMENSIONS, Dimension, Dimensions
from spanmill.operators.red import METRIC_PREFIX
from spanmill.sinks.remote_write import RemoteWriteSink
from spanmill.sinks.sample_store import Precedence, SampleSink, SampleStore
from spanmill.sinks.topics import FolderTopic, KafkaTopic, Topic
from spanmill.sinks.transports import FolderTransport, HttpTransport
from spanmill.sources.archive import ArchiveSource
from spanmill.sources.decoded import DecodedSpanSource
from spanmill.sources.streams import (
    EARLIEST,
    LATEST,
    TRACE_TOPIC,
    FolderSource,
    KafkaSource,
    Source,
)
from spanmill.sources.tables import SPANS, TRACE_MESSAGES, Table
from spanmill.streaming.runtime import StreamRun

Option = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], None]

_KAFKA_PREFIX = "kafka://"
_ARCHIVE_PREFIX = "archive:"
_REQUEST_FOLDER_PREFIX = "requests:"


@dataclass(frozen=True)
class Command:
    run: Runner
    options: tuple[Option, ...]


def command(*options: Option) -> Callable[[Runner], Command]:
    """Decorate a function as a CLI command. Its name and docstring become the command's name and help text."""
    return lambda runner: Command(runner, options)


def add_command(subparsers: Any, cmd: Command) -> None:
    summary = cmd.run.__doc__
    name = cmd.run.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name,
        help=summary,
        description=summary,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    for flag, kwargs in cmd.options:
        parser.add_argument(flag, **kwargs)
    parser.set_defaults(run=cmd.run)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    return flag, {"help": help_text, **kwargs}


def seconds_option(name: str, help_text: str, default: int | None) -> Option:
    return option(
        f"--{name}-seconds", help_text, type=int, default=default, metavar="N"
    )


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def position(text: str) -> str | datetime:
    return text if text in (EARLIEST, LATEST) else moment(text)


def dimension(text: str) -> Dimension:
    return Dimension(*setting(text))


def setting(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


def settings_option(flag: str, help_text: str) -> Option:
    return option(
        flag, help_text, type=setting, nargs="*", default=(), metavar="KEY=VALUE"
    )


_SOURCE_HELP = f"Parquet file or folder, {_KAFKA_PREFIX}BROKERS/TOPIC of OTLP JSON, or {_ARCHIVE_PREFIX}FOLDER of traces"
SINK_HELP = f"remote-write URL, {_REQUEST_FOLDER_PREFIX}FOLDER for such requests as files, or the folder of a sample store"

SOURCE_OPTIONS = (
    option("--source", _SOURCE_HELP, required=True),
    settings_option("--kafka-options", "further options of Spark's Kafka connector"),
)
MESSAGES_OPTION = option(
    "--messages",
    "the Parquet source holds trace messages, and not typed spans",
    action="store_true",
)
STORE_OPTION = option("--store", "folder of the sample store", required=True)
OUTPUT_OPTION = option(
    "--output", "folder for the job's tables and its quarantine", required=True
)
TOPIC_OPTION = option(
    "--topic",
    f"folder or {_KAFKA_PREFIX}BROKERS/TOPIC that takes the trace messages",
    required=True,
)
REMOTE_WRITE_OPTIONS = (
    settings_option(
        "--headers", "further HTTP headers of remote-write requests, such as a tenant"
    ),
    option(
        "--lanes",
        "remote-write senders; by default one per shuffle partition",
        type=int,
        metavar="N",
    ),
)
SINK_OPTIONS = (option("--sink", SINK_HELP, required=True), *REMOTE_WRITE_OPTIONS)
PREFIX_OPTION = option(
    "--prefix", "start of the two metric names", default=METRIC_PREFIX
)
BOUNDS_OPTION = option(
    "--bounds-ms",
    "upper bounds of the latency buckets",
    type=float,
    nargs="+",
    default=DEFAULT_BOUNDS_MS,
)
DIMENSION_OPTIONS = (
    option(
        "--dimensions",
        "attributes as KEY[=DEFAULT]",
        type=dimension,
        nargs="*",
        default=Dimensions.extra,
    ),
    option(
        "--exclude",
        "built-in ones to omit",
        choices=BUILT_IN_DIMENSIONS,
        nargs="*",
        default=Dimensions.excluded,
    ),
    option(
        "--resource-keys",
        "attributes that identify a resource besides its service",
        nargs="*",
        default=(),
    ),
)


def open_source(options: Namespace, table: Table) -> Source:
    """Open ``--source`` with the schema of ``table``. Typed spans may be decoded from trace messages."""
    if table is SPANS and (
        getattr(options, "messages", False)
        or options.source.startswith((_ARCHIVE_PREFIX, _KAFKA_PREFIX))
    ):
        return DecodedSpanSource(open_source(options, TRACE_MESSAGES))
    max_per_batch = getattr(options, "max_per_batch", None)
    if options.source.startswith(_ARCHIVE_PREFIX) and table is TRACE_MESSAGES:
        return ArchiveSource(
            options.source.removeprefix(_ARCHIVE_PREFIX), max_per_batch
        )
    if options.source.startswith(_KAFKA_PREFIX) and table.message_id:
        brokers, topic = _parse_kafka_location(options.source)
        start_position = getattr(options, "starting", EARLIEST)
        return KafkaSource(
            brokers,
            topic,
            start_position,
            max_per_batch,
            table.message_id,
            dict(options.kafka_options),
        )
    if options.source.startswith((_ARCHIVE_PREFIX, _KAFKA_PREFIX)):
        raise ValueError(
            f"This job reads {table.name}, which {options.source} cannot hold."
        )
    return FolderSource(
        options.source, table.schema, max_per_batch, nested=table is TRACE_MESSAGES
    )


def open_topic(options: Namespace) -> Topic:
    if options.topic.startswith(_KAFKA_PREFIX):
        return KafkaTopic(
            *_parse_kafka_location(options.topic), dict(options.kafka_options)
        )
    return FolderTopic(options.topic)


def open_store(
    spark: SparkSession,
    options: Namespace,
    path: str,
    precedence: Precedence = Precedence.PUSHED,
) -> SampleStore:
    """Open a sample store that jobs can share: streams write under their checkpoint id, batch jobs their command."""
    if "checkpoint" in options:
        return SampleStore(
            spark,
            path,
            StreamRun(spark, options.checkpoint).job_id,
            Precedence.STREAMED,
        )
    return SampleStore(spark, path, options.command, precedence)


def open_sink(spark: SparkSession, options: Namespace) -> SampleSink:
    if options.sink.startswith(("http://", "https://")):
        transport = HttpTransport(options.sink, dict(options.headers))
    elif options.sink.startswith(_REQUEST_FOLDER_PREFIX):
        transport = FolderTransport(
            storage.qualify_path(
                spark, options.sink.removeprefix(_REQUEST_FOLDER_PREFIX)
            )
        )
    else:
        return open_store(spark, options, options.sink)
    return RemoteWriteSink(transport, f"{options.output}/receipts", lanes=options.lanes)


def dimensions_from_options(options: Namespace) -> Dimensions:
    return Dimensions(
        tuple(options.dimensions), tuple(options.exclude), tuple(options.resource_keys)
    )


def buckets_from_options(options: Namespace) -> LatencyBuckets:
    return LatencyBuckets(tuple(options.bounds_ms))


def _parse_kafka_location(location: str) -> tuple[str, str]:
    brokers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
    return brokers, topic or TRACE_TOPIC
