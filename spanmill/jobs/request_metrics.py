"""Export spans as trace messages, and rebuild stored request metrics from messages."""

from __future__ import annotations

import hashlib
import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from spanmill.functions.clock import timestamp_from_seconds, plus_seconds, window_start
from spanmill.functions.spans import SERVER, decimal_sum
from spanmill.operators.dashboards import build_red_dashboard
from spanmill.operators.red import (
    METRIC_PREFIX,
    WINDOW_SECONDS,
    event_time,
    aggregate_red_partials,
    red_samples,
)
from spanmill.operators.samples import with_series_key, with_sample_date
from spanmill.operators.trace_decoding import (
    get_accepted_spans,
    get_rejected_records,
    triage_messages,
)
from spanmill.operators.trace_encoding import (
    MAX_SPANS_PER_MESSAGE,
    encode_bounded_messages,
    encode_messages,
)
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import replace_partitions
from spanmill.sinks.topics import FolderTopic, Topic
from spanmill.sources.archive import ArchiveSource
from spanmill.storage import intermediate_tables, materialize


def export_traces(spans: DataFrame, topic: Topic, max_spans: int | None = None) -> None:
    """Publish one message per export, splitting exports with more than ``max_spans`` rows into several messages.

    The batch name is derived from its records, so with a folder topic a rerun is idempotent and leaves other exports
    intact.
    """
    if max_spans is None:
        messages = encode_messages(spans).withColumnRenamed("export_id", "message_id")
    else:
        messages = encode_bounded_messages(spans, max_spans)
    count, digest = spans.agg(
        F.count("*"), decimal_sum(xxhash64("record_id", "export_id", "arrival_ts"))
    ).first()
    topic.publish(messages, f"export-{count}-{digest}")


def backfill(
    spark: SparkSession,
    archive: str,
    target: str,
    window_seconds: int = WINDOW_SECONDS,
    prefix: str = METRIC_PREFIX,
    store: SampleStore | None = None,
) -> DataFrame:
    """Rebuild request samples from an archive by event time, so that old spans fall into their original windows."""
    messages = ArchiveSource(archive).read(spark)
    return rebuild_samples(
        messages, archive, target, event_time(), window_seconds, prefix, store
    )


def rebuild_samples(
    messages: DataFrame,
    origin: str,
    target: str,
    clock: Column,
    window_seconds: int = WINDOW_SECONDS,
    prefix: str = METRIC_PREFIX,
    store: SampleStore | None = None,
) -> DataFrame:
    """Overwrite the date partitions of ``<target>/samples`` covered by the messages, and return that table.

    Rejected records go to ``<target>/quarantine``, replacing those of an earlier run with the same ``origin``.
    If ``store`` is given, the samples are also appended to it.
    """
    with intermediate_tables(messages.sparkSession):
        samples = _build_request_samples(
            messages, origin, f"{target}/quarantine", clock, window_seconds, prefix
        )
        output_samples = with_sample_date(samples).withColumn(
            "batch_id", lit(0).cast("bigint")
        )
        if store:
            store.append(samples)
        return replace_partitions(output_samples, f"{target}/samples", "sample_date")


def repair_store(
    messages: DataFrame,
    store: SampleStore,
    start: datetime,
    end: datetime,
    window_seconds: int = WINDOW_SECONDS,
    prefix: str = METRIC_PREFIX,
) -> None:
    """Recompute the request samples of every arrival window that overlaps an outage, and write them to the store.

    The store's writer must have a higher precedence than the streaming writer. The repair is idempotent and leaves
    other series and timestamps unchanged. Rejected records go to ``repair-quarantine`` under the store's path.
    """
    start_seconds = math.floor(start.timestamp() / window_seconds) * window_seconds
    end_seconds = math.ceil(end.timestamp() / window_seconds) * window_seconds
    arrival_ts = col("arrival_ts")
    quarantine = f"{store.path}/repair-quarantine"
    with intermediate_tables(messages.sparkSession):
        outage_messages = messages.filter(
            (arrival_ts >= timestamp_from_seconds(start_seconds))
            & (arrival_ts < timestamp_from_seconds(end_seconds))
        )
        store.append(
            _build_request_samples(
                outage_messages,
                f"{start_seconds}-{end_seconds}",
                quarantine,
                arrival_ts,
                window_seconds,
                prefix,
            )
        )


def spans_to_dashboard(
    spans: DataFrame, target: str, panel_seconds: int = 60
) -> DataFrame:
    """Run the pipeline end to end: export spans as messages, store request samples, and build the dashboard from them.

    Every stage overwrites its previous output, so the job can be rerun after a failure at any point.
    """
    topic = FolderTopic(f"{target}/topic")
    export_traces(spans, topic, MAX_SPANS_PER_MESSAGE)
    samples = rebuild_samples(
        topic.source().read(spans.sparkSession), topic.path, target, col("arrival_ts")
    )
    # A sample's timestamp is its exclusive window end, so subtract 1 ms to keep it inside the window.
    return build_red_dashboard(
        samples.withColumn("timestamp_ms", col("timestamp_ms") - 1), panel_seconds
    )


def _build_request_samples(
    messages: DataFrame,
    origin: str,
    quarantine: str,
    clock: Column,
    window_seconds: int,
    prefix: str,
) -> DataFrame:
    triaged = materialize(triage_messages(messages, ["http_status"], kinds=[SERVER]))
    origin_id = lit(hashlib.sha256(origin.encode()).hexdigest())
    rejects = get_rejected_records(triaged).withColumns(
        {"origin": lit(origin), "origin_id": origin_id}
    )
    replace_partitions(rejects, quarantine, "origin_id")
    partials = aggregate_red_partials(
        get_accepted_spans(triaged), window_start(clock, window_seconds)
    )
    return with_series_key(
        red_samples(partials, plus_seconds("window_start", window_seconds), prefix)
    )
