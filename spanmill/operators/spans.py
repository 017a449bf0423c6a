"""Common transformations of the typed span table, shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, min_by, struct

from spanmill.functions.spans import SERVER, has_timestamps, id_or_null, service_name


def fill_missing_service(spans: DataFrame) -> DataFrame:
    """Replace missing service names with ``UNKNOWN``."""
    return spans.withColumn("service_name", service_name())


def filter_timed_spans(spans: DataFrame) -> DataFrame:
    """Return spans that have both start and end timestamps. Duplicates are not removed."""
    return fill_missing_service(spans.filter(has_timestamps()))


def requests(spans: DataFrame) -> DataFrame:
    """Return SERVER spans that have both timestamps, including non-HTTP spans."""
    return filter_timed_spans(spans.filter(col("kind") == SERVER))


def deduplicate_spans(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate spans by trace ID and span ID, keeping the first record received.

    Spans missing either ID or either timestamp are dropped. Only the trace, span and parent span IDs and the given
    ``columns`` are shuffled and returned. Each task deduplicates map-side, which requires a sort, so the columns are
    projected first to avoid buffering the attribute arrays they are derived from.
    """
    span_struct = struct(id_or_null("parent_span_id").alias("parent_span_id"), *columns)
    return (
        spans.filter(
            has_timestamps() & (col("trace_id") != "") & (col("span_id") != "")
        )
        .select("span_id", "trace_id", "record_id", span_struct.alias("copy"))
        .groupBy("span_id", "trace_id")
        .agg(min_by("copy", "record_id").alias("copy"))
        .select("trace_id", "span_id", "copy.*")
    )


def span_events(spans: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per non-null span event, as ``event``, with the given ``columns`` from its span."""
    return spans.select(*columns, explode("span_events").alias("event")).filter(
        col("event").isNotNull()
    )
