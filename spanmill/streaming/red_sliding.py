"""Sliding-window request rate, error ratio and latency per service."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from spanmill import schemas
from spanmill.functions.clock import window_start
from spanmill.functions.otlp import REJECTED
from spanmill.functions.spans import SERVER, is_error_status, decimal_duration_ns
from spanmill.operators.red import nanos_to_seconds, partial_sums
from spanmill.operators.trace_decoding import (
    aggregate_accepted,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.journal import Journal
from spanmill.sources.streams import Source
from spanmill.streaming.runtime import StreamRun

_PANE_SCHEMA = f"""
    pane_start timestamp, service_name string, span_count bigint, error_count bigint, duration_ns decimal(38,0),
    max_ns decimal(38,0), {schemas.REJECTED_TRACES}
"""


@dataclass
class SlidingRedJob:
    """Pre-aggregates each micro-batch into arrival-time panes, which are combined into sliding windows on read.

    Each request is written once, regardless of how many windows contain it, and late requests are always counted.
    """

    spark: SparkSession
    source: Source
    output: str
    window_seconds: int = 300
    slide_seconds: int = 60

    def __post_init__(self) -> None:
        self.panes = Journal(
            self.spark, f"{self.output}/panes", _PANE_SCHEMA, "pane_start"
        )

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.for_each_batch("panes", run.read(self.source), self._take)

    def windows(self) -> DataFrame:
        window = F.window(
            "pane_start",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        request_count = F.sum("span_count")
        return (
            self.panes.read()
            .withColumn("window_start", window["start"])
            .groupBy("service_name", "window_start")
            .agg(
                request_count.alias("request_count"),
                (request_count / self.window_seconds).alias("request_rate"),
                (F.sum("error_count") / request_count).alias("error_ratio"),
                (nanos_to_seconds(F.sum("duration_ns")) / request_count).alias(
                    "mean_seconds"
                ),
                nanos_to_seconds(F.max("max_ns")).alias("max_seconds"),
            )
        )

    def rejects(self) -> DataFrame:
        return get_rejected_records(self.panes.set_aside(REJECTED))

    def _take(self, messages: DataFrame, load_id: int) -> None:
        pane_start = window_start(
            "arrival_ts", math.gcd(self.window_seconds, self.slide_seconds)
        )
        partials = aggregate_accepted(
            triage_messages(messages, ["http_status"], kinds=[SERVER]),
            {"pane_start": pane_start, "service_name": col("service_name")},
            *partial_sums(),
            count_if(is_error_status("http_status")).alias("error_count"),
            F.max(decimal_duration_ns()).alias("max_ns"),
        )
        self.panes.append(partials, load_id)
