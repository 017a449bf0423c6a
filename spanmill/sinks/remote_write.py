"""Deliver samples to a Prometheus remote-write receiver from the executors."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    first,
    format_string,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanmill import schemas, storage
from spanmill.functions.clock import floor_div
from spanmill.functions.series import label, label_pair, series_key
from spanmill.operators.samples import SLICE_MS, is_packed_in_runs
from spanmill.session import get_shuffle_partitions
from spanmill.sinks.sender import RECEIPT_SCHEMA, SendLimits, send_lane
from spanmill.sinks.tables import LoadTable, empty_table
from spanmill.sinks.transports import REQUEST_SUFFIX, Transport
from spanmill.sinks.wire import decode_requests, encode_series

NAME_LABEL = "__name__"

_CHUNK_SCHEMA = "series_key string, first_ms bigint, sample_count bigint, series binary"
_RUN_SCHEMA = f"""
    request_file string, labels {schemas.LABELS}, times array<bigint>, values array<double>,
    exemplars array<struct<exemplar_labels: {schemas.LABELS}, value: double, timestamp_ms: bigint>>
"""
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RemoteWriteSink:
    """Sends keyed samples (one per series and timestamp, with optional ``exemplar``) and stores a receipt per request.

    Samples are encoded in parallel, by series and time slice. Each series is then routed to one of ``lanes``
    partitions, which sends its requests synchronously so samples arrive in timestamp order. HTTP 429, 5xx and
    connection errors are retried according to ``limits``, after which the load fails. Other rejections are not
    retryable; they are recorded and logged.

    A committed load is not resent. Retrying an interrupted load sends identical requests, which the receiver
    treats as duplicates.
    """

    transport: Transport
    receipts_path: str
    limits: SendLimits = SendLimits()
    lanes: int | None = None

    takes_corrections = False
    takes_runs = True

    def write(self, samples: DataFrame, load: int) -> None:
        spark = samples.sparkSession
        receipts_table = self.receipts(spark)
        if receipts_table.has(load):
            return
        num_lanes = self.lanes or get_shuffle_partitions(spark)
        lane_id = format_string("%012d-%05d", lit(load), spark_partition_id())
        rejections = Observation()
        receipts_df = (
            _encode_samples(samples, self.limits.max_request_bytes)
            .repartition(num_lanes, "series_key")
            .sortWithinPartitions("series_key", "first_ms")
            .select(lane_id.alias("lane"), "series", "sample_count")
            .mapInArrow(
                partial(send_lane, transport=self.transport, limits=self.limits),
                RECEIPT_SCHEMA,
            )
            .observe(rejections, count_if(~_is_accepted()).alias("requests"))
        )
        receipts_table.write(receipts_df, load)
        if rejected_count := rejections.get["requests"]:
            _log.warning(
                "%d requests of delivery %d were refused; see %s",
                rejected_count,
                load,
                self.receipts_path,
            )

    def receipts(self, spark: SparkSession) -> LoadTable:
        return LoadTable(spark, self.receipts_path, RECEIPT_SCHEMA)

    def report(self, spark: SparkSession) -> DataFrame:
        """Count requests, samples and retries by final HTTP status, across all loads."""
        return (
            self.receipts(spark)
            .read_all()
            .groupBy("status", _is_accepted().alias("accepted"))
            .agg(
                count("*").alias("request_count"),
                F.sum("sample_count").alias("sample_count"),
                F.sum(col("attempts") - 1).alias("retry_count"),
            )
        )


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples from requests stored by a ``FolderTransport``, with ``series_key`` and ``request_file``."""
    samples = arrays_zip(
        col("times").alias("timestamp_ms"), col("values").alias("sample_value")
    )
    runs_df = _read_delivered_runs(spark, folder, with_samples=True)
    return runs_df.select(
        "request_file", "metric_name", "labels", "series_key", inline(samples)
    )


def read_delivered_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered exemplars: the ``series_key`` plus their own ``labels``, ``value`` and ``timestamp_ms``."""
    exemplars_df = _read_delivered_runs(spark, folder, with_samples=False).select(
        "series_key", inline("exemplars")
    )
    return exemplars_df.withColumnRenamed("exemplar_labels", "labels")


def _read_delivered_runs(
    spark: SparkSession, folder: str, with_samples: bool
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = decode_requests(batch["content"].to_pylist(), with_samples)
            for path, runs in zip(batch["path"].to_pylist(), decoded, strict=True):
                yield pa.RecordBatch.from_pylist(
                    [{"request_file": path, **run} for run in runs], schema
                )

    if storage.exists(spark, folder):
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*{REQUEST_SUFFIX}")
            .load(folder)
        )
        runs_df = files_df.select("path", "content").mapInArrow(
            decode_batches, _RUN_SCHEMA
        )
    else:
        runs_df = empty_table(spark, _RUN_SCHEMA)
    return (
        runs_df.withColumn("metric_name", label(NAME_LABEL))
        .withColumn(
            "labels", F.filter("labels", lambda pair: pair["name"] != NAME_LABEL)
        )
        .withColumn("series_key", series_key(col("metric_name"), col("labels")))
    )


def _is_accepted() -> Column:
    return col("status").between(200, 299)


def _encode_samples(samples: DataFrame, max_bytes: int) -> DataFrame:
    """Encode each series as sorted runs of samples, one per time slice, to avoid repeating labels for every sample."""

    def rename_reserved(pair: Column) -> Column:
        name = when(pair["name"] == NAME_LABEL, f"exported_{NAME_LABEL}").otherwise(
            pair["name"]
        )
        return label_pair(name, pair["value"])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = encode_series(batch["labels"], batch["points"], max_bytes)
            yield chunks.set_column(
                0, "series_key", batch["series_key"].take(chunks["run"])
            ).cast(schema)

    def to_point(get_field: Callable[[str], Column], field_names: list[str]) -> Column:
        value = coalesce(get_field("sample_value"), lit(float("nan"))).alias("value")
        exemplar_cols = (
            [get_field("exemplar").alias("exemplar")]
            if "exemplar" in field_names
            else []
        )
        return struct(
            get_field("timestamp_ms").alias("timestamp_ms"), value, *exemplar_cols
        )

    if is_packed_in_runs(samples):
        field_names = samples.schema["points"].dataType.elementType.names
        df = samples.withColumn(
            "points",
            transform("points", lambda sample: to_point(sample.getField, field_names)),
        )
    else:
        df = samples.groupBy(
            floor_div(col("timestamp_ms"), SLICE_MS), "series_key", "metric_name"
        ).agg(
            first("labels").alias("labels"),
            collect_list(to_point(col, samples.columns)).alias("points"),
        )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    labels = array_append(
        transform("labels", rename_reserved), label_pair(NAME_LABEL, col("metric_name"))
    )
    sorted_df = df.select(
        "series_key",
        sort_array(labels).alias("labels"),
        sort_array("points").alias("points"),
    )
    return sorted_df.mapInArrow(encode_batches, _CHUNK_SCHEMA)
