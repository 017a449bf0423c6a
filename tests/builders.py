"""Builders for small test inputs. Times are given in seconds after ``T0``."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanmill import schemas

T0 = datetime(2024, 1, 1, 23, tzinfo=UTC)
T0_MS = int(T0.timestamp()) * 1_000
T0_NS = T0_MS * 1_000_000
MS = 1_000_000
SECOND = 1_000_000_000

_TYPED_FIELDS = {
    str: "string_value",
    int: "int_value",
    float: "double_value",
    bool: "bool_value",
}
_JSON_FIELDS = {
    str: "stringValue",
    int: "intValue",
    float: "doubleValue",
    bool: "boolValue",
}


def timestamp_at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def naive_timestamp_at(seconds: float) -> datetime:
    """Return ``timestamp_at`` without a time zone, for comparison with results."""
    return timestamp_at(seconds).replace(tzinfo=None)


def attributes(*pairs: tuple[str | None, object]) -> list[dict]:
    return [
        {
            "key": key,
            "value": None if value is None else {_TYPED_FIELDS[type(value)]: value},
        }
        for key, value in pairs
    ]


def json_attributes(*pairs: tuple[str | None, object]) -> list[dict]:
    return [
        {
            "key": key,
            "value": {} if value is None else {_JSON_FIELDS[type(value)]: value},
        }
        for key, value in pairs
    ]


def span(
    record_id: int = 0, arrival: float = 0, duration_ns: int = MS, **fields: object
) -> dict:
    """Build a span table row, by default a standalone request in trace ``t``."""
    start_ns = fields.get("start_ns", T0_NS)
    return {
        "record_id": record_id,
        "export_id": 0,
        "arrival_ts": timestamp_at(arrival),
        "service_name": "cart",
        "trace_id": "t",
        "span_id": f"s{record_id}",
        "span_name": "GET",
        "kind": 2,
        "start_ns": start_ns,
        "end_ns": (start_ns or 0) + duration_ns,
        "status_code": 0,
        **fields,
    }


def exception_event(kind: str | None, error_message: str | None) -> dict:
    return {
        "name": "exception",
        "attributes": attributes(
            ("exception.type", kind), ("exception.message", error_message)
        ),
    }


def json_span(
    kind: object = 2,
    status: object = 200,
    duration_ns: int = MS,
    start_ns: int = T0_NS,
    **fields,
) -> dict:
    return {
        "kind": kind,
        "startTimeUnixNano": str(start_ns),
        "endTimeUnixNano": str(start_ns + duration_ns),
        "attributes": (
            []
            if status is None
            else json_attributes(("http.response.status_code", status))
        ),
        **fields,
    }


def trace_payload(*spans: dict | None, service: object = "cart") -> dict:
    resource = {
        "attributes": (
            [] if service is None else json_attributes(("service.name", service))
        )
    }
    return {
        "resourceSpans": [
            {"resource": resource, "scopeSpans": [{"spans": list(spans)}]}
        ]
    }


def message(
    message_id: int, arrival: float, payload: dict | str | None, partition: int = 0
) -> dict:
    return {
        "message_id": message_id,
        "topic_partition": partition,
        "log_offset": message_id,
        "arrival_ts": timestamp_at(arrival),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def metric_message(
    request_id: int,
    *metrics: dict | None,
    service: str | None = "cart",
    instance: object = "i",
) -> dict:
    resource = {
        "attributes": json_attributes(
            ("service.name", service), ("service.instance.id", instance)
        )
    }
    payload = {
        "resourceMetrics": [
            {"resource": resource, "scopeMetrics": [{"metrics": list(metrics)}]}
        ]
    }
    return {
        "request_id": request_id,
        "arrival_ts": timestamp_at(request_id),
        "payload": json.dumps(payload),
    }


def sample(
    seconds: float,
    value: float | None,
    name: str | None = "up",
    batch_id: int = 0,
    **labels: str,
) -> dict:
    return {
        "batch_id": batch_id,
        "arrival_ts": timestamp_at(seconds),
        "metric_name": name,
        "labels": [
            {"name": label_name, "value": label_value}
            for label_name, label_value in labels.items()
        ],
        "timestamp_ms": T0_MS + int(seconds * 1_000),
        "sample_value": value,
    }


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file with the given rows to each named table under ``base_dir``."""
    for table, rows in tables.items():
        table_dir = base_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        filename = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(_to_arrow_table(table, rows), table_dir / f".{filename}")
        (table_dir / f".{filename}").rename(table_dir / filename)
    return str(base_dir)


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(getattr(schemas, table.upper())))
    )
