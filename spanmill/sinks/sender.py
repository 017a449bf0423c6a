"""Sends the requests for one partition (a lane) sequentially. Runs on the executors."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from itertools import chain

import pyarrow as pa

from spanmill.sinks.transports import Transport
from spanmill.sinks.wire import pack_requests

RECEIPT_SCHEMA = "request_id string, status bigint, attempts bigint, sample_count bigint, byte_count bigint"


@dataclass(frozen=True)
class SendLimits:
    """The maximum uncompressed request size and the retry and backoff settings."""

    max_request_bytes: int = 1 << 20
    max_attempts: int = 8
    first_pause_seconds: float = 0.1


def send_lane(
    batches: Iterator[pa.RecordBatch], transport: Transport, limits: SendLimits
) -> Iterator[pa.RecordBatch]:
    """Batch the encoded series of a ``lane`` into requests, send them, and yield a receipt per request."""
    first = next(batches, None)
    if first is None:
        return
    for index, (body, sample_count) in enumerate(
        pack_requests(chain([first], batches), limits.max_request_bytes)
    ):
        request_id = f"{first['lane'][0]}-{index:09d}"
        status, attempts = send_with_retries(transport, request_id, body, limits)
        receipt = {"request_id": request_id, "status": status, "attempts": attempts}
        yield pa.RecordBatch.from_pylist(
            [{**receipt, "sample_count": sample_count, "byte_count": len(body)}]
        )


def send_with_retries(
    transport: Transport, request_id: str, body: bytes, limits: SendLimits
) -> tuple[int, int]:
    """Send a request and return its final HTTP status and attempt count.

    HTTP 429, 5xx and connection errors are retried with exponential backoff.
    """
    for attempt in range(1, limits.max_attempts + 1):
        try:
            result = int(transport.send(request_id, body))
            if (
                result != HTTPStatus.TOO_MANY_REQUESTS
                and result < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                return result, attempt
        except OSError as error:
            result = error
        if attempt < limits.max_attempts:
            time.sleep(limits.first_pause_seconds * 2 ** (attempt - 1))
    raise ConnectionError(
        f"Request {request_id} failed {limits.max_attempts} times, lastly with {result!r}."
    )
