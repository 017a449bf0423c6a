"""Tests for remote write: wire format, ordering, size limit, retries and delivery reports. No server is started."""

from __future__ import annotations

import math
import struct
import urllib.error
import urllib.request
from collections import defaultdict
from contextlib import nullcontext
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanmill.jobs.sample_delivery import deliver_samples
from spanmill.sinks.remote_write import RemoteWriteSink, read_delivered
from spanmill.sinks.sender import SendLimits, send_with_retries
from spanmill.sinks.transports import FolderTransport, HttpTransport
from spanmill.sinks.wire import (
    decode_requests,
    encode_series,
    pack_requests,
    uncompressed_size,
)
from tests.builders import create_df, sample
from tests.support import records, collect_sorted

NO_BACKOFF_LIMITS = SendLimits(
    max_request_bytes=300, max_attempts=3, first_pause_seconds=0
)


def make_stub_transport(*outcomes):
    """Build a stub transport that returns or raises the given outcomes in order."""
    remaining = iter(outcomes)

    def send(request_id, body):
        if isinstance(outcome := next(remaining), Exception):
            raise outcome
        return outcome

    return SimpleNamespace(send=send)


def encode_requests(series_list, max_bytes):
    points = [
        [
            {"timestamp_ms": ts, "value": value}
            for ts, value in zip(series["times"], series["values"])
        ]
        for series in series_list
    ]
    labels = pa.array(
        [series["labels"] for series in series_list],
        pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
    )
    points = pa.array(
        points, pa.list_(pa.struct({"timestamp_ms": pa.int64(), "value": pa.float64()}))
    )
    batches = (
        encode_series(labels[start : start + 2], points[start : start + 2], max_bytes)
        for start in range(0, len(series_list), 2)
    )
    return pack_requests(batches, max_bytes)


def test_encoded_request_matches_wire_format():
    series = {"labels": [{"name": "a", "value": "b"}], "times": [300], "values": [1.5]}
    ((body, count),) = encode_requests([series], 100)
    label = b"\x0a\x01a\x12\x01b"
    point = b"\x09" + struct.pack("<d", 1.5) + b"\x10\xac\x02"
    expected = b"\x0a\x16" + b"\x0a\x06" + label + b"\x12\x0c" + point
    assert (pa.decompress(body, len(expected), "snappy", asbytes=True), count) == (
        expected,
        1,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1, max_size=8),
            st.lists(st.integers(-(2**63), 2**63 - 1), max_size=30),
        )
    ),
    st.integers(80, 400),
)
def test_requests_preserve_all_samples_in_order_within_size_limit(series, max_bytes):
    series_list = [
        {
            "labels": [{"name": "n", "value": name}],
            "times": timestamps,
            "values": [0.5] * len(timestamps),
        }
        for name, timestamps in series
    ]
    bodies = [body for body, _ in encode_requests(series_list, max_bytes)]
    decoded = [chunk for request in decode_requests(bodies) for chunk in request]
    assert all(uncompressed_size(body) <= max_bytes for body in bodies)
    assert all(chunk["times"] for chunk in decoded)
    assert [
        (chunk["labels"][0]["value"], ts) for chunk in decoded for ts in chunk["times"]
    ] == [(name, ts) for name, timestamps in series for ts in timestamps]


def test_transient_failures_are_retried_up_to_max_attempts():
    assert send_with_retries(
        make_stub_transport(429, TimeoutError(), 204), "r", b"", NO_BACKOFF_LIMITS
    ) == (204, 3)
    assert send_with_retries(
        make_stub_transport(503, 400), "r", b"", NO_BACKOFF_LIMITS
    ) == (400, 2)
    with pytest.raises(ConnectionError, match="failed 3 times"):
        send_with_retries(
            make_stub_transport(500, 502, 503, 204), "r", b"", NO_BACKOFF_LIMITS
        )


def test_http_transport_posts_with_protocol_headers(monkeypatch):
    sent_requests = []

    def urlopen(request, timeout):
        sent_requests.append(request)
        if len(sent_requests) > 1:
            raise urllib.error.HTTPError(request.full_url, 429, "busy", None, None)
        return nullcontext(SimpleNamespace(status=204))

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    transport = HttpTransport("http://store.invalid/push", {"X-Tenant": "blue"})
    assert [transport.send("r", b"body") for _ in range(2)] == [204, 429]
    assert (sent_requests[0].method, sent_requests[0].data) == ("POST", b"body")
    assert {"Content-encoding": "snappy", "X-tenant": "blue"}.items() <= sent_requests[
        0
    ].headers.items()


def test_series_are_delivered_in_timestamp_order_and_retries_are_idempotent(
    spark, tmp_path
):
    folder_transport = FolderTransport(f"{tmp_path}/end point")
    attempted_ids = set()

    def store_and_fail_first_attempt(request_id, body):
        status = folder_transport.send(request_id, body)
        is_retry = request_id in attempted_ids
        attempted_ids.add(request_id)
        return status if is_retry else 503

    rows = [
        sample(100 * second, None, zone=zone, Zone="x", empty="")
        for second in range(40, 0, -1)
        for zone in "abc"
    ]
    sink = RemoteWriteSink(
        SimpleNamespace(send=store_and_fail_first_attempt),
        f"{tmp_path}/receipts",
        NO_BACKOFF_LIMITS,
        lanes=2,
    )
    for _ in range(2):
        deliver_samples(
            create_df(spark, "metric_samples", [*rows, *rows, sample(0, 1.0, "")]),
            sink,
            str(tmp_path),
            0,
        )

    files = sorted((tmp_path / "end point").iterdir())
    timestamps_by_zone = defaultdict(list)
    for request in decode_requests(file.read_bytes() for file in files):
        for chunk in request:
            assert [label["name"] for label in chunk["labels"]] == [
                "Zone",
                "__name__",
                "zone",
            ]
            assert all(map(math.isnan, chunk["values"]))
            timestamps_by_zone[chunk["labels"][2]["value"]] += chunk["times"]
    assert timestamps_by_zone == dict.fromkeys(
        "abc", sorted({row["timestamp_ms"] for row in rows})
    )
    assert read_delivered(spark, folder_transport.folder).count() == len(rows)
    assert collect_sorted(sink.report(spark)) == [
        (204, True, len(files), len(rows), len(files))
    ]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine").select("reason")
    ) == [("no_name",)]


def test_rejected_requests_are_counted_and_logged(spark, tmp_path, caplog):
    sink = RemoteWriteSink(
        SimpleNamespace(send=lambda request_id, body: 400),
        f"{tmp_path}/receipts",
        lanes=1,
    )
    deliver_samples(
        create_df(spark, "metric_samples", [sample(0, 1.0), sample(1, 2.0)]),
        sink,
        str(tmp_path),
        0,
    )
    assert records(sink.report(spark)) == [
        {
            "status": 400,
            "accepted": False,
            "request_count": 1,
            "sample_count": 2,
            "retry_count": 0,
        }
    ]
    assert "1 requests of delivery 0 were refused" in caplog.text
