"""The Prometheus remote-write wire format: a protobuf ``WriteRequest`` in a Snappy block. Runs on the executors.

A protobuf message is the concatenation of its fields. Encoding is therefore vectorized by column, with no Python call
per sample, and a request is simply a concatenation of encoded series.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Field names and types for each protobuf message, in field-number order.
_PROTO_MESSAGES = {
    "Label": {"name": "string", "value": "string"},
    "Sample": {"value": "double", "timestamp": "int64"},
    "Exemplar": {"labels": "Label", "value": "double", "timestamp": "int64"},
    "TimeSeries": {"labels": "Label", "samples": "Sample", "exemplars": "Exemplar"},
    "WriteRequest": {"timeseries": "TimeSeries"},
}
# Protobuf wire types.
_VARINT, _FIXED_64, _LENGTH_DELIMITED = 0, 1, 2
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())


def encode_series(
    labels: pa.ListArray, points: pa.ListArray, max_bytes: int
) -> pa.RecordBatch:
    """Encode runs of ``points`` (``timestamp_ms``, ``value`` and optional ``exemplar``) with their ``labels``.

    Returns one row per chunk, with its ``run`` index, ``first_ms``, ``sample_count`` and encoded ``series``. A chunk
    is at most ``max_bytes``, unless a single sample and its labels exceed that limit.
    """
    flat_points = points.flatten()
    run_ids = pc.list_parent_indices(points).to_numpy()
    data = _encode_field("TimeSeries", "samples", _encode_points("Sample", flat_points))
    if "exemplar" in flat_points.type.names:
        data = _joined(
            data, _encode_exemplars(pc.struct_field(flat_points, "exemplar"))
        )
    headers = _encode_labels("TimeSeries", labels)

    point_sizes = pc.binary_length(data).to_numpy()
    max_point_sizes = np.zeros(len(points), np.int64)
    np.maximum.at(max_point_sizes, run_ids, point_sizes)
    framing_bytes = 1 + len(_encode_varints(np.array([max_bytes]))[0].as_py())
    chunk_capacity = np.maximum(
        max_bytes
        - framing_bytes
        - pc.binary_length(headers).to_numpy()
        - max_point_sizes,
        1,
    )
    offsets = np.cumsum(point_sizes) - point_sizes
    chunk_ids = (
        offsets - offsets[np.searchsorted(run_ids, run_ids)]
    ) // chunk_capacity[run_ids]
    starts = np.flatnonzero(
        np.diff(run_ids, prepend=-1) | np.diff(chunk_ids, prepend=-1)
    )
    counts = np.diff(starts, append=len(data))

    series = _encode_field(
        "WriteRequest",
        "timeseries",
        _joined(headers.take(run_ids[starts]), _concat_groups(data, counts)),
    )
    first_ms = pc.struct_field(flat_points, "timestamp_ms").take(starts)
    return pa.record_batch(
        {
            "run": run_ids[starts],
            "first_ms": first_ms,
            "sample_count": counts,
            "series": series,
        }
    )


def pack_requests(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Concatenate encoded ``series``, in order, into request bodies of at most ``max_bytes`` before compression."""
    parts, size, sample_count = [], 0, 0
    for batch in batches:
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(batch["series"]).to_numpy())]
        )
        start = 0
        while start < len(batch):
            max_stop = (
                np.searchsorted(offsets, offsets[start] + max_bytes - size, "right") - 1
            )
            stop = max(max_stop, start + (not parts))
            if chunks := batch[start:stop]:
                parts.append(
                    _concat_groups(
                        chunks["series"].cast(pa.large_binary()),
                        np.array([len(chunks)]),
                    )[0].as_py()
                )
                size = size + len(parts[-1])
                sample_count = sample_count + pc.sum(chunks["sample_count"]).as_py()
            if stop < len(batch):
                yield _compress_body(parts), sample_count
                parts, size, sample_count = [], 0, 0
            start = stop
    if parts:
        yield _compress_body(parts), sample_count


def decode_requests(
    bodies: Iterable[bytes], with_samples: bool = True
) -> Iterator[list[dict[str, list]]]:
    """Decode each request body into its time series, as a receiver would. Requires the protobuf package."""

    def decode_labels(labels: Iterable[Any]) -> list[dict[str, str]]:
        return [{"name": label.name, "value": label.value} for label in labels]

    request_class = _build_write_request_class()
    for body in bodies:
        request = request_class.FromString(
            pa.decompress(body, uncompressed_size(body), "snappy", asbytes=True)
        )
        yield [
            {
                "labels": decode_labels(series.labels),
                "times": (
                    [sample.timestamp for sample in series.samples]
                    if with_samples
                    else []
                ),
                "values": (
                    [sample.value for sample in series.samples] if with_samples else []
                ),
                "exemplars": [
                    (decode_labels(ex.labels), ex.value, ex.timestamp)
                    for ex in series.exemplars
                ],
            }
            for series in request.timeseries
            if with_samples or series.exemplars
        ]


def uncompressed_size(block: bytes) -> int:
    """Read the uncompressed size from the varint prefix of a Snappy block."""
    size = 0
    for index, byte in enumerate(block):
        size |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            break
    return size


def _compress_body(parts: list[bytes]) -> bytes:
    return pa.compress(b"".join(parts), "snappy", asbytes=True)


def _encode_points(message: str, points: pa.StructArray) -> pa.Array:
    values, timestamps = (
        pc.struct_field(points, name) for name in ("value", "timestamp_ms")
    )
    return _joined(
        _encode_field(message, "value", values),
        _encode_field(message, "timestamp", timestamps),
    )


def _encode_labels(message: str, labels: pa.ListArray) -> pa.Array:
    pairs = _joined(
        *(
            _encode_field("Label", name, pc.struct_field(labels.flatten(), name))
            for name in _PROTO_MESSAGES["Label"]
        )
    )
    return _concat_groups(
        _encode_field(message, "labels", pairs), labels.value_lengths().to_numpy()
    )


def _encode_exemplars(exemplars: pa.StructArray) -> pa.Array:
    """Encode each exemplar as a ``TimeSeries.exemplars`` field. Nulls become empty bytes."""
    valid = exemplars.drop_null()
    payloads = _joined(
        _encode_labels("Exemplar", pc.struct_field(valid, "labels")),
        _encode_points("Exemplar", valid),
    )
    encoded = _encode_field("TimeSeries", "exemplars", payloads)
    return pc.replace_with_mask(
        pa.repeat(_EMPTY_BYTES, len(exemplars)), exemplars.is_valid(), encoded
    )


def _encode_field(message: str, field_name: str, values: pa.Array) -> pa.Array:
    """Encode each value as the given field of a protobuf message, including its tag."""
    match _PROTO_MESSAGES[message][field_name]:
        case "int64":
            wire_type = _VARINT
            parts = [_encode_varints(values.to_numpy())]
        case "double":
            wire_type = _FIXED_64
            parts = [
                _build_binary_array(
                    values.to_numpy().astype("<f8"), np.full(len(values), 8)
                )
            ]
        case _:
            lengths = _encode_varints(pc.binary_length(values).to_numpy())
            wire_type = _LENGTH_DELIMITED
            parts = [lengths, values.cast(pa.large_binary())]
    field_number = list(_PROTO_MESSAGES[message]).index(field_name) + 1
    return _joined(
        pa.scalar(bytes([field_number << 3 | wire_type]), pa.large_binary()), *parts
    )


def _encode_varints(values: np.ndarray) -> pa.Array:
    shifted = values.astype(np.int64).view(np.uint64)[:, None] >> np.arange(
        0, 64, 7, dtype=np.uint64
    )
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (shifted > 0x7F).view(
        np.uint8
    ) << 7
    is_significant = (shifted > 0) | (np.arange(shifted.shape[1]) == 0)
    return _build_binary_array(varint_bytes[is_significant], is_significant.sum(axis=1))


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)], dtype=np.int64)


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _joined(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, _EMPTY_BYTES)


def _concat_groups(items: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(_lengths_to_offsets(group_sizes), items),
        _EMPTY_BYTES,
    )


def _build_write_request_class() -> Any:
    try:
        from google.protobuf import descriptor_pb2, message_factory
    except ImportError as error:
        raise ImportError(
            "Reading remote-write requests needs the protobuf package on the executors."
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(
        name="remote_write.proto", syntax="proto3"
    )
    for message_name, fields in _PROTO_MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for field_number, (field_name, field_type) in enumerate(
            fields.items(), start=1
        ):
            field = message.field.add(name=field_name, number=field_number)
            if field_type in _PROTO_MESSAGES:
                field.label, field.type, field.type_name = (
                    field.LABEL_REPEATED,
                    field.TYPE_MESSAGE,
                    f".{field_type}",
                )
            else:
                field.label, field.type = field.LABEL_OPTIONAL, field.Type.Value(
                    f"TYPE_{field_type.upper()}"
                )
    return message_factory.GetMessages([file_proto])["WriteRequest"]
