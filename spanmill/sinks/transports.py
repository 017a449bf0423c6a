"""Transports that deliver remote-write requests to a receiver. They are serialized and shipped to the executors."""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol

from pyarrow.fs import FileSystem

REQUEST_SUFFIX = ".request"

# Headers required by version 1 of the remote-write protocol.
PROTOCOL_HEADERS = {
    "Content-Encoding": "snappy",
    "Content-Type": "application/x-protobuf",
    "User-Agent": "spanmill",
    "X-Prometheus-Remote-Write-Version": "0.1.0",
}


class Transport(Protocol):
    def send(self, request_id: str, body: bytes) -> int:
        """Send one request and return its HTTP status. Raise ``OSError`` if no response is received."""


@dataclass(frozen=True)
class HttpTransport:
    """POSTs requests to an endpoint, with optional extra ``headers`` such as a tenant ID or auth token."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def send(self, request_id: str, body: bytes) -> int:
        request = urllib.request.Request(
            self.url, body, {**PROTOCOL_HEADERS, **self.headers}, method="POST"
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status
        except urllib.error.HTTPError as error:
            return error.code


@dataclass(frozen=True)
class FolderTransport:
    """Stores each request as a file in a shared folder. Resending a request overwrites its file."""

    folder: str

    def send(self, request_id: str, body: bytes) -> int:
        # Hadoop uses the s3a scheme, but Arrow expects s3.
        uri = urllib.parse.quote(self.folder.replace("s3a://", "s3://", 1), safe=":/@")
        fs, folder = FileSystem.from_uri(
            f"file://{uri}" if uri.startswith("/") else uri
        )
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(body)
        fs.move(temp_path, f"{folder}/{request_id}{REQUEST_SUFFIX}")
        return HTTPStatus.NO_CONTENT
