"""Repair and replay quarantined trace messages, and add the recovered requests to the stored totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    collect_set,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

from spanmill import schemas
from spanmill.functions.clock import window_start
from spanmill.functions.otlp import BAD_JSON
from spanmill.functions.spans import SERVER
from spanmill.operators.red import (
    WINDOW_SECONDS,
    nanos_to_seconds,
    aggregate_red_partials,
)
from spanmill.operators.trace_decoding import (
    BAD_KIND,
    get_accepted_spans,
    get_rejected_records,
    triage_messages,
)
from spanmill.sinks.tables import LoadTable
from spanmill.storage import intermediate_tables, materialize

_RECOVERED, _TRIED = "recovered", "tried"
_MESSAGE_KEY = ["message_id", "arrival_ts"]
_REJECT_KEY = [*_MESSAGE_KEY, "reason"]
_PARTIALS_SCHEMA = """
    window_start timestamp, service_name string, http_status string, span_count bigint, duration_ns decimal(38,0)
"""
_REPLAYS_SCHEMA = f"{_PARTIALS_SCHEMA}, message_id bigint, arrival_ts timestamp, reason string, remaining_reason string, part string"
# Match the brackets of a JSON array wrapping the payload, including any surrounding JSON whitespace.
_OPENING_BRACKET_PATTERN = r"\A[ \t\r\n]*+\[(?=(?s:.*)\][ \t\r\n]*+\z)"
_CLOSING_BRACKET_PATTERN = r"\][ \t\r\n]*+\z"


class Quarantine:
    """Stores rejected records with their reason and original payload, plus the outcome of each replay."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rejects = LoadTable(spark, f"{path}/rejects", schemas.REJECTED_TRACES)
        self.replays = LoadTable(spark, f"{path}/replays", _REPLAYS_SCHEMA, "part")

    def tried(self) -> DataFrame:
        """Return the rejected records already replayed. A null ``remaining_reason`` marks a record as resolved."""
        return self.replays.read_all(partitions=[_TRIED]).select(
            *_REJECT_KEY, "remaining_reason"
        )

    def unresolved(self) -> DataFrame:
        resolved = self.tried().filter(col("remaining_reason").isNull())
        return self.rejects.read_all().drop("load").join(resolved, _REJECT_KEY, "anti")


class RequestTotals:
    """Request counts and durations per arrival window, service and HTTP status."""

    def __init__(
        self, spark: SparkSession, path: str, window_seconds: int = WINDOW_SECONDS
    ) -> None:
        self.window_seconds = window_seconds
        self.loaded = LoadTable(spark, f"{path}/loaded", _PARTIALS_SCHEMA)
        self.recovered = LoadTable(spark, f"{path}/recovered", _PARTIALS_SCHEMA)

    def load(self, messages: DataFrame, quarantine: Quarantine, load: int) -> None:
        """Ingest messages under the given load number, unless that load is already committed."""
        with intermediate_tables(messages.sparkSession):
            triaged = materialize(
                triage_messages(messages, ["http_status"], kinds=[SERVER])
            )
            quarantine.rejects.write(get_rejected_records(triaged), load)
            self.loaded.write(self.counted(get_accepted_spans(triaged)), load)

    def counted(self, requests: DataFrame) -> DataFrame:
        return aggregate_red_partials(
            requests, window_start("arrival_ts", self.window_seconds)
        )

    def read(self) -> DataFrame:
        """Return the totals, where ``recovered_count`` is the number of requests added by replays."""
        recovered = self.recovered.read_all().withColumn(
            "recovered_count", col("span_count")
        )
        return (
            recovered.unionByName(self.loaded.read_all(), allowMissingColumns=True)
            .groupBy("window_start", "service_name", col("http_status").alias("status"))
            .agg(
                F.sum("span_count").alias("request_count"),
                nanos_to_seconds(F.sum("duration_ns")).alias("duration_seconds"),
                zeroifnull(F.sum("recovered_count")).alias("recovered_count"),
            )
        )


def replay(quarantine: Quarantine, totals: RequestTotals) -> None:
    """Retry each rejected record once, and add the recovered requests to their original arrival windows.

    Two repairs are applied: an array containing a single object is unwrapped, and protobuf enum names are accepted as
    span kinds. Attempts and recovered requests are committed in a single write, from which the totals are then
    updated, so an interrupted or repeated replay neither loses nor double-counts requests.
    """
    with intermediate_tables(quarantine.rejects.spark):
        pending = materialize(
            quarantine.rejects.read_all().join(quarantine.tried(), _REJECT_KEY, "anti")
        )
        if not pending.isEmpty():
            quarantine.replays.write(
                _replay_pending(pending, totals), quarantine.replays.next_load()
            )
    for load in sorted({*quarantine.replays.loads()} - {*totals.recovered.loads()}):
        totals.recovered.write(quarantine.replays.read_all([load], [_RECOVERED]), load)


def _replay_pending(pending: DataFrame, totals: RequestTotals) -> DataFrame:
    payload = col("payload")
    reason = col("reason")
    was_bad_json = col("reason") == BAD_JSON
    unwrapped = regexp_replace(
        regexp_replace(payload, _OPENING_BRACKET_PATTERN, ""),
        _CLOSING_BRACKET_PATTERN,
        "",
    )
    repairable = pending.filter(reason.isin(BAD_JSON, BAD_KIND))
    repaired = repairable.select(
        *_MESSAGE_KEY,
        when(payload.rlike(_OPENING_BRACKET_PATTERN), unwrapped)
        .otherwise(payload)
        .alias("payload"),
    )
    triaged = materialize(
        triage_messages(repaired, ["http_status"], kinds=[SERVER], named_kinds=True)
    )

    was_rejected = was_bad_json | array_contains("span_positions", col("span_position"))
    original_rejects = repairable.select(*_REJECT_KEY, "span_positions").distinct()
    recovered = totals.counted(
        get_accepted_spans(triaged)
        .join(original_rejects, _MESSAGE_KEY)
        .filter(was_rejected)
    )

    remaining_errors = (
        get_rejected_records(triaged)
        .groupBy(*_MESSAGE_KEY)
        .agg(collect_set("reason").alias("faults"))
    )
    remaining_reason = when(was_bad_json, array_min("faults")).when(
        (reason != BAD_KIND) | array_contains("faults", BAD_KIND), reason
    )
    attempts = pending.join(remaining_errors, _MESSAGE_KEY, "left").select(
        *_REJECT_KEY, remaining_reason.alias("remaining_reason")
    )
    return recovered.withColumn("part", lit(_RECOVERED)).unionByName(
        attempts.withColumn("part", lit(_TRIED)), True
    )
