"""A source that decodes trace messages into typed spans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spanmill.operators.trace_decoding import decode_spans, with_record_ids
from spanmill.sources.streams import Source


@dataclass(frozen=True)
class DecodedSpanSource:
    """Decodes spans from a topic, archive or folder of ``messages``. Rejected records are dropped, not quarantined."""

    messages: Source

    def read(self, spark: SparkSession) -> DataFrame:
        return with_record_ids(decode_spans(self.messages.read(spark)))

    def stream(self, spark: SparkSession, paced: bool = True) -> DataFrame:
        return with_record_ids(decode_spans(self.messages.stream(spark, paced)))
