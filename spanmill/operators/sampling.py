"""Sample whole traces and measure the resulting estimation error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, when, xxhash64

from spanmill.functions.spans import http_status, is_error_status
from spanmill.operators.spans import requests
from spanmill.storage import materialize


def sample_traces(spans: DataFrame, one_in: int) -> DataFrame:
    """Return all spans of the sampled traces, with their sampling ``weight``.

    Traces with an error response are always kept, with weight 1. Other traces are sampled at a rate of ``1 / one_in``
    with weight ``one_in``. Sampling hashes the trace ID, so it is deterministic across tasks and runs.
    """
    traced_spans = _filter_traced_spans(spans)
    error_traces = materialize(
        requests(traced_spans)
        .filter(is_error_status(http_status()))
        .select("trace_id", lit(1).alias("weight"))
        .distinct()
    )
    is_sampled = pmod(xxhash64("trace_id"), lit(one_in)) == 0
    return (
        traced_spans.join(error_traces, "trace_id", "left")
        .withColumn("weight", coalesce("weight", when(is_sampled, one_in)))
        .filter(col("weight").isNotNull())
    )


def compare_with_sample(spans: DataFrame, sampled_spans: DataFrame) -> DataFrame:
    """Compare actual request and error counts per service with estimates from the sampled traces."""
    is_error = col("is_error")
    weight = col("weight")
    outcome_columns = ["service_name", is_error_status(http_status()).alias("is_error")]
    all_requests = requests(_filter_traced_spans(spans)).select(
        *outcome_columns, lit(0).alias("weight")
    )
    return (
        all_requests.unionByName(
            requests(sampled_spans).select(*outcome_columns, weight)
        )
        .groupBy("service_name")
        .agg(
            count_if(weight == 0).alias("request_count"),
            count_if((weight == 0) & is_error).alias("error_count"),
            count_if(weight > 0).alias("kept_count"),
            F.sum(weight).alias("request_estimate"),
            F.sum(when(is_error, weight).otherwise(0)).alias("error_estimate"),
        )
    )


def _filter_traced_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(col("trace_id") != "")
