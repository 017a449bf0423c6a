"""Run a streaming job over a bounded input table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spanmill.streaming.runtime import RunMode, StreamRun


def drain(spark: SparkSession, output: str) -> StreamRun:
    """Return a run that consumes all input, flushes open windows and checkpoints under ``output``."""
    return StreamRun(spark, f"{output}/checkpoint", RunMode.DRAIN)
