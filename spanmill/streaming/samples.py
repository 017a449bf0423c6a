"""Streaming jobs for the samples pushed to the time-series store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from spanmill import schemas
from spanmill.functions.otlp import ACCEPTED, REJECTED
from spanmill.functions.series import finite_or_null
from spanmill.operators.ordering import slice_by_range, with_preceding_max
from spanmill.operators.samples import (
    NO_NAME,
    with_series_key,
    has_metric_name,
    get_unnamed_samples,
)
from spanmill.sinks.journal import (
    Journal,
    MergeOnReadTable,
    sum_by_keys,
    compute_deltas,
)
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import LoadTable
from spanmill.sources.streams import Source
from spanmill.storage import materialize
from spanmill.streaming.runtime import Step, StreamRun

DUPLICATE = "duplicate"
OUT_OF_ORDER = "out_of_order"

_LATEST_SAMPLE_SCHEMA = (
    "series_key string, timestamp_ms bigint, batch_id bigint, sample_value double"
)
_ADMISSION_RESULT_SCHEMA = (
    f"{schemas.REFUSED_SAMPLES}, series_key string, behind_ms bigint, copies bigint"
)
_REASON_BY_COUNT_COLUMN = {
    "admitted_count": None,
    "duplicate_count": DUPLICATE,
    "out_of_order_count": OUT_OF_ORDER,
}
_ADMISSION_STATS_SCHEMA = """
    series_key string, admitted_count bigint, duplicate_count bigint, out_of_order_count bigint, newest_ms bigint,
    max_behind_ms bigint
"""


@dataclass
class SampleIngestJob:
    """Appends samples to the store at ``output`` regardless of lateness, and quarantines those with no metric name."""

    spark: SparkSession
    source: Source
    output: str
    writer: str = "push"

    def __post_init__(self) -> None:
        self.store = SampleStore(self.spark, self.output, self.writer)
        self.quarantine = LoadTable(
            self.spark, f"{self.output}/quarantine", schemas.REFUSED_SAMPLES
        )

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.for_each_batch("ingest", run.read(self.source), self._append)

    def _append(self, samples: DataFrame, load_id: int) -> None:
        self.quarantine.write(get_unnamed_samples(samples), load_id)
        self.store.write(with_series_key(samples), load_id)


@dataclass
class LatestSampleJob:
    """Maintains a table of the latest sample per series. A late sample never overwrites a newer one."""

    spark: SparkSession
    source: Source
    output: str

    def __post_init__(self) -> None:
        self.current = MergeOnReadTable(
            LoadTable(self.spark, f"{self.output}/current", _LATEST_SAMPLE_SCHEMA),
            _get_latest_samples,
        )

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.for_each_batch(
            "current", with_series_key(run.read(self.source)), self.current.update
        )

    def values(self) -> DataFrame:
        """Return the current value of each series. Non-finite values become null and are flagged with ``is_stale``."""
        value = finite_or_null(col("sample_value"))
        return self.current.read().withColumns(
            {"sample_value": value, "is_stale": value.isNull()}
        )


@dataclass
class SampleAdmissionJob:
    """Applies the admission rules of a store that requires strictly increasing timestamps within each series.

    Rows are evaluated in order of arrival time, batch ID and timestamp. Identical rows are written once, with their
    count in ``copies``. If a batch contains rows that arrived before previously evaluated rows, the latter are
    re-evaluated, and any result that changes is retracted with a negative ``copies`` value.
    """

    spark: SparkSession
    source: Source
    output: str

    def __post_init__(self) -> None:
        self.samples = Journal(
            self.spark, f"{self.output}/samples", schemas.REFUSED_SAMPLES, "arrival_ts"
        )
        self.verdicts = Journal(
            self.spark,
            f"{self.output}/verdicts",
            _ADMISSION_RESULT_SCHEMA,
            "arrival_ts",
        )
        self.tallies = MergeOnReadTable(
            LoadTable(self.spark, f"{self.output}/tallies", _ADMISSION_STATS_SCHEMA),
            _merge_admission_stats,
        )

    def start(self, run: StreamRun) -> None:
        run.claim(self.output)
        run.in_steps(self.source, self.samples, self._take, self._settle)

    def admitted(self) -> DataFrame:
        return _get_net_admission_results(self.verdicts.read()).filter(
            col("reason").isNull()
        )

    def refused(self) -> DataFrame:
        """Return the side output of duplicate, out-of-order and unnamed samples, each with its rejection ``reason``."""
        unnamed_samples = (
            self.samples.set_aside(REJECTED)
            .drop("load", "outcome")
            .withColumn("copies", lit(1))
        )
        rejected_samples = _get_net_admission_results(self.verdicts.read()).filter(
            col("reason").isNotNull()
        )
        return rejected_samples.unionByName(unnamed_samples, allowMissingColumns=True)

    def _take(self, samples: DataFrame, load_id: int) -> None:
        validation_columns = {
            "outcome": when(has_metric_name(), ACCEPTED).otherwise(REJECTED),
            "reason": when(~has_metric_name(), NO_NAME),
        }
        self.samples.append(samples.withColumns(validation_columns), load_id)

    def _settle(self, step: Step) -> None:
        new_samples = with_series_key(
            self.samples.read(step.new_loads).drop("load", "reason")
        ).withColumn("copies", lit(1))
        high_water_marks = self.tallies.read(before=step.number).select(
            "series_key", "newest_ms"
        )
        if step.number:
            later_results = self.verdicts.read(range(step.number), since=step.since)
            affected_results = materialize(
                _get_net_admission_results(
                    later_results.join(
                        new_samples.select("series_key").distinct(),
                        "series_key",
                        "semi",
                    )
                )
            )
            # Each result encodes its series' high-water mark when evaluated. The minimum is the mark before all of them.
            candidate_marks = high_water_marks.union(
                affected_results.select(
                    "series_key", col("timestamp_ms") + col("behind_ms")
                )
            )
            high_water_marks = candidate_marks.groupBy("series_key").agg(
                F.min(struct("newest_ms"))["newest_ms"].alias("newest_ms")
            )
            deltas = compute_deltas(
                _evaluate_admission(
                    new_samples.unionByName(
                        affected_results.select(*new_samples.columns)
                    ),
                    high_water_marks,
                ),
                affected_results,
                ["copies"],
            )
        else:
            deltas = _evaluate_admission(new_samples, high_water_marks)
        self.verdicts.append(deltas, step.number)
        self.tallies.update(
            _to_admission_stats(self.verdicts.read([step.number])), step.number
        )


def _get_latest_samples(samples: DataFrame) -> DataFrame:
    latest_sample = F.max(struct("timestamp_ms", "batch_id", "sample_value")).alias(
        "newest"
    )
    return (
        samples.groupBy("series_key")
        .agg(latest_sample)
        .select("series_key", "newest.*")
    )


def _get_net_admission_results(results: DataFrame) -> DataFrame:
    return sum_by_keys(
        results, results.drop("load", "copies").columns, ["copies"]
    ).filter(col("copies") > 0)


def _evaluate_admission(samples: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Classify samples as admitted, duplicate or out of order, given the previous ``newest_ms`` of each series.

    ``samples`` must have ``series_key`` and ``copies`` columns.
    """
    timestamp_ms = col("timestamp_ms")
    lag_ms = col("behind_ms")
    columns = samples.drop("copies").columns
    sort_keys = ["arrival_ts", "batch_id", timestamp_ms, "sample_value"]
    sliced_samples = slice_by_range(
        sum_by_keys(samples, columns, ["copies"]), ["series_key"], sort_keys
    )

    def build_result(reason: Column, copies: Column) -> Column:
        return struct(reason.alias("reason"), copies.cast("bigint").alias("copies"))

    reason = when(lag_ms > 0, OUT_OF_ORDER).when(lag_ms == 0, DUPLICATE)
    first_and_duplicates = array(
        build_result(reason, lit(1)),
        build_result(reason.otherwise(DUPLICATE), col("copies") - 1),
    )
    return (
        with_preceding_max(
            sliced_samples,
            ["series_key"],
            sort_keys,
            col("slice"),
            timestamp_ms,
            "newest_in_batch_ms",
        )
        .join(high_water_marks, "series_key", "left")
        .withColumn(
            "behind_ms", greatest("newest_ms", "newest_in_batch_ms") - timestamp_ms
        )
        .select(*columns, lag_ms, inline(first_and_duplicates))
        .filter(col("copies") > 0)
    )


def _to_admission_stats(results: DataFrame) -> DataFrame:
    return results.select(
        "series_key",
        *(
            when(col("reason").eqNullSafe(reason), col("copies"))
            .otherwise(0)
            .alias(name)
            for name, reason in _REASON_BY_COUNT_COLUMN.items()
        ),
        col("timestamp_ms").alias("newest_ms"),
        greatest("behind_ms", lit(0)).alias("max_behind_ms"),
    )


def _merge_admission_stats(tallies: DataFrame) -> DataFrame:
    """Merge the stats per series. New rows can only increase a sample's lag, so the maximum needs no retraction."""
    max_aggregates = (
        F.max(name).alias(name) for name in ("newest_ms", "max_behind_ms")
    )
    return tallies.groupBy("series_key").agg(
        *(F.sum(name).alias(name) for name in _REASON_BY_COUNT_COLUMN), *max_aggregates
    )
