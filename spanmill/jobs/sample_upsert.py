"""Upsert late, duplicate and corrected samples into a sample store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    first,
    lit,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from spanmill import schemas
from spanmill.functions.clock import floor_to, timestamp_from_seconds, utc_date
from spanmill.functions.spans import decimal_sum
from spanmill.operators.samples import (
    with_series_key,
    get_unnamed_samples,
    with_sample_date,
    write_order,
)
from spanmill.sinks.sample_store import SampleStore
from spanmill.sinks.tables import LoadTable
from spanmill.storage import intermediate_tables, materialize

INSERTED, REPLACED, IGNORED = CHANGES = ("inserted", "replaced", "ignored")

_REPORT_SCHEMA = """
    load_start timestamp, sample_date date, inserted_count bigint, replaced_count bigint, ignored_count bigint,
    rows_after bigint, fingerprint string
"""


class SampleUpsertTable:
    """A table with one row per series and timestamp. Each load appends only the samples that it inserts or replaces.

    Upserts are idempotent, so rows are never skipped because of their age. A window is skipped only if a committed
    load contained exactly the same rows; a late-arriving row causes it to be reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = SampleStore(spark, path, "upserts")
        self.reports = LoadTable(spark, f"{path}/changes", _REPORT_SCHEMA)
        self.quarantine = LoadTable(
            spark, f"{path}/upsert-quarantine", schemas.REFUSED_SAMPLES
        )

    def upsert(self, samples: DataFrame, load_seconds: int) -> None:
        """Upsert the samples as one load per arrival window, in chronological order."""
        with intermediate_tables(self.store.spark):
            windowed = samples.withColumn(
                "window", floor_to(unix_seconds("arrival_ts"), load_seconds)
            )
            staged = materialize(
                with_sample_date(with_series_key(windowed)), partition_by=["window"]
            )
            windows = staged.groupBy("window").agg(
                concat_ws(
                    "-", count("*"), decimal_sum(xxhash64(*samples.columns))
                ).alias("fingerprint"),
                F.min("timestamp_ms").alias("first_ms"),
                F.max("timestamp_ms").alias("last_ms"),
            )
            rejects = get_unnamed_samples(samples).select(*self.refused().columns)
            self.quarantine.write(
                rejects.exceptAll(self.refused()), self.quarantine.next_load()
            )
            pending_windows = sorted(
                windows.join(self._reports(), "fingerprint", "anti").collect(),
                key=lambda row: row.window,
            )
            for load, window_stats in enumerate(
                pending_windows, self.store.appended.next_load()
            ):
                self._apply(
                    staged.filter(col("window") == window_stats.window),
                    window_stats,
                    load,
                )

    def read(self) -> DataFrame:
        return self.store.read()

    def refused(self) -> DataFrame:
        """Return the rows quarantined for having no metric name."""
        return self.quarantine.read_all().drop("load")

    def changes(self) -> DataFrame:
        """Return the inserted, replaced and ignored counts per load and date.

        ``rows_after`` is the cumulative number of rows that upserts have inserted for that date.
        """
        return self._reports().drop("load", "fingerprint")

    def _reports(self) -> DataFrame:
        return self.reports.read_all(self.store.appended.loads())

    def _apply(self, incoming: DataFrame, window_stats: Row, load: int) -> None:
        first_ms, last_ms = (
            lit(timestamp_ms).cast("bigint")
            for timestamp_ms in (window_stats.first_ms, window_stats.last_ms)
        )
        has_invalid_date_bound = (
            utc_date(first_ms).isNull() | utc_date(last_ms).isNull()
        )
        date_filter = (
            col("sample_date").between(utc_date(first_ms), utc_date(last_ms))
            | has_invalid_date_bound
        )
        existing = self.store.read().filter(
            date_filter & col("timestamp_ms").between(first_ms, last_ms)
        )
        candidates = materialize(_classify_upserts(existing, incoming))

        change_counts = [
            count_if(col("change") == change).alias(f"{change}_count")
            for change in CHANGES
        ]
        previous_row_counts = (
            self._reports()
            .groupBy("sample_date")
            .agg(F.max("rows_after").alias("rows_before"))
        )
        report = (
            candidates.unionByName(previous_row_counts, allowMissingColumns=True)
            .groupBy("sample_date")
            .agg(
                *change_counts,
                zeroifnull(F.max("rows_before")).alias("rows_before"),
                count("change").alias("offered"),
            )
            .filter(col("offered") > 0)
            .withColumn("rows_after", col("rows_before") + col("inserted_count"))
            .withColumns(
                {
                    "load_start": timestamp_from_seconds(window_stats.window),
                    "fingerprint": lit(window_stats.fingerprint),
                }
            )
        )
        # Write the report first: it only becomes visible once the load is committed to the store.
        self.reports.write(report, load)
        self.store.write(candidates.filter(col("change") != IGNORED), load)


def _classify_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate incoming samples and classify them against existing rows in one aggregation, avoiding an outer join."""
    key_columns = ["timestamp_ms", "series_key", "metric_name", "sample_date"]
    old, new = col("old"), col("new")
    change = when(old.isNull(), INSERTED).when(new > old, REPLACED).otherwise(IGNORED)
    return (
        existing.select(*key_columns, write_order().alias("old"))
        .unionByName(
            incoming.select(*key_columns, "labels", write_order().alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*key_columns)
        .agg(
            first("labels", ignorenulls=True).alias("labels"),
            F.max(old).alias("old"),
            F.max(new).alias("new"),
        )
        .filter(new.isNotNull())
        .select(*key_columns, "labels", "new.*", change.alias("change"))
    )
