"""Write a job's samples to its sinks, withholding out-of-order samples from sinks that reject them."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, xxhash64

from spanmill import schemas
from spanmill.functions.clock import utc_date
from spanmill.operators.samples import is_packed_in_runs, unpack_runs
from spanmill.session import get_shuffle_partitions
from spanmill.sinks.sample_store import SampleSink
from spanmill.sinks.tables import LoadTable
from spanmill.storage import materialize_with_metric

SAMPLES_PER_TASK = 250_000

_WITHHELD = f"metric_name string, labels {schemas.LABELS}, series_key string, timestamp_ms bigint, sample_value double"
_log = logging.getLogger(__name__)


class Delivery:
    """Writes samples to all sinks, and corrections only to sinks that accept them.

    If any sink does not accept corrections, they are saved to the ``withheld`` table and a warning is logged.
    """

    def __init__(
        self, spark: SparkSession, output: str, *sinks: SampleSink | None
    ) -> None:
        self.sinks = [sink for sink in sinks if sink]
        self.takes_corrections = all(sink.takes_corrections for sink in self.sinks)
        self.withheld = LoadTable(spark, f"{output}/withheld", _WITHHELD)

    def send(
        self, samples: DataFrame, corrections: DataFrame | None, load: int
    ) -> None:
        """Deliver in-order ``samples`` and out-of-order ``corrections``. Both must include series keys.

        Samples packed in runs are materialized once for all sinks, and unpacked unless the sink sets ``takes_runs``.
        """
        runs = None
        if is_packed_in_runs(samples):
            runs, sample_count = materialize_with_metric(samples, F.sum(size("points")))
            samples = unpack_runs(_spread(runs, sample_count or 0))
        if corrections is not None and not self.takes_corrections:
            self.withheld.write(corrections, load)
            corrections = self.withheld.read_all([load]).drop("load")
            if count := corrections.count():
                _log.warning(
                    "%d samples of load %d came too late to be sent; see %s",
                    count,
                    load,
                    self.withheld.path,
                )
        all_samples = (
            samples
            if corrections is None
            else samples.unionByName(corrections, allowMissingColumns=True)
        )
        for sink in self.sinks:
            on_time = (
                runs
                if runs is not None and getattr(sink, "takes_runs", False)
                else samples
            )
            sink.write(all_samples if sink.takes_corrections else on_time, load)


def _spread(runs: DataFrame, sample_count: int) -> DataFrame:
    """Partition each date's series evenly and sort by series key, so single-metric reads skip most Parquet pages.

    A small run expands into many samples, so the partition count is based on the sample count, not the packed size.
    """
    num_partitions = max(
        get_shuffle_partitions(runs.sparkSession),
        math.ceil(sample_count / SAMPLES_PER_TASK),
    )
    date = utc_date(col("points")[0]["timestamp_ms"])
    return runs.repartitionByRange(
        num_partitions, date, xxhash64("series_key")
    ).sortWithinPartitions("series_key")
