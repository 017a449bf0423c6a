from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spanmill.operators.lookups import BROADCAST_LIMIT_KEY


@pytest.fixture
def no_broadcasts(spark: SparkSession, settings) -> Iterator[None]:
    """Disable broadcast joins for all lookups."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.conf.set(BROADCAST_LIMIT_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_KEY)
