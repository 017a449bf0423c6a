from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from spanmill.session import build_session
from spanmill.storage import IterationCheckpointer
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_dir, physical_plan


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # An unusual time zone exposes zone-dependent results. The optimizing JIT is not worth its cost on small inputs.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    session = build_session("spanmill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession,
    odd_rows: dict[str, list[dict]],
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a data directory containing small edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(params=["telemetry", "edge cases"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the small telemetry and edge-case data directories."""
    return (
        data_dir("sf0.01")
        if request.param == "telemetry"
        else request.getfixturevalue("odd_dir")
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def loop_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the final physical plan of each loop iteration, after adaptive query execution."""
    plans: list[str] = []
    original_checkpoint = IterationCheckpointer.checkpoint

    def record_and_checkpoint(checkpointer, df, metric):
        df.collect()
        plans.append(physical_plan(df))
        return original_checkpoint(checkpointer, df, metric)

    monkeypatch.setattr(IterationCheckpointer, "checkpoint", record_and_checkpoint)
    return plans
