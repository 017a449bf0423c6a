"""File utilities and intermediate tables on the file system shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by writing to a hidden temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be written.")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the matching paths, fetched from the JVM as one string to avoid a slow Py4J call per path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        if paths
        else []
    )


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each matching path, excluding hidden files such as checksums."""
    basenames = (path.rpartition("/")[2] for path in glob(spark, pattern))
    return [name for name in basenames if not name.startswith(".")]


def delete_path(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a file or directory. Use only for paths created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_path)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that Spark and Python workers resolve it to the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="spanmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/spanmill/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to an intermediate table and read it back, using the ``spark`` session if given.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size statistics. The
    table is deleted when the enclosing ``intermediate_tables`` block exits, or otherwise on application exit.
    """
    spark = spark or rows.sparkSession
    path = new_work_path(spark, "intermediate")
    rows.write.partitionBy(*partition_by).parquet(path)
    scoped_paths = _scoped_tables.get()
    if scoped_paths is None:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, measure: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the table with the ``measure`` aggregate, computed in the same pass."""
    observation = Observation()
    table = materialize(rows.observe(observation, measure.alias("measure")), spark)
    return table, observation.get["measure"]


def checkpoint_with_metric(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Return a reliable checkpoint and its ``measure`` aggregate. Cheaper than an intermediate table in a loop."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    observation = Observation()
    return (
        rows.observe(observation, measure.alias("measure")).checkpoint(),
        observation.get["measure"],
    )


class IterationCheckpointer:
    """Checkpoints each loop iteration and deletes the previous checkpoint, which must no longer be needed."""

    def __init__(self) -> None:
        self._own_checkpoint: str | None = None

    def checkpoint(self, rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
        checkpointed, metric_value = checkpoint_with_metric(rows, measure)
        if self._own_checkpoint:
            delete_path(rows.sparkSession, self._own_checkpoint)
        self._own_checkpoint = (
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed, metric_value


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so they do not accumulate in long-running jobs."""
    scoped_paths: list[str] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            delete_path(spark, path)
