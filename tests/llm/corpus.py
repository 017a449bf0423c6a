"""Small tables and synthetic text for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, data_dir, fetch_arrow

TEXT_SCHEMA = "doc_id long, text string"


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = TEXT_SCHEMA,
    clashing: Iterable[str] = (),
) -> DataFrame:
    """Create a DataFrame with up to three partitions, adding the ``clashing`` columns to test name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit("the caller's") for name in clashing})
    )


def read_table_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def assert_matches_statement(
    result_df: DataFrame, statement: str, table: str, scale: str = "sf0.01"
) -> None:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS FROM '{data_dir(scale)}/{table}.parquet'"
    )
    assert_same_rows(result_df.toArrow(), fetch_arrow(connection, statement))


def generate_text(seed: object, n_words: int) -> str:
    """Generate random lowercase words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
