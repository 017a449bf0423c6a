"""Check that every deterministic query returns the same result as its reference SQL."""

from __future__ import annotations

import pyarrow as pa
import pytest

from spanmill.plans import sql
from spanmill.plans.catalog import discover_queries
from tests.builders import T0_NS, span, write_tables
from tests.support import query_rows, assert_matches_sql, assert_same_rows, data_dir

QUERIES = discover_queries()


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_on_telemetry_tables(spark, name):
    folder = data_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), name, folder)


@pytest.mark.parametrize(
    "name", [name for name in sql.names() if not name.endswith("_stream")]
)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    """Streaming queries are tested against these tables in ``test_stream_restarts``."""
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


def test_wall_clock_samples_sum_to_table_totals(spark, odd_dir):
    statement = """
        -- uses: accepted_spans
        SELECT service_name, status, count(*) AS request_count, sum(duration) / 1e9 AS duration_seconds
        FROM accepted_spans WHERE kind = 2 GROUP BY ALL
    """
    totals_df = QUERIES["red_wall_clock_job"](spark, odd_dir)
    assert totals_df.filter("window_count not between 1 and request_count").isEmpty()
    assert_same_rows(
        totals_df.drop("window_count").toArrow(),
        pa.Table.from_pylist(query_rows(odd_dir, statement)),
    )


@pytest.mark.parametrize(
    "name", ["latency_histogram", "metrics_union_job", "red_connector_reconciliation"]
)
def test_query_handles_spans_with_zero_start_time(spark, tmp_path, name):
    spans = [span(i, start_ns=0, end_ns=T0_NS) for i in range(6)]
    assert (
        QUERIES[name](spark, write_tables(tmp_path, spans=spans, metric_messages=[]))
        .toArrow()
        .num_rows
    )
