"""Tests for idempotent table writes and failure recovery. The malformed messages are synthetic test data."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spanmill import storage
from spanmill.jobs import request_metrics
from spanmill.jobs.metrics_union import union_metrics
from spanmill.jobs.quarantine_replay import Quarantine, RequestTotals, replay
from spanmill.jobs.sample_delivery import write_downsampled
from spanmill.jobs.sample_upsert import SampleUpsertTable
from spanmill.jobs.span_table import SpanTable
from spanmill.operators.samples import with_series_key
from spanmill.sinks.journal import MergeOnReadTable, sum_by_keys
from spanmill.sinks.sample_store import Precedence, SampleStore
from spanmill.sinks.tables import LoadTable, StateTable
from spanmill.sinks.topics import FolderTopic
from spanmill.sources.archive import write_archive
from tests.builders import (
    SECOND,
    T0_NS,
    timestamp_at,
    create_df,
    json_span,
    message,
    metric_message,
    sample,
    span,
    trace_payload,
)
from tests.support import assert_matches_sql, collect_sorted

DAY = 86_400


@pytest.fixture
def interrupted():
    """Return a helper that runs an action and simulates a crash just before it commits a load."""

    def simulate_crash(*_):
        raise OSError("lost the machine")

    def run_with_crash(action):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="lost the machine"
        ):
            patch.setattr(storage, "touch", simulate_crash)
            action()

    return run_with_crash


def test_loads_are_idempotent_and_visible_only_after_commit(
    spark, tmp_path, interrupted
):
    table = LoadTable(spark, str(tmp_path), "id bigint")
    assert table.read_all().isEmpty()
    table.write(spark.range(2), 0)
    (tmp_path / "_loads" / ".0.crc").touch()
    interrupted(lambda: table.write(spark.range(7), 1))
    assert collect_sorted(table.read_all()) == [(0, 0), (1, 0)]
    for _ in range(2):
        table.write(spark.range(5, 6), 1)
    assert collect_sorted(table.read_all()) == [(0, 0), (1, 0), (5, 1)]
    table.write(spark.range(0), 2)
    assert table.read_latest().isEmpty()
    assert collect_sorted(table.read_latest(before=2)) == [(5,)]
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "load=0"
    ]


def test_state_table_deletes_only_old_snapshots_from_current_run(spark, tmp_path):
    StateTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), 0)
    state = StateTable(spark, str(tmp_path), "id bigint", kept=2)
    for load_id in range(5):
        state.replace(spark.range(load_id, load_id + 1), load_id)
    assert sorted(folder.name for folder in tmp_path.glob("load=*")) == [
        "load=0",
        "load=3",
        "load=4",
    ]
    assert (
        collect_sorted(state.read_latest()),
        collect_sorted(state.read_latest(before=4)),
    ) == ([(4,)], [(3,)])


def test_store_reads_are_consistent_before_during_and_after_compaction(
    spark, tmp_path, interrupted
):
    store = SampleStore(spark, str(tmp_path))

    def read_rows():
        return collect_sorted(
            store.read().select("sample_date", "write_count", "sample_value")
        )

    store.write(
        with_series_key(
            create_df(
                spark, "metric_samples", [sample(0, 1.0, batch_id=2), sample(-DAY, 5.0)]
            )
        ),
        0,
    )
    store.compact()
    old_partition_files = sorted(
        tmp_path.glob("compacted/sample_date=2023-12-31/*/*.parquet")
    )
    store.write(
        with_series_key(
            create_df(
                spark,
                "metric_samples",
                [sample(0, 9.0, batch_id=1), sample(0, 3.0, batch_id=2)],
            )
        ),
        1,
    )
    expected = [(date(2023, 12, 31), 1, 5.0), (date(2024, 1, 1), 3, 3.0)]
    assert read_rows() == expected
    interrupted(store.compact)
    assert read_rows() == expected
    for _ in range(2):
        store.compact()
        assert read_rows() == expected
    assert (
        sorted(tmp_path.glob("compacted/sample_date=2023-12-31/*/*.parquet"))
        == old_partition_files
    )
    assert len(store.read().inputFiles()) == 2


def test_writers_with_same_load_ids_can_share_store(spark, tmp_path):
    first_store, second_store = (
        SampleStore(spark, str(tmp_path), writer) for writer in ("first", "second")
    )
    for store, load_id, value in (
        (first_store, 5, 1.0),
        (second_store, 0, 2.0),
        (second_store, 5, 3.0),
    ):
        store.compact()
        store.write(
            with_series_key(create_df(spark, "metric_samples", [sample(value, value)])),
            load_id,
        )
    assert collect_sorted(first_store.read().select("write_count", "sample_value")) == [
        (1, 1.0),
        (1, 2.0),
        (1, 3.0),
    ]


def test_writer_precedence_resolves_conflicts_across_compactions(spark, tmp_path):
    for writer, precedence, batch_id in (
        ("b", 2, 0),
        ("a", 0, 9),
        ("c", 1, 0),
        ("b", 2, 1),
    ):
        store = SampleStore(spark, str(tmp_path), writer, Precedence(precedence))
        store.append(
            with_series_key(
                create_df(
                    spark,
                    "metric_samples",
                    [sample(0, float(precedence), batch_id=batch_id)],
                )
            )
        )
        store.compact()
    assert collect_sorted(
        store.read().select("writer", "write_count", "replaced.sample_value")
    ) == [("b", 4, 1.0)]


def test_upsert_accepts_late_data_writes_only_changes_and_is_idempotent(
    spark, tmp_path
):
    corrected_sample = sample(0, 2.0, batch_id=1) | {"arrival_ts": timestamp_at(1_200)}
    rows = [
        sample(0, 1.0),
        sample(0, 0.0, None),
        corrected_sample,
        sample(-DAY, 5.0) | {"arrival_ts": timestamp_at(0)},
    ]
    table = SampleUpsertTable(spark, str(tmp_path))
    for batch in (rows[:3], rows, rows):
        table.upsert(create_df(spark, "metric_samples", batch), 1_200)
    assert collect_sorted(
        SampleStore(spark, str(tmp_path)).read().select("sample_value")
    ) == [(2.0,), (5.0,)]
    assert [row[2:] for row in collect_sorted(table.changes())] == [
        (1, 0, 0, 1),
        (0, 0, 1, 1),
        (1, 0, 0, 1),
        (0, 1, 0, 1),
    ]
    assert table.store.appended.read_all().count() == 3
    assert collect_sorted(table.refused().select("reason")) == [("no_name",)]


def test_redelivered_span_moves_to_new_date_partition_after_restart(
    spark, tmp_path, interrupted
):
    original_payload = trace_payload(
        json_span(traceId="t", spanId="s", start_ns=T0_NS - DAY * SECOND),
        json_span(traceId="t"),
    )
    updated_payload = trace_payload(json_span(traceId="t", spanId="s"))
    messages_df = create_df(
        spark,
        "trace_messages",
        [message(0, 0, original_payload), message(1, 1_800, updated_payload)],
    )
    table = SpanTable(spark, str(tmp_path))
    table.merge(messages_df.filter("message_id = 0"), 1_800, compact_after=1)
    interrupted(lambda: table.merge(messages_df, 1_800))
    assert collect_sorted(table.read().select("span_date", "delivery_count")) == [
        (date(2023, 12, 31), 1)
    ]
    for _ in range(2):
        table.merge(messages_df, 1_800)
        assert collect_sorted(table.read().select("span_date", "delivery_count")) == [
            (date(2024, 1, 1), 2)
        ]
        table.compact()
    assert collect_sorted(table.rejects().select("reason", "span_positions")) == [
        ("no_ids", [1])
    ]


def test_span_table_is_independent_of_load_boundaries_and_merge_order(
    spark, odd_rows, odd_dir, tmp_path
):
    messages_df = create_df(spark, "trace_messages", odd_rows["trace_messages"])
    table = SpanTable(spark, str(tmp_path))
    table.merge(messages_df.filter("message_id % 3 = 0"), 1_800)
    table.merge(messages_df.filter("message_id % 2 = 0"), 3_600, compact_after=1)
    table.merge(messages_df, 1_800)
    assert_matches_sql(table.read(), "span_table_merge", odd_dir)


def test_new_exports_append_to_topic_and_reruns_do_not(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for export_id in (1, 2, 1):
        request_metrics.export_traces(
            create_df(spark, "spans", [span(export_id, export_id=export_id)]), topic
        )
    first_row, second_row = collect_sorted(
        topic.source().read(spark).select("message_id", "log_offset")
    )
    assert (first_row[0], second_row[0]) == (1, 2) and first_row[1] < second_row[1]


def test_replay_recovers_each_repairable_request_once(spark, tmp_path, interrupted):
    string_kind_span = json_span("SPAN_KIND_SERVER")
    payloads = [
        trace_payload(json_span(), string_kind_span, json_span("SPAN_KIND_CLIENT")),
        f" {json.dumps([trace_payload(json_span(), string_kind_span)], indent=1)}\n",
        trace_payload(
            string_kind_span,
            json_span("span_kind_server"),
            string_kind_span | {"endTimeUnixNano": "soon"},
        ),
        json.dumps([trace_payload(string_kind_span)] * 2),
        json.dumps([[trace_payload(string_kind_span)]]),
        None,
    ]
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    totals = RequestTotals(spark, f"{tmp_path}/totals")
    totals.load(
        create_df(
            spark,
            "trace_messages",
            [message(i, 0, payload) for i, payload in enumerate(payloads)],
        ),
        quarantine,
        0,
    )
    interrupted(lambda: replay(quarantine, totals))
    for expected in ((1, 0), (5, 4), (5, 4)):
        assert collect_sorted(
            totals.read().select("request_count", "recovered_count")
        ) == [expected]
        replay(quarantine, totals)
    assert collect_sorted(quarantine.unresolved().select("message_id", "reason")) == [
        (2, "bad_kind"),
        (2, "bad_time"),
        *((message_id, "bad_json") for message_id in (3, 4, 5)),
    ]


def test_backfill_overwrites_only_affected_date_partitions(spark, tmp_path):
    def create_archive(name, *payloads):
        messages_df = create_df(
            spark, "trace_messages", [message(0, 0, payload) for payload in payloads]
        )
        write_archive(messages_df, f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    old_payload = trace_payload(json_span(start_ns=T0_NS - DAY * SECOND))
    new_payload = trace_payload(json_span())
    request_metrics.backfill(
        spark,
        create_archive("first", old_payload, new_payload, None),
        f"{tmp_path}/target",
    )
    second_archive = create_archive("second", new_payload, new_payload, "no message")
    for _ in range(2):
        result_df = request_metrics.backfill(
            spark, second_archive, f"{tmp_path}/target"
        )
    counts_df = result_df.filter(result_df.metric_name.endswith("_count")).select(
        "sample_date", "sample_value"
    )
    assert collect_sorted(counts_df) == [
        (date(2023, 12, 31), 1.0),
        (date(2024, 1, 1), 2.0),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/target/quarantine")
    assert collect_sorted(quarantine_df.select("reason", "payload")) == [
        ("bad_json", "no message")
    ]


def test_dashboard_pipeline_can_be_rerun_after_failed_stage(spark, tmp_path):
    spans_df = create_df(
        spark,
        "spans",
        [span(0, 59.9), span(1, 60), span(1, 60), span(2, start_ns=None)],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(request_metrics, "red_samples", lambda *_: 1 / 0)
        request_metrics.spans_to_dashboard(spans_df, str(tmp_path))
    dashboard_df = request_metrics.spans_to_dashboard(spans_df, str(tmp_path))
    assert [
        requests
        for _, requests in collect_sorted(
            dashboard_df.select("window_start", "requests")
        )
    ] == [1, 2]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/quarantine").select("reason")
    ) == [("bad_time",)]


def test_union_rerun_does_not_duplicate_running_totals(spark, tmp_path):
    points = [
        {"timeUnixNano": T0_NS + second * SECOND, "asInt": 2} for second in (0, 15)
    ]
    calls_metric = {
        "name": "calls",
        "sum": {"aggregationTemporality": 1, "isMonotonic": True, "dataPoints": points},
    }
    messages_df = create_df(
        spark,
        "metric_messages",
        [metric_message(0, calls_metric, {"name": "old", "summary": {}})],
    )
    spans_df = create_df(spark, "spans", [span(0, 0), span(1, 15), span(2, 16)])
    for _ in range(2):
        result_df = union_metrics(messages_df, spans_df, str(tmp_path))
    totals_df = result_df.filter("metric_name = 'calls_total'").select(
        "origin", "sample_value"
    )
    assert collect_sorted(totals_df) == [
        ("app", 2),
        ("app", 4),
        ("spans", 1),
        ("spans", 3),
    ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_downsampling_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    write_downsampled(
        create_df(spark, "metric_samples", [sample(-DAY, 1.0), sample(0, 2.0)]),
        str(tmp_path),
        300,
    )
    result_df = write_downsampled(
        create_df(spark, "metric_samples", [sample(0, 3.0), sample(1, 4.0)]),
        str(tmp_path),
        300,
    )
    assert collect_sorted(result_df.select("sample_date", "value_sum")) == [
        (date(2023, 12, 31), 1.0),
        (date(2024, 1, 1), 7.0),
    ]


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    with storage.intermediate_tables(spark):
        file = Path(urlparse(storage.materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(storage.get_shared_folder(spark)).path
        )
    assert not file.exists()


def test_merge_on_read_table_preserves_totals_across_snapshots_and_deletes_old_loads(
    spark, tmp_path
):
    table = MergeOnReadTable(
        LoadTable(spark, str(tmp_path), "id bigint, n int"),
        lambda df: sum_by_keys(df, ["id"], ["n"]),
        2,
    )
    for load_id in range(6):
        table.update(spark.range(load_id % 3, 3).withColumn("n", lit(1)), load_id)
    assert (collect_sorted(table.read()), collect_sorted(table.read(before=5))) == (
        [(0, 2), (1, 4), (2, 6)],
        [(0, 2), (1, 4), (2, 5)],
    )
    assert table.table.loads() == [2, 3, 4, 5]


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    df, _ = storage.checkpoint_with_metric(spark.range(1), count("*"))
    pattern = f"{spark.sparkContext.getCheckpointDir()}/rdd-*"
    existing_paths = set(storage.glob(spark, pattern))
    checkpointer = storage.IterationCheckpointer()
    for _ in range(3):
        df, total = checkpointer.checkpoint(
            df.withColumn("id", col("id") + 1), F.sum("id")
        )
    assert (
        total,
        collect_sorted(df),
        len(set(storage.glob(spark, pattern)) - existing_paths),
    ) == (3, [(3,)], 1)
