"""Tests for the ML models: held-out accuracy, invariants and edge cases."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest

from spanmill.models.templates import PLACEHOLDER
from spanmill.plans import learning
from tests.builders import (
    MS,
    attributes,
    exception_event,
    naive_timestamp_at,
    span,
    write_tables,
)
from tests.support import query_rows, data_dir, records, collect_sorted

HOUR = 3_600


def assign_unique_ids(rows):
    """Return the spans with unique record and span IDs."""
    return [row | {"record_id": i, "span_id": f"s{i}"} for i, row in enumerate(rows)]


def test_forecast_outperforms_training_mean(spark):
    folder = data_dir("sf0.1")
    forecast_pdf = pd.DataFrame(records(learning.request_rate_forecast(spark, folder)))
    statement = """
        -- uses: requests
        SELECT service_name, count(*) FILTER (arrival_ts < '2024-01-02 00:30') AS earlier, count(*) - earlier AS later
        FROM requests WHERE arrival_ts >= '2024-01-01 23:00' AND arrival_ts < '2024-01-02 01:00'
        GROUP BY 1 HAVING earlier > 0 ORDER BY 1
    """
    expected_pdf = pd.DataFrame(query_rows(folder, statement))
    per_service = forecast_pdf.groupby("service_name")
    assert set(per_service.size()) == {6}
    assert list(per_service.actual_count.sum()) == list(expected_pdf.later)
    assert list(per_service.training_mean.max()) == pytest.approx(
        list(expected_pdf.earlier / 18)
    )
    assert (
        abs(forecast_pdf.forecast - forecast_pdf.actual_count).sum()
        < abs(forecast_pdf.training_mean - forecast_pdf.actual_count).sum()
    )


def test_forecast_ignores_held_out_rows_and_is_non_negative(spark, tmp_path):
    declining_traffic = [span(arrival=0, service_name=None)] * 40 + [
        span(arrival=2_000),
        span(arrival=-1, service_name="old"),
    ]
    before = collect_sorted(
        learning.request_rate_forecast(
            spark, write_tables(tmp_path, spans=declining_traffic)
        )
    )
    held_out = [span(arrival=5_400)] * 9 + [span(arrival=5_400, service_name="new")]
    after = collect_sorted(
        learning.request_rate_forecast(spark, write_tables(tmp_path, spans=held_out))
    )
    assert [row[:-1] for row in after] == [row[:-1] for row in before]
    assert {row[0] for row in after} == {"UNKNOWN", "cart"} and all(
        row[2] >= 0 for row in after
    )
    assert sum(row[-1] for row in after) == 9


def test_failure_model_ranks_held_out_failures_higher(spark):
    scored_pdf = pd.DataFrame(
        records(learning.request_failure_model(spark, data_dir("sf0.1")))
    )
    failure_count = scored_pdf.failed.sum()
    success_count = (~scored_pdf.failed).sum()
    roc_auc = (
        scored_pdf.failure_chance.rank()[scored_pdf.failed].mean()
        - (failure_count + 1) / 2
    ) / success_count
    assert roc_auc >= 0.62


def test_failure_model_scores_unseen_inputs_without_label_leakage(spark, tmp_path):
    training = [span(service_name="flaky", status_code=2)] * 30 + [span()] * 30
    size_attributes = [
        attributes(("http.request.body.size", size))
        for size in (0, -1, "large", 2**63 - 1)
    ]
    held_out = [span(arrival=HOUR, status_code=code) for code in (0, 2, 2)]
    held_out += [span(arrival=HOUR, service_name="flaky")]
    held_out += [
        span(arrival=HOUR, service_name=None, attributes=attrs)
        for attrs in size_attributes
    ]
    probabilities = defaultdict(set)
    for row in records(
        learning.request_failure_model(
            spark, write_tables(tmp_path, spans=assign_unique_ids(training + held_out))
        )
    ):
        probabilities[row["service_name"]].add(row["failure_chance"])
    (healthy_prob,), (flaky_prob,) = probabilities["cart"], probabilities["flaky"]
    assert (
        0
        < healthy_prob
        < min(probabilities["UNKNOWN"])
        <= max(probabilities["UNKNOWN"])
        < flaky_prob
        < 1
    )


def test_failure_model_deduplicates_spans_before_filtering_by_kind(spark, tmp_path):
    duplicates = [("client", 3), ("client", 2), ("server", 2), ("server", 3)]
    rows = [
        span(i, HOUR, span_id=span_id, kind=kind)
        for i, (span_id, kind) in enumerate(duplicates)
    ]
    scored_df = learning.request_failure_model(
        spark, write_tables(tmp_path, spans=[span(9), *rows])
    )
    assert collect_sorted(scored_df.select("span_id")) == [("server",)]


def test_predicts_routes_for_held_out_paths(spark):
    folder = data_dir("sf0.1")
    predicted = {
        row[:2]: row[3]
        for row in collect_sorted(learning.route_learning(spark, folder))
    }
    statement = """
        -- uses: span_rows
        SELECT service_name, arrival_ts < '2024-01-02' AS trains,
            [a.value.string_value FOR a IN attributes IF a.key = 'url.path'][1] AS path,
            [a.value.string_value FOR a IN attributes IF a.key = 'http.route'][1] AS route
        FROM span_rows WHERE kind = 2 AND path IS NOT NULL AND route IS NOT NULL
    """
    rows = query_rows(folder, statement)
    known_routes = {
        (row["service_name"], row["route"]) for row in rows if row["trains"]
    }
    eval_rows = [
        row
        for row in rows
        if not row["trains"] and (row["service_name"], row["route"]) in known_routes
    ]
    assert (
        np.mean(
            [
                predicted[row["service_name"], row["path"]] == row["route"]
                for row in eval_rows
            ]
        )
        >= 0.95
    )
    for (service, _), route in predicted.items():
        assert (
            (service, route) in known_routes
            if service in dict(known_routes)
            else route is None
        )


def test_route_matching_prefers_static_segments_and_falls_back_to_known_route(
    spark, tmp_path
):
    def make_request_span(arrival, path, route=None, service="cart"):
        return span(
            0,
            arrival,
            service_name=service,
            attributes=attributes(("url.path", path), ("http.route", route)),
        )

    training = [
        make_request_span(0, f"/users/{name}", "/users/{name}")
        for name in ("a", "b", "c")
    ]
    training += [
        make_request_span(0, "/users/me", "/users/me"),
        make_request_span(0, "/orders/7/items", "/orders/{id}/items"),
    ]
    expected = {
        "/users/me?full=1": "/users/me",
        "/users/ü🔥/": "/users/{name}",
        "/orders/x9/items": "/orders/{id}/items",
        "": "/users/{name}",
    }
    held_out = [
        *(make_request_span(HOUR, path, "/misleading") for path in expected),
        make_request_span(HOUR, "/users/me", service=None),
    ]
    assert collect_sorted(
        learning.route_learning(
            spark,
            write_tables(tmp_path, spans=assign_unique_ids(training + held_out * 2)),
        )
    ) == [
        ("UNKNOWN", "/users/me", 2, None),
        *sorted(("cart", path, 2, route) for path, route in expected.items()),
    ]


def brute_force_templates(messages):
    def tokenize_and_mask(text):
        return tuple(
            PLACEHOLDER if re.search("[0-9]", token) else token
            for token in text.split(" ")
        )

    def get_context(exception_type, tokens, position):
        return exception_type, tokens[:position], tokens[position + 1 :]

    variants = defaultdict(set)
    for exception_type, tokens in {
        (exception_type, tokenize_and_mask(text)) for exception_type, text in messages
    }:
        for position, token in enumerate(tokens):
            variants[hash(get_context(exception_type, tokens, position))].add(token)

    def build_template(exception_type, tokens):
        variable_mask = [
            len(variants[hash(get_context(exception_type, tokens, position))]) >= 20
            for position in range(len(tokens))
        ]
        return " ".join(
            PLACEHOLDER if is_variable else token
            for token, is_variable in zip(tokens, variable_mask, strict=True)
        )

    return [
        build_template(exception_type, tokenize_and_mask(text))
        for exception_type, text in messages
    ]


def test_templates_match_brute_force_reference(spark, folder):
    rows = collect_sorted(learning.exception_templates(spark, folder))
    assert rows and [row[3] for row in rows] == brute_force_templates(
        [row[:2] for row in rows]
    )


def test_token_becomes_placeholder_at_twenty_variants(spark, tmp_path):
    def make_events(exception_type, count):
        return [
            exception_event(exception_type, f"no  {name} in row {ord(name)} ")
            for name in string.ascii_letters[:count]
        ]

    rows = [
        span(
            span_events=[
                *make_events("Many", 20),
                *make_events("Few", 19),
                exception_event(None, ""),
                None,
            ]
        )
    ]
    templates_df = learning.exception_templates(
        spark, write_tables(tmp_path, spans=rows)
    )
    assert collect_sorted(
        templates_df.select("exception_type", "template").distinct()
    ) == [
        ("", ""),
        *(("Few", f"no  {name} in row <*> ") for name in string.ascii_letters[:19]),
        ("Many", "no  <*> in row <*> "),
    ]


def test_k_means_converges_to_compact_clusters(spark):
    folder = data_dir("sf0.01")
    statement = """
        -- uses: timed_spans
        SELECT list(bucket_index) AS buckets FROM timed_spans
        GROUP BY service_name, span_name, span_kind HAVING count(*) >= 5 ORDER BY service_name, span_name, span_kind
    """
    counts = np.array(
        [
            np.bincount(row["buckets"], minlength=8)
            for row in query_rows(folder, statement)
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    rows = collect_sorted(learning.latency_profile_clusters(spark, folder))
    span_counts, cluster_ids, distances = map(
        np.array, list(zip(*rows, strict=True))[3:]
    )

    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(span_counts) == list(counts.sum(axis=1))
    assert distances == pytest.approx(
        centroid_distances[range(len(rows)), cluster_ids], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)
    assert (distances**2).sum() <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert rows == collect_sorted(learning.latency_profile_clusters(spark, folder))


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    rows = [
        span(duration_ns=duration, span_name=name)
        for name, duration in {"a": -1, "b": 0, "c": MS}.items()
    ] * 5
    clusters_df = learning.latency_profile_clusters(
        spark, write_tables(tmp_path, spans=[*rows, span(span_name="rare")])
    )
    assert collect_sorted(
        clusters_df.select("span_name", "cluster_id", "distance")
    ) == [("a", 1, 0), ("b", 1, 0), ("c", 0, 0)]


def make_incident_spans():
    """Build spans where front calls search and shop, shop calls ledger, and cart has heavy independent traffic.

    Three incidents are injected: ledger is slow in one window, search fails in another, and front has no traffic for
    two. One very large trace and a few duplicate or malformed rows should not be detected as incidents.
    """
    rng, rows = Random(5), []

    def simulate_request(trace_id, arrival, service, parent_span_id):
        window = arrival // 300
        span_id = f"{service}-server"
        duration = int(rng.uniform(1, 2) * MS) * (
            50 if (service, window) == ("ledger", 8) else 1
        )
        status = 2 if (service, window) == ("search", 15) else 0
        common_fields = {
            "arrival": arrival,
            "trace_id": trace_id,
            "service_name": service,
        }
        for callee in {"front": ["search", "shop"], "shop": ["ledger"]}.get(
            service, []
        ):
            callee_duration, callee_status = simulate_request(
                trace_id, arrival, callee, f"{callee}-client"
            )
            rows.append(
                span(
                    len(rows),
                    kind=3,
                    span_id=f"{callee}-client",
                    parent_span_id=span_id,
                    **common_fields,
                )
            )
            duration = duration + callee_duration
            status = max(status, callee_status)
        ids = {"span_id": span_id, "parent_span_id": parent_span_id}
        rows.append(
            span(
                len(rows),
                duration_ns=duration,
                status_code=status,
                **ids,
                **common_fields,
            )
        )
        return duration, status

    for arrival in {*range(0, 2 * HOUR, 10)} - {*range(20 * 300, 22 * 300)}:
        simulate_request(f"t{arrival}", arrival, "front", None)
    rows += [
        span(len(rows) + second, second, trace_id=f"u{second}")
        for second in range(2 * HOUR)
    ]
    rows += [
        span(len(rows) + i, 900, trace_id="huge", service_name="search")
        for i in range(500)
    ]
    return [
        *rows,
        *rows[:50],
        span(len(rows), end_ns=None),
        span(len(rows) + 1, duration_ns=-1, service_name=None),
    ]


def test_detects_injected_incidents_and_ranks_root_cause_first(spark, tmp_path):
    ranked_df = learning.incident_cause_ranking(
        spark, write_tables(tmp_path, spans=make_incident_spans())
    )
    incident_keys = ["service_name", "signal", "incident_start"]
    latency_start = naive_timestamp_at(8 * 300)
    errors_start = naive_timestamp_at(15 * 300)
    outage_start = naive_timestamp_at(20 * 300)
    assert collect_sorted(
        ranked_df.where("cause_rank = 1").select(
            *incident_keys, "cause_service", "hops"
        )
    ) == [
        ("front", "errors", errors_start, "search", 1),
        ("front", "latency", latency_start, "ledger", 2),
        ("front", "rate", outage_start, "front", 0),
        ("ledger", "latency", latency_start, "ledger", 0),
        ("ledger", "rate", outage_start, "front", 2),
        ("search", "errors", errors_start, "search", 0),
        ("search", "rate", outage_start, "front", 1),
        ("shop", "latency", latency_start, "ledger", 1),
        ("shop", "rate", outage_start, "front", 1),
    ]
    assert [
        row[-1]
        for row in collect_sorted(ranked_df.groupBy(*incident_keys).sum("blame"))
    ] == pytest.approx([1] * 9)


def test_blame_propagation_iterations_do_not_broadcast(spark, tmp_path, loop_plans):
    learning.incident_cause_ranking(
        spark, write_tables(tmp_path, spans=make_incident_spans())
    )
    assert len(loop_plans) >= 3 and not any("Broadcast" in plan for plan in loop_plans)


def test_root_cause_ranking_handles_wide_fan_out_queue_and_ongoing_outage(
    spark, tmp_path
):
    rng, rows = Random(6), []

    def add_call_spans(
        trace_id, arrival, caller, callee, duration_ns, kinds=(3, 2), **fields
    ):
        common_fields = {"arrival": arrival, "trace_id": trace_id}
        rows.append(
            span(len(rows), kind=kinds[0], service_name=caller, **common_fields)
        )
        fields |= {
            "kind": kinds[1],
            "service_name": callee,
            "parent_span_id": rows[-1]["span_id"],
        }
        rows.append(span(len(rows), duration_ns=duration_ns, **fields, **common_fields))

    for arrival in range(0, HOUR, 20):
        window, trace_id = arrival // 300, f"t{arrival}"
        db_duration_ns = int(rng.uniform(1, 2) * MS) * (50 if window == 3 else 1)
        for i in range(60):
            add_call_spans(trace_id, arrival, "front", f"middle{i}", db_duration_ns)
            add_call_spans(trace_id, arrival, f"middle{i}", "db", db_duration_ns)
        add_call_spans(
            trace_id,
            arrival,
            "front",
            "mailer",
            MS,
            kinds=(4, 5),
            status_code=2 * (window == 6),
        )
        rows.append(
            span(
                len(rows),
                arrival,
                60 * db_duration_ns,
                trace_id=trace_id,
                service_name="front",
                status_code=2 * (window == 6),
            )
        )
    rows += [
        span(len(rows) + n, n, trace_id=f"u{n}", service_name="lost")
        for n in range(0, 8 * 300, 5)
    ]

    ranked_df = learning.incident_cause_ranking(
        spark, write_tables(tmp_path, spans=rows)
    )
    top_causes_df = ranked_df.where(
        "cause_rank = 1 and service_name in ('front', 'lost')"
    )
    assert collect_sorted(
        top_causes_df.select("service_name", "signal", "incident_end", "cause_service")
    ) == [
        ("front", "errors", naive_timestamp_at(7 * 300), "mailer"),
        ("front", "latency", naive_timestamp_at(4 * 300), "db"),
        ("lost", "rate", naive_timestamp_at(HOUR), "lost"),
    ]
