"""Detect incidents in per-service rate, error and latency time series, and rank their likely root causes.

For each window and signal, every service and call graph edge has an *excess* over its baseline: extra failures,
extra time, or extra or missing requests. An incident is a run of consecutive windows in which a service's excess is
both large and statistically significant. Its blame is propagated along the edges in proportion to how much of the
service's excess each explains: towards callees for errors and latency, towards callers for rate. A service retains
the blame that no edge explains, and services are ranked by retained blame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile,
    row_number,
    sequence,
    signum,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from spanmill.functions.clock import floor_div
from spanmill.functions.spans import clamped_duration_ns, is_failed, service_name
from spanmill.operators.service_graph import (
    CALLEE_KINDS,
    CALLER_KINDS,
    LINK_KEY,
    call_type,
)
from spanmill.operators.spans import deduplicate_spans
from spanmill.storage import IterationCheckpointer, materialize, materialize_with_metric

RATE = "rate"
ERRORS = "errors"
LATENCY = "latency"

_INCIDENT_COLUMNS = [
    "service_name",
    "signal",
    "incident_start",
    "incident_end",
    "severity",
]
_BLAME_KEY = ["holder", "signal", "window"]
_TRAFFIC_COLUMNS = ("visits", "failures", "time_ns", "log_time", "squared_log_time")

# Damping factor: each service retains a fraction of the blame, so propagation converges even with cycles.
_PROPAGATION_FACTOR = 0.95
_NEGLIGIBLE_BLAME = 1e-6

_MIN_LOG_DEVIATION = 0.1
_ANOMALY_SEVERITY_THRESHOLD = 2.5
_MIN_HISTORY_WINDOWS = 4

# 75th percentile of the deviance of a Poisson count.
_UPPER_QUARTILE_DEVIANCE = 1.32


def rank_incident_causes(
    spans: DataFrame,
    window_seconds: int = 300,
    min_severity: float = 4.0,
    min_ratio: float = 1.5,
) -> DataFrame:
    """Return one row per incident and candidate cause, with ``cause_rank``, ``cause_service``, ``hops`` and ``blame``.

    A window is anomalous if its signal deviates from the baseline by a factor of ``min_ratio`` and by a few standard
    deviations. Consecutive anomalous windows form an incident if their pooled severity reaches ``min_severity``
    standard deviations. Blame sums to 1 per incident.
    """
    traffic, last_window = materialize_with_metric(
        _aggregate_traffic(spans, window_seconds), F.max("window")
    )
    fleet_totals = traffic.groupBy("window").agg(F.sum("visits").alias("fleet"))

    def compute_deviations(df: DataFrame, *keys: str) -> DataFrame:
        return materialize(
            _score_deviations(
                _compute_signals(df, keys, fleet_totals, last_window or 0),
                keys,
                min_ratio,
            )
        )

    services = compute_deviations(traffic, "service_name")
    edges = compute_deviations(
        traffic.filter(col("caller") != col("service_name")), "caller", "service_name"
    )
    shares = materialize(_compute_blame_shares(services, edges))
    incidents = _group_incident_windows(services.filter("is_unusual"), window_seconds)
    blame = _spread(incidents.filter(col("severity") >= min_severity), shares)
    rank = row_number().over(
        Window.partitionBy(*_INCIDENT_COLUMNS).orderBy(desc("blame"), "cause_service")
    )
    return (
        blame.groupBy(*_INCIDENT_COLUMNS, col("holder").alias("cause_service"))
        .agg(F.min("hops").alias("hops"), F.round(F.sum("blame"), 9).alias("blame"))
        .select(
            *_INCIDENT_COLUMNS,
            rank.alias("cause_rank"),
            "cause_service",
            "hops",
            "blame",
        )
    )


def _aggregate_traffic(spans: DataFrame, window_seconds: int) -> DataFrame:
    """Sum visit metrics per service, ``caller`` (null if untraced) and arrival window index.

    A visit is the average of one trace's requests or messages in that group. Requests within a trace are not
    independent, and a single trace with thousands of them should not trigger an incident.
    """
    window = floor_div(unix_seconds("arrival_ts"), window_seconds).alias("window")
    deduped = deduplicate_spans(
        spans,
        service_name(),
        "kind",
        window,
        clamped_duration_ns(),
        is_failed().alias("failed"),
    )
    callers = deduped.filter(col("kind").isin(*CALLER_KINDS)).select(
        "trace_id",
        col("span_id").alias("link_id"),
        call_type(),
        col("service_name").alias("caller"),
    )
    log_time = log1p("duration_ns")
    group_keys = ["service_name", "caller", "window"]
    metrics = [
        lit(1),
        col("failed").cast("int"),
        col("duration_ns"),
        log_time,
        log_time * log_time,
    ]
    return (
        deduped.filter(col("kind").isin(*CALLEE_KINDS))
        .select(
            "*", coalesce("parent_span_id", "span_id").alias("link_id"), call_type()
        )
        .join(materialize(callers), LINK_KEY, "left")
        .groupBy("trace_id", *group_keys)
        .agg(
            *(
                avg(value).alias(name)
                for name, value in zip(_TRAFFIC_COLUMNS, metrics, strict=True)
            )
        )
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in _TRAFFIC_COLUMNS))
    )


def _compute_signals(
    traffic: DataFrame, keys: Sequence[str], fleet_totals: DataFrame, last_window: int
) -> DataFrame:
    """Return traffic per key, window and signal, with the observed value (``seen``) and its exposure (``basis``).

    Empty windows after a key's first are zero-filled, so an ongoing outage is detected. The baseline rate scales with
    fleet-wide traffic.
    """
    all_windows = (
        traffic.groupBy(*keys)
        .agg(sequence(F.min("window"), lit(last_window)).alias("windows"))
        .select(*keys, explode("windows").alias("window"))
    )
    signal_columns = {
        RATE: ("visits", "fleet"),
        ERRORS: ("failures", "visits"),
        LATENCY: ("log_time", "visits"),
    }
    signals = [
        struct(
            lit(name).alias("signal"),
            col(observed).alias("seen"),
            col(exposure).alias("basis"),
        )
        for name, (observed, exposure) in signal_columns.items()
    ]
    return (
        traffic.unionByName(all_windows, allowMissingColumns=True)
        .groupBy(*keys, "window")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _TRAFFIC_COLUMNS))
        .join(fleet_totals, "window")
        .select("*", inline(array(*signals)))
    )


def _score_deviations(
    signals: DataFrame, keys: Sequence[str], min_ratio: float
) -> DataFrame:
    """Compute ``excess``, ``severity`` (in standard deviations) and ``is_unusual`` per key, window and signal.

    The baseline is estimated in two passes. The first excludes the empty windows after an established series' last
    visit, so that a long outage does not become the baseline. The second excludes the anomalies found by the first.
    """
    history = Window.partitionBy(*keys, "signal")
    observed = col("seen")
    expected = col("expected")
    visits = col("visits")

    def baseline(metric: str, prior: float = 0) -> Column:
        def baseline_total(column: str) -> Column:
            inlier_total = F.sum(when(~col("is_unusual"), col(column))).over(history)
            return coalesce(inlier_total, F.sum(column).over(history))

        return try_divide(baseline_total(metric) + prior, baseline_total("basis"))

    def by_signal(latency_expr: Column, count_expr: Column) -> Column:
        return when(col("signal") == LATENCY, latency_expr).otherwise(count_expr)

    # A count's severity is the square root of its Poisson deviance. A pseudo-count of 0.5 keeps it finite.
    deviance = 2 * F.abs(
        zeroifnull(observed * log(try_divide(observed, expected)))
        - (observed - expected)
    )
    # Requests are bursty, so the rate deviance is scaled by the overdispersion of its own series.
    p75_deviance = percentile(when(~col("has_ceased"), deviance), 0.75).over(history)
    dispersion = when(col("signal") == RATE, p75_deviance / _UPPER_QUARTILE_DEVIANCE)
    slowdown = try_divide(observed - expected, visits)
    effect = by_signal(slowdown, log1p(observed) - log1p(expected))
    severity = sqrt(
        by_signal(
            slowdown**2 * visits / col("variance"),
            deviance / greatest(dispersion, lit(1)),
        )
    )
    is_large = when(col("signal") == RATE, F.abs(effect)).otherwise(effect) >= math.log(
        min_ratio
    )
    baselines = {
        "expected": col("basis")
        * by_signal(baseline("seen"), baseline("seen", prior=0.5)),
        "expected_ns": visits * baseline("time_ns"),
        "variance": greatest(
            baseline("squared_log_time") - baseline("seen") ** 2,
            lit(_MIN_LOG_DEVIATION**2),
        ),
    }
    scores = {
        "severity": severity,
        "is_unusual": coalesce(
            is_large & (severity >= _ANOMALY_SEVERITY_THRESHOLD), lit(False)
        ),
    }

    active_window = when(visits > 0, col("window"))
    is_established = count(active_window).over(history) >= _MIN_HISTORY_WINDOWS
    df = signals.withColumn(
        "has_ceased",
        is_established & (col("window") > F.max(active_window).over(history)),
    )
    df = df.withColumn("is_unusual", col("has_ceased"))
    for _ in range(2):
        df = df.withColumns(baselines).withColumns(scores)
    excess = by_signal(col("time_ns") - col("expected_ns"), observed - expected)
    return df.select(*keys, "window", "signal", excess.alias("excess"), *scores)


def _group_incident_windows(anomalies: DataFrame, window_seconds: int) -> DataFrame:
    """Group consecutive anomalous windows into runs with a pooled severity, and split each run's blame by severity."""
    series_keys = ["service_name", "signal"]
    run_id = col("window") - row_number().over(
        Window.partitionBy(*series_keys).orderBy("window")
    )
    incident = Window.partitionBy(*series_keys, "run")
    windows = anomalies.withColumn("run", run_id).select(
        *series_keys,
        timestamp_seconds(F.min("window").over(incident) * window_seconds).alias(
            "incident_start"
        ),
        timestamp_seconds((F.max("window").over(incident) + 1) * window_seconds).alias(
            "incident_end"
        ),
        F.round(
            F.sum("severity").over(incident) / sqrt(count("*").over(incident)), 6
        ).alias("pooled"),
        "window",
        col("service_name").alias("holder"),
        lit(0).alias("hops"),
        lit(True).alias("is_moving"),
        (col("severity") / F.sum("severity").over(incident)).alias("blame"),
    )
    return windows.withColumnRenamed("pooled", "severity")


def _compute_blame_shares(services: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each ``receiver``'s ``share`` of a ``holder``'s blame. A null receiver marks the retained share."""
    is_upstream = col("signal") == RATE
    explained = col("edge_excess") * signum("excess")
    propagated = (
        edges.select(
            when(is_upstream, col("service_name"))
            .otherwise(col("caller"))
            .alias("holder"),
            when(is_upstream, col("caller"))
            .otherwise(col("service_name"))
            .alias("receiver"),
            "signal",
            "window",
            col("excess").alias("edge_excess"),
        )
        .join(
            services.withColumnRenamed("service_name", "holder").hint("merge"),
            _BLAME_KEY,
        )
        .filter(explained > 0)
        .withColumn(
            "whole",
            greatest(
                F.abs("excess"), F.sum(explained).over(Window.partitionBy(*_BLAME_KEY))
            ),
        )
        .select(
            *_BLAME_KEY,
            "receiver",
            (_PROPAGATION_FACTOR * explained / col("whole")).alias("share"),
        )
    )
    retained = propagated.groupBy(*_BLAME_KEY).agg((1 - F.sum("share")).alias("share"))
    return propagated.unionByName(retained, allowMissingColumns=True)


def _spread(blame: DataFrame, shares: DataFrame) -> DataFrame:
    """Propagate blame by ``shares``, one hop per iteration, until the total left to propagate is negligible.

    ``shares`` grows with the fleet but looks small on disk, so a merge hint avoids a broadcast in every iteration.
    """
    holder = coalesce("receiver", "holder").alias("holder")
    has_receiver = col("receiver").isNotNull()
    checkpointer = IterationCheckpointer()
    residual = math.inf
    while (residual or 0) > _NEGLIGIBLE_BLAME:
        propagated = blame.filter("is_moving").join(
            shares.hint("merge"), _BLAME_KEY, "left"
        )
        blame, residual = checkpointer.checkpoint(
            propagated.unionByName(
                blame.filter("not is_moving"), allowMissingColumns=True
            )
            .groupBy(
                *_INCIDENT_COLUMNS, "window", holder, has_receiver.alias("is_moving")
            )
            .agg(
                F.min(col("hops") + has_receiver.cast("int")).alias("hops"),
                F.sum(col("blame") * coalesce("share", lit(1.0))).alias("blame"),
            ),
            F.sum(when(col("is_moving"), col("blame"))),
        )
    return blame
