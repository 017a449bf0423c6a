"""Forecast request volume from seasonality and trend.

Most services have too little traffic to estimate either reliably, so the trend is fitted fleet-wide, and each
service's seasonality is shrunk towards the fleet's. The more requests a service has, the weaker the shrinkage.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from spanmill.functions.clock import floor_div
from spanmill.operators.spans import requests
from spanmill.storage import materialize_with_metric

# Number of training requests at which a service's own seasonality and the fleet's are weighted equally.
_FLEET_WEIGHT = 5_000


def forecast_requests(
    spans: DataFrame,
    start: datetime,
    window_seconds: int,
    season_windows: int,
    training_seasons: int,
) -> DataFrame:
    """Train on the seasons beginning at ``start`` and forecast each window of the next season per service.

    Each ``forecast`` comes with the service's ``training_mean`` and the held-out ``actual_count``.
    """
    n_train = season_windows * training_seasons
    start_second = int(start.timestamp())
    end = timestamp_seconds(
        lit(start_second + (n_train + season_windows) * window_seconds)
    )
    window = floor_div(unix_seconds("arrival_ts") - start_second, window_seconds)
    counts = col("counts")
    series, fleet_counts = materialize_with_metric(
        requests(spans)
        .filter((col("arrival_ts") >= lit(start)) & (col("arrival_ts") < end))
        .groupBy("service_name")
        .agg(
            array(
                *(
                    count_if(window == index)
                    for index in range(n_train + season_windows)
                )
            ).alias("counts")
        ),
        array(*(zeroifnull(F.sum(counts[index])) for index in range(n_train))),
    )
    growth, seasonality = _fit_fleet_model(
        np.reshape(fleet_counts, (training_seasons, season_windows))
    )

    total = col("total")
    forecasts = []
    for phase in range(season_windows):
        phase_total = sum(
            counts[index] for index in range(phase, n_train, season_windows)
        )
        share = (phase_total + _FLEET_WEIGHT * seasonality[phase]) / (
            total + _FLEET_WEIGHT
        )
        forecasts.append(
            struct(
                timestamp_seconds(
                    lit(start_second + (n_train + phase) * window_seconds)
                ).alias("window_start"),
                (total / training_seasons * growth * share).alias("forecast"),
                (total / n_train).alias("training_mean"),
                counts[n_train + phase].alias("actual_count"),
            )
        )
    return (
        series.withColumn("total", sum(counts[index] for index in range(n_train)))
        .filter(total > 0)
        .select("service_name", inline(array(*forecasts)))
    )


def _fit_fleet_model(counts: np.ndarray) -> tuple[float, list[float]]:
    """Fit trend and seasonality to a season-by-phase count matrix.

    Returns the next season's volume relative to the mean season, and each phase's share of the volume.
    """
    volumes = counts.sum(axis=1)
    seasonality = (counts.sum(axis=0) / max(volumes.sum(), 1)).tolist()
    if len(volumes) < 2 or not volumes.any():
        return 1.0, seasonality
    trend = np.polynomial.Polynomial.fit(range(len(volumes)), volumes, 1)
    return max(float(trend(len(volumes)) / volumes.mean()), 0.0), seasonality
