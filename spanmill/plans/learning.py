"""Queries that train models on spans. Evaluated models are trained only on rows before ``cutoff``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spanmill.models import (
    failure_chance,
    forecast,
    incidents,
    latency_baselines,
    profile_clusters,
    routes,
    templates,
)
from spanmill.sinks.tables import create_table
from spanmill.sources.tables import SPANS
from spanmill.storage import materialize, new_work_path

TRAINING_START = datetime(2024, 1, 1, 23, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 1, 2, tzinfo=UTC)


def latency_anomalies(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit and store a latency baseline per operation, then return abnormally slow requests in the test set."""
    train_df, test_df = _split_at_cutoff(SPANS.read(spark, data_dir), cutoff)
    baselines = create_table(
        latency_baselines.learn_baselines(train_df),
        new_work_path(spark, "latency-baselines"),
    )
    return latency_baselines.find_anomalies(test_df, baselines)


def request_rate_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_START
) -> DataFrame:
    """Train on three 30-minute seasons and forecast each service's 5-minute request counts for the next season."""
    spans = SPANS.read(spark, data_dir)
    return forecast.forecast_requests(
        spans, start, window_seconds=300, season_windows=6, training_seasons=3
    )


def request_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and store a request failure model, then score the test set with the stored model."""
    train_df, test_df = _split_at_cutoff(
        materialize(failure_chance.build_request_features(SPANS.read(spark, data_dir))),
        cutoff,
    )
    model = create_table(
        failure_chance.train(train_df), new_work_path(spark, "failure-model"), "feature"
    )
    return failure_chance.score(test_df, model).select(
        "trace_id", "span_id", "service_name", "failed", "failure_chance"
    )


def route_learning(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Learn and store rules that map paths to reported routes, then predict the route of each test set path."""
    train_df, test_df = _split_at_cutoff(
        routes.get_requests_with_path(SPANS.read(spark, data_dir)), cutoff
    )
    return routes.predict_routes(
        test_df,
        create_table(routes.learn_rules(train_df), new_work_path(spark, "route-rules")),
    )


def exception_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exception message with its learned template."""
    return templates.learn_templates(SPANS.read(spark, data_dir))


def latency_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operations into six clusters by latency profile and store the centroids."""
    profiles = materialize(
        profile_clusters.build_latency_profiles(
            SPANS.read(spark, data_dir), min_spans=5
        )
    )
    centroids = profile_clusters.fit_centres(profiles, clusters=6)
    create_table(
        profile_clusters.build_centre_table(spark, centroids),
        new_work_path(spark, "profile-centres"),
    )
    return profile_clusters.assign_clusters(profiles, centroids).drop("profile")


def incident_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rate, error and latency incidents per service and rank the likely root-cause services."""
    return incidents.rank_incident_causes(SPANS.read(spark, data_dir))


def _split_at_cutoff(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("arrival_ts") < lit(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
