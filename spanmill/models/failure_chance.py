"""Predict a request's failure probability from the features available when it starts.

The model is naive Bayes over a hierarchy of features. The failure rate of each feature value is shrunk towards
its parent's rate (e.g. operation towards route) and contributes the difference of their log-odds. Unseen values
contribute nothing. Training is a single pass of integer counts, so it is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    inline,
    lit,
    log,
    log10,
    log1p,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spanmill.functions.attributes import attribute_text
from spanmill.functions.spans import SERVER, VERSION_KEY, is_failed, service_name
from spanmill.operators.spans import deduplicate_spans

_FLEET = "fleet"

# Maps each feature to (parent, input columns). Parents must precede their children.
_FEATURES = {
    "service": (_FLEET, ("service_name",)),
    "route": ("service", ("service_name", "route")),
    "operation": ("route", ("service_name", "span_name", "method")),
    "release": ("service", ("service_name", "version")),
    "zone": (_FLEET, ("zone",)),
    "body": (_FLEET, ("body_size_class",)),
}

# Weight of the parent's rate as a prior, in pseudo-counts of requests.
_PRIOR_REQUESTS = 60
_MIN_PROBABILITY = 1e-9


def build_request_features(spans: DataFrame) -> DataFrame:
    """Return deduplicated requests with their ids, ``arrival_ts``, feature columns and ``failed`` label."""
    method = coalesce(
        *(
            attribute_text("attributes", key)
            for key in ("http.request.method", "http.method")
        )
    )
    body_size = attribute_text("attributes", "http.request.body.size").try_cast(
        "bigint"
    )
    request = struct(
        "kind",
        "arrival_ts",
        service_name(),
        "span_name",
        method.alias("method"),
        attribute_text("attributes", "http.route").alias("route"),
        attribute_text("resource_attributes", VERSION_KEY).alias("version"),
        attribute_text("resource_attributes", "cloud.availability_zone").alias("zone"),
        floor(log10(body_size)).alias("body_size_class"),
        is_failed().alias("failed"),
    )
    # Deduplicate before filtering, since a span's first copy determines its kind. Non-server rows carry no features.
    deduped = deduplicate_spans(
        spans, when(col("kind") == SERVER, request).alias("request")
    )
    return (
        deduped.filter(col("request").isNotNull())
        .select("*", "request.*")
        .drop("request")
    )


def train(features: DataFrame) -> DataFrame:
    """Train the model by counting ``requests`` and ``failures`` per ``feature`` and hashed ``value``."""
    values = {
        _FLEET: lit(0),
        **{name: _hash_inputs(inputs) for name, (_, inputs) in _FEATURES.items()},
    }
    pairs = [
        struct(lit(name).alias("feature"), value.cast("bigint").alias("value"))
        for name, value in values.items()
    ]
    return (
        features.select(inline(array(*pairs)), "failed")
        .groupBy("feature", "value")
        .agg(count("*").alias("requests"), count_if("failed").alias("failures"))
    )


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``failure_chance``, the predicted failure probability, strictly between 0 and 1."""
    requests, failures = model.filter(col("feature") == _FLEET).select(
        "requests", "failures"
    ).first() or (0, 0)
    scored = features.withColumn(f"{_FLEET}_rate", lit((failures + 1) / (requests + 2)))
    log_odds = _log_odds(_FLEET)
    for name, (parent, inputs) in _FEATURES.items():
        prior = _PRIOR_REQUESTS * col(f"{parent}_rate")
        rate = (zeroifnull("failures") + prior) / (
            zeroifnull("requests") + _PRIOR_REQUESTS
        )
        scored = (
            scored.withColumn("value", _hash_inputs(inputs))
            .join(model.filter(col("feature") == name), "value", "left")
            .withColumn(f"{name}_rate", rate)
            .drop(*model.columns)
        )
        log_odds = log_odds + _log_odds(name) - _log_odds(parent)
    probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-log_odds))
    return scored.select(*features.columns, probability.alias("failure_chance"))


def _hash_inputs(inputs: tuple[str, ...]) -> Column:
    return xxhash64(*inputs)


def _log_odds(feature: str) -> Column:
    rate = col(f"{feature}_rate")
    return log(rate) - log1p(-rate)
