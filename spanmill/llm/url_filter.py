"""Filter URLs against an allowlist and blocklist that may be far too large to broadcast.

Each URL is expanded into a few lookup keys. A blocked Bloom filter built from the rules eliminates most URLs without a
shuffle. Only the remaining candidates go through an exact hash join, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    least,
    left,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from spanmill.llm.bloom import BlockedBloomFilter
from spanmill.llm.text import ascii_lower, url_host, url_path
from spanmill.operators.lookups import Lookup
from spanmill.storage import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"

# Tracking query parameters, which identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"
# This character never occurs in a host or path, so exact-match keys cannot collide with prefix keys.
_EXACT_MATCH_MARKER = "#"


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form.

    Strips the scheme, user info, default port, leading ``www.``, trailing dot or slash, fragment and tracking
    parameters. Lowercases the host and sorts the remaining query parameters. Returns an empty string if the URL is
    null or has no ``://``.
    """
    host = regexp_replace(
        substring_index(url_host(url), "@", -1), r"^www\.|\.?(:80|:443)?\z", ""
    )
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\??([^#]*)", 1)
    parameters = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    return concat_ws(
        "?",
        concat(host, path),
        nullif(array_join(sort_array(parameters), "&"), lit("")),
    )


def build_prefix_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    columns = ("verdict", "host", "path")
    rows = [dict(zip(columns, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema([(name, pa.string()) for name in columns]))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    exact_rules: DataFrame | None = None,
    *,
    default: str = ALLOW,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id``, adding ``host``, ``path``, the matched ``rule`` and the ``verdict``.

    A row of ``rules`` (``verdict``, ``host``, ``path``) matches its host and all subdomains by path prefix, and the
    longest match wins. A row of ``exact_rules`` (``verdict``, ``url``) matches URLs with the same ``canonical_url`` and
    takes precedence over prefix rules. Block rules win ties. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    A URL that is null, empty or has no ``://`` gets an empty host and path and matches no rule. Rules without a host or
    verdict are ignored, and a null path matches every path. Each input row produces one output row, even if it is a
    duplicate or has no id. The rules' domain depths and path lengths bound the number of keys, even for very long URLs.
    """
    stats = struct(count("*"), F.max("n_labels"), collect_set("path_length"))
    index, (n_rules, max_labels, path_lengths) = materialize_with_metric(
        _build_rule_index(rules, exact_rules), stats
    )
    bloom = BlockedBloomFilter.build(index, n_rules, max_bytes=max_filter_bytes)

    url = col("url").cast("string")
    keys = _prefix_keys(col("host"), col("path"), max_labels or 1, sorted(path_lengths))
    if exact_rules is not None:
        keys = array_append(keys, concat(lit(_EXACT_MATCH_MARKER), canonical_url(url)))
    parsed = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    keyed = parsed.withColumn("keys", keys)
    probed = materialize(
        keyed.select(
            *parsed.columns, bloom.possible_hits(col("keys")).alias("suspects")
        )
    )

    unmatched = probed.filter(size("suspects") == 0).drop("suspects")
    resolved = _with_best_match(probed.filter(size("suspects") > 0), index)
    return resolved.unionByName(unmatched, allowMissingColumns=True).select(
        *parsed.columns,
        "match.rule",
        coalesce("match.verdict", lit(default)).alias("verdict"),
    )


def _build_rule_index(rules: DataFrame, exact_rules: DataFrame | None) -> DataFrame:
    """Return one row per ``key``, with a ``match`` struct that sorts by rule precedence."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    entries = rules.filter(host != "").select(
        concat(host, path).alias("rule"),
        "verdict",
        lit(False).alias("is_exact"),
        _label_count(host).alias("n_labels"),
        F.length(path).alias("path_length"),
    )
    if exact_rules is not None:
        exact_entries = exact_rules.filter(url_host(col("url")) != "").select(
            canonical_url(col("url")).alias("rule"),
            "verdict",
            lit(True).alias("is_exact"),
        )
        entries = entries.unionByName(exact_entries, allowMissingColumns=True)
    key = concat(
        when(col("is_exact"), _EXACT_MATCH_MARKER).otherwise(""), "rule"
    ).alias("key")
    is_block = (col("verdict") == BLOCK).alias("blocks")
    match = struct(
        "is_exact", F.length("rule").alias("length"), is_block, "rule", "verdict"
    )
    return (
        entries.dropna(subset="verdict")
        .groupBy(key, "n_labels", "path_length")
        .agg(F.max(match).alias("match"))
    )


def _prefix_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Combine each domain suffix with each path prefix, limited to the depths and lengths used by the rules."""
    depths = sequence(lit(1), least(_label_count(host), lit(max_labels)))
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def keys_at_depth(depth: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -depth)
        return transform(lengths, lambda length: concat(domain, left(path, length)))

    return flatten(transform(depths, keys_at_depth))


def _with_best_match(candidates: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Add each candidate's highest-precedence match, if any. Keys shared by many URLs are looked up only once."""
    page_columns = [name for name in candidates.columns if name != "suspects"]
    exploded = candidates.select(
        *page_columns, posexplode("suspects").alias("place", "key")
    )
    matches = (
        exploded.groupBy("key")
        .count()
        .join(rule_index.select("key", "match").hint("shuffle_hash"), "key")
    )
    lookup = Lookup.store(
        matches, ["key"], uses=col("count"), row_bytes=128 + 2 * octet_length("key")
    )
    return (
        lookup.join(exploded, "left", spread_by=["page_id", "url"])
        .groupBy(*page_columns)
        .agg(F.max("match").alias("match"), count_if(col("place") == 0).alias("n_rows"))
        .select(
            *page_columns, "match", explode(sequence(lit(1), "n_rows")).alias("repeat")
        )
    )


def _label_count(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1
