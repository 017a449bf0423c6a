"""The URLs, allowlists and blocklists in these tests are synthetic."""

import random

from pyspark.sql.functions import col

from spanmill.llm import queries, statements
from spanmill.llm.url_filter import (
    BLOCK,
    canonical_url,
    classify_urls,
    build_prefix_rules,
)
from tests.llm.corpus import assert_matches_statement, create_df
from tests.support import data_dir, collect_sorted

URL_SCHEMA = "page_id long, url string"


def test_query_matches_reference_sql(spark):
    assert_matches_statement(
        queries.url_verdicts(spark, data_dir("sf0.1")),
        statements.URL_VERDICTS_SQL,
        "pages",
        "sf0.1",
    )


def test_edge_case_rows(spark):
    long_host = "a." * 20_000 + "com"
    cases = [
        (
            None,
            "https://example.org/es/",
            "example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (1, None, "", "", None, "allow"),
        (2, "", "", "", None, "allow"),
        (3, "example.com/de/", "", "", None, "allow"),
        (
            4,
            "HTTP://É.Example.ORG/en/12?x=/de/#y",
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (5, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (5, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (6, "http://example.org?to=http://b.com/de/", "example.org", "", None, "allow"),
        (7, "://b.com/DE/\n", "b.com", "/DE/\n", None, "allow"),
        (8, "http://telecom/de/", "telecom", "/de/", None, "allow"),
        (9, f"http://{long_host}/de/", long_host, "/de/", "com/de/", "block"),
    ]
    pages = create_df(
        spark,
        [case[:2] for case in cases],
        URL_SCHEMA,
        clashing=["host", "rule", "verdict", "key", "keys", "match"],
    )
    rules = build_prefix_rules(
        spark,
        [
            *queries.URL_RULES,
            (None, "org", "/es"),
            (BLOCK, None, None),
            (BLOCK, "", ""),
        ],
    )
    assert collect_sorted(classify_urls(pages, rules)) == cases


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, no_broadcasts):
    rng = random.Random(3)
    paths = ["", "/", "/a", "/a/b"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            f"h{rng.randrange(900)}.net",
            rng.choice(paths),
        )
        for _ in range(900)
    ]
    host_paths = [
        (rules[0][1], "/a/b") if n % 3 == 0 else (f"h{n}.net", rng.choice(paths))
        for n in range(900)
    ]

    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (rule_host + prefix, verdict)
            for verdict, rule_host, prefix in rules
            if rule_host == host and path.startswith(prefix)
        ]
        expected.append((page_id, *max(matching_rules, default=(None, "block"))))
    pages = create_df(
        spark,
        [(n, f"http://m.{host}{path}") for n, (host, path) in enumerate(host_paths)],
        URL_SCHEMA,
    )
    result = classify_urls(
        pages, build_prefix_rules(spark, rules), default=BLOCK, max_filter_bytes=64
    )
    assert collect_sorted(result.select("page_id", "rule", "verdict")) == expected


def test_blocklist_matches_url_variants_after_canonicalization(spark):
    url_variants = [
        "https://me@WWW.shop.example.:443//item/?utm_source=x&size=2&id=1#top",
        "ftp://shop.example/item?id=1&size=2",
    ]
    pages = create_df(
        spark,
        enumerate([*url_variants, "http://shop.example/item?id=2", None]),
        URL_SCHEMA,
    )
    blocklist = create_df(
        spark,
        [(BLOCK, "http://shop.example/item/?size=2&id=1"), (BLOCK, None)],
        "verdict string, url string",
    )
    assert (
        pages.select(canonical_url(col("url"))).first()[0]
        == "shop.example/item?id=1&size=2"
    )
    result = classify_urls(
        pages, build_prefix_rules(spark, [("allow", "shop.example", None)]), blocklist
    )
    assert [row[-1] for row in collect_sorted(result)] == [
        "block",
        "block",
        "allow",
        "allow",
    ]


def test_empty_inputs(spark):
    assert (
        classify_urls(
            create_df(spark, [], URL_SCHEMA),
            build_prefix_rules(spark, queries.URL_RULES),
        ).collect()
        == []
    )
    assert (
        classify_urls(
            create_df(spark, [(1, "http://a.org/")], URL_SCHEMA),
            build_prefix_rules(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )
