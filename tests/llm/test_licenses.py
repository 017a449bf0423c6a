"""The license notices in this file are synthetic test data and do not grant any license."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spanmill.llm import queries
from spanmill.llm.license_catalog import (
    COPYLEFT,
    LIMITED_USE,
    PERMISSIVE,
    RESTRICTIONS,
    UNKNOWN,
    WEAK_COPYLEFT,
)
from spanmill.llm.license_expressions import parse_expression
from spanmill.llm.licenses import MALFORMED, scan_licenses
from tests.llm.corpus import create_df, read_table_rows
from tests.support import data_dir, records, collect_sorted

BASE_LABELS = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def reference_report(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for phrase, label in BASE_LABELS.items()
        for start in range(len(words))
        if tuple(words[start : start + len(phrase)]) == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_query_matches_brute_force(spark, tmp_path):
    edge_cases = [
        None,
        "",
        "CC_BY cc\0by-cc BY",
        "écc by acc by cc bye",
        "Lesser GENERAL\npublic, license  all rights reserved",
    ]
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows("documents")
    ] + list(enumerate(edge_cases, -10))
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_sorted(queries.license_report(spark, str(tmp_path)))
    assert [row[:6] for row in report] == sorted(reference_report(*row) for row in rows)
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) and 0 <= row[7] <= 1
        for row in report
    )


def test_stored_notices_get_expected_labels(spark):
    report = records(queries.license_report(spark, data_dir("sf0.01")))
    assert {row["labels"] for row in report} >= {
        "",
        "apache",
        "mit",
        "gpl",
        "reserved",
        "cc-by,cc-by-nc",
    }


@pytest.mark.parametrize(
    ("text", "labels", "restriction"),
    [
        (
            "MIT OR GPL-3.0-only AND CC-BY-NC-4.0",
            ["cc-by-nc", "gpl", "mit"],
            PERMISSIVE,
        ),
        (
            "(MIT or GPL-3.0-only) and CC-BY-NC-4.0",
            ["cc-by-nc", "gpl", "mit"],
            LIMITED_USE,
        ),
        (
            "MIT AND GPL-2.0+ WITH Classpath-exception-2.0 */",
            ["gpl", "mit"],
            WEAK_COPYLEFT,
        ),
        ("GPL-2.0 WITH Other-exception\nOR MIT", ["gpl"], COPYLEFT),
        ("LicenseRef-Own) and so on", ["licenseref-own"], UNKNOWN),
        ("(" * 5_000 + "MIT" + ")" * 5_000, ["mit"], PERMISSIVE),
    ],
    ids=range(6),
)
def test_parses_valid_expressions(text, labels, restriction):
    assert parse_expression(text, 0)[:2] == (labels, restriction)


@pytest.mark.parametrize(
    "text", ["", "MIT OR", "(MIT", "()", "AND MIT", "MIT OR OR ISC", "(MIT ISC)"]
)
def test_rejects_malformed_expressions(text):
    assert parse_expression(text, 0) is None


@given(
    st.lists(st.lists(st.sampled_from(sorted(RESTRICTIONS)), min_size=1), min_size=1)
)
def test_precedence_and_parentheses_match_normal_forms(terms):
    values = [[RESTRICTIONS[name] for name in term] for term in terms]
    assert parse_expression(
        " OR ".join(map(" AND ".join, terms)), 0
    ).restriction == min(map(max, values))
    parenthesized = " AND ".join(f"({' OR '.join(term)})" for term in terms)
    assert parse_expression(parenthesized, 0).restriction == max(map(min, values))


def test_longest_match_takes_precedence(spark):
    text = "é😀 // SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT\nGNU Lesser General Public License"
    (row,) = records(scan_licenses(create_df(spark, [(1, text)])))
    decisive = [
        text[finding["start"] : finding["end"]]
        for finding in row["findings"]
        if finding["decisive"]
    ]
    assert decisive == [
        "SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT",
        "Lesser General Public License",
    ]
    assert (row["labels"], row["score"]) == (
        ["cc-by", "cc-by-nc", "gpl", "lgpl", "mit"],
        WEAK_COPYLEFT,
    )


def test_edge_case_rows(spark):
    rows = [
        (None, "cc0"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "spdx license identifier"),
        (4, "a b MIT license " * 50_000),
    ]
    result = scan_licenses(
        create_df(
            spark, rows, clashing=["scan", "findings", "labels", "score", "n_words"]
        )
    )
    assert collect_sorted(
        result.selectExpr("doc_id", "n_words", "size(findings)", "labels", "score")
    ) == [
        (None, 1, 1, ["cc0"], 0.0),
        (1, 0, 0, [], 0.0),
        (2, 0, 0, [], 0.0),
        (2, 0, 0, [], 0.0),
        (3, 3, 1, [MALFORMED], UNKNOWN),
        (4, 200_000, 50_000, ["mit"], PERMISSIVE),
    ]


def test_empty_input(spark):
    assert scan_licenses(create_df(spark, [])).collect() == []
