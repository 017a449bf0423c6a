"""Detect license declarations in documents.

A single Aho-Corasick automaton matches all notice phrases and SPDX identifier tags in one pass over a text's words,
regardless of the number of phrases. The text after a tag is evaluated as a license expression. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spanmill.llm.license_catalog import (
    FREE,
    IDENTIFIER_TAG,
    NOTICE_PHRASES,
    UNKNOWN,
    restriction,
)
from spanmill.llm.license_expressions import LicenseExpression, parse_expression
from spanmill.llm.text import sanitize_text

MALFORMED = "malformed-expression"

_SCAN_SCHEMA = """
    struct<n_words: long, findings: array<struct<
        phrase: string, word: long, start: long, end: long, labels: array<string>,
        restriction: double, decisive: boolean
    >>>
"""
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_TAG_SEPARATOR_PATTERN = re.compile(r"""[ \t"']*[:=]?[ \t"']*""")


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``findings``, sorted ``labels`` and a ``score`` from 0 to 1.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. ``phrases`` maps
    word sequences to labels. Each finding has a ``phrase``, the index of its first ``word``, code point offsets,
    ``labels`` and a ``restriction``. It is ``decisive`` unless contained in a longer finding, such as "CC BY" within
    "CC BY-NC". The score is the maximum restriction of the decisive findings, or zero if there are none.

    Null or empty text has no words or findings. Long texts are not truncated. Each input row produces one output row,
    including duplicates and rows with a null id. Empty input produces an empty DataFrame.
    """
    labels_by_phrase = {**phrases, IDENTIFIER_TAG: None}
    scan_type = DataType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(scan_type)

    @arrow_udf(scan_type)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton(labels_by_phrase)
        return pa.array(
            [_scan_text(automaton, text.as_py()) for text in texts], arrow_type
        )

    findings = col("findings")
    max_restriction = array_max(
        F.filter(findings, lambda finding: finding["decisive"])["restriction"]
    )
    return (
        documents.select(
            "doc_id", scan(sanitize_text("text").cast("binary")).alias("scan")
        )
        .select("doc_id", "scan.*")
        .withColumns(
            {
                "labels": distinct_labels(findings),
                "score": coalesce(max_restriction, lit(FREE)),
            }
        )
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels from an array of findings."""
    return sort_array(array_distinct(flatten(findings["labels"])))


def _pad_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so phrases match only whole words. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    labels_by_phrase: Mapping[str, str | None],
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in labels_by_phrase.items():
        if words := phrase.encode().translate(_NORMALIZATION_TABLE).split():
            automaton.add_word(_pad_words(words), (phrase, len(words), label))
    automaton.make_automaton()
    return automaton


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    padded_text = _pad_words(words)
    matches = list(automaton.iter(padded_text))
    findings = (
        list(_locate_matches(matches, padded_text, text.decode())) if matches else []
    )
    findings.sort(key=lambda finding: (finding["start"], -finding["end"]))
    max_end = 0
    for finding in findings:
        finding["decisive"] = finding["end"] > max_end
        max_end = max(max_end, finding["end"])
    return {"n_words": len(words), "findings": findings}


def _locate_matches(
    matches: list[tuple[int, tuple]], padded_text: str, text: str
) -> Iterator[dict]:
    """Convert automaton matches, ordered by end offset, to findings with offsets into the original text."""
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    n_words_seen, prev_match_end = 0, 0
    for match_end, (phrase, n_words, label) in matches:
        n_words_seen = n_words_seen + padded_text.count(" ", prev_match_end, match_end)
        prev_match_end = match_end
        word_index = n_words_seen - n_words
        start = word_spans[word_index][0]
        end = word_spans[n_words_seen - 1][1]
        if label is None:
            expression = parse_expression(
                text, _TAG_SEPARATOR_PATTERN.match(text, end).end()
            ) or LicenseExpression([MALFORMED], UNKNOWN, end)
        else:
            expression = LicenseExpression([label], restriction(label), end)
        yield {
            "phrase": phrase,
            "word": word_index,
            "start": start,
            **expression._asdict(),
        }
