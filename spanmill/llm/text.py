"""Column expressions for text, URLs and literals."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(column_name: str) -> Column:
    """Make a text column safe for Python UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Return zero for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is none."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)
