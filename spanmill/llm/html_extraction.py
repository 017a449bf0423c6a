"""Extract the main text of web pages by removing each host's template boilerplate."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from spanmill.llm.html_slots import Template, extract_article_blocks
from spanmill.llm.html_templates import infer_templates, build_host_lookup
from spanmill.llm.html_tokens import Page
from spanmill.llm.text import url_host, sanitize_text


def with_hosts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and sanitize ``html`` to produce the input that ``infer_templates`` expects."""
    host = url_host(col("url").cast("string"))
    return pages.select(
        "page_id",
        "url",
        make_valid_utf8(host).alias("host"),
        sanitize_text("html").alias("html"),
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from ``html``, one block per line.

    ``templates`` is the output of ``infer_templates``, which runs on ``pages`` by default. A template removes the
    host's boilerplate and identifies its article region, regardless of how the markup is named. Slots that the page
    itself marks as navigation, adverts or comments are also removed. If a page has no URL, or its host has too few
    pages to infer a template, extraction falls back to the page's own markup and text lengths.

    Null, empty and textless pages produce an empty string. Malformed markup is repaired, and long or deeply nested
    pages are not truncated. Every input row produces one output row, including duplicates and rows with a null id.
    Empty input produces no rows.
    """
    pages_with_hosts = with_hosts(pages)
    lookup = build_host_lookup(
        infer_templates(pages_with_hosts) if templates is None else templates,
        pages_with_hosts,
    )

    @arrow_udf("string")
    def main_text(hosts: pa.Array, classes: pa.Array, documents: pa.Array) -> pa.Array:
        templates_by_host, texts = {}, []
        for host, host_classes, html in zip(
            hosts.to_pylist(), classes, documents, strict=True
        ):
            if host not in templates_by_host:
                templates_by_host[host] = Template(host_classes.as_py() or [])
            texts.append(
                "\n".join(
                    block.text
                    for block in extract_article_blocks(
                        Page(html.as_py()), templates_by_host[host]
                    )
                )
            )
        return pa.array(texts, pa.string())

    joined = lookup.join(pages_with_hosts, "left", spread_by=["page_id", "url"])
    return joined.select(
        "page_id", "url", main_text("host", "classes", "html").alias("text")
    )
