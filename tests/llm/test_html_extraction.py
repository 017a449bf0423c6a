"""All pages in these tests are synthetic, except those read from the stored table."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanmill.llm import queries
from spanmill.llm.html_extraction import extract_main_text, with_hosts
from spanmill.llm.html_slots import Template, extract_article_blocks
from spanmill.llm.html_templates import iter_class_occurrences, infer_templates
from spanmill.llm.html_tokens import Page
from tests.llm.corpus import create_df, generate_text, read_table_rows
from tests.support import data_dir, records, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_without_template(markup: str) -> str:
    return "\n".join(
        block.text for block in extract_article_blocks(Page(markup), Template([]))
    )


def opaque_page(number: int) -> tuple[str, str]:
    """Return HTML with non-semantic class names and its article. Page 0's article is shorter than its boilerplate."""
    title = generate_text(("title", number), 4)
    paragraphs = (
        [generate_text((number, n), 60) for n in range(2 + number % 3)]
        if number
        else ["brief"]
    )
    comments = "".join(
        f'<div class="k"><div class="m">{generate_text((number, n), 2)}</div><p>{generate_text(("said", number, n), 70)}</p></div>'
        for n in range(number % 4 + 2)
    )
    markup = f"""
        <body><div class="a">{generate_text("motto", 200)}</div>
        <div class="b"><h1>{title}</h1><div class="c">Tell your friends about us</div>
        {"".join(f"<p>{paragraph}" for paragraph in paragraphs)}</div>
        <div class="d">{generate_text(("teaser", number), 25)}</div><div class="e">{comments}</div></body>
    """
    return markup, "\n".join([title, *paragraphs])


@pytest.fixture
def opaque_site(spark):
    return create_df(
        spark,
        [(n, f"https://a.example/{n}", opaque_page(n)[0]) for n in range(12)],
        PAGE_SCHEMA,
    )


def test_query_extracts_article_from_each_stored_page(spark):
    expected = []
    for page in read_table_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(queries.page_texts(spark, data_dir("sf0.01"))) == sorted(
        expected
    )


def test_template_extracts_articles_when_markup_heuristics_fail(
    opaque_site, no_broadcasts
):
    assert all(
        extract_without_template(markup) != article
        for markup, article in map(opaque_page, range(12))
    )
    assert [text for _, _, text in collect_sorted(extract_main_text(opaque_site))] == [
        opaque_page(n)[1] for n in range(12)
    ]


def test_templates_have_nested_classes_and_apply_to_unseen_pages(spark, opaque_site):
    templates = infer_templates(with_hosts(opaque_site))
    (root,) = (row for row in records(templates) if row["parent_id"] is None)
    nested = [row for row in records(templates) if row["parent_id"] == root["class_id"]]
    assert not root["repeats"]
    assert sorted((len(row["tokens"]), row["repeats"]) for row in nested) == [
        (2, True),
        (6, True),
    ]

    markup, article = opaque_page(99)
    assert (
        extract_main_text(
            create_df(spark, [(99, "http://A.example/", markup)], PAGE_SCHEMA),
            templates,
        )
        .first()
        .text
        == article
    )


def test_interleaved_or_incomplete_occurrences_have_no_order():
    classes = {
        1: ("outer", 3),
        2: ("outer", 3),
        3: ("outer", 3),
        4: ("inner", 2),
        5: ("inner", 2),
    }
    assert list(iter_class_occurrences([1, 4, 9, 5, 2, 3], classes)) == [
        ("inner", "outer", (4, 5)),
        ("outer", None, (1, 2, 3)),
    ]
    assert [
        order
        for class_id, _, order in iter_class_occurrences([1, 4, 2, 5, 3], classes)
        if class_id == "inner"
    ] == [None, None]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        pytest.param(f"a&#{9:05000};", "a\ufffd", id="endless reference"),
        ("no markup &amp; 1 < 2", "no markup & 1 < 2"),
        ("<p> a\n\t<b>b</b>c<br>d &#233;&lt;p&gt;<P>e", "a bc d é<p>\ne"),
        (
            '<script>x = "</p><p>no"</script><style>p {}</style><!-- <p>no --><p title="a > b">yes',
            "yes",
        ),
        (
            "<header>no</header><nav>no</nav><article><header><h1>a</h1></header><p>b</article><aside>no",
            "a\nb",
        ),
        (
            '<main><p>a<button>no</button><span hidden>n<span>o</span></span> b<div class="cookieNotice">no</div>',
            "a b",
        ),
        (
            '<article><p>a</p><form>no</form></article><div id="comments"><article><p>no no no</article></div>',
            "a",
        ),
        (
            '<form><div class="has-sidebar"><h1>a</h1><p>b c d</p><div class="sidebar">no</div></div></form>',
            "a\nb c d",
        ),
        (
            '<ul><li><a href="/">no</a><li><a href="/">no</a></ul><p>a <a href="/">b</a><ul><li>c<li>d</ul>',
            "a b\nc\nd",
        ),
        (
            "<h1>a</h1><div><section><p>b b b b b b b b b b</section><section><p>c</section></div>",
            "a\nb b b b b b b b b b\nc",
        ),
        (
            '<div class="entry-header"><h1>a</h1></div><h2 id="related-work">b</h2><p>c d',
            "a\nb\nc d",
        ),
        ('<pre>a <span class="comment"># b</span></pre>', "a # b"),
        ("<head><title>no</title><p>a</div></p><p>cut off <a href='x", "a\ncut off"),
    ],
)
def test_single_page_extraction(markup, text):
    assert extract_without_template(markup) == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <td> <h1> <svg> </svg> <a < > " = <!-- <script> x & </'.split()
        )
    )
)
def test_arbitrary_markup_produces_balanced_tokens(fragments):
    page = Page(" ".join(fragments))
    assert len(page.tokens) == 2 * (len(page.elements) - 1) + len(page.blocks)
    assert set(extract_article_blocks(page, Template([]))) <= set(page.blocks)


def test_edge_case_rows(spark):
    duplicate_markup = (
        "<h1>title</h1><h2>part</h2><p>body</p><footer>visitor {}</footer>"
    )
    long_text = generate_text("long", 100_000)
    rows = [
        *((n, "http://copies.example/", duplicate_markup.format(n)) for n in range(5)),
        (5, None, "<p>homeless"),
        (6, "http://copies.example/", None),
        (7, "nonsense", ""),
        (7, "nonsense", ""),
        (8, "http://deep.example/", "<div>" * 5_000 + long_text),
        (None, "http://deep.example/", "<p>nameless"),
    ]
    result = extract_main_text(
        create_df(
            spark,
            rows,
            PAGE_SCHEMA,
            clashing=["text", "host", "classes", "count", "salt"],
        )
    )
    expected_texts = [
        "nameless",
        *["title\npart\nbody"] * 5,
        "homeless",
        "",
        "",
        "",
        long_text,
    ]
    assert [text for _, _, text in collect_sorted(result)] == expected_texts


def test_empty_input(spark):
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []
