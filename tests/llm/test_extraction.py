"""Tests for HTML text extraction. Inline pages are synthetic, and many deliberately malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoped_retrieval.llm import jobs
from scoped_retrieval.llm.extraction import infer_templates, extract_text
from scoped_retrieval.llm.page_slots import (
    TokenClass,
    extract_main_text,
    find_class_occurrences,
)
from scoped_retrieval.llm.page_tokens import TEXT, read_page
from tests.llm.support import prose
from tests.support.compare import assert_rows_equal, read_rows

SINGLE_PAGES = {
    "": "",
    "just text, 1 < 2 &amp;amp; &#x41;&nbsp;&bogus;": "just text, 1 < 2 &amp; A &bogus;",
    "<P>one\n\t<B>bo</B>ld<p title='a>b'>two<br>three</div><p class=": "one bold\ntwo\nthree",
    '<title>T</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>no --><p>yes': "yes",
    "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f</table>": "a\nb\nc\nd\ne\nf",
    "<p>See <a href=x>this</a> one<span class=ad>Buy</span>.<p><a href=y>Next</a>": "See this one.",
    "<nav>Menu</nav><footer>Legal</footer>": "",
    f"<div id=x><h1>Title</h1><p>First part.<p>Second part.</div><div id=y>{'Me too! ' * 9}": (
        "Title\nFirst part.\nSecond part."
    ),
    "<div>" * 5000 + "deep": "deep",
    """<header><h1>Site</h1></header><div class="cookie-notice">Cookies!</div>
    <div class="page has-sidebar"><article><header><h1>Title</h1></header>
    <div class=body><p>A first long paragraph.<aside>Also read</aside><p>And then the second one.
    <p hidden>Secret<form><label>Mail</label></form></div></article>
    <section id=comments><article><p>A reader goes on and on and on and on and on and on and on.
    </article></section></div>""": "Title\nA first long paragraph.\nAnd then the second one.",
}
FRAGMENTS = """< > </ = ' x <!-- <p> </p> <div> </div> <a/href> </a> <li> <td> <h1> <svg> </svg>
    <article>"""


def make_non_semantic_page(
    story_number: int, paragraphs: list[str], teaser: str
) -> str:
    """Build a page whose markup does not distinguish boilerplate from main content."""
    return f"""<html><body><div class=a><p>Welcome to the Daily Invention</p></div>
        <div class=b><h2>Story {story_number}</h2><p>Our stories are free to read.</p>
        {"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}<div>Thank you!</div></div>
        <div class=c>{teaser}</div><div class=d>All rights reserved.</div></body></html>"""


@pytest.mark.parametrize("source", SINGLE_PAGES, ids=range(len(SINGLE_PAGES)))
def test_extracts_main_text_without_template(source):
    assert extract_main_text(read_page(source), (), ()) == SINGLE_PAGES[source]


@given(st.lists(st.sampled_from(FRAGMENTS.split())))
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    text = extract_main_text(read_page("".join(fragments)), (), ())
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


def test_token_class_requires_consistent_order_and_nesting():
    a, b, c, d, e, f, g, h = (4 * n + TEXT for n in range(8))
    outer, inner, crossing, shuffled = (TokenClass(9 - n, 2, n) for n in range(4))
    classes = {a: outer, b: outer, c: inner, d: inner, e: crossing, f: crossing}
    tokens = [a, c, d, c, d, e, b, f, g, h, h, g]
    occurrences = find_class_occurrences(
        tokens, [0] * 12, classes | {g: shuffled, h: shuffled}
    )
    assert [occurrence.order for occurrence in occurrences] == [
        [a, b],
        [c, d],
        None,
        None,
    ]
    assert [occurrence.parent for occurrence in occurrences[:2]] == [None, outer.vector]


def test_inferred_template_removes_boilerplate_from_non_semantic_markup(spark):
    articles = [[prose(10 * n + i, 40) for i in range(1 + n % 3)] for n in range(12)]
    articles[0] = [prose(0, 20)]
    articles[3] = articles[6] = articles[9] = articles[1]
    teasers = [prose(500, 200), *(prose(500 + n, 5) for n in range(1, 12))]
    rows = [
        (
            f"http://daily.example/{n}",
            make_non_semantic_page(n, articles[n], teasers[n]),
        )
        for n in range(12)
    ]
    expected = ["\n".join([f"Story {n}", *articles[n]]) for n in range(12)]

    mirrored_rows = [
        (f"http://copy.example/{n}", f"<nav>{n}</nav><div><p>{prose(7)}")
        for n in range(5)
    ]
    edge_case_rows = [
        (None, "<p>No address"),
        ("http://daily.example/gone", None),
        (None, None),
        rows[2],
    ]
    expected += [prose(7)] * 5 + ["No address", "", "", expected[2]]
    pages_df = spark.createDataFrame(
        rows + mirrored_rows + edge_case_rows, "url STRING, html STRING"
    )
    templates = infer_templates(pages_df)
    assert [row.text for row in extract_text(pages_df, templates).collect()] == expected
    assert "Thank you!" in extract_main_text(read_page(rows[1][1]), (), ())


def test_job_extracts_articles_from_sample_data(spark, sample_dir, large_plans):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.pop("html"), re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_rows_equal(jobs.extract_pages(spark, sample_dir), expected)
