"""Tests for extracting visible text from HTML pages."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixledger.llm.html_text import extract_text, render
from tests.support import make_df, rows

EXPECTED_TEXT_BY_HTML = {
    "<h1>Top</h1><p>one\n  two<p>three<br>four</p><div>a</div><div>b</div>": "Top\n\none two\n\nthree\nfour\n\na\nb",
    "a<b>b</b> <i> c </i> d<br><br>e": "ab c d\n\ne",
    "<p><b>open<br><p>next</p>tail</p>end": "open\n\nnext\n\ntail\n\nend",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "&lt;p&gt; &amp;amp; &#233;&#x41;&copy &bogus; 1 < 2": "<p> &amp; éA© &bogus; 1 < 2",
    """<a title="a > b" href='>'>link</a><img alt=x><!-- <p>no --><![CDATA[x]]><?pi?>""": "link",
    '<!DOCTYPE html><head><title>t</title><style>p{}</style><script>x="</p><p>"</SCRIPT >text': "text",
    "<p hidden>a<p>b<div style='color:red; DISPLAY : none'>c<p>d</div><template><p>e</template>": "b",
    "<div style=visibility:hidden>a<b style=visibility:visible>b</b></div><dialog>c</dialog><dialog open>d": "b\nd",
    "<details><summary>more</summary>folded</details><svg><title/><desc>d</desc></svg>x": "more\nfolded\nx",
    "a<span style='display:block'>b</span><div style='display:inline'>c</div>d": "a\nb\ncd",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>g": "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng",
    "<ol><li>a<li hidden>b<li value=7>c<li>d<li></ol>e": "1. a\n7. c\n8. d\n\ne",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>said</blockquote>": "term\n  meaning\nother\n\n  said",
    "x<pre>\n  if a:\n\n\tb</pre>y": "x\n\n  if a:\n\n\tb\n\ny",
    "<table><th>name<th>n<tr><td>a<td>100<tr><td>longer<td><td>z": "name    n\na       100\nlonger       z",
    "<table><tr><td>漢字<td>x<tr><td>a<br>b<td>y</table>": "漢字  x\na     y\nb",
    "<table><tr><td rowspan=2>aa<td>b<td>c<tr><td colspan=2>d<tr><td>e<td>f": "aa  b  c\n    d\ne   f",
    "<table><tfoot><td>f</tfoot>stray<caption>cap<tr hidden><td>no<tr><td>b<thead><td>h": "stray\ncap\nh\nb\nf",
    "<table><td>menu<td><table><td>a<td>b<tr><td>ccc<td>d</table></table>": "menu\n\na    b\nccc  d",
    "<td>a</td> b</table></div><a href='cut": "a b",
    "kept<script>never closed": "kept",
    "<ol type=A start=26><li>x<li>y</ol><ol type=i start=0><li>x<li value=49>y": "Z. x\nAA. y\n\n0. x\nxlix. y",
    "<ol reversed> <li>x<li hidden>y<li>z</ol>": "2. x\n1. z",
}
STYLED_BODY = "<p class='x y' id=n>a <b>b</b><div class=y>c</div>"
EXPECTED_TEXT_BY_CSS = {
    ".x { display: none }": "c",
    ".X { display: none }": "a b c",
    "@import 'a.css'; /* } */ B, div.y { color: red; DISPLAY: none": "a",
    "#n { display: block } .y { display: none }": "a b",
    "#n { display: block } .y { display: none !important }": "",
    ".y { display: none } .x { display: flex }": "a b",
    "p { visibility: hidden } b { visibility: visible }": "b c",
    ".x { display: none } .x:hover, .x::after { display: block }": "c",
    "nav .x, .y.z, [id], body { display: none } @media print { div { display: none } }": "a b c",
    ".y { display: none } @media (min-width: 9em) { .x { display: block } }": "a b",
    ".y { display: none } body > div:not(:hover) { display: block }": "c",
}
TAGS = "p div b a ul ol li table caption tbody tr td th pre h1 h2 dl dd br select option button svg".split()


@pytest.mark.parametrize(("page", "text"), EXPECTED_TEXT_BY_HTML.items())
def test_renders_expected_text(page, text):
    assert render(page) == text


@pytest.mark.parametrize(("rules", "words"), EXPECTED_TEXT_BY_CSS.items())
def test_stylesheets_remove_only_unambiguously_hidden_text(rules, words):
    assert render(f"{STYLED_BODY}<style>{rules}</style>").split() == words.split()


def test_inactive_stylesheets_are_ignored_and_inline_style_takes_precedence():
    rule = "p { display: none }"
    assert (
        render(
            f"<style media=print>{rule}</style><template><style>{rule}</style></template><p>a"
        )
        == "a"
    )
    assert render(f"<style>{rule}</style><p>a<p style='display: block'>b") == "b"


@pytest.mark.parametrize(
    "unit",
    ["{", "a ", "/*", "a,", ";display", "; ", ".x{display:none}", "a{display:none;"],
)
def test_pathological_stylesheets_render_in_linear_time(unit):
    start_time = time.process_time()
    assert (
        render(
            f"<style>{unit * 30_000}{{display:none}}</style>" + "<p class=y>z" * 30_000
        ).count("z")
        == 30_000
    )
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=25,
    )
)
def test_arbitrary_tag_order_does_not_drop_or_duplicate_visible_text(tags):
    rendered_words = render(
        "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    ).split()
    assert sorted(word for word in rendered_words if word.startswith("w")) == sorted(
        f"w{i}" for i in range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<ul><li>x",
        "<table><td>x",
        "<b>x</i>",
        "<td>x<br>",
        "<",
        "<a b='",
        "<!--",
        "&#" + "1" * 9,
        "1",
    ],
)
def test_pathological_pages_have_linear_runtime_and_output_size(unit):
    page, start_time = "<table><td>&#" + unit * 30_000, time.process_time()
    assert len(render(page)) < 10 * len(page)
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_pages_and_overwrites_text_column(spark):
    pages = make_df(
        spark,
        [(None, "old"), ("", "old"), ("<p>a", "old"), ("<p>a", "old")],
        "html STRING, text STRING",
    )
    assert rows(extract_text(pages)) == [
        (None, ""),
        ("", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
    ]
    assert rows(extract_text(pages.limit(0))) == []
