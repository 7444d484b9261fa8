"""Tests for visible text extraction from HTML. All pages are synthetic; many are intentionally malformed."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.html_text import extract_text, visible_text
from tests.compare import collect_by_key, values
from tests.llm.corpora import with_conflicting_columns
from tests.shop import frame

BLOCK_CASES = {
    "<h1>Title</h1><p>One\n  two</p><p>Three</p>": "Title\n\nOne two\n\nThree",
    "<div>a</div><div><div>b</div></div>c": "a\nb\nc",
    "<div><p></p><p> </p></div><p>a</p><hr><p>b</p>": "a\n\nb",
    "in<b>li</b>ne <i> text </i> here": "inline text here",
    "a<br>b<br><br>c</br>d": "a\nb\n\nc\nd",
    "<pre>\n a  <b>b</b>\n\n\tc\n</pre>d": " a  b\n\n\tc\n\nd",
    "<p>a<blockquote>b<br>c</blockquote>": "a\n\n  b\n  c",
    "a<span style='display:block'>b</span>c<div style=display:inline>d</div>": "a\nb\ncd",
    "<div style='white-space: pre-wrap'>a  b</div>": "a  b",
    "1 &lt; 2 &amp;amp; &copy &#x41;&#0000000000066;&nbsp;&nbsp;x < y": "1 < 2 &amp; © AB  x < y",
}
IMPLIED_TAG_CASES = {
    "<p>a<p>b<div>c</div>": "a\n\nb\n\nc",
    "a</p>b": "a\n\nb",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<head><title>t</title><p>a</body></html>b": "ab",
    "<p hidden>a<p>b": "b",
    "<ul><li hidden><p>a<li>b</ul>c": "- b\n\nc",
    "<b hidden>a<p>b</b></p>c": "c",
    "</div></td><td>a<tr>b": "ab",
    "<select><option>a<option hidden>b<option>c</select>": "a\nc",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
    "<A TITLE='a > b' x=\"</a>\" y=it's>c</A>d": "cd",
    "a<p class='cut off": "a",
}
VISIBILITY_CASES = {
    "<script>var t='</p><p>x'</script><style>p{}</style>a": "a",
    "<!DOCTYPE html><?xml?>a<!-- <p>b</p> --><!-->c<!-- cut off": "ac",
    "a<span style='color:red; DISPLAY : none !important'>b<p>c</p></span>d": "ad",
    "<p style='visibility:hidden'>a<i>b</i><b style='visibility:visible'>c</b></p>": "c",
    "<template><p>a</template><noscript>b</noscript><video>c</video>d": "d",
    "<details>a<summary>b</summary>c</details><details open><summary>d</summary>e": "b\nd\ne",
    "<dialog>a</dialog><dialog open>b</dialog>": "b",
    "<svg><title/><defs/><text>a</text></svg>b": "ab",
    "<textarea>&lt; <b></textarea>": "< <b>",
    "<span aria-hidden=true data-x='hidden'>a</span>": "a",
}
LIST_CASES = {
    "<ul><li>a<ol><li>b<li>c<br>d</ol><li>e</ul>": "- a\n  1. b\n  2. c\n     d\n- e",
    "<ol start=9><li>a<li>b<li value=20>c<li>d": "9. a\n10. b\n20. c\n21. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<li>a": "- a",
}
TABLE_CASES = {
    "<table><tr><th>Item<th>Qty<tr><td>Long name<td>7</table>": "Item       Qty\nLong name  7",
    "<table><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>d": "wide cell  c\na  b       d",
    "<table><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e": "a  b\n   c\nd  e",
    "<table><td>a<br>bb<td>c<br>d<br>e": "a   c\nbb  d\n    e",
    "<table><td>你好<td>a<tr><td>x<td>b": "你好  a\nx     b",
    "<table><tfoot><td>c<tbody><td>b<thead><td>a<caption>t</table>": "t\na\nb\nc",
    "<table><td><table><td>a<td>b</table><td>c</table>": "a  b  c",
    "<table>stray<tr><td>a</td><b>text</b></table>after": "straytext\n\na\n\nafter",
    "<table><tr hidden><td>a<tr><td hidden>b<td>c": "c",
}
CASES = BLOCK_CASES | IMPLIED_TAG_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES


@pytest.mark.parametrize("html", CASES)
def test_visible_text_matches_expected_layout(html):
    assert visible_text(html) == CASES[html]


STYLED_PAGE = (
    "<i class='x y'>a</i><b id=z class=x>b</b><u class='y md:on'>c<s>d</s></u>"
)
STYLE_SHEET_CASES = {
    ".x{display:none}": "cd",
    "@charset 'x'; /* u{display:none} */ I.x.y , #z { DISPLAY : none": "cd",
    ".X, .x.w, b.y {display:none}": "abcd",
    "#z{display:block} .x{display:none}": "bcd",
    ".x{display:none} .y{display:inline}": "acd",
    ".x{display:none !important} #z{display:inline}": "cd",
    "*{visibility:hidden} s{visibility:visible}": "d",
    "i{content:'} b{display:none}'}": "abcd",
    "@media print { .x{display:none} } p s, b[lang], :is(p, u, :not(i)) p {display:none}": "abcd",
    r".y{display:none} @media (min-width: 9em) { .md\:on{display:block} }": "bcd",
    "s{display:none} u > s{display:inline}": "abcd",
    "s{display:none} u:hover s, s::after {display:inline}": "abc",
}


@pytest.mark.parametrize("sheet", STYLE_SHEET_CASES)
def test_style_sheet_removes_only_unambiguously_hidden_text(sheet):
    assert (
        visible_text(f"{STYLED_PAGE}<style>{sheet}</style>") == STYLE_SHEET_CASES[sheet]
    )


def test_inline_style_overrides_all_but_important_rules():
    page = "<i style='display:inline'>a</i><b style='display:inline'>b</b>"
    assert (
        visible_text(
            f"<style>i{{display:none}} b{{display:none!important}}</style>{page}"
        )
        == "a"
    )


@pytest.mark.parametrize("opening", ["<style media=print>", "<template><style>"])
def test_inactive_style_sheets_are_ignored(opening):
    assert visible_text(f"<b>a</b>{opening}b{{display:none}}</style>") == "a"


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"{}()[];,:.#*>'\\! ", "/*", "b", "@media", "display:none"])
    )
)
def test_malformed_css_does_not_affect_text_outside_elements(parts):
    assert visible_text(f"<style>{''.join(parts)}</style>a<b>b</b>") in ("a", "ab")


TAGS = "p div b a ul ol li dl dd table caption tbody tr td pre br h1 select option svg".split()
HTML_FRAGMENT_STRATEGY = st.sampled_from(
    ["x", " ", *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/"))]
)


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(HTML_FRAGMENT_STRATEGY | st.just("x"), max_size=60))
def test_malformed_html_does_not_drop_or_duplicate_text(parts):
    assert visible_text("".join(parts)).count("x") == parts.count("x")


DEEP_NESTING_FRAGMENTS = ["<div>x", "<b>x</i>", "<ul><li>x", "<table><td>x"]
WIDE_LAYOUT_FRAGMENTS = ["<td colspan=999 rowspan=0>x", "<tr>x", "x<"]


@pytest.mark.parametrize("unit", DEEP_NESTING_FRAGMENTS + WIDE_LAYOUT_FRAGMENTS)
def test_large_and_deeply_nested_pages_preserve_all_text(unit):
    start_time = time.process_time()
    text = visible_text("<table>" + f"{unit} " * 5000)
    assert text.count("x") == 5000
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    "unclosed", ["<b>", "<font>", "<div>", "<table><td>", "<i><div></i>"]
)
@pytest.mark.parametrize("depth", [128, 3000])
def test_visibility_and_layout_are_independent_of_nesting_depth(unclosed, depth):
    cases = {
        "<div hidden><p>x</p></div>y": "y",
        "<style>.off {display: none}</style><div class=off><p>x</p></div>y": "y",
        "<table><tr><td><b>a</b><td>b<tr><td>ccc<td>d</table>": "a    b\nccc  d",
        "<ol><li>a<ul><li>b</ul><li>c</ol>": "1. a\n   - b\n2. c",
    }
    assert {html: visible_text(unclosed * depth + html) for html in cases} == cases


def test_deeply_nested_list_is_indented_at_every_level():
    lines = visible_text("<ul><li>x" * 1000).split("\n")
    assert [line.index("- x") for line in lines] == list(range(0, 2000, 2))


def test_oversized_character_reference_is_replaced():
    assert visible_text(f"a&#{'9' * 10_000};b") == "a\N{REPLACEMENT CHARACTER}b"


def test_extract_text_preserves_rows_and_handles_empty_input(spark):
    long_page = "<p>word " * 300_000
    rows = [(None, "<p>a"), (1, None), (2, ""), (3, "b"), (3, "b"), (4, long_page)]
    pages = with_conflicting_columns(
        frame(spark, "page_id long, html string, text string", rows)
    )
    expected = [(None, "a"), (1, ""), (2, ""), (3, "b"), (3, "b")]
    assert values(extract_text(pages)) == [
        *expected,
        (4, "\n\n".join(["word"] * 300_000)),
    ]
    assert values(extract_text(pages.limit(0)), "page_id", "text") == []


class TextCollector(HTMLParser):
    """Reference parser that collects the text of a simple page, ignoring layout."""

    text, shown = "", True

    def handle_starttag(self, tag, attrs):
        self.shown = tag not in ("title", "style", "script")

    def handle_endtag(self, tag):
        self.shown = True

    def handle_data(self, data):
        self.text += data if self.shown else ""


def test_query_matches_reference_parser_ignoring_layout(spark, data_dir):
    texts = collect_by_key(queries.html_layout_text(spark, data_dir), "page_id", "text")
    pages = collect_by_key(
        queries.read_table(spark, data_dir, "pages"), "page_id", "html"
    )
    assert texts.keys() == pages.keys()
    strip_layout = str.maketrans("", "", " \t\r\n-")
    for page_id, html in pages.items():
        collector = TextCollector()
        collector.feed(html)
        collector.close()
        assert texts[page_id].translate(strip_layout) == collector.text.translate(
            strip_layout
        )
