"""Tests for HTML-to-text rendering, using synthetic pages and hand-written expected output."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm.html_layout import render
from cohortcast.llm.html_text import extract_text
from cohortcast.llm.html_tree import parse
from tests.comparison import collect_sorted_rows

SPACING_CASES = {
    "<h1>Head</h1><p>one\n  two<p>three<div>four</div><div><div>five</div></div>": (
        "Head\n\none two\n\nthree\n\nfour\nfive"
    ),
    "un<b>bro</b>ken <i> spaced </i> out": "unbroken spaced out",
    "<p><b>a<br>b<br><br>c<br><p>d</p>e</p>f": "a\nb\n\nc\n\nd\n\ne\n\nf",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "x<pre>\n  a  b\n\n<b>c</b>\n</pre>y": "x\n\n  a  b\n\nc\n\ny",
    "said<blockquote>a<p>b</blockquote>": "said\n\n  a\n\n  b",
    "1 < 2 &amp;&nbsp;&copy &#x41;&bogus; <a title='>'>z</a><unclosed": "1 < 2 & © A&bogus; z",
    "<span style='display: block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><script>a = '</p><p>'</script><!-- <p>no -->yes": "yes",
    "<p hidden>no<p>yes<template><p>no</template><noscript>no</noscript><dialog>no</dialog>": "yes",
    "<div style='color: red; DISPLAY : None !important'><div>no</div>no</div>yes": "yes",
    "<div style=visibility:hidden>no<b style=visibility:visible>yes</b></div>": "yes",
    "<style>.a, i#b {display: none} @media print {p {display: none}}</style><p>yes<u class='c a'>no</u><i id=b>no": (
        "yes"
    ),
    "<details><summary>yes</summary>no</details><details open>too</details>": "yes\ntoo",
    "<select><option>no<option selected>yes</select><input value=too><input type=hidden value=no>": "yes too",
    "<svg><title/><defs/><text>yes</text></svg><ul><li hidden>no<li>too</ul><script>no": "yes\n\n- too",
}
LIST_CASES = {
    "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=3>e</ol><li>f</ul>g": (
        "- a\n  9. b\n     c\n  10. d\n  3. e\n- f\n\ng"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}
TABLE_CASES = {
    "<table><caption>Sizes<tr><th>name<th>n<tr><td>日本<td>1<tr><td>longer<td>22": (
        "Sizes\nname   | n\n日本   | 1\nlonger | 22"
    ),
    "<table><td colspan=2>both of them<td>c<tr><td rowspan=2>a<td>b<td>c<tr><td>e<td>f": (
        "both of them | c\na | b        | c\n  | e        | f"
    ),
    "<table><tfoot><td>last<thead><td>first</thead>stray<tr><td hidden>no<td>a<br>b<td>c</table>": (
        "stray\nfirst\na     | c\nb\nlast"
    ),
    "<table><td>out<td><table><td>a<td>b<tr><td>cc<td>d</table></table>end": "out | a  | b\n    | cc | d\n\nend",
}
CASES = SPACING_CASES | VISIBILITY_CASES | LIST_CASES | TABLE_CASES
VISIBLE_TAGS = "a b p div h1 h2 ul ol li dl dd table caption tbody tr td th pre br blockquote button span svg".split()


@pytest.mark.parametrize("markup", CASES)
def test_renders_expected_text_layout(markup):
    assert render(parse(markup)) == CASES[markup]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_arbitrary_visible_tags_render_each_word_exactly_once(tags):
    markup = "".join(
        f"{prefix}{tag}>w{index};" for index, (prefix, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+);", render(parse(markup))))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<table><td>x", "<b>x</i>", "<blockquote>x", "<p>x<br>"],
)
def test_deep_nesting_preserves_all_text(unit):
    assert render(parse(unit * 3000)).count("x") == 3000


def test_handles_edge_case_pages_duplicate_rows_and_column_name_collisions(spark):
    pages = [
        None,
        "",
        "<title> A\n&amp; B </title>é",
        "<p>word" * 50_000,
        "<a b='" * 100_001,
        "&#" + "9" * 9999,
    ]
    rows = [(index or None, page, "mine") for index, page in enumerate(pages)]
    schema = "page_id long, html string, text string"
    extracted = extract_text(spark.createDataFrame([*rows, rows[-1]], schema))
    assert collect_sorted_rows(extracted, "page_id", "title", "text", "n_chars") == [
        (None, None, "", 0),
        (1, None, "", 0),
        (2, "A & B", "é", 1),
        (3, None, "\n\n".join(["word"] * 50_000), 299_998),
        (4, None, "", 0),
        *[(5, None, "�", 1)] * 2,
    ]
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
