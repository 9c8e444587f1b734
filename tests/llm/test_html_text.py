from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import physical_plan, rows
from touchline.llm.html_text import extract_text, render_html
from touchline.llm.queries import page_texts
from touchline.sources.tables import create_control_table

RENDER_CASES = {
    "white space collapses across inline elements": (
        "<p> a \n <b> b</b><i>c </i> d </p>",
        "a bc d",
    ),
    "paragraphs are spaced, divisions are not": (
        "<h1>T</h1><p>a<p>b<div>c</div><div>d</div>",
        "T\n\na\n\nb\n\nc\nd",
    ),
    "line breaks add up": ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
    "a stray paragraph end is a paragraph": ("a</p>b", "a\n\nb"),
    "references": (
        "&lt;a&gt; &amp;amp; &#228;&nbsp;&copy 1 < 2",
        "<a> &amp; ä © 1 < 2",
    ),
    "the head needs no end tag": (
        "<html><head><title>x<b></title><meta a=b><p>seen",
        "seen",
    ),
    "scripts may hold tags": (
        'a<script>var t="</p>";</SCRIPT>b<style>p{}</style><!-- <p> -->c',
        "abc",
    ),
    "an attribute may hold a bracket": ("<a title=\"x>y\" b='>'>link</a>", "link"),
    "hidden elements": (
        'a<span hidden>x</span><i style="color:red; DISPLAY : none">y</i><dialog>z</dialog>',
        "a",
    ),
    "hiding ends with an implied end tag": (
        "<p hidden>x<p>a<ul><li hidden>y<li>b</ul>",
        "a\n\n- b",
    ),
    "hiding ends with a misnested end tag": ("<b hidden><div>x</b></div>a", "a"),
    "visibility can be restored": (
        '<p style="visibility:hidden">x<b style="visibility:visible">a</b>y',
        "a",
    ),
    "closed details": (
        "<details><summary>a</summary>x</details><details open>b</details>",
        "a\nb",
    ),
    "a drawing may close itself": ("<svg><title/><text>a</text></svg> b", "a b"),
    "display overrides": (
        '<div style="display:inline">a</div>b<i style="display:block">c</i>',
        "ab\nc",
    ),
    "preformatted text": ("x<pre>\n a  b\n\n  c</pre>", "x\n\n a  b\n\n  c"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "- a\n  9. b\n  10. c\n      d\n- e",
    ),
    "renumbered items": ("<ol><li>a<li value=5>b<li>c</ol>", "1. a\n5. b\n6. c"),
    "definitions and quotations": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>",
        "a\n  b\nc\n\n  q",
    ),
    "aligned cells": (
        "<table><caption>Stock</caption><tr><th>item<th>n<tr><td>fig<td align=right>7<tr><td>walnut<td>120</table>",
        "Stock\nitem    n\nfig       7\nwalnut  120",
    ),
    "implied rows": (
        "<table><td>a<td>b<tr><td>ccc<td>d</table>e",
        "a    b\nccc  d\n\ne",
    ),
    "spanning cells": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>long one<td>f</table>",
        "a  b      c\n   dd     e\nlong one  f",
    ),
    "cells of several lines": (
        "<table><tr><td>a<br>bb<td><table><tr><td>c<td>d</table></table>",
        "a   c  d\nbb",
    ),
    "wide characters": (
        "<table><tr><td>東京<td>1<tr><td>Rom<td>2</table>",
        "東京  1\nRom   2",
    ),
    "text between cells goes above": (
        "<table><tr><td>a</td>stray<td>b</table>",
        "stray\na  b",
    ),
    "markup cut off": ("a<b class='x", "a"),
}


@pytest.mark.parametrize(("html", "text"), RENDER_CASES.values(), ids=RENDER_CASES)
def test_renders_html_as_text(html, text):
    assert render_html(html) == text


VISIBLE_TAGS = "p div b a li ul ol table tr td th tbody caption h1 h2 dl dd dt pre br hr form blockquote".split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<%s>", "</%s>"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_malformed_html_renders_every_word_once(tags):
    html = "".join(
        f"{template % tag} w{index} " for index, (template, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_html(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize("opening", ["<div>", "<ul><li>", "<table><td>", "<b>"])
def test_deep_nesting_preserves_text(opening):
    assert render_html(f"{opening}x " * 2000).count("x") == 2000


def test_one_long_cell_does_not_pad_every_row():
    text = render_html(
        "<table><tr><td>" + "x" * 10_000 + "<td>a" + "<tr><td>y<td>b" * 1000
    )
    assert text.count("x") == 10_000 and len(text) < 100_000


def test_extract_text_handles_edge_case_rows(spark):
    long_html = "<p>word" * 50_000
    pages = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, "&#" + "9" * 5000),
        (5, long_html),
    ]
    df = with_conflicting_columns(
        create_control_table(spark, pages, "page_id bigint, html string"), "text"
    )
    texts_df = extract_text(df)
    assert texts_df.columns == df.columns
    expected = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (5, "\n\n".join(["word"] * 50_000)),
        (None, "�"),
    ]
    assert rows(texts_df, "page_id", "text") == expected
    assert extract_text(df.limit(0)).isEmpty()


def test_page_texts_query_strips_markup_without_shuffle(spark, sample_dir):
    texts_df = page_texts(spark, sample_dir)
    assert "Exchange" not in physical_plan(texts_df)
    assert all(
        text and not re.search(r"</?[a-z]+>|track\(", text)
        for (text,) in rows(texts_df, "text")
    )
