"""Tests for HTML-to-text rendering. Malformed markup is intentional."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.html_conditions import Viewport
from daybook.llm.html_text import extract_text, render_page
from daybook.llm.tables import read_corpus
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_html import random_page

LAYOUT_CASES = {
    "<p>one  two\nthree<p>four<div>five</div>six": "one two three\n\nfour\n\nfive\nsix",
    "a<b>b</b> <i> c </i>d<br>e<br><br>f": "ab c d\ne\n\nf",
    "<h1>a</h2>b<hr>c</p>d": "a\n\nb\n\nc\n\nd",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<ul><li>a<ul><li>b<li>c</ul><li>d</ul>": "- a\n  - b\n  - c\n- d",
    "<ol start=9><li>a<li>b<br>c<li value=1>d</ol>": "9. a\n10. b\n    c\n1. d",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<table><caption>t<tr><th>name<th>n<tr><td>a<td>100</table>": "t\nname  n\na     100",
    "<table><td>日本<td>x<tr><td>a<br>b<td>y</table>": "日本  x\na     y\nb",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td colspan=2>wide one<td>d</table>": (
        "a  b\n   c\nwide one  d"
    ),
    "&lt;a&gt; &amp;amp; &copy &#x41;&nbsp;1 < 2": "<a> &amp; © A\xa01 < 2",
    '<a title="x > y" href=z>a</a><!-- <p>b --><![CDATA[c]]>d': "ad",
    '<script>var t = "</p>";</script><style>p{}</style><template><p>x</template>a': "a",
    '<p hidden>x<p style="DISPLAY: none">y<p>a<dialog>z</dialog><noscript>w</noscript>': "a",
    '<div style="visibility:hidden">x<b style="visibility:visible">a</b></div>': "a",
    '<p class="k ad">x<p id=n>y<p>a<style>.ad,#n{display:none}@media print{p{display:none}}': "a",
    "<details><summary>a</summary>x</details><details open>b</details>": "a\nb",
    '<span style="display:block">a</span>b<div style="display:inline">c</div>': "a\nbc",
    "<ruby>漢<rp>(<rt>kan<rp>)</ruby>!": "漢kan!",
    '<script src="a"/>var x=1;</script>ok<svg><script/><title/><text>a</text></svg>': "oka",
    "<body hidden>abc": "",
    "x<html style='display:none'>": "",
    "<b hidden><div><p>x</b>a</p>b</div>c": "a\n\nb\nc",
    "<a hidden href=x>x<div><a href=y>a</div>": "a",
    "<svg><defs><p>a": "a",
    "<select><optgroup hidden><option>x<optgroup><option>a<option>b</select>": "a\nb",
    "<table><colgroup><col><tfoot><td>c<thead><td>a<tbody><div hidden><td>b</table>": "a\nb\nc",
    "<table><td rowspan=0>a<td>b<tr><td>c<tbody><td>d</table>": "a  b\n   c\nd",
    "<ol reversed><li>a<li hidden>x<li>b</ol>": "2. a\n1. b",
    '<p style="white-space:pre-line">a   b\n  c': "a b\nc",
    '<nav style="display:flex"><a>Home</a><a>Ab<b>out</b></a></nav>': "Home\nAbout",
    "<p>a<b hidden>x<p>y<ul><li>z</b>b</ul>c": "a\n\n- b\n\nc",
    "<i><b hidden>x</i>y</b>a": "a",
    "<p><b hidden><b>x</p></b>y</b>a": "a",
    "<ol><div><li>a<ol><li>b</ol></div><b><li>c<li>d</b></ol>": "1. a\n   1. b\n2. c\n3. d",
    "<p><a hidden>x<p><a href=y>a": "a",
    "<p><b hidden>x</p><table><td>a<i hidden>y<td>b</table>z": "a  b",
    "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d</ol>": (
        "z. a\naa. b\nMCMXCIV. c\n0. d"
    ),
    '<ul style="list-style: none inside"><li>a<ol style="list-style:none lower-roman"><li>b': (
        "  a\n  i. b"
    ),
    "<ul style=list-style-type:decimal-leading-zero><li>a<li>b</ul><i style=display:list-item>c": (
        "01. a\n02. b\n\n- c"
    ),
    "a<input value='b &amp; c'><input type=Hidden value=x><input type=submit value=d>": "a b & c d",
    "a<p": "a",
    "a<!-- never closed": "a",
    "a&#" + "9" * 5_000 + ";": "a\ufffd",
}


@pytest.mark.parametrize("source", LAYOUT_CASES, ids=lambda source: source[:30])
def test_layout(source):
    assert render_page(source)[1] == LAYOUT_CASES[source]


# Each case maps a stylesheet to the text it leaves visible in STYLED_HTML.
STYLED_HTML = '<div class="a ad" id=d lang=en-GB><i class="show hide b">1</i><b>2</b></div><i class=b>3'
CASCADE_CASES = {
    ".hide{display:none}.show{display:inline}": "123",
    ".show{display:inline}.hide{display:none}": "23",
    "div.ad{display:none}p.b{display:none}": "3",
    ".a .b{display:none}": "23",
    "body>.b,div>div{display:none}": "12",
    "i+b,div~.b{display:none}": "1",
    "i{display:none!important}#d i{display:inline}": "2",
    "#d i{display:inline}.a.ad .b.b.b,i{display:none}": "12",
    "[lang|=en] :not(.b,p),[class^=show][class$=' b']{display:none}": "3",
    ":root body :first-child>:last-child,body>:nth-child(2n){display:none}": "1",
    "i:hover,i::before,i:unheard-of,i>,b:not(:focus){display:none}": "13",
    "i{display:none;display:nonsense}b{display:none;display:revert}": "2",
    "div{visibility:hidden}i{visibility:initial}b{visibility:visible;visibility:inherit}": "13",
    "@import 'x';@media screen{b{display:none}}@media (width:1px){i{display:none}}": "13",
    "i{content:'};display:none;{/*'}/* i{display:none} */b{DISPLAY : None": "13",
    "</style><style media=print>i{display:none}</style><style>.\\61 d{display:none}": "3",
    "i{display:none}@media (min-width:768px){.a i{display:inline}}": "12",
    "@media screen{@media (max-width:767.98px){i{display:none}}b{display:none}}": "13",
    "@supports (display:grid){b{display:none}}@supports not (gap:0){i{display:none}}": "13",
    "@supports (-ms-ime-align:auto){b{display:none}}@container (width>0){i{display:none}}": "123",
    "i{display:none;@media (width>=48rem){display:inline}}b{display:none;u{display:block}}": "13",
    "@layer a{#d i,b{display:none}}i{display:inline}": "13",
    "@layer a,b;@layer b{i{display:none}}@layer a{#d i{display:inline}}": "2",
    "@layer a{i{display:none}@layer b{#d i{display:inline}}}@layer a.b{.b{display:block}}": "2",
    "@layer{i{display:none!important}}@layer{i{display:block!important}}#d i{display:block}": "2",
    "@keyframes b{i{display:none}}@font-face{display:none}}}b{display:none}": "13",
}


@pytest.mark.parametrize("sheet", CASCADE_CASES)
def test_css_cascade(sheet):
    assert (
        "".join(render_page(f"<style>{sheet}</style>{STYLED_HTML}")[1].split())
        == CASCADE_CASES[sheet]
    )


# Maps each media query to whether it matches the (desktop, phone) viewports.
MEDIA_QUERY_CASES = {
    "": (True, True),
    "print, only screen and (MAX-WIDTH: 40em)": (False, True),
    "(min-width:1280px) and (max-device-height:800px)": (True, False),
    "not all and (min-width:640px)": (False, True),
    "print and not (min-width:640px)": (False, False),
    "(300px < width <= 390px)": (False, True),
    "((orientation:portrait) or (unheard-of)) and (hover)": (False, True),
    "not (unheard-of), (min-width:calc(1px)), (prefers-color-scheme:dark), (width": (
        False,
        False,
    ),
}


@pytest.mark.parametrize("media", MEDIA_QUERY_CASES)
def test_media_queries(media):
    assert (
        Viewport().matches(media),
        Viewport(390, 844).matches(media),
    ) == MEDIA_QUERY_CASES[media]


def test_responsive_page_text_depends_on_viewport(spark):
    sheet = "b{display:none}@media (min-width:768px){b{display:block}i{display:none}}"
    pages = table(
        spark, "html string", [(f"<style>{sheet}</style><b>wide</b><i>narrow</i>",)]
    )
    assert extract_text(pages).first().text == "wide"
    assert extract_text(pages, viewport=Viewport(390, 844)).first().text == "narrow"


TABLE_STYLES = (
    "<style>x-td{display:table-cell}x-tr{display:table-row}x-tbody{display:table-row-group}"
    "x-thead{display:table-header-group}x-tfoot{display:table-footer-group}</style>"
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["thead", "tbody", "tfoot"]),
            st.lists(
                st.lists(
                    st.sampled_from(["", "a", "wide one", "b<br>c", "<ol><li>d</ol>"])
                )
            ),
        )
    )
)
def test_css_table_layout_matches_html_table(groups):
    def make_row(cells):
        return f"<x-tr> {' '.join(f'<x-td>{cell}</x-td>' for cell in cells)}</x-tr>\n"

    source = "".join(
        f"<x-{tag}>{''.join(map(make_row, rows))}</x-{tag}> " for tag, rows in groups
    )
    assert render_page(TABLE_STYLES + source) == render_page(
        "<table>" + source.replace("x-", "")
    )


def test_css_table_infers_missing_rows_and_cells():
    source = "a<x-td>b</x-td> <x-td>c</x-td><x-tr>long <i>one</i><x-td>d</x-td></x-tr>e"
    assert render_page(TABLE_STYLES + source)[1] == "a\nb         c\nlong one  d\ne"


def test_unclosed_formatting_tags_render_in_linear_time():
    assert render_page("<p><b hidden>x" + "<p><font>y" * 5_000)[1] == ""
    source = "".join(f"<p><b id={i}>w" for i in range(20_000))
    start = time.process_time()
    assert (
        render_page(source)[1].split() == ["w"] * 20_000
        and time.process_time() - start < 10
    )


def test_random_pages_match_reference_renderer():
    for source, expected in map(random_page, range(1_000)):
        assert render_page(source)[1] == expected, source


FRAGMENT = (
    "<style>body .a>.b{display:none}</style><div hidden>x</div><template>x</template>"
    "<ol class=a><li class=b>x<li>a<ul><li>b</ul></ol><table><td>x<td>y<tr><td>10<td>2</table>"
)


@pytest.mark.parametrize(
    "wrapper", ["<font>", "<div>", "<span><section>", "<table><td>"]
)
@pytest.mark.parametrize("depth", [10, 10_000])
def test_fragment_renders_identically_at_any_depth(wrapper, depth):
    assert render_page(wrapper * depth + FRAGMENT)[1] == "1. a\n   - b\n\nx   y\n10  2"


def test_wide_cells_and_large_rowspans_stay_aligned():
    wide = render_page(f"<table><td>{'w' * 500}<td>a<tr><td>n<td>b</table>")[1]
    assert wide == f"{'w' * 500}  a\n{'n':502}b"
    tall = render_page("<table><td rowspan=3000>t" + "<td>r<tr>" * 3_001)[1]
    assert tall.split("\n") == ["t  r", *["   r"] * 2_999, "r"]


def test_exceeding_max_padding_preserves_text_and_lines():
    source = f"<table><td>{'w' * 500}<td>a" + "<tr><td>n<td>b" * 3
    assert render_page(source, max_padding=1_000)[1] == f"{'w' * 500}  a" + "\nn  b" * 3


@pytest.mark.parametrize(
    "pieces",
    [
        ("<b class=a>", "<div>", "</b>x"),
        ("<span>", "</p></li></h1></i>", "<td>"),
        (
            "<style>.a .a .b{display:none}</style>",
            "<table><td>x",
            "<tr><td rowspan=0>y",
        ),
        ("<ul><li class=c>x", "<style>", "[a(\"'{"),
        ("<style>", "@layer a{b{display:none}", "@media ((("),
        ("<p><b>", "<i><u>x</i>", "</p></s>"),
    ],
)
def test_adversarial_pages_render_in_linear_time(pieces):
    def time_render(n_repeats):
        source = "".join(piece * n_repeats for piece in pieces)
        start = time.process_time()
        render_page(source, max_padding=0)
        return time.process_time() - start

    assert time_render(16_000) < 64 * time_render(1_000) + 0.5


TAGS = "p div b a ul ol li dl dd table caption tbody tr td th pre h1 br form option svg".split()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [""] * 20
        )
    )
)
def test_tag_soup_does_not_drop_or_duplicate_words(tags):
    source = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(re.findall(r"w\d+", render_page(source)[1])) == sorted(
        re.findall(r"w\d+", source)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([f"{slash}{tag}" for tag in TAGS for slash in ("", "/")]),
            st.sampled_from(
                "block list-item table table-cell table-row table-row-group".split()
            ),
        )
    )
)
def test_mixed_display_values_do_not_drop_or_duplicate_words(tags):
    source = "".join(
        f"<{tag} style=display:{display}> w{i} "
        for i, (tag, display) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+", render_page(source)[1])) == sorted(
        re.findall(r"w\d+", source)
    )


RARE_TAGS = "template ruby rt rp rtc select optgroup colgroup tfoot foreignobject math button body"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                template.format(tag)
                for tag in (*TAGS, *RARE_TAGS.split())
                for template in (
                    "<{}>x",
                    "</{}>",
                    "<{}/>",
                    "<{} hidden rowspan=0 colspan=-1>",
                )
            ]
        ),
        min_size=20,
    )
)
def test_tag_soup_does_not_crash_renderer(pieces):
    assert render_page("".join(pieces))[1].count("x") <= "".join(pieces).count(">x")


MISNESTED_HTML = "<b>" * 20 + "<div>" + "</b>" * 20


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", MISNESTED_HTML]
)
def test_deep_nesting_preserves_word_boundaries(opening):
    assert render_page(f"{opening}word " * 2_000)[1].split().count("word") == 2_000


def test_handles_edge_case_rows(spark):
    sources = [
        None,
        "",
        "<title> A\n&amp; B </title>x",
        "<title> A\n&amp; B </title>x",
        "<p>y" * 50_000,
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", enumerate(sources)), "text"
    )
    rendered_df = extract_text(pages)
    expected = [
        (None, None),
        (None, ""),
        *[("A & B", "x")] * 2,
        (None, "\n\n".join("y" * 50_000)),
    ]
    assert collect_by_id(rendered_df, "title", "text", key="page_id") == dict(
        enumerate(expected)
    )
    assert_extra_columns_preserved(rendered_df)
    assert extract_text(pages.limit(0)).collect() == []


def test_preserves_visible_words_in_order_on_sample_data(spark, sample_folder):
    texts = collect_by_id(
        queries.page_texts(spark, sample_folder), "text", key="page_id"
    )
    for page_id, source in collect_by_id(
        read_corpus(spark, sample_folder, "pages"), "html", key="page_id"
    ).items():
        visible = re.sub(
            "<[^>]*>", " ", source.partition("</head>")[2].replace("<li>", " - ")
        )
        assert texts[page_id].split() == html.unescape(visible).split()
