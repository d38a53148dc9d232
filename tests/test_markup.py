"""Tests for HTML extraction. All markup is synthetic, and much of it is intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogwatch.functions import markup
from catalogwatch.functions.markup import (
    TEXT,
    PageBatch,
    attribute,
    closest,
    every,
    first,
    extract_elements,
    struct_field,
)
from tests.models.trees import match_selector, parse
from tests.support import evaluate


def read(sources: list[str | None], selector: str, field=TEXT) -> list:
    pages = PageBatch(sources)
    return every(selector, field).read(pages, pages.roots).to_pylist()


@pytest.mark.parametrize(
    ("source", "texts"),
    [
        ("<P> a&nbsp;<b>b</b>\n<i></i>c &amp;lt; </p>", ["a b c &lt;"]),
        (
            "<!-- <p>no</p> --><script>'<p>no</p>'</script><p>a<style>p{}</style>b",
            ["a b"],
        ),
        ("<div><p>open</div>outside", ["open"]),
        ("<p>a</div>b</p>", ["a b"]),
        ("<p>a<p>b</p>c", ["a b c", "b"]),
        ("<p>a<br>b<img src=x>c</p>d", ["a b c"]),
        ("<p/>outside", [""]),
        ("<p>1 < 2 > 0</p>", ["1 < 2 > 0"]),
        ('<p title="a > b">x</p>', ["x"]),
        ('<p>cut<a href="/x', ["cut"]),
        ("<p>&#" + "9" * 5000 + ";</p>", ["&#" + "9" * 5000 + ";"]),
        ("", []),
        (None, []),
    ],
)
def test_extracts_text_from_edge_case_markup(source, texts):
    assert read([source], "p") == [texts]


def test_parses_attributes_in_any_quoting_style():
    source = """<a HREF='1"'></a><a href=/2/></a><a href = "?a&copy=1&amp;b&#x27;"></a><a href></a><a></a>"""
    assert read([source], "a", attribute("href")) == [
        ['1"', "/2/", "?a&copy=1&b'", "", None]
    ]


@pytest.mark.parametrize(
    ("selector", "ids"),
    [
        ("div.x.y", "1"),
        (".x, b", "123"),
        ("div .x", "3"),
        ("div b i", "3"),
        ("b div i", ""),
        ("[data-k]", "24"),
        ("[data-k=Ab]", "2"),
        ("[data-k~=(?i)^a]", "2"),
        ("i:not([hidden])", "3"),
    ],
)
def test_selectors(selector, ids):
    source = '<div id=1 class="y  x"><b id=2 data-k=Ab><i id=3 class=x></i></b></div><i id=4 class=xx data-k hidden>'
    assert read([source], selector, attribute("id")) == [list(ids)]


def test_closest_respects_max_ancestor_depth():
    source = "<div class=box id=box><b><i id=near></i><b><i id=far>"
    assert read([source], "i", closest(".box", 2, attribute("id"))) == [["box", "far"]]


def test_unclosed_elements_do_not_leak_into_next_page():
    sources = ["<div class=box id=a><p>one", "<p id=b>two"]
    assert read(sources, "div p") == [["one"], []]
    assert read(sources, "p", closest(".box", 7, attribute("id"))) == [["a"], ["b"]]


HTML_FRAGMENTS = [
    "<div>",
    "<DIV class=a>",
    "<p class='a b'>",
    "<b>",
    "</div>",
    "</p>",
    "</b>",
    "<br>",
    "<!--<b>-->",
    " x&amp; ",
    "y",
]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_malformed_html_extraction_matches_standard_parser(sources):
    def build_expected_fields(element) -> dict:
        container = next(
            filter(match_selector("div"), [element, *element.ancestors()][:3]), element
        )
        return {
            "text": element.text,
            "inner": element.first(
                match_selector("b", inside=match_selector("div"))
            ).text,
            "box": container.text,
        }

    actual = read(
        sources,
        ".a",
        struct_field(text=TEXT, inner=first("div b"), box=closest("div", 2, TEXT)),
    )
    assert actual == [
        list(map(build_expected_fields, parse(source).all(match_selector(".a"))))
        for source in sources
    ]


def test_html_column_is_parsed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(markup, "PAGES_AT_A_TIME", 2)
    sources = [None if i % 7 == 0 else f"<p>{i}" for i in range(60)]
    actual = evaluate(
        spark,
        lambda html_col: extract_elements(html_col, "p", {"text": TEXT})["text"],
        sources,
    )
    assert actual == [[source[3:]] if source else [] for source in sources]
