"""Tests for main text extraction, using synthetic pages with known article text."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalogwatch.llm import queries
from catalogwatch.llm.main_text import extract, main_text, compute_path_ratios
from catalogwatch.llm.page_blocks import extract_text_blocks
from tests.llm.corpora import to_multiset, create_df, prose

ONE, TWO, THREE, OTHER = (
    ", ".join(prose(random.Random(f"{n}{m}"), 9) for m in range(5)) + "."
    for n in range(4)
)
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(30)
)
STORY = f"<h1>Title</h1><p>{ONE}</p><h2>Part two</h2><p>{TWO}<ul><li>salt<li>lime</ul><p>{THREE}</p>"
STORY_TEXT = "\n\n".join(["Title", ONE, "Part two", TWO, "salt", "lime", THREE])

PAGES = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}
        <aside><p>{OTHER}</p></aside><div class="ad-slot">{OTHER}</div><footer>By us.</footer></article>
        <section id="comments">{f"<article><p>{OTHER}</p></article>" * 40}</section></main>
        <form><p>{OTHER}</p><button>Go</button></form><div class="cookieNotice">{OTHER}</div>""",
    "meaningless class names": f"""<div class=a><ul>{LINKS}</ul></div><div class=b>Free delivery</div>
        <div class=c><div class=d>{STORY}</div><div class=e><h3>More</h3><ul>{LINKS}</ul><p>Sale now on</div></div>
        <div class=f><p>Copyright 2024</p><p>Imprint</p></div>""",
    "a title in its own box": f"""<div class=a>Log in</div><div class=b><h1>Title</h1></div>
        <div class=c>{STORY.removeprefix("<h1>Title</h1>")}</div>""",
    "no containers": f"<body><div>Home | Shop</div>{STORY}<div>2024</div></body>",
    "everything in a form": f"<form><div class='has-sidebar'><article>{STORY}</article></div></form>",
    "a table layout": f"<table><tr><td class=left><ul>{LINKS}</ul>Search<td class=middle>{STORY}</table>",
    "nothing named at all": f"""<div class=a><div class=b>{OTHER[:200]}</div><div class=c>{STORY}</div><div class=d>
        <h3>Replies</h3>{f"<div class=e><p>Ana</p><p>{OTHER}</p></div>" * 30}</div><div class=f><p>{OTHER}</div>""",
    "boxes within the article": f"""<div class=a><div class=b><h1>Title</h1></div><div class=c><p>{ONE}</div>
        <div class=d><h2>Part two</h2><p>{TWO}<div><table><tr><td><div>salt</div><td>lime</table></div><p>{THREE}""",
    "wrappers named after their furniture": f"""<div class="site-header"><h1>Site</h1></div>
        <div class="layout-sidebar-right"><article class="post comments-open">{STORY}
        <div class="share-box"><p>{OTHER}</p></div></article><div class="sidebar"><h1>More</h1><p>{OTHER}</div>""",
    "a title in a named header": f"""<div class="page-header"><p>{OTHER}</p></div><div class=a>
        <div class="entry-header"><h1>Title</h1></div><div class=b>{STORY.removeprefix("<h1>Title</h1>")}</div>""",
    "a wrapper named after its header": f'<div class="site header-fixed"><article>{STORY}</article></div>',
    "a wrapper named after its menu": f'<div class="page nav-closed"><div class=a>{STORY}</div></div><div>2024, us.',
    "a story in a form": f"<form><div class=a><ul>{LINKS}</ul></div><div class=b>{STORY}</div></form><p>Imprint",
    "an unclosed menu": f"<nav><ul>{LINKS}</ul><article>{STORY}</article><footer>{OTHER}</footer>",
    "very many named comments": f"<div class=a>{STORY}</div><div class=comments>{f'<p>{OTHER}</p>' * 200}</div>",
    "unnamed comments": f"<article>{STORY}</article><div class=x>{f'<div class=y><p>{OTHER}</p></div>' * 30}</div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(PAGES[layout]) == STORY_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&lt;c&gt; &#233;&#x1F600;\n\t<b>bo</b>ld<br>next</p>",
            "a & b <c> é😀 bold next",
        ),
        (
            "<title>T</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p><b>one<p>two",
            "one\n\ntwo",
        ),
        (
            "<article><header><h1><a href=/>Title</a></h1></header><p hidden>no</p><p>yes</article>",
            "Title\n\nyes",
        ),
        ("</div><![if x]><![unknown[ ]]>plain text", "plain text"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{ONE}</nav><ul>{LINKS}</ul>", ""),
        (
            f"<div class=sidebar><h1>More</h1><p>{ONE}</div><div class=cookie-box><h1>Cookies</h1><p>{TWO}</div>",
            "",
        ),
    ],
    ids=[
        "references",
        "unread elements",
        "own header",
        "stray markup",
        "deep nesting",
        "no article",
        "only boxes",
    ],
)
def test_parses_markup_as_rendered_by_browser(page, text):
    assert extract(page) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;='\" x",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<tr>",
                "<a>",
                "<h1>",
                "<main>",
            ]
        )
    )
)
def test_malformed_markup_never_raises(fragments):
    assert isinstance(extract("".join(fragments)), str)


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (None, f"<p>{ONE}" * 10_000)]
    result_df = create_df(spark, rows, "page_id long, html string").select(
        "page_id", main_text(F.col("html"))
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, ""), (2, ""), (3, "x"), (3, "x"), (None, "\n\n".join([ONE] * 10_000))]
    )
    assert (
        create_df(spark, [], "html string").select(main_text(F.col("html"))).collect()
        == []
    )


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.sub(
            "<b>|<br>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL).group(1),
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_multiset(queries.page_main_text(spark, sample_dir)) == to_multiset(
        expected
    )


def test_keeps_article_sections_that_resemble_boilerplate():
    sections = {
        f'<section id="related-work"><h2>Related</h2><p>{OTHER}</section>': [
            "Related",
            OTHER,
        ],
        '<section id="social-impact"><p>Little.</section>': ["Little."],
        '<h2 id="market-share">Share</h2><pre>x <span class="hljs-comment"># why</span></pre>': [
            "Share",
            "x # why",
        ],
        "<ul><li><a href=a>First source</a><li><a href=b>Second source</a></ul>": [
            "First source",
            "Second source",
        ],
    }
    page = f"<nav>{LINKS}</nav><article>{STORY}{''.join(sections)}<div><a href=/t>A tag</a></div></article>"
    assert extract(page) == "\n\n".join([STORY_TEXT, *sum(sections.values(), [])])


def test_ratios_are_aggregated_per_tag_path():
    page = "<div><p>One, two.<p>Three <a>link</a></div><div><p>Four!</p><ul><li>x</ul></div>"
    assert list(compute_path_ratios(extract_text_blocks(page)).values()) == [
        (20 / 3, 1, 10),
        (1, 0, 1),
    ]


def test_path_ratios_find_sample_articles_without_semantic_markup(sample_dir):
    for page in pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist():
        generic_page = re.sub("<(/?)(?:article|nav|footer)>", r"<\1div>", page).replace(
            'class="ad"', 'class="x"'
        )
        assert extract(generic_page) == extract(page) != extract(page, threshold=0)
