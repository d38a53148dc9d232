"""Learn CSS selectors for product cards, names and prices from a site's own pages.

No labels are needed because listing pages share a common structure: a card is a repeated element that
contains exactly one link target, a price and some other text, the longest of which is the name. Each
element casts a vote for its *signature*, which is its tag and classes written as a CSS selector.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.fetches import HTML_RUNNERS, is_ok_with_body
from catalogwatch.functions.markup import (
    TEXT,
    Field,
    PageBatch,
    attribute,
    tag_field,
    extract_elements,
    struct_field,
)
from catalogwatch.functions.prices import amounts_in
from catalogwatch.functions.text import normalize_whitespace
from catalogwatch.functions.urls import url_host, resolve_link
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize, repartition_small_input

# A site may serve different markup to different runners.
LAYOUT_KEYS = ("site", "runner")

# Minimum fraction of a signature's occurrences that must contain a name or price for it to be selected as such.
MIN_VOTE_SHARE = 0.6

# Emphasis tags without a class. Their text is attributed to the parent element.
EMPHASIS_SELECTOR = ", ".join(
    f"{tag}:not([class])" for tag in ("b", "strong", "i", "em", "mark")
)


def _page_relative_indices(pages: PageBatch, numbers: np.ndarray) -> pa.Array:
    return pa.array(
        numbers - pages.roots[pages.roots.searchsorted(numbers, "right") - 1]
    )


_ANCESTOR_FIELD = struct_field(
    element=Field(_page_relative_indices, pa.int64()),
    signature=tag_field(
        lambda tag: ".".join(
            [tag.name, *sorted((tag.attributes or {}).get("class", "").split())]
        )
    ),
)


def _find_text_and_link_elements(pages: PageBatch) -> np.ndarray:
    text_elements = pages.owners[
        pages.text_places.compress(list(map(bool, pages.texts)))
    ]
    text_elements = np.where(
        pages.matching(EMPHASIS_SELECTOR)[text_elements],
        pages.parents(text_elements),
        text_elements,
    )
    return np.union1d(text_elements, np.flatnonzero(pages.matching("a[href]")))


def _ancestor_paths(pages: PageBatch, elements: np.ndarray) -> pa.Array:
    """Return the path from each element up through all its ancestors, innermost first."""
    levels = [elements]
    path_ids = [np.arange(len(elements))]
    while len(levels[-1]):
        parents = pages.parents(levels[-1])
        has_parent = parents != levels[-1]
        levels.append(parents[has_parent])
        path_ids.append(path_ids[-1][has_parent])
    path_ids = np.concatenate(path_ids)
    offsets = pa.array(np.append(0, np.bincount(path_ids).cumsum()), pa.int32())
    path_elements = np.concatenate(levels)[np.argsort(path_ids, kind="stable")]
    return pa.ListArray.from_arrays(offsets, _ANCESTOR_FIELD.read(pages, path_elements))


_FIELDS = {
    "text": TEXT,
    "href": attribute("href"),
    "path": Field(_ancestor_paths, pa.list_(_ANCESTOR_FIELD.kind)),
}


def page_contents(fetches: DataFrame) -> DataFrame:
    """Return one row per listing page element that contains text or a link.

    ``holder`` is the element's CSS selector. It includes the parent if the parent has a class and the element does not.
    """
    pages = repartition_small_input(
        fetches.filter(F.col("runner").isin(*HTML_RUNNERS) & is_ok_with_body())
    )
    holder_expr = """
        if(contains(path[0].signature, '.') OR NOT contains(get(path, 1).signature, '.'),
           path[0].signature,
           concat_ws(' ', get(path, 1).signature, path[0].signature)) AS holder"""
    contents = (
        pages.select(
            "fetch_id",
            "prefix",
            "runner",
            "url",
            F.inline(extract_elements("html", _find_text_and_link_elements, _FIELDS)),
        )
        .withColumn("text", normalize_whitespace("text"))
        .select(
            url_host("url").alias("site"),
            "runner",
            "prefix",
            "fetch_id",
            F.expr("path[0].element AS element"),
            F.expr(holder_expr),
            F.expr("slice(path, 2, size(path)) AS ancestors"),
            "text",
            F.nullif(amounts_in("text"), F.array()).alias("amounts"),
            F.substring_index(resolve_link("url", "href"), "#", 1).alias("link"),
        )
    )
    return materialize(contents, "page-contents")


def _learn_card_selectors(contents: DataFrame) -> DataFrame:
    """Pick the signature that most often matches a card in each listing, and combine these per layout.

    Each non-card element adds a small penalty to its signature's score. Ties go to the innermost signature.
    """
    is_card = "min(link) = max(link) AND count(amounts) > 0 AND count_if(amounts IS NULL AND text != '') > 0"
    return (
        contents.withColumn("link", F.when(F.isnotnull("link"), F.xxhash64("link")))
        .selectExpr("*", "inline(ancestors) AS (card, signature)")
        .filter("card > 0")
        .groupBy(*LAYOUT_KEYS, "prefix", "signature", "fetch_id", "card")
        .agg(F.expr(f"nvl({is_card}, false) AS is_card"))
        .groupBy(*LAYOUT_KEYS, "prefix", "signature")
        .agg(
            F.expr("sum(if(is_card, 1, -0.25D)) AS score"),
            F.expr("avg(card) AS inwardness"),
        )
        .filter("score > 0")
        .groupBy(*LAYOUT_KEYS, "prefix")
        .agg(F.expr("max(struct(score, inwardness, signature)).signature AS signature"))
        .groupBy(*LAYOUT_KEYS)
        .agg(
            F.expr(
                "array_join(sort_array(collect_set(signature)), ', ') AS card_selector"
            )
        )
    )


def _filter_to_cards(contents: DataFrame, selectors: DataFrame) -> DataFrame:
    card_expr = "get(filter(ancestors, each -> array_contains(split(card_selector, ', '), each.signature)), 0).element"
    return (
        lookup(contents, selectors, LAYOUT_KEYS)
        .withColumn("card", F.expr(card_expr))
        .filter("card IS NOT NULL")
    )


def learn_selectors(contents: DataFrame) -> DataFrame:
    """Learn CSS selectors for the card, and for the name and prices within it, per site and runner.

    ``n_cards`` is the number of cards supporting the selectors. Layouts with no detected cards produce no row.
    """
    group_cols = [*LAYOUT_KEYS, "card_selector"]
    cards = (
        _filter_to_cards(
            contents.filter("text != ''"),
            materialize(_learn_card_selectors(contents), "card-selectors"),
        )
        .groupBy(*group_cols, "fetch_id", "card")
        .agg(
            F.expr(
                "max(struct(length(text), holder)) FILTER (WHERE amounts IS NULL) AS longest"
            ),
            F.expr(
                "collect_set(struct(holder, amounts IS NOT NULL AS is_price)) AS parts"
            ),
        )
    )

    def build_selector_expr(vote_share_col: str) -> str:
        return f"nullif(array_join(sort_array(collect_list(if({vote_share_col} >= {MIN_VOTE_SHARE}, holder, NULL))), ', '), '')"

    return (
        cards.selectExpr("*", "posexplode(parts) AS (nth, part)")
        .groupBy(*group_cols, F.col("part.holder").alias("holder"))
        .agg(
            F.expr(
                "avg(int(part.holder <=> longest.holder AND NOT part.is_price)) AS as_name"
            ),
            F.expr("avg(int(part.is_price)) AS as_price"),
            F.expr("count_if(nth = 0) AS n_cards"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(f"{build_selector_expr('as_name')} AS name_selector"),
            F.expr(f"{build_selector_expr('as_price')} AS price_selector"),
            F.expr("sum(n_cards) AS n_cards"),
        )
    )


def extract_with_selectors(contents: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return one row per card matched by the learned selectors, with its name, link and minimum and maximum price."""

    def matches_selector(selector_col: str) -> str:
        return f"array_contains(split({selector_col}, ', '), holder)"

    return (
        _filter_to_cards(contents, selectors)
        .withColumn(
            "prices",
            F.when(F.expr(matches_selector("price_selector")), F.col("amounts")),
        )
        .groupBy("fetch_id", "card")
        .agg(
            F.expr(
                f"min_by(text, element) FILTER (WHERE text != '' AND {matches_selector('name_selector')}) AS name"
            ),
            F.expr("min_by(link, element) FILTER (WHERE link IS NOT NULL) AS enlace"),
            F.expr("min(array_min(prices)) AS min_price"),
            F.expr("max(array_max(prices)) AS max_price"),
        )
    )
