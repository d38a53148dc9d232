"""Match products against subscribers' brand watchlists.

Each watchlist belongs to one listing, so the table grows with the number of listings and is joined
rather than broadcast.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.functions.text import (
    ColumnOrName,
    casefold,
    normalize_label,
    split_list,
)
from catalogwatch.operators.diff import side_select_exprs
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import (
    keep_first_occurrences,
    page_block,
    with_preceding_aggregates,
)
from catalogwatch.operators.snapshots import (
    select_distinct_rows,
    get_latest_snapshot_rows,
)
from catalogwatch.operators.term_trie import find_contained_terms
from catalogwatch.sources.schemas import PRICES, RUN_KEY
from catalogwatch.sources.workspace import materialize

# Product columns included in an alert.
ALERT_COLUMNS = ("product_id", "brand", "name", *PRICES, "promo", "enlace")

# Listings with up to this many terms compare every term with every row. Listings with more use a trie.
TERMS_TRIED_DIRECTLY = 1000


@dataclass(frozen=True)
class MatchRule:
    """Defines how a user-entered list is split into terms, and how terms and products are normalized for matching."""

    name: str
    separators: str
    match_key: Callable[[ColumnOrName], Column]


SUBSTRING = MatchRule("substring", "[,;]", F.lower)
EXACT = MatchRule("exact", "[\n,;]", normalize_label)
CASEFOLD = MatchRule("casefold", "[\r\n]", casefold)
MATCH_RULES = (SUBSTRING, EXACT, CASEFOLD)


def get_watched_terms(
    watchlists: DataFrame, rule: MatchRule, default_threshold: float = BIG_DISCOUNT
) -> DataFrame:
    """Return one row per watchlist and distinct ``match_key``, with its ``prefix`` and ``threshold``."""
    match_keys = F.transform(
        split_list("terms", rule.separators), lambda term: rule.match_key(term)
    )
    return watchlists.select(
        "watchlist_id",
        "prefix",
        F.coalesce("threshold", F.lit(float(default_threshold))).alias("threshold"),
        F.explode(F.array_distinct(match_keys)).alias("match_key"),
    )


def explain_watchlists(watchlists: DataFrame) -> DataFrame:
    """Show how each rule parses each watchlist: its distinct terms in order, with the spelling of the first occurrence."""
    parsed_terms = reduce(
        DataFrame.unionByName,
        (
            watchlists.select(
                "watchlist_id",
                F.posexplode(split_list("terms", rule.separators)).alias("pos", "term"),
            ).withColumns(
                {"match_rule": F.lit(rule.name), "match_key": rule.match_key("term")}
            )
            for rule in MATCH_RULES
        ),
    )
    terms = keep_first_occurrences(
        parsed_terms, ["watchlist_id", "match_rule"], ["match_key"], "pos", "term_no"
    )
    return terms.select("watchlist_id", "match_rule", "match_key", "term", "term_no")


def get_alert_candidates(differences: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the NEW and CHANGED records, with their current values under the original column names."""
    current_values = side_select_exprs("new", "page_idx", "pos", *ALERT_COLUMNS)
    return differences.filter("change_type != 'REMOVED'").selectExpr(
        *RUN_KEY, "change_type", *current_values, *extra_columns
    )


def find_exact_matches(
    rows: DataFrame, watchlists: DataFrame, default_threshold: float = BIG_DISCOUNT
) -> DataFrame:
    """Return each row once per watchlist that lists its brand and whose discount threshold it meets.

    Matching ignores case and spacing, and the returned ``brand`` is normalized.
    """
    terms = get_watched_terms(watchlists, EXACT, default_threshold).withColumnRenamed(
        "match_key", "brand"
    )
    return (
        rows.withColumn("brand", EXACT.match_key("brand"))
        .transform(lookup, terms, ["prefix", "brand"])
        .filter("discount_pct >= threshold")
        .selectExpr("watchlist_id", *rows.columns)
    )


def find_casefold_matches(
    rows: DataFrame, watchlists: DataFrame, default_threshold: float = BIG_DISCOUNT
) -> DataFrame:
    """Like :func:`find_exact_matches`, for lists with one brand per line. Spacing matters; a null discount counts as 0."""
    return (
        rows.withColumn("match_key", CASEFOLD.match_key("brand"))
        .transform(
            lookup,
            get_watched_terms(watchlists, CASEFOLD, default_threshold),
            ["prefix", "match_key"],
        )
        .filter("nvl(discount_pct, 0) >= threshold")
        .selectExpr("watchlist_id", *rows.columns)
    )


def mentions(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each row once per distinct ``match_key`` of its listing that its brand or name contains.

    Terms are deduplicated across subscribers, so each is evaluated once. Listings with very many terms
    use a trie, so their rows are joined only to the terms they contain.
    """
    distinct_terms = terms.select("prefix", "match_key").distinct()
    search_columns = {
        "_brand": SUBSTRING.match_key("brand"),
        "_name": SUBSTRING.match_key("name"),
    }

    def match_directly(candidate_terms: DataFrame) -> DataFrame:
        contains_term = "contains(_brand, match_key) OR contains(_name, match_key)"
        matches = lookup(
            rows.withColumns(search_columns), candidate_terms, "prefix"
        ).filter(contains_term)
        return matches.select(*rows.columns, "match_key")

    trie_listings = (
        distinct_terms.groupBy("prefix")
        .count()
        .filter(F.col("count") > TERMS_TRIED_DIRECTLY)
        .select("prefix")
    )
    if trie_listings.isEmpty():
        return match_directly(distinct_terms)
    trie_listings, rows = materialize(trie_listings, "long-lists"), materialize(
        rows, "searched-rows"
    )
    text_id = F.unhex(F.sha2(F.to_json(F.array("brand", "name")), 256))
    trie_rows = lookup(rows, trie_listings, "prefix", "left_semi").withColumn(
        "text_id", text_id
    )
    distinct_texts = trie_rows.select(
        "prefix", "text_id", F.explode(F.array(*search_columns.values())).alias("text")
    ).distinct()
    matched_terms = find_contained_terms(
        distinct_texts, lookup(distinct_terms, trie_listings, "prefix", "left_semi")
    )
    trie_matches = lookup(trie_rows, matched_terms, ["prefix", "text_id"]).select(
        *rows.columns, "match_key"
    )
    return match_directly(
        lookup(distinct_terms, trie_listings, "prefix", "left_anti")
    ).union(trie_matches)


def find_substring_matches(rows: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each distinct row once per watchlist with a term that its brand or name contains, ignoring case."""
    terms = get_watched_terms(watchlists, SUBSTRING)
    matches = lookup(mentions(rows, terms), terms, ["prefix", "match_key"])
    return matches.selectExpr("watchlist_id", *rows.columns).distinct()


def build_substring_digest(rows: DataFrame, watchlists: DataFrame) -> DataFrame:
    """For each watchlist and term, count the matching products in the latest snapshot and find their best discount.

    Terms with no matches are included, since they are usually typos.
    """
    terms = get_watched_terms(watchlists, SUBSTRING)
    latest_rows = select_distinct_rows(
        get_latest_snapshot_rows(rows), "brand", "name", "discount_pct"
    )
    term_stats = (
        mentions(latest_rows, terms)
        .groupBy("prefix", "match_key")
        .agg(
            F.expr("count(*) AS n_matches"),
            F.expr("count_if(discount_pct > 0) AS n_discounted"),
            F.expr("max(discount_pct) AS best_discount"),
        )
    )
    return lookup(terms, term_stats, ["prefix", "match_key"], "left").selectExpr(
        "watchlist_id",
        "match_key AS term",
        "nvl(n_matches, 0) AS n_matches",
        "nvl(n_discounted, 0) AS n_discounted",
        "best_discount",
    )


def rank_alerts(matches: DataFrame) -> DataFrame:
    """Add ``alert_no``, the position in a subscriber's report, ordered by brand and then by descending discount."""
    ranked = with_preceding_aggregates(
        materialize(matches, "hits"),
        ["watchlist_id", "stamp", "change_type"],
        ["brand", F.desc("discount_pct"), "page_idx", "pos"],
        F.struct(
            "brand", F.expr("-discount_pct AS depth"), page_block().alias("pages")
        ),
        sums={"alert_no": F.lit(1)},
    )
    return ranked.withColumn("alert_no", F.col("alert_no") + 1)
