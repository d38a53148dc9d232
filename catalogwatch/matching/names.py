"""Match products across sites by the Jaccard similarity of their names.

Names are compared as word sets, and every qualifying pair is found. Identical sets are deduplicated
before matching. Most names are short and are matched with an equi-join alone; only long ones need
candidate generation and verification.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.functions.text import words
from catalogwatch.operators.joins import lookup, auto_salted_join
from catalogwatch.operators.snapshots import get_latest_site_products
from catalogwatch.sources.workspace import materialize

MIN_WORDS = 3
MIN_JACCARD = 0.8


def find_similar_products(
    snapshot_rows: DataFrame, listings: DataFrame, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Return cross-site product pairs whose latest names have a Jaccard similarity of at least ``min_jaccard``."""
    if not 0 < min_jaccard < 1:
        raise Refused("min_jaccard must lie between 0 and 1")
    products = (
        get_latest_site_products(
            snapshot_rows.filter("name IS NOT NULL"), listings, "name"
        )
        .select("site", "product_id", F.sort_array(words("name")).alias("words"))
        .filter(f"size(words) >= {MIN_WORDS}")
        .selectExpr("site", "product_id", "array_join(words, ' ') AS text")
    )
    products = materialize(products, "named-products")
    texts = products.select("text").distinct()
    matches = _find_similar_texts(texts, Fraction(str(min_jaccard)))
    directed_matches = matches.selectExpr(
        "inline(array(struct(small AS text_a, large AS text_b), struct(large AS text_a, small AS text_b)))",
        "jaccard",
    ).unionByName(texts.selectExpr("text AS text_a", "text AS text_b", "1D AS jaccard"))

    # Join to sites before their products, so same-name products within one site are never expanded into pairs.
    products_b = products.toDF("site_b", "product_id_b", "text_b")
    text_matches = lookup(
        products.toDF("site_a", "product_id_a", "text_a"), directed_matches, "text_a"
    ).drop("text_a")
    text_sites = products_b.select("text_b", "site_b").distinct()
    site_matches = auto_salted_join(
        materialize(text_matches, "sought-names"), text_sites, ["text_b"]
    ).filter("site_a < site_b")
    pairs = auto_salted_join(
        materialize(site_matches, "offering-sites"), products_b, ["text_b", "site_b"]
    )
    return pairs.select("site_a", "product_id_a", "site_b", "product_id_b", "jaccard")


def _find_similar_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (``small``, ``large``) of distinct word sets whose ``jaccard`` is at least ``threshold``."""
    word_sets = texts.selectExpr("text", "split(text, ' ') AS words")
    # Reaching the threshold takes this many shared words for each word found in only one set. Sets of up to
    # `min_long_size` words can differ by only one word, so the smaller is the larger with one word removed.
    shared_per_difference = threshold / (1 - threshold)
    min_long_size = ceil(2 * shared_per_difference)
    deletion_variants = (
        word_sets.filter(
            f"size(words) > {ceil(shared_per_difference)} AND size(words) <= {min_long_size}"
        )
        .selectExpr("*", "explode(words) AS dropped")
        .selectExpr(
            "array_join(array_remove(words, dropped), ' ') AS small",
            "text AS large",
            "(size(words) - 1) / size(words) AS jaccard",
        )
    )
    short_matches = lookup(deletion_variants, texts.toDF("small"), "small")
    return short_matches.unionByName(
        _match_by_prefix_filter(
            word_sets.filter(f"size(words) >= {min_long_size}"), threshold
        )
    )


def _match_by_prefix_filter(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar word sets by prefix filtering.

    With words ordered rarest first, two similar sets must share a word in their prefixes, which cover about
    ``1 - threshold`` of each set.
    """
    word_sets = word_sets.withColumns(
        {"set_id": F.sha2("text", 256), "n_words": F.size("words")}
    )
    occurrences = word_sets.selectExpr("set_id", "n_words", "explode(words) AS word")
    frequencies = occurrences.groupBy("word").count()
    prefix_words = (
        lookup(occurrences, frequencies, "word")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("set_id").orderBy("count", "word")),
        )
        .filter(
            f"count > 1 AND (n_words - rank + 1) * {threshold.denominator}L >= n_words * {threshold.numerator}L"
        )
        .select("word", "set_id", "n_words")
    )
    prefix_words = materialize(prefix_words, "rarest-words")
    small = prefix_words.toDF("word", "small_id", "n_small")
    large = prefix_words.toDF("word", "large_id", "n_large")
    candidates = (
        auto_salted_join(small, large, ["word"])
        .filter(
            "struct(n_small AS n, small_id AS id) < struct(n_large AS n, large_id AS id)"
        )
        .filter(
            f"n_small * {threshold.denominator}L >= n_large * {threshold.numerator}L"
        )
        .drop("word")
        .distinct()
    )
    texts_by_id = word_sets.select("set_id", "text")
    return (
        lookup(candidates, texts_by_id.toDF("small_id", "small"), "small_id")
        .transform(lookup, texts_by_id.toDF("large_id", "large"), "large_id")
        .withColumn(
            "n_shared",
            F.expr("size(array_intersect(split(small, ' '), split(large, ' ')))"),
        )
        .selectExpr(
            "small", "large", "n_shared / (n_small + n_large - n_shared) AS jaccard"
        )
        .filter(F.col("jaccard") >= float(threshold))
    )
