"""Bloom filter joins for key sets too large to broadcast, which avoid shuffling non-matching rows.

The Bloom filter is stored as a DataFrame. Each row is a page of 64-bit words, and each key sets four bits of one
word. It uses about three bytes per key regardless of key width, with a false positive rate of about 0.5%. It is
broadcast instead of the keys, so it is capped at :data:`MAX_PAGES` (about 50 MB). The false positive rate rises above
16 million keys, and the filter is skipped above 134 million. It only prefilters an exact join and never affects results.

The keys are read more than once, so they should come from a materialized table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize_with_metrics

MAX_PAGES = 1 << 18

_WORDS_PER_PAGE = 16
_KEYS_PER_PAGE = 64
# At this many keys per page, the false positive rate exceeds 50%.
_KEYS_IN_FULL_PAGE = 512
_BYTES_PER_VALUE = 32


def bloom_prefilter(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return the rows that match ``keys`` on all key columns, plus false positives, without shuffling ``rows``.

    ``n_keys`` is an upper bound on the key count. If the keys are small enough for Spark to broadcast, no filter is
    needed and all rows are returned.
    """
    return (
        _join_bloom_filter(rows, keys, n_keys, "left_semi")
        if _needs_bloom_filter(keys, n_keys)
        else rows
    )


def anti_join_keys(
    rows: DataFrame,
    excluded_keys: DataFrame,
    n_keys: int,
    others: DataFrame | None = None,
) -> DataFrame:
    """Anti join on all columns of ``excluded_keys``, shuffling few of the retained rows. May scan ``rows`` twice.

    If ``others`` contains all remaining keys of ``rows``, none of them null, few of the excluded rows are shuffled
    either: a second Bloom filter, built from the false positives of the first, removes them before the join.
    """
    join_keys = excluded_keys.columns
    if not _needs_bloom_filter(excluded_keys, n_keys):
        # Spark estimates a filtered table at its full size. The row count only bounds the size of numeric keys.
        if _can_broadcast(excluded_keys, n_keys) and all(
            isinstance(field.dataType, NumericType) for field in excluded_keys.schema
        ):
            excluded_keys = F.broadcast(excluded_keys)
        return lookup(rows, excluded_keys, join_keys, "left_anti").select(rows.columns)
    unmatched, candidates = (
        _join_bloom_filter(rows, excluded_keys, n_keys, how)
        for how in ("left_anti", "left_semi")
    )
    if others is None:
        return unmatched.unionByName(
            lookup(candidates, excluded_keys, join_keys, "left_anti")
        )
    false_positives = _join_bloom_filter(
        others.select(join_keys), excluded_keys, n_keys, "left_semi"
    )
    false_positives, metrics = materialize_with_metrics(
        false_positives, "mistaken-keys", size="count(*)"
    )
    candidates = _join_bloom_filter(
        candidates, false_positives, metrics["size"], "left_semi", seed=1
    )
    return unmatched.unionByName(
        lookup(candidates, false_positives, join_keys, "left_semi")
    )


def _can_broadcast(keys: DataFrame, n_keys: int) -> bool:
    """Estimate whether the keys fit the session's broadcast threshold, assuming they are not long strings."""
    return (
        n_keys * len(keys.columns) * _BYTES_PER_VALUE
        <= keys.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _needs_bloom_filter(keys: DataFrame, n_keys: int) -> bool:
    return not _can_broadcast(keys, n_keys) and n_keys <= MAX_PAGES * _KEYS_IN_FULL_PAGE


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int, how: str, seed: int = 0
) -> DataFrame:
    """Semi or anti join ``rows`` with a Bloom filter of ``keys``.

    Spark would push a later semi join below any other join type.
    """
    n_pages = min(n_keys // _KEYS_PER_PAGE + 1, MAX_PAGES)
    page, word, bitmask = _bloom_address(
        [keys[name] for name in keys.columns], n_pages, seed
    )
    word_aggs = (
        F.expr(f"bit_or(if(word = {word_idx}, bits, 0L))")
        for word_idx in range(_WORDS_PER_PAGE)
    )
    addresses = keys.select(
        page.alias("_page"), word.alias("word"), bitmask.alias("bits")
    )
    bloom_filter = addresses.groupBy("_page").agg(F.array(*word_aggs).alias("_words"))

    # Cast to the key types, because the same number hashes differently in types of different widths.
    page, word, bitmask = _bloom_address(
        [F.col(field.name).try_cast(field.dataType) for field in keys.schema],
        n_pages,
        seed,
    )
    might_contain = (page == bloom_filter["_page"]) & (
        F.get(bloom_filter["_words"], word).bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def _bloom_address(
    key: list[Column], n_pages: int, seed: int
) -> tuple[Column, Column, Column]:
    """Return a key's page index, word index and bitmask, derived from disjoint bit ranges of one hash."""
    key_hash = F.xxhash64(F.lit(seed), *key)

    def slice_hash(shift: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), slice_hash(shift, 64))
        for shift in (0, 6, 12, 18)
    )
    return (
        slice_hash(28, n_pages),
        slice_hash(24, _WORDS_PER_PAGE),
        reduce(Column.bitwiseOR, bits),
    )
