"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.llm.arrays import UnionFind, run_start_mask, iter_word_chunks
from catalogwatch.llm.bit_slices import find_close_pairs
from catalogwatch.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    deduplicate_by_key,
    nest_with_key,
)
from catalogwatch.llm.groups import with_group_minimum
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.sieve import bloom_prefilter, anti_join_keys
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    choose_task_count,
)

BUCKET_ROWS = 4096
MAX_RADIUS = 7
_SEED = 42
_ROWS_PER_TASK = 200_000
_BUCKET_KEYS = ["mask", "masked"]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in the XXH64 of more than half the word shingles, including duplicates, after lowercasing
    A-Z. A text shorter than ``shingle_words`` words is a single shingle; a null text or one without words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with its ``doc_id``, document key, ``fingerprint``, ``component_id`` (the minimum
    ``doc_id`` in the group) and ``kept`` (whether it is the group's first document). Texts without words form a
    single group. ``component_id`` is null only if all ids in the group are null. No match is missed, regardless of
    ``bucket_rows``. Empty input returns no rows.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise Refused(f"the radius must be between 0 and {MAX_RADIUS} bits")
    fingerprints = select_keyed_text(docs).select(
        "doc_id",
        *DOC_KEY,
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    edges = link_fingerprints(fingerprints.select("fingerprint"), radius, bucket_rows)
    grouped = with_group_minimum(
        fingerprints, "fingerprint", edges, F.struct(*DOC_KEY, "doc_id")
    )
    is_kept = F.struct(*DOC_KEY) == F.col("least").dropFields("doc_id")
    return grouped.select(
        "doc_id",
        *DOC_KEY,
        "fingerprint",
        grouped.least.doc_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`group_near_duplicates` group: the one with the minimum id, with all its columns."""
    groups = (
        group_near_duplicates(docs, shingle_words, radius)
        .groupBy(*DOC_KEY, "kept")
        .count()
    )
    needs_dedup = "NOT kept OR count > 1"
    groups, metrics = materialize_with_metrics(
        groups,
        "verdicts",
        thinned=f"count_if({needs_dedup})",
        repeated="count_if(kept AND count > 1)",
    )
    affected_keys = groups.filter(needs_dedup)
    result = anti_join_keys(
        nest_with_key(docs),
        affected_keys.select(DOC_KEY),
        metrics["thinned"],
        others=groups.filter(~F.expr(needs_dedup)),
    )
    if metrics["repeated"]:
        duplicate_keys = materialize(
            affected_keys.filter("kept").select(DOC_KEY), "repeated"
        )
        duplicate_rows = lookup(
            bloom_prefilter(nest_with_key(docs), duplicate_keys, metrics["repeated"]),
            duplicate_keys,
            DOC_KEY,
            "left_semi",
        )
        result = result.unionByName(deduplicate_by_key(duplicate_rows))
    return result.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges that yield the same connected components as all ``fingerprint`` pairs within ``radius``.

    Each task reduces its pairs to a spanning forest, so a cluster needs one edge per member rather than per pair.
    """

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*_BUCKET_KEYS, "fingerprint")]
        )
        values = table["fingerprint"].to_numpy()
        is_bucket_start = run_start_mask(
            *(table[name].to_numpy() for name in _BUCKET_KEYS)
        )
        forest = UnionFind(len(values))
        for left, right in find_close_pairs(
            values,
            np.maximum.accumulate(np.arange(len(values)) * is_bucket_start),
            radius,
        ):
            forest.link(left, right)
        return pa.table(
            [values[endpoints] for endpoints in forest.edges()], ["member", "root"]
        )

    n_tasks = max(
        choose_task_count(fingerprints.sparkSession),
        fingerprints.count() * (radius + 1) // _ROWS_PER_TASK,
    )
    buckets = _assign_buckets(
        fingerprints.distinct(), radius, max(bucket_rows, 2 ** (radius + 1)), n_tasks
    )
    return buckets.groupBy("level", "task").applyInArrow(
        build_spanning_forest, "member long, root long"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int, n_tasks: int
) -> DataFrame:
    """Replicate distinct fingerprints into buckets of at most ``bucket_rows``, so any pair within ``radius`` shares one.

    By the pigeonhole principle, such a pair agrees on at least one of ``radius + 1`` disjoint sets of bits. Oversized
    buckets are split recursively on their unmasked bits, which terminates because few free bits allow few values.
    """
    rows, masks, levels = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.create_map(
            *(
                item
                for mask in masks
                for item in (F.lit(mask), F.lit(_refine_mask(mask, radius)))
            )
        )
        rows = rows.select(
            "fingerprint",
            F.explode(
                refined_masks.cast("map<long, array<long>>")[F.col("mask")]
            ).alias("mask"),
        )
        rows = rows.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))
        oversized_buckets = materialize(
            rows.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > bucket_rows),
            "crowded-buckets",
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]

        small_buckets = (
            lookup(rows, oversized_buckets, _BUCKET_KEYS, "left_anti")
            if masks
            else rows
        )
        task_id = F.pmod(
            F.xxhash64(*_BUCKET_KEYS), F.lit(n_tasks * (radius + 1) ** len(levels))
        )
        small_buckets = small_buckets.withColumns(
            {"level": F.lit(len(levels)), "task": task_id}
        )
        levels.append(
            levels[-1].unionByName(small_buckets) if levels else small_buckets
        )
        rows = lookup(rows, oversized_buckets, _BUCKET_KEYS, "left_semi")
    return levels[-1]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the free bits evenly into ``radius + 1`` blocks and return ``mask`` extended by each, as signed longs."""
    free_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks, so that their memory use does not grow with the text length."""
    words, n_words = [], 0
    for chunk in iter_word_chunks(text.lower()):
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk, n_words + len(chunk)
        yield map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_weights = np.zeros(64, np.int64)
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bit_weights += 2 * bit_counts - len(hashes)
    return int(np.packbits(bit_weights > 0, bitorder="little").view("<i8")[0])
