"""Content-based sharding that co-locates all duplicates of a text window in one small shard.

Sharding by document would require querying each shard's index with every other shard. Instead, each
window is routed by its *anchor* (minimizer), the minimum hash of the shorter n-grams it contains. Identical windows
have identical anchors, so no duplicate is missed and each shard is only searched against itself:

1. Count anchors per block of documents. Windows whose anchor occurs only once cannot be duplicates.
2. Assign each remaining anchor a *route* (partition key): the ID of a document segment that contains it. Adjacent
   anchors in duplicated text therefore share a route, and their windows are shuffled together as one *passage*.
3. Deduplicate byte-identical passages before indexing, which eliminates large groups of duplicates.
4. Hash-partition the routes into shards and search each one. A skewed route that exceeds the shard size, such as a
   common line in many different contexts, is resharded using whole windows as anchors.

Anchors only determine partitioning. Duplicates are detected by comparing the text itself or its SHA-256 digest.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.llm import arrays
from catalogwatch.llm.arrays import Texts, Tokens, run_start_mask
from catalogwatch.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_text
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize

SHARD_BYTES = 1 << 20

# Anchors are routed by segments of this size, unless they are so frequent that the duplicates would overflow a shard.
_SEGMENT_BYTES = 2048
_FREQUENT_ANCHOR_THRESHOLD = 256
_RARE_PASSAGE_THRESHOLD = 64
_WINDOWS_PER_PASSAGE = 1 << 15
_WINDOWS_PER_SCAN = 1 << 15

_POSITION_COLUMNS = [*DOC_KEY, "start"]
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, stop long"
_PASSAGE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in (*_POSITION_COLUMNS, "stop", "route")),
        ("text", pa.binary()),
    ]
)


@dataclass(frozen=True)
class WindowSpec:
    """Defines what counts as a duplicate window and how to search a shard for duplicates."""

    tokenize: Callable[[Texts], Tokens]
    length: int
    anchor_length: int
    # Whether an earlier occurrence in the same document counts, or only one in a document with a smaller ID.
    within_document: bool
    # Takes a shard's passages in corpus order, their ``doc_order`` and the window length. Returns the start and
    # stop offsets of the duplicates within the shard's bytes.
    search: Callable[[Texts, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor occurrence. Windows are indexed by their first token."""

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class _Passage(NamedTuple):
    doc_order: int
    doc_variant: int
    start: int
    stop: int
    route: int
    text: bytes | None


def with_repeated_spans(
    docs: DataFrame, spec: WindowSpec, shard_bytes: int
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``text`` and ``spans``, the sorted, possibly overlapping byte ranges of duplicates."""
    texts = select_keyed_text(docs).withColumn("text", F.col("text").cast("binary"))
    spans = _find_repeated_spans(
        texts.select(*DOC_KEY, F.lit(0).cast("long").alias("start"), "text"),
        spec,
        shard_bytes,
    )
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.array("start", "stop"))).alias("spans")
    )
    return lookup(texts, spans_by_doc, DOC_KEY, "left").select(
        "doc_id", "text", "spans"
    )


def cut_out(
    text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the sorted ``spans`` from ``text``, returning the remaining text and the merged ranges removed."""
    retained_chunks = []
    removed_ranges = []
    position = 0
    for start, stop in spans or ():
        if removed_ranges and start <= position:
            start = removed_ranges.pop()[0]
        else:
            retained_chunks.append(text[position:start])
        position = max(position, stop)
        removed_ranges.append((start, position))
    return b"".join([*retained_chunks, text[position:]]), removed_ranges


def _find_repeated_spans(
    texts: DataFrame, spec: WindowSpec, shard_bytes: int
) -> DataFrame:
    """Find duplicate spans in ``texts``, whose rows are whole documents or fragments at byte offset ``start``."""
    anchor_is_window = spec.anchor_length == spec.length
    block_bytes = shard_bytes // 4 if anchor_is_window else shard_bytes * 4
    passages = materialize(
        _nullify_duplicate_text(_find_shared_passages(texts, spec, block_bytes), spec),
        "passages",
    )
    spans = passages.filter("text IS NULL").select(*_POSITION_COLUMNS, "stop")
    distinct_passages = passages.filter("text IS NOT NULL")

    route_sizes = distinct_passages.groupBy("route").agg(
        F.sum(F.col("stop") - F.col("start")).alias("load")
    )
    total_bytes, max_route_bytes = route_sizes.agg(F.sum("load"), F.max("load")).first()
    if not anchor_is_window and (max_route_bytes or 0) > shard_bytes:
        skewed_routes = materialize(
            route_sizes.filter(F.col("load") > shard_bytes).select("route"),
            "crowded-routes",
        )
        skewed_passages = lookup(
            distinct_passages, skewed_routes, "route", "left_semi"
        ).select(*_POSITION_COLUMNS, "text")
        spans = spans.unionByName(
            _find_repeated_spans(
                skewed_passages, replace(spec, anchor_length=spec.length), shard_bytes
            )
        )
        distinct_passages = lookup(
            distinct_passages, skewed_routes, "route", "left_anti"
        )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        shard_texts = Texts.of(shard["text"])
        starts, stops = spec.search(
            shard_texts, shard["doc_order"].to_numpy(), spec.length
        )
        row_indices = np.searchsorted(shard_texts.offsets, starts, "right") - 1
        shift = (
            shard["start"].to_numpy()[row_indices] - shard_texts.offsets[row_indices]
        )
        return pa.table(
            [
                *shard.select(DOC_KEY).take(row_indices).columns,
                starts + shift,
                stops + shift,
            ],
            [*_POSITION_COLUMNS, "stop"],
        )

    shard_id = F.pmod(
        F.xxhash64("route"), F.lit(_group_count(texts, total_bytes, shard_bytes))
    )
    return spans.unionByName(
        distinct_passages.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(search_shard, _SPAN_SCHEMA)
    )


def _group_count(df: DataFrame, total_bytes: int | None, bytes_per_group: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // bytes_per_group + 1,
    )


def _find_shared_passages(
    texts: DataFrame, spec: WindowSpec, block_bytes: int
) -> DataFrame:
    """Return the passages whose anchors occur more than once, with their routes.

    Anchor counts are pre-aggregated per block, so even the most frequent anchor adds little to the shuffle. Rows are
    deduplicated within each block, or up front if a row has enough duplicates to overflow its block.
    """
    sizes = texts.groupBy(
        *_POSITION_COLUMNS, F.octet_length("text").alias("size")
    ).count()
    total_bytes, max_duplicate_bytes = sizes.selectExpr(
        "sum(size)", "nvl(max(size * (count - 1)), 0)"
    ).first()
    if max_duplicate_bytes > block_bytes:
        texts = texts.distinct()
    n_blocks = _group_count(texts, total_bytes, block_bytes)
    n_buckets = _group_count(texts, total_bytes, 4 * block_bytes)
    eligible_texts = texts.filter(F.octet_length("text") >= spec.length)
    blocks = eligible_texts.withColumn(
        "block", F.pmod(F.xxhash64(*_POSITION_COLUMNS), F.lit(n_blocks))
    ).groupBy("block")

    tallies = blocks.applyInArrow(
        lambda block: _count_anchors(block, spec, n_buckets),
        "bucket long, anchors array<long>, stretches array<int>, counts array<short>, source long",
    )
    routes = tallies.groupBy("bucket").applyInArrow(
        _route, "source long, anchors array<long>, routes array<long>"
    )
    return blocks.cogroup(routes.groupBy("source")).applyInArrow(
        lambda block, anchor_routes: _extract_passages(block, anchor_routes, spec),
        f"{_SPAN_SCHEMA}, route long, text binary",
    )


def _nullify_duplicate_text(passages: DataFrame, spec: WindowSpec) -> DataFrame:
    """Set ``text`` to null for passages that also occur earlier, extending per-block deduplication to the corpus.

    Rare passages are deduplicated with a window function. For frequent passages, an aggregation finds the first
    position, so their duplicates can stay spread across partitions and avoid skew.
    """
    passages = materialize(passages, "cut-passages").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    position = (
        F.struct(*_POSITION_COLUMNS) if spec.within_document else F.col("doc_order")
    )
    by_digest = passages.filter("text IS NOT NULL").groupBy("digest")
    frequent_passages = by_digest.agg(
        F.min(position).alias("first"), F.count("*").alias("n_equal")
    ).filter(f"n_equal > {_RARE_PASSAGE_THRESHOLD}")
    passages = lookup(
        passages,
        materialize(frequent_passages.drop("n_equal"), "frequent-passages"),
        "digest",
        "left",
    )

    is_resolved = F.isnull("text") | F.isnotnull("first")
    partition_key = F.when(is_resolved, F.xxhash64(*_POSITION_COLUMNS)).otherwise(
        F.xxhash64("text")
    )
    first_position = F.coalesce(
        "first", F.min(position).over(Window.partitionBy(partition_key, "text"))
    )
    return passages.withColumn(
        "text", F.when(first_position == position, F.col("text"))
    ).drop("digest", "first")


def _sort_and_deduplicate(block: pa.Table) -> pa.Table:
    """Sort a block by position and drop duplicate rows."""
    sort_keys = [block[name].to_numpy() for name in _POSITION_COLUMNS]
    order = np.lexsort(sort_keys[::-1])
    return block.take(order[run_start_mask(*(column[order] for column in sort_keys))])


def _find_anchor_runs(tokens: Tokens, spec: WindowSpec) -> _AnchorRuns:
    """Group windows into anchor runs. Ties go to the leftmost minimum hash, so all windows in a run are distinct."""
    n_windows = len(tokens.codes) - spec.length + 1
    is_text_start = np.zeros(len(tokens.codes) + 1, bool)
    is_text_start[tokens.firsts] = True
    positions = np.arange(_WINDOWS_PER_SCAN + spec.length, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for scan_start in range(0, n_windows, _WINDOWS_PER_SCAN):
        codes = tokens.codes[
            scan_start : scan_start + _WINDOWS_PER_SCAN + spec.length - 1
        ]
        hashes = arrays.ngram_hashes(codes, spec.anchor_length)
        packed_hashes = (hashes & ~position_mask) | positions[: len(hashes)]
        minima = arrays.sliding_minima(
            packed_hashes, spec.length - spec.anchor_length + 1
        )
        run_starts = np.flatnonzero(
            run_start_mask(minima)
            | is_text_start[scan_start : scan_start + len(minima)]
        )
        starts.append(run_starts + scan_start)
        anchors.append(hashes[minima[run_starts] & position_mask])

    starts = np.concatenate(starts)
    anchors = arrays.mix_hash64(np.concatenate(anchors)).view(np.int64)
    text_indices = np.searchsorted(tokens.firsts, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, n_windows)[1:],
        tokens.firsts[text_indices + 1] - spec.length + 1,
    )
    is_nonempty = stops > starts
    return _AnchorRuns(
        anchors[is_nonempty],
        text_indices[is_nonempty],
        starts[is_nonempty],
        stops[is_nonempty],
    )


def _count_anchors(block: pa.Table, spec: WindowSpec, n_buckets: int) -> pa.Table:
    """Return each anchor in a block with its capped count and the minimum ID of the segments that contain it."""
    block = _sort_and_deduplicate(block)
    texts = Texts.of(block["text"])
    tokens = spec.tokenize(texts)
    runs = _find_anchor_runs(tokens, spec)
    offsets = (
        tokens.starts[runs.starts]
        + (block["start"].to_numpy() - texts.offsets[:-1])[runs.texts]
    )
    segment_ids = (
        block["doc_variant"].to_numpy()[runs.texts] + offsets // _SEGMENT_BYTES
    ).astype(np.int32)

    order = np.argsort(runs.anchors)
    anchors = runs.anchors[order]
    group_starts = np.flatnonzero(run_start_mask(anchors))
    anchor_counts = arrays.pack_by_key(
        "bucket",
        (anchors[group_starts] >> 32) % n_buckets,
        anchors=anchors[group_starts],
        stretches=np.minimum.reduceat(segment_ids[order], group_starts),
        counts=np.diff(group_starts, append=len(anchors))
        .clip(max=_FREQUENT_ANCHOR_THRESHOLD)
        .astype(np.int16),
    )
    return anchor_counts.append_column(
        "source", pa.repeat(block["block"][0], len(anchor_counts))
    )


def _route(tallies: pa.Table) -> pa.Table:
    """Assign routes to the anchors that occur more than once in the corpus, grouped by source block."""
    anchors = arrays.unpacked(tallies, "anchors")
    source_blocks = np.repeat(
        tallies["source"].to_numpy(),
        pc.list_value_length(tallies["anchors"]).to_numpy(),
    )
    order = np.argsort(anchors)
    anchors = anchors[order]
    source_blocks = source_blocks[order]
    is_group_start = run_start_mask(anchors)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    counts = np.add.reduceat(
        arrays.unpacked(tallies, "counts")[order], group_starts, dtype=np.int64
    )
    segment_ids = np.minimum.reduceat(
        arrays.unpacked(tallies, "stretches")[order], group_starts
    )
    routes = np.where(
        counts < _FREQUENT_ANCHOR_THRESHOLD, segment_ids, anchors[group_starts]
    )
    is_shared = counts[group_ids] > 1
    return arrays.pack_by_key(
        "source",
        source_blocks[is_shared],
        anchors=anchors[is_shared],
        routes=routes[group_ids[is_shared]],
    )


def _extract_passages(
    block: pa.Table, anchor_routes: pa.Table, spec: WindowSpec
) -> pa.Table:
    """Extract the passages of a block whose anchors have a route.

    Passages already seen in the block get null text and are merged into one row where they overlap.
    """
    if not len(anchor_routes):
        return _PASSAGE_SCHEMA.empty_table()
    block = _sort_and_deduplicate(block)
    texts = Texts.of(block["text"])
    tokens = spec.tokenize(texts)
    text_positions = list(
        zip(
            *(block[name].to_pylist() for name in _POSITION_COLUMNS),
            texts.offsets.tolist(),
        )
    )

    rows, first_seen = [], {}
    for text_index, route, first_window, stop_window in _routed_ranges(
        _find_anchor_runs(tokens, spec), anchor_routes
    ):
        doc_order, doc_variant, start, offset = text_positions[text_index]
        for window in range(first_window, stop_window, _WINDOWS_PER_PASSAGE):
            last_token = (
                min(window + _WINDOWS_PER_PASSAGE, stop_window) + spec.length - 2
            )
            begin = int(tokens.starts[window])
            end = int(tokens.stops[last_token])
            text = texts.data[begin:end].tobytes()
            position = len(rows) if spec.within_document else doc_order
            passage = _Passage(
                doc_order,
                doc_variant,
                begin + start - offset,
                end + start - offset,
                route,
                text,
            )
            if first_seen.setdefault(text, position) == position:
                rows.append(passage)
            elif (
                rows[-1].text is None
                and rows[-1][:2] == passage[:2]
                and rows[-1].stop >= passage.start
            ):
                rows[-1] = rows[-1]._replace(stop=passage.stop)
            else:
                rows.append(passage._replace(text=None))
    return pa.table(list(zip(*rows)), schema=_PASSAGE_SCHEMA)


def _routed_ranges(runs: _AnchorRuns, anchor_routes: pa.Table) -> list[list[int]]:
    """Merge adjacent runs with the same route into ``[text index, route, first window, exclusive stop]`` ranges."""
    anchors = arrays.unpacked(anchor_routes, "anchors")
    routes = arrays.unpacked(anchor_routes, "routes")
    route_indices = (
        pc.index_in(runs.anchors, pa.array(anchors)).fill_null(-1).to_numpy()
    )
    has_route = route_indices >= 0
    text_indices = runs.texts[has_route]
    routes = routes[route_indices[has_route]]
    starts = runs.starts[has_route]
    stops = runs.stops[has_route]
    is_range_start = run_start_mask(text_indices, routes)
    is_range_start[1:] |= starts[1:] != stops[:-1]
    return np.column_stack(
        [
            text_indices[is_range_start],
            routes[is_range_start],
            starts[is_range_start],
            stops[np.roll(is_range_start, -1)],
        ]
    ).tolist()
