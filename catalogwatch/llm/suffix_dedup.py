"""Byte-level substring deduplication by merging Burrows-Wheeler transforms (BWTs)."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from catalogwatch.llm import arrays
from catalogwatch.llm.arrays import Texts, run_start_mask
from catalogwatch.llm.passages import (
    SHARD_BYTES,
    WindowSpec,
    cut_out,
    with_repeated_spans,
)
from catalogwatch.llm.suffixes import burrows_wheeler, symbol_ranks, add_terminators

# Suffixes are only sorted within parts of about this many bytes, so each sort fits in the CPU cache.
_PART_BYTES = 1 << 17

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "n_bytes": pa.int64(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same document. Duplicates
    may overlap, never span documents, and are detected on the original input. The corpus is sharded by content
    (:mod:`catalogwatch.llm.passages`), so only transforms that can share a duplicate need merging: each task computes
    the BWT of its passages in small parts and merges them with :func:`merge_transforms`. ``shard_bytes`` does not
    affect the result.

    Returns one row per input row: ``doc_id``, the ``kept`` bytes (a removal may split a multi-byte character), the
    maximal ``removed`` ranges and ``n_bytes``. A null text is treated as empty. Duplicate rows count as one document
    and are not deduplicated against each other; null ids sort last. Empty input gives empty output. Each task holds
    one block of ``4 * shard_bytes`` bytes of text, or a single longer text, in memory at a time.
    """
    spec = WindowSpec(
        arrays.byte_tokens,
        length,
        max(1, length // 3 - 1),
        within_document=True,
        search=_search_shard,
    )
    return with_repeated_spans(docs, spec, shard_bytes).mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs, ordered by their first ``depth`` symbols.

    As in the Holt-McMillan merge, only the transforms are read, and each pass refines the interleave into blocks
    of rows with longer common prefixes. The original algorithm prepends one symbol per pass. Since the blocks of
    rows later in the text are also known, most passes here use prefix doubling instead. Each transform's rows are
    already sorted, so a pass only merges sorted runs.

    Returns the interleave, as indices into the concatenated rows of the transforms, and the length of each row's
    longest common prefix (LCP) with the previous row, rounded down to the depth of a pass.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    successors = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_symbols = symbol_ranks(np.concatenate(transforms)[successors])
    lcp = np.zeros(len(successors), np.int32)

    def refine(
        head_ranks: np.ndarray, tail_ranks: np.ndarray | int, prefix_len: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = head_ranks << 32 | tail_ranks
        order = np.argsort(keys, kind="stable")
        is_block_start = run_start_mask(keys[order])
        np.maximum(lcp, ~is_block_start * np.int32(prefix_len), out=lcp)
        keys[order] = np.cumsum(is_block_start)
        return order, keys

    prefix_len, jump_pointers = 1, successors
    interleave, block_ids = refine(first_symbols, 0, prefix_len)
    for bit in f"{depth:b}"[1:]:
        interleave, block_ids = refine(
            block_ids, block_ids[jump_pointers], 2 * prefix_len
        )
        prefix_len, jump_pointers = 2 * prefix_len, jump_pointers[jump_pointers]
        if bit == "1":
            interleave, block_ids = refine(
                first_symbols, block_ids[successors], prefix_len + 1
            )
            prefix_len, jump_pointers = prefix_len + 1, jump_pointers[successors]
    return interleave, lcp


def _search_shard(
    passages: Texts, _doc_orders: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    text, bounds = add_terminators(*passages)
    # Assign passages round-robin so that duplicates land in different parts and do not slow down suffix sorting.
    n_parts = min(len(bounds) - 1, len(text) // _PART_BYTES + 2)
    parts = [
        arrays.ranges(bounds[:-1][part::n_parts], np.diff(bounds)[part::n_parts])
        for part in range(n_parts)
    ]
    transforms = [burrows_wheeler(text[part]) for part in parts]
    interleave, lcp = merge_transforms(
        [transform.symbols for transform in transforms], length
    )

    positions = np.concatenate(
        [part[transform.positions] for part, transform in zip(parts, transforms)]
    )[interleave]
    is_block_start = lcp < length
    is_duplicate = np.ones(len(text), bool)
    is_duplicate[np.minimum.reduceat(positions, np.flatnonzero(is_block_start))] = False
    starts, stops = arrays.find_true_runs(is_duplicate)
    n_terminators = np.searchsorted(bounds, starts, "right") - 1
    return starts - n_terminators, stops - n_terminators + length - 1


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        deduped, removed_spans = zip(*map(cut_out, texts, batch["spans"].to_pylist()))
        yield pa.record_batch(
            [batch["doc_id"], deduped, removed_spans, list(map(len, texts))],
            schema=_RESULT_SCHEMA,
        )
