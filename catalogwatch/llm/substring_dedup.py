"""Word-level substring deduplication across documents, using one FM-index per shard."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from catalogwatch.llm import arrays
from catalogwatch.llm.arrays import Texts
from catalogwatch.llm.fm_index import FmIndex
from catalogwatch.llm.passages import (
    SHARD_BYTES,
    WindowSpec,
    cut_out,
    with_repeated_spans,
)
from catalogwatch.llm.suffixes import add_terminators

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
    }
)


def remove_repeated_words(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, so the first document containing a passage keeps it. The corpus is sharded by content
    (:mod:`catalogwatch.llm.passages`). Each shard is indexed and its passages are streamed through the index by
    backward search; positions whose matching statistic reaches ``window`` give the spans to remove.
    ``shard_bytes`` does not affect the result.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed`` UTF-8 byte ranges,
    ``n_words`` and ``n_removed``. A null text has no words. Rows with the same id, including null, are not
    deduplicated against each other, and null ids sort last. Empty input gives empty output. Each task holds one
    block of ``4 * shard_bytes`` bytes of text, or a single longer text, in memory at a time.
    """
    spec = WindowSpec(
        arrays.word_tokens,
        window,
        max(1, window // 2),
        within_document=False,
        search=_search_shard,
    )
    result = with_repeated_spans(docs, spec, shard_bytes).mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )
    return result.withColumn("text", result.text.cast("string"))


def _search_shard(
    passages: Texts, doc_orders: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.word_tokens(passages)
    text, bounds = add_terminators(_encode_words(passages, words), words.firsts)
    passage_ids = np.repeat(np.arange(len(doc_orders)), np.diff(bounds))
    doc_ranks = np.cumsum(arrays.run_start_mask(doc_orders))[passage_ids]
    match_lengths = FmIndex(text, doc_ranks).matching_statistics(
        text, doc_ranks, window
    )
    run_starts, run_stops = arrays.find_true_runs(match_lengths >= window)
    n_terminators = passage_ids[run_starts]
    return (
        words.starts[run_starts - n_terminators - window + 1],
        words.stops[run_stops - n_terminators - 1],
    )


def _encode_words(passages: Texts, words: arrays.Tokens) -> np.ndarray:
    """Dictionary-encode the words as small integer ids."""
    offsets = np.column_stack([words.starts, words.stops]).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(passages.data)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            deduped_text, removed_spans = cut_out(text, spans)
            n_removed = sum(
                arrays.count_words(text[start:stop]) for start, stop in removed_spans
            )
            rows.append(
                (
                    deduped_text,
                    removed_spans,
                    arrays.count_words(deduped_text) + n_removed,
                    n_removed,
                )
            )
        yield pa.record_batch([batch["doc_id"], *zip(*rows)], schema=_RESULT_SCHEMA)
