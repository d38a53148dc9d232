"""Byte-level byte-pair encoding (BPE) with tiktoken and a local rank file.

Texts are encoded within their input partitions, without a shuffle. Long texts are first split at positions where a
split pattern match always ends, which keeps memory use low and gives the same token IDs as encoding the whole text.
"""

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.llm.arrays import split_batches
from catalogwatch.llm.documents import text_or_empty

# The pre-tokenization pattern for GPT-2 family vocabularies. The safe boundaries below assume this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARACTERS = 1 << 16

_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=([\p{L}\p{N}]))(?=\p{P})"
)
# A whitespace run that forms a single split pattern match. Much longer runs overflow tiktoken's regex stack.
_LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{1024,})(?!\P{White_Space})"
)
_IDS_PER_STEP = 1 << 16


def rank_file_path(name: str, directory: str | None = None) -> str:
    """Return the path of a rank file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise Refused("name the folder of the rank file, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one Base64 token and its rank per line. It must include all 256 single-byte tokens."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise Refused(f"{path} is not a byte-level vocabulary")
    return ranks


def split_segments(text: str, size: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``size`` characters.

    A boundary is safe where whitespace follows non-whitespace, or where punctuation follows a letter or digit.
    The latter must already be a letter or digit in Unicode 3.2, so that all regex engines agree on its category.
    """
    start, position = 0, size
    while position < len(text) and (boundary := _BOUNDARY.search(text, position)):
        position = boundary.start() + 1
        if not boundary[1] or unicodedata.ucd_3_2_0.category(boundary[1])[0] in "LN":
            yield text[start : boundary.start()]
            start = boundary.start()
            position = boundary.start() + size
    yield text[start:]


class BytePairCodec:
    """A BPE encoder and decoder. The vocabulary is read on the driver and broadcast, so executors need no rank file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._ranks = spark, read_ranks(path)

    def encode(
        self, docs: DataFrame, segment_characters: int = SEGMENT_CHARACTERS
    ) -> DataFrame:
        """Return one row per input row with its ``doc_id`` and the ``token_ids`` of its full ``text``.

        Special token strings are encoded as ordinary text. Null or empty text produces no IDs, invalid UTF-8 is
        replaced with U+FFFD, duplicate rows are each encoded, and empty input produces no rows. ``segment_characters``
        does not affect the output. Each task holds a few copies of its longest text plus four bytes per token ID.
        """
        broadcast_encodings = self._shared_encodings

        def encode_text(text: str) -> np.ndarray:
            split_encoding, unsplit_encoding = broadcast_encodings.value
            parts = (
                _LONG_WHITESPACE.split(text)
                if len(text) > segment_characters
                else [text]
            )
            ids = []
            for i, part in enumerate(parts):
                encoding, segments = (
                    (unsplit_encoding, [part])
                    if i % 2
                    else (split_encoding, split_segments(part, segment_characters))
                )
                ids += (
                    encoding.encode_to_numpy(segment, disallowed_special=())
                    for segment in segments
                )
            return np.concatenate(ids).view(np.int32)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                ids = [
                    encode_text(text.decode(errors="replace"))
                    for text in batch["text"].to_pylist()
                ]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                token_ids = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "token_ids": token_ids}
                )

        texts = docs.select(
            F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        return texts.mapInArrow(encode_batches, "doc_id long, token_ids array<int>")

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Return one row per input row with its ``doc_id``, ``token_ids`` and their raw bytes as ``decoded``.

        The bytes may not be valid UTF-8, for example if the IDs were truncated mid-character. ``decoded`` is null if
        ``token_ids`` is null or contains a null or out-of-vocabulary ID.
        """
        broadcast_encodings = self._shared_encodings

        def decode_ids(ids: pa.Array | None) -> bytes | None:
            if ids is None or ids.null_count:
                return None
            chunks = (
                ids[start : start + _IDS_PER_STEP].to_numpy()
                for start in range(0, len(ids), _IDS_PER_STEP)
            )
            try:
                return b"".join(
                    broadcast_encodings.value[0].decode_bytes(chunk.tolist())
                    for chunk in chunks
                )
            except (KeyError, OverflowError):
                return None

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                decoded = pa.array(
                    (decode_ids(ids.values) for ids in batch["token_ids"]), pa.binary()
                )
                yield batch.append_column("decoded", decoded)

        tokens = tokens.select(
            F.col("doc_id").cast("long"), F.col("token_ids").try_cast("array<int>")
        )
        return tokens.mapInArrow(
            decode_batches, "doc_id long, token_ids array<int>, decoded binary"
        )

    @cached_property
    def _shared_encodings(self):
        """Broadcast two encodings: one that splits text by ``SPLIT_PATTERN`` and one that treats it as one match."""
        encodings = [
            tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, "(?s).+")
        ]
        return self._spark.sparkContext.broadcast(encodings)
