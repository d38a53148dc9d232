"""Array routines for the work inside one task, on batches of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


class Texts(NamedTuple):
    """Byte strings laid end to end; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """A view of an Arrow column without nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )


class Tokens(NamedTuple):
    """The tokens of :class:`Texts`. Equal tokens have equal ``codes``; text ``i`` begins at token ``firsts[i]``."""

    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    firsts: np.ndarray


def byte_tokens(texts: Texts) -> Tokens:
    bounds = np.arange(len(texts.data) + 1, dtype=np.uint32)
    return Tokens(texts.data, bounds[:-1], bounds[1:], texts.offsets)


def word_tokens(texts: Texts, in_word: np.ndarray | None = None) -> Tokens:
    """Runs of the bytes marked ``in_word``, by default all but ASCII white space.

    A word's code mixes its length with its first and last eight bytes, so unequal words rarely share one.
    """
    data, offsets = texts
    if in_word is None:
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[:-1] & in_word[1:]
    joined[offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    stops = np.flatnonzero(in_word & ~joined[1:]) + 1

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = (stops - starts).astype(np.uint64)
    codes = (octets[starts] << (64 - 8 * np.minimum(lengths, 8))) + lengths
    long = np.flatnonzero(lengths > 8)
    codes[long] = mix_hash64(codes[long]) + octets[stops[long] - 8]
    return Tokens(mix_hash64(codes), starts, stops, np.searchsorted(starts, offsets))


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, some thousands at a time; as objects they take ten times their bytes."""
    return (portion.group().split() for portion in _CHUNK_PATTERN.finditer(text))


def count_words(text: bytes) -> int:
    return sum(map(len, iter_word_chunks(text)))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_MULTIPLIER)
    return (values ^ (values >> 29)) * np.uint64(_HASH_MULTIPLIER)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
):
    """Fold every stretch of ``width`` values, doubling the stretch in each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values


def ngram_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every stretch of ``width`` codes."""
    codes = codes.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    return _sliding_reduce(
        codes,
        width,
        lambda left, right, step: left * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
        + right,
    )


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    return _sliding_reduce(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and wherever a column differs from the row before."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_true_runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive stops of the maximal runs of True."""
    edges = np.flatnonzero(np.diff(marked, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def pack_by_key(name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per distinct key, with its values in lists, so that a shuffle moves few large rows."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(run_start_mask(keys))
    offsets = np.append(firsts, len(keys)).astype(np.int32)
    lists = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return pa.table({name: keys[firsts], **lists})


def unpacked(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, after about ``size`` bytes of ``column``, to bound the arrays made from them."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        firsts = np.flatnonzero(run_start_mask((np.cumsum(lengths) - lengths) // size))
        for first, stop in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, stop - first)


class UnionFind:
    """Disjoint sets over ``range(size)``, which reduce any number of links to one per member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            apart = left != right
            if not apart.any():
                return
            left, right = left[apart], right[apart]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(above := self.roots[self.roots], self.roots):
                self.roots = above

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each member that is not the least of its set, and that least member."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]
