"""Suffix sorting and the Burrows-Wheeler transform (BWT) of one shard's passages."""

from typing import NamedTuple

import numpy as np

from catalogwatch.llm.arrays import run_start_mask

# Sentinel that ends every passage. It sorts before all other symbols, and each occurrence is treated as distinct.
TERMINATOR = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


def add_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a terminator to each passage, returning the new symbols and passage offsets.

    Symbols are incremented by one so that none collides with the terminator.
    """
    symbols = symbols.astype(np.min_scalar_type(int(symbols.max(initial=0)) + 1)) + 1
    return np.insert(symbols, offsets[1:], TERMINATOR), offsets + np.arange(
        len(offsets)
    )


def symbol_ranks(symbols: np.ndarray) -> np.ndarray:
    """Return order-preserving ranks for the symbols, with a distinct rank for each terminator."""
    terminator_positions = np.flatnonzero(symbols == TERMINATOR)
    ranks = symbols.astype(np.int64) + len(terminator_positions)
    ranks[terminator_positions] = np.arange(len(terminator_positions))
    return ranks


def burrows_wheeler(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of terminated passages by prefix doubling. Each pass re-sorts only the suffixes still tied."""
    size, ranks = len(text), symbol_ranks(text)
    bits_per_symbol = max(int(ranks.max()).bit_length(), 1)
    depth = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys[: size - offset] |= ranks[offset:]

    suffix_array = np.empty(size, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[order]
        is_block_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_block_start)
        tied = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return BurrowsWheelerTransform(text[suffix_array - 1], suffix_array)
