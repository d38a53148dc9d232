"""FM-index over a single shard, with vectorized search for batches of patterns."""

import numpy as np

from catalogwatch.llm.suffixes import TERMINATOR, burrows_wheeler

_PATTERNS_PER_STEP = 1 << 14
_BLOCK_SIZE = 8


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the pointerless layout of a wavelet matrix.

    Each bit vector is packed into 64-bit words, each stored with the number of set bits before it. Levels run from
    the least to the most significant bit, so the symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level) & 1 == 1
            words = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            ones = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (
                    words,
                    (np.cumsum(ones) - ones).astype(np.int32),
                    len(bits) - int(ones.sum()),
                )
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position or positions."""
        return self.sorted_position(symbols, positions) - self.sorted_position(
            symbols, np.zeros_like(symbols)
        )

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the :meth:`rank` plus the total count of smaller symbols."""
        symbols = symbols.astype(np.int32)
        positions = positions.astype(np.int32)
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_indices = (positions >> 6).astype(np.intp)
            shifts = (64 - (positions & 63)).astype(np.uint64)
            ones = ones_before.take(word_indices) + np.bitwise_count(
                words.take(word_indices) << shifts
            )
            zeros = positions - ones
            positions = zeros + ((symbols >> level) & 1) * (n_zeros + ones - zeros)
        return positions


class BlockMinima:
    """Values with a hierarchy of block minima for range-minimum queries, at a space overhead of one seventh."""

    def __init__(self, values: np.ndarray):
        self._levels = [values.astype(np.min_scalar_type(values.max()))]
        while len(previous := self._levels[-1]) > 1:
            self._levels.append(
                np.minimum.reduceat(previous, np.arange(0, len(previous), _BLOCK_SIZE))
            )

    def has_less(
        self, starts: np.ndarray, stops: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range has a value below its limit. Each level scans the partial blocks at both ends."""
        found = np.zeros(len(starts), bool)
        pending = np.flatnonzero(starts < stops)
        starts, stops = starts.copy(), stops.copy()
        for level in self._levels:
            for bounds, step in ((starts, 1), (stops, -1)):
                unaligned = pending
                while len(
                    unaligned := unaligned[
                        (bounds[unaligned] & (_BLOCK_SIZE - 1) > 0)
                        & (starts[unaligned] < stops[unaligned])
                    ]
                ):
                    found[unaligned] = is_less = (
                        level[bounds[unaligned] + min(step, 0)] < limits[unaligned]
                    )
                    unaligned = unaligned[~is_less]
                    bounds[unaligned] += step
                pending = pending[~found[pending] & (starts[pending] < stops[pending])]
            starts[pending] //= _BLOCK_SIZE
            stops[pending] //= _BLOCK_SIZE
        return found


class FmIndex:
    """The Burrows-Wheeler transform of terminator-delimited passages, stored in a wavelet tree.

    The text and suffix array are not retained. ``doc_numbers`` gives the document number of every symbol. Block
    minima over these numbers identify the first document containing a pattern without locating its occurrences.
    """

    def __init__(self, text: np.ndarray, doc_numbers: np.ndarray):
        bwt = burrows_wheeler(text)
        self._tree = WaveletTree(bwt.symbols)
        self._all_rows = np.array([[0], [len(text)]])
        self._owners = BlockMinima(doc_numbers[bwt.positions])

    def matching_statistics(
        self, stream: np.ndarray, doc_numbers: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest match ending at each position of ``stream``, capped at ``max_length``.

        Only occurrences in a document numbered lower than the position's own document count. The stream must consist
        of terminator-delimited passages and use the index's alphabet.
        """
        lengths = np.zeros(len(stream), np.int32)
        stream = stream.astype(np.int64)
        ends = np.flatnonzero(stream != TERMINATOR)
        for offset in range(0, len(ends), _PATTERNS_PER_STEP):
            active = ends[offset : offset + _PATTERNS_PER_STEP]
            rows = self._extend_left(self._all_rows, stream[active])
            prev_counts = -1
            for length in range(1, max_length + 1):
                # If extending a pattern leaves its occurrence count unchanged, it still occurs in the same documents.
                matched = rows[1] - rows[0] == prev_counts
                narrowed = np.flatnonzero(~matched)
                matched[narrowed] = self._owners.has_less(
                    *rows.take(narrowed, axis=1), doc_numbers[active[narrowed]]
                )
                lengths[active[matched]] = length
                extendable = np.flatnonzero(
                    matched & (stream[active - length] != TERMINATOR)
                )
                if length == max_length or not len(extendable):
                    break
                active = active[extendable]
                rows = rows.take(extendable, axis=1)
                prev_counts = rows[1] - rows[0]
                rows = self._extend_left(rows, stream[active - length])
        return lengths

    def _extend_left(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Apply one backward search step to each pattern's half-open suffix array interval."""
        return self._tree.sorted_position(symbols, rows)
