"""A BM25 inverted index that finds all items meeting a score threshold using block-max WAND (Ding and Suel)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

import numpy as np

from catalogwatch.llm.arrays import ranges, run_start_mask

POSTINGS_PER_BLOCK = 32
_K1, _B = 1.2, 0.75


class CollectionStats(NamedTuple):
    """Global statistics for a collection that is sharded across several indexes.

    ``n_holders`` is the collection-wide document frequency of each term in this index, ordered by term hash.
    """

    n_items: int
    mean_length: float
    n_holders: np.ndarray


class _PostingsCursor:
    """A cursor over one term's postings list; ``item`` is infinity once the list is exhausted."""

    def __init__(
        self,
        items: np.ndarray,
        weights: np.ndarray,
        block_maxima: np.ndarray,
        upper_bound: float,
    ):
        self._items = items
        self._weights = weights
        self._block_maxima = block_maxima
        self.upper_bound = upper_bound
        self._position, self.item = 0, int(items[0])

    @property
    def weight(self) -> float:
        return self._weights[self._position]

    def seek(self, item: float) -> None:
        self._position = bisect_left(self._items, item, self._position)
        self.item = (
            int(self._items[self._position])
            if self._position < len(self._items)
            else inf
        )

    def block_of(self, item: int) -> tuple[float, float]:
        """Return the maximum weight and the last item of the block that would contain ``item``."""
        position = bisect_left(self._items, item, self._position)
        if position == len(self._items):
            return 0.0, inf
        block = position // POSTINGS_PER_BLOCK
        return self._block_maxima[block], int(
            self._items[: (block + 1) * POSTINGS_PER_BLOCK][-1]
        )


class Bm25Index:
    """An inverted index over items, each given as an array of 64-bit term hashes.

    Scores are normalized by the IDF of a term that occurs in only one item. A score of 3 is thus equivalent to three
    such terms in an item of average length, regardless of collection size. If ``statistics`` for a larger collection
    are provided, items score as they would in an index of the full collection.
    """

    def __init__(
        self, items: Sequence[np.ndarray], statistics: CollectionStats | None = None
    ):
        lengths = np.array([len(terms) for terms in items])
        hashes = np.concatenate(items)
        item_ids = np.repeat(np.arange(len(items), dtype=np.int32), lengths)
        order = np.argsort(hashes, kind="stable")
        posting_starts = np.flatnonzero(run_start_mask(hashes[order], item_ids[order]))
        term_freqs = np.diff(posting_starts, append=len(order))
        hashes = hashes[order[posting_starts]]
        self._items = item_ids[order[posting_starts]]

        term_starts = np.flatnonzero(run_start_mask(hashes))
        self._hashes = hashes[term_starts]
        self._firsts = np.append(term_starts, len(hashes))
        n_postings = np.diff(self._firsts)
        n_items, mean_length, doc_freqs = statistics or CollectionStats(
            len(items), lengths.mean(), n_postings
        )
        self.idf = np.log((n_items + 1) / (doc_freqs + 0.5)) / np.log(
            (n_items + 1) / 1.5
        )
        saturation = term_freqs + _K1 * (
            1 - _B + _B * lengths[self._items] / mean_length
        )
        self._weights = (
            np.repeat(self.idf, n_postings) * term_freqs * (_K1 + 1) / saturation
        )
        self._pairs = (
            np.repeat(np.arange(len(term_starts)), n_postings) << 32 | self._items
        )
        self._set_bounds()

        # Nearly all corpus terms are absent from the index. A hash prefix table rejects most of them in one lookup.
        self._shift = 60 - len(self._hashes).bit_length()
        self._prefixes = np.zeros(1 << (64 - self._shift), bool)
        self._prefixes[self._hashes >> self._shift] = True

    def known_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term IDs of the hashes that are present in the index."""
        positions = np.flatnonzero(
            self._prefixes[(hashes >> self._shift).view(np.int64)]
        )
        terms = np.searchsorted(self._hashes, hashes[positions], "right") - 1
        is_known = self._hashes[terms] == hashes[positions]
        return positions[is_known], terms[is_known]

    def score(self, item: int, terms: np.ndarray) -> float:
        """Return the score of ``item`` for the distinct ``terms``."""
        pairs = np.unique(terms) << 32 | item
        postings = np.searchsorted(self._pairs, pairs, "right") - 1
        return float(self._weights[postings[self._pairs[postings] == pairs]].sum())

    def boost(self, factors: np.ndarray) -> None:
        """Multiply each item's scores by its factor and recompute the upper bounds so that searches stay exact."""
        self._weights *= factors[self._items]
        self._set_bounds()

    def search(
        self, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for every item that scores at least ``threshold`` for the distinct ``terms``."""
        cursors = list(map(self._cursor, np.unique(terms).tolist()))
        while True:
            cursors.sort(key=lambda cursor: cursor.item)
            bounds = accumulate(cursor.upper_bound for cursor in cursors)
            pivot = next(
                (
                    cursor.item
                    for cursor, bound in zip(cursors, bounds)
                    if bound >= threshold
                ),
                inf,
            )
            if pivot == inf:
                return
            leading = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_of(pivot) for cursor in leading)
            )
            if sum(block_maxima) < threshold:
                target = min(
                    [
                        min(block_ends) + 1,
                        *(cursor.item for cursor in cursors[len(leading) :]),
                    ]
                )
            elif leading[0].item < pivot:
                target = pivot
            else:
                target = pivot + 1
                score = sum(cursor.weight for cursor in leading)
                if score >= threshold:
                    yield pivot, float(score)
            for cursor in leading:
                cursor.seek(target)

    def _set_bounds(self) -> None:
        term_starts = self._firsts[:-1]
        n_blocks = -(-np.diff(self._firsts) // POSTINGS_PER_BLOCK)
        block_starts = np.repeat(term_starts, n_blocks) + POSTINGS_PER_BLOCK * ranges(
            np.zeros_like(term_starts), n_blocks
        )
        self._first_blocks = np.append(0, np.cumsum(n_blocks))
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)
        self.upper_bounds = np.maximum.reduceat(self._weights, term_starts)

    def _cursor(self, term: int) -> _PostingsCursor:
        postings = slice(*self._firsts[term : term + 2])
        blocks = slice(*self._first_blocks[term : term + 2])
        block_maxima = self._block_maxima[blocks]
        return _PostingsCursor(
            self._items[postings],
            self._weights[postings],
            block_maxima,
            self.upper_bounds[term],
        )
