"""Subspace partitioning for a cosine similarity join based on the pigeonhole principle.

Unit vectors with a cosine similarity of at least ``c`` are within a squared distance of ``2 - 2c``. If their
coordinates are split into blocks, then in at least one block they are within that block's proportional share of this
distance budget. A random rotation first spreads every vector evenly over the blocks. Rotated coordinates are quantized
to one byte each and the budgets are widened by the quantization error, so no pair is missed and all tasks agree on
which block emits it.

The principle applies at two levels. Blocks are grouped into wider *sections*, and a similar pair is within the budget
of some section and of one of that section's blocks. A block's cells therefore only need the coordinates of its own
section, regardless of the vector dimension. A section has enough coordinates to filter out unrelated vectors, whereas
a single block does not.
"""

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np

from catalogwatch.llm.arrays import ranges

# Quantization steps per standard deviation of a rotated coordinate, so an int8 covers four standard deviations.
_QUANTIZED_STDDEV = 32
_ROWS_PER_STEP = 128
_SECTION_DIMS = 64
_BLOCK_DIMS = (4, 8, 16)
_TRIAL_POINTS = 512
# Plain dicts are serialized to tasks by value, unlike functions wrapped by functools.cache.
_ROTATION_CACHE: dict[int, np.ndarray] = {}
_REPLICATION_CACHE: dict[tuple[int, float, int], float] = {}

# Row indices, column indices and a boolean match matrix. It is dense because near-duplicates may all match each other.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Subspaces:
    """Partitioning of ``dims`` axes: ``blocks`` holds each block's axes and ``sections`` those of its section."""

    def __init__(self, dims: int, block_dims: int, min_cosine: float):
        self._dims = dims
        self._block_dims = block_dims
        self._min_cosine = min_cosine
        sections = _split_axes(np.arange(dims), _SECTION_DIMS)
        self.sections, self.blocks = zip(
            *(
                (axes, block)
                for axes in sections
                for block in _split_axes(axes, block_dims)
            )
        )
        self._budget_per_axis = (
            _QUANTIZED_STDDEV * np.sqrt(2 - 2 * min_cosine) + 1
        ) ** 2

    @classmethod
    def with_fewest_copies(cls, dims: int, min_cosine: float, bits: int) -> "Subspaces":
        """Return the partitioning whose block width minimizes the replication factor.

        Wider blocks are fewer but replicate each point to more cells, so they suit a coarse grid. Narrow blocks
        suit a fine one.
        """
        return min(
            (cls(dims, width, min_cosine) for width in _BLOCK_DIMS),
            key=lambda space: space.copies(bits),
        )

    def copies(self, bits: int) -> float:
        """Estimate the replication factor: the mean number of :meth:`cells` per random vector across all blocks."""
        return sum(self._copies_in(len(axes), bits) for axes in self.blocks)

    def section_of(self, block: int) -> tuple["Subspaces", int]:
        """Return a block's section as a standalone space, and the block's index within it."""
        section = self.sections[block]
        local_index = sum(
            int(previous[0] == section[0]) for previous in self.sections[:block]
        )
        return Subspaces(len(section), self._block_dims, self._min_cosine), local_index

    def on_grid(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors to int8 points. Clipping outliers never increases a distance."""
        rotated = l2_normalize(vectors) @ _get_rotation(self._dims)
        return (
            np.rint(_QUANTIZED_STDDEV * np.sqrt(self._dims) * rotated)
            .clip(-127, 127)
            .astype(np.int8)
        )

    def cells(
        self, points: np.ndarray, block: int, bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to the ``2 ** bits`` cells of a block, returning row indices, cell ids and home-cell flags.

        Each point goes to its home cell (the one containing it) and is replicated to the higher-numbered cells within
        the block's budget. Any two points in range thus share exactly one cell that is home to at least one of them.
        """
        axes = self.blocks[block]
        distribution = NormalDist(0, _QUANTIZED_STDDEV)
        rows = np.arange(len(points))
        home_cells = np.zeros(len(points), np.int64)
        cells = home_cells.copy()
        budgets = np.full(len(points), float(self._budget(axes)))
        for axis_index, axis in enumerate(axes[:bits]):
            n_bins = 2 ** len(range(axis_index, bits, len(axes)))
            splits = np.rint(
                [distribution.inv_cdf(i / n_bins) for i in range(1, n_bins)]
            )
            home_cells = home_cells * n_bins + np.searchsorted(
                splits, points[:, axis], "right"
            )
            values, radius = points[rows, axis], np.floor(np.sqrt(budgets))
            first_bin, last_bin = (
                np.searchsorted(splits, values + offset, "right")
                for offset in (-radius, radius)
            )
            parents = np.repeat(np.arange(len(rows)), last_bin - first_bin + 1)
            bins = ranges(first_bin, last_bin - first_bin + 1)
            bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
            distances = values[parents] - values[parents].clip(
                bin_edges[bins], bin_edges[bins + 1]
            )
            rows = rows[parents]
            cells = cells[parents] * n_bins + bins
            budgets = budgets[parents] - distances**2
        is_home = cells == home_cells[rows]
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], is_home[keep_mask]

    def candidates(
        self,
        points: np.ndarray,
        block: int,
        left: np.ndarray,
        right: np.ndarray | None = None,
    ) -> Iterator[Pairs]:
        """Yield candidate pairs from the quantized points alone: all :meth:`links` plus a few false positives."""
        axes = np.arange(self._dims)

        def may_be_similar(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return self._in_range(points[rows], points[columns], axes)

        return self._range_join(points, block, left, right, may_be_similar)

    def links(
        self,
        points: np.ndarray,
        vectors: np.ndarray,
        block: int,
        left: np.ndarray,
        right: np.ndarray | None = None,
    ) -> Iterator[Pairs]:
        """Yield the similar pairs between ``left`` and ``right``, or within ``left``, that this block matches first.

        Each pair is verified by its cosine similarity in double precision.
        """

        def are_similar(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return (
                l2_normalize(vectors[rows]) @ l2_normalize(vectors[columns]).T
                >= self._min_cosine
            )

        return self._range_join(points, block, left, right, are_similar)

    def _range_join(
        self,
        points: np.ndarray,
        block: int,
        left: np.ndarray,
        right: np.ndarray | None,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[Pairs]:
        """Sweep along the block's last axis and yield the pairs that it matches and that satisfy ``predicate``.

        A block matches a pair that is within both its own budget and its section's. Pairs matched by an earlier block
        are excluded to avoid duplicates.
        """
        axes = self.blocks[block]
        sort_keys = points[:, axes[-1]].astype(np.int32)
        radius = int(np.sqrt(self._budget(axes)))
        left = left[np.argsort(sort_keys[left])]
        others = left if right is None else right[np.argsort(sort_keys[right])]
        probes = self._probes(points[left], axes)
        targets = _augment_targets(points[others], axes)
        target_keys = sort_keys[others]
        for start in range(0, len(left), _ROWS_PER_STEP):
            rows = left[start : start + _ROWS_PER_STEP]
            low = (
                start
                if right is None
                else np.searchsorted(target_keys, sort_keys[rows[0]] - radius)
            )
            high = np.searchsorted(target_keys, sort_keys[rows[-1]] + radius, "right")
            matches = probes[start : start + _ROWS_PER_STEP] @ targets[low:high].T >= 0
            if right is None:
                matches[:, : len(rows)] &= ~np.tri(len(rows), dtype=bool)
            rows, columns, matches = _drop_unpaired(rows, others[low:high], matches)
            rows, columns, matches = _drop_unpaired(
                rows, columns, matches & predicate(rows, columns)
            )
            matches &= self._in_section_range(points[rows], points[columns], block)
            for previous in range(block):
                rows, columns, matches = _drop_unpaired(rows, columns, matches)
                if not len(rows):
                    break
                pairs = points[rows], points[columns]
                matches &= ~(
                    self._in_range(*pairs, self.blocks[previous])
                    & self._in_section_range(*pairs, previous)
                )
            yield _drop_unpaired(rows, columns, matches)

    def _in_section_range(
        self, points: np.ndarray, others: np.ndarray, block: int
    ) -> np.ndarray | bool:
        """Check which pairs are within the budget of the block's section.

        The check is skipped if the section spans the whole space, where the join predicate already implies it.
        """
        return len(self.sections[block]) == self._dims or self._in_range(
            points, others, self.sections[block]
        )

    def _copies_in(self, width: int, bits: int) -> float:
        key = (width, self._min_cosine, bits)
        if key not in _REPLICATION_CACHE:
            points = np.rint(
                np.random.RandomState(0).normal(
                    0, _QUANTIZED_STDDEV, (_TRIAL_POINTS, width)
                )
            )
            rows, _, _ = Subspaces(width, width, self._min_cosine).cells(
                points, 0, bits
            )
            _REPLICATION_CACHE[key] = len(rows) / _TRIAL_POINTS
        return _REPLICATION_CACHE[key]

    def _budget(self, axes: np.ndarray) -> int:
        return int(len(axes) * self._budget_per_axis) + 1

    def _probes(self, points: np.ndarray, axes: np.ndarray) -> np.ndarray:
        """Return augmented rows ``(x, budget - |x|^2, 1)``.

        Their dot product with a row from :func:`_augment_targets` is ``budget - |x - y|^2``.
        """
        coords = points[:, axes].astype(np.float32)
        return np.column_stack(
            [
                coords,
                self._budget(axes) - np.square(coords).sum(axis=1),
                np.ones_like(coords[:, 0]),
            ]
        )

    def _in_range(
        self, points: np.ndarray, others: np.ndarray, axes: np.ndarray
    ) -> np.ndarray:
        return self._probes(points, axes) @ _augment_targets(others, axes).T >= 0


def _split_axes(axes: np.ndarray, max_size: int) -> list[np.ndarray]:
    return np.array_split(axes, -(-len(axes) // max_size))


def _get_rotation(dims: int) -> np.ndarray:
    if dims not in _ROTATION_CACHE:
        rotation, upper_triangular = np.linalg.qr(
            np.random.RandomState(0).standard_normal((dims, dims))
        )
        _ROTATION_CACHE[dims] = rotation * np.sign(np.diag(upper_triangular))
    return _ROTATION_CACHE[dims]


def _augment_targets(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return augmented rows ``(2y, 1, -|y|^2)``. Products of such small integers are exact in single precision."""
    coords = points[:, axes].astype(np.float32)
    return np.column_stack(
        [2 * coords, np.ones_like(coords[:, 0]), -np.square(coords).sum(axis=1)]
    )


def _drop_unpaired(rows: np.ndarray, columns: np.ndarray, matches: np.ndarray) -> Pairs:
    """Drop the rows and columns that have no match."""
    matched_columns = np.flatnonzero(matches.any(axis=0))
    matches = matches.take(matched_columns, axis=1)
    matched_rows = matches.any(axis=1)
    return rows[matched_rows], columns[matched_columns], matches[matched_rows]
