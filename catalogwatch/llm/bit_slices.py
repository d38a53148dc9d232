"""Bit-sliced Hamming distance comparisons against 64 fingerprints at a time."""

from collections.abc import Iterator

import numpy as np

from catalogwatch.llm.arrays import ranges, run_start_mask

LANES = 64
_COMPARISONS_PER_STEP = 1 << 14
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = np.uint64(2**LANES - 1)


def find_close_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``bucket_starts[i] <= j < i`` whose Hamming distance is at most ``radius``."""
    planes = _bit_planes(fingerprints)
    queries = np.flatnonzero(bucket_starts < np.arange(len(fingerprints)))
    first_blocks = bucket_starts[queries] // LANES
    n_blocks = (queries - 1) // LANES - first_blocks + 1
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(n_blocks) // _COMPARISONS_PER_STEP)
    )
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        query = np.repeat(queries[batch], n_blocks[batch])
        block = ranges(first_blocks[batch], n_blocks[batch])
        lane_masks = _lane_mask_from(
            bucket_starts[query] - LANES * block
        ) & ~_lane_mask_from(query - LANES * block)
        comparison, lane_masks = _within_radius(
            fingerprints[query], planes, block, lane_masks, radius
        )
        hit, lane = np.nonzero(_unpack_bits(lane_masks))
        yield query[comparison[hit]], LANES * block[comparison[hit]] + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: ``planes[bit, block]`` holds that bit of the block's 64 fingerprints, one per lane."""
    padded = np.append(
        fingerprints, np.zeros(-len(fingerprints) % LANES, fingerprints.dtype)
    )
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view(np.uint64)


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        _ALL_LANES << first_lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the masked lanes of a block. Return the matching comparison indices and lane masks.

    The counters are also bit-sliced: ``counters[k]`` holds bit ``k`` of all 64 distances. They are initialized to
    overflow as soon as a distance exceeds the radius, and a block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES * np.uint64(initial_count >> k & 1))
        for k in range(width)
    ]
    comparisons, queries = np.arange(len(lane_masks)), queries.view(np.uint64)
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(queries >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter, leaving a single carry for the higher counters.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (counters[0] & partial_sum)
        counters[0] ^= partial_sum
        for k in range(1, width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            comparisons, queries, blocks, lane_masks = (
                comparisons[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return comparisons, lane_masks
