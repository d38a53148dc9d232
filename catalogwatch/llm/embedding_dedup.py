"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Each vector is replicated to several cells of every block, so the range joins only receive a slice of its quantized
form (its *point*, one byte per coordinate). These joins identify the vectors that may have a match in a cell, and only
those candidates are shuffled in full for verification.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.llm.arrays import UnionFind, Texts, pack_by_key, unpacked
from catalogwatch.llm.groups import with_group_minimum
from catalogwatch.llm.subspaces import Subspaces
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize

CELL_ROWS = 16384
_CELLS_PER_TILE = 3
_COPIES_PER_BATCH = 1 << 20
_CELL_KEYS = ["dims", "block", "cell"]
# Keys for a pair of tiles from one cell that are joined in one task, and a vector's assignment to that pair.
_TILE_PAIR_KEYS = [*_CELL_KEYS, "low", "high"]
_ASSIGNMENT_COLUMNS = [*_TILE_PAIR_KEYS, "node", "tile", "at_home"]
# The destination of one vector replica and the range of coordinates sent there.
_REPLICA_FIELDS = {
    "block": "long",
    "cell": "long",
    "at_home": "boolean",
    "first_axis": "int",
    "n_axes": "int",
}


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_dims: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine`` and find the connected components.

    Identical vectors are deduplicated before the join. Each block of ``block_dims`` rotated coordinates is
    range-joined on a grid with up to ``cell_rows`` vectors per cell (:mod:`catalogwatch.llm.subspaces`); skewed cells
    are split into tiles. By default, the block width is chosen to minimize replication for the row count. Neither
    parameter affects the result. Tasks emit vectors, counts and a union-find forest, never the matching pairs.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether that id is its own). Duplicate rows are
    linked to each other. Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different lengths. Empty input produces an empty result.
    """
    stored_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    embedding = F.col("embedding").cast(stored_type)
    is_valid = F.forall(
        embedding, lambda value: F.abs(value) < float("inf")
    ) & F.exists(embedding, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))
    distinct = (
        rows.filter(is_valid).groupBy("embedding").agg(F.count("*").alias("copies"))
    )
    distinct = distinct.withColumns(
        {"node": F.monotonically_increasing_id(), "dims": F.size("embedding")}
    )

    cell_bits = (max(vectors.count() - 1, 0) // cell_rows).bit_length()
    if block_dims is None:
        make_subspaces = partial(
            Subspaces.with_fewest_copies, min_cosine=min_cosine, bits=cell_bits
        )
    else:
        make_subspaces = partial(
            Subspaces, block_dims=block_dims, min_cosine=min_cosine
        )
    points = materialize(
        _assign_cells(distinct, make_subspaces, cell_bits).withColumn(
            "digest", _embedding_digest()
        ),
        "points",
    )
    assignments = materialize(
        _screen_candidates(_tiles(points, _CELLS_PER_TILE * cell_rows), make_subspaces),
        "candidates",
    )
    candidates = lookup(
        points.select("node", "copies", "embedding", "point"), assignments, "node"
    )
    links = materialize(_verify_candidates(candidates, make_subspaces), "links")

    nodes = lookup(
        points,
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        "node",
        "left",
    )
    nodes = nodes.selectExpr(
        "digest", "node", "copies - 1 + coalesce(n_links, 0) AS n_links"
    )
    rows = lookup(
        rows.select("vec_id", _embedding_digest().alias("digest")),
        nodes,
        "digest",
        "left",
    ).drop("digest")
    return with_group_minimum(
        rows, "node", links.select("node", "root"), F.col("vec_id")
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "vec_id <=> coalesce(least, vec_id) AS kept",
    )


def _embedding_digest() -> Column:
    """Return a join key for ``embedding``: a 128-bit hash plus the length, because hashing skips null elements."""
    hashes = (
        F.xxhash64(F.lit(seed), "embedding").alias(f"half{seed}") for seed in range(2)
    )
    return F.struct(*hashes, F.array_size("embedding").alias("dims"))


def _assign_cells(
    distinct: DataFrame, make_subspaces: Callable[[int], Subspaces], cell_bits: int
) -> DataFrame:
    """Add each vector's rotated ``point`` and parallel arrays describing the cells it is replicated to."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in batch["dims"].unique():
                rows = batch.filter(pc.equal(batch["dims"], dims))
                space = make_subspaces(dims.as_py())
                step = int(_COPIES_PER_BATCH / space.copies(cell_bits)) + 1
                for start in range(0, len(rows), step):
                    yield _with_copies(
                        rows.take(np.arange(start, min(start + step, len(rows)))),
                        space,
                        cell_bits,
                    )

    replica_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _REPLICA_FIELDS.items()
    )
    return distinct.mapInArrow(
        assign_batches, f"{distinct.schema.toDDL()}, point binary, {replica_schema}"
    )


def _with_copies(
    rows: pa.RecordBatch, space: Subspaces, cell_bits: int
) -> pa.RecordBatch:
    points = space.on_grid(unpacked(rows, "embedding").reshape(len(rows), -1))
    by_block = [
        space.cells(points, block, cell_bits) for block in range(len(space.blocks))
    ]
    row_ids, cells, at_home = map(np.concatenate, zip(*by_block))
    blocks = np.repeat(
        np.arange(len(by_block)),
        [len(block_row_ids) for block_row_ids, _, _ in by_block],
    )
    first_axes, n_axes = np.array(
        [(axes[0], len(axes)) for axes in space.sections], np.int32
    )[blocks].T
    replicas = pack_by_key(
        "row",
        row_ids,
        block=blocks,
        cell=cells,
        at_home=at_home,
        first_axis=first_axes,
        n_axes=n_axes,
    )
    rows = rows.append_column("point", pa.array([point.tobytes() for point in points]))
    for name in _REPLICA_FIELDS:
        rows = rows.append_column(name, replicas[name].combine_chunks())
    return rows


def _tiles(points: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell's members into tiles and replicate them so every tile pair is joined in one task."""
    members = points.select(
        "node", "point", "dims", F.inline(F.arrays_zip(*_REPLICA_FIELDS))
    )
    members = members.selectExpr(
        *_CELL_KEYS,
        "node",
        "at_home",
        "substring(point, first_axis + 1, n_axes) AS point",
    )
    tile_counts = members.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    return (
        lookup(members, materialize(tile_counts, "cells"), _CELL_KEYS)
        .selectExpr(
            "*",
            "pmod(xxhash64(node), n_tiles) AS tile",
            "explode(sequence(0, n_tiles - 1)) AS other",
        )
        .selectExpr(
            "* EXCEPT (n_tiles, other)",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
        )
    )


def _unpack_tile_pair(
    members: pa.Table,
) -> tuple[np.ndarray, int, list[list[np.ndarray]]]:
    """Return a tile pair's points, its block and the row indices for each join: one set for a self-join, else two."""
    block, low, high = (members[name][0].as_py() for name in ("block", "low", "high"))
    points = Texts.of(members["point"]).data.view(np.int8).reshape(len(members), -1)
    at_home = members["at_home"].to_numpy()
    in_low_tile = members["tile"].to_numpy() == low
    if low == high:
        joins = [(at_home,), (at_home, ~at_home)]
    else:
        joins = [
            (in_low_tile & at_home, ~in_low_tile),
            (in_low_tile & ~at_home, ~in_low_tile & at_home),
        ]
    return points, block, [list(map(np.flatnonzero, sides)) for sides in joins]


def _screen_candidates(
    tiles: DataFrame, make_subspaces: Callable[[int], Subspaces]
) -> DataFrame:
    """Return one assignment per vector and tile pair in which its quantized point has a candidate match."""

    def screen_tile_pair(members: pa.Table) -> pa.Table:
        points, block, joins = _unpack_tile_pair(members)
        section, local_block = make_subspaces(members["dims"][0].as_py()).section_of(
            block
        )
        has_candidate = np.zeros(len(points), bool)
        for sides in joins:
            for rows, columns, _ in section.candidates(points, local_block, *sides):
                has_candidate[rows] = has_candidate[columns] = True
        return members.select(_ASSIGNMENT_COLUMNS).filter(has_candidate)

    return tiles.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        screen_tile_pair, tiles.select(*_ASSIGNMENT_COLUMNS).schema.toNullable()
    )


def _verify_candidates(
    candidates: DataFrame, make_subspaces: Callable[[int], Subspaces]
) -> DataFrame:
    """Return the number of linked rows and the local component ``root`` for each linked ``node`` in each tile pair."""

    def verify_tile_pair(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        points, block, joins = _unpack_tile_pair(members)
        nodes, copies = (members[name].to_numpy() for name in ("node", "copies"))
        vectors = unpacked(members, "embedding").reshape(points.shape)
        space = make_subspaces(points.shape[1])
        forest = UnionFind(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for sides in joins:
            for rows, columns, linked in space.links(points, vectors, block, *sides):
                n_links[rows] += linked @ copies[columns]
                n_links[columns] += copies[rows] @ linked
                row, column = np.nonzero(
                    linked & (forest.roots[rows, None] != forest.roots[columns])
                )
                forest.link(rows[row], columns[column])
        return pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[forest.roots]}
        ).filter(n_links > 0)

    return candidates.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        verify_tile_pair, "node long, n_links long, root long"
    )
