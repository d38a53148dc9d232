"""Build a prefix trie of conversations and compute how much text prefix sharing would save.

A node is a distinct prefix of turns, keyed by its 128-bit hash; texts are never shuffled. Subtree totals are
computed by time-forward processing: Spark sorts a shard's nodes by descending depth, and each node pops its
children's totals from a priority queue and pushes its own for its parent.

Most conversations may share the same first turn, so sharding by whole subtree would be skewed. A node's *tier* is the
base-``shard_paths`` logarithm of its conversation count, and a shard is a connected part of the trie within one tier.
Each shard therefore has fewer than ``shard_paths`` branches. The totals of shard roots are aggregated by parent and
propagated to the higher tiers; a billion conversations need three tiers. A single conversation may also contain most
of the turns, so shards are further split into *bands* of ``shard_levels`` depth levels.
"""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.llm.ranking import rank_by_range_partition, split_by_size
from catalogwatch.llm.spilling_queue import SpillingQueue
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import with_preceding_aggregates
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

SHARD_PATHS = 1024
SHARD_LEVELS = 1024
QUEUE_ENTRIES = 1 << 17

NODE_KEY = ["node_high", "node_low"]
PARENT_KEY = ["parent_high", "parent_low"]
_TOTAL_COLUMNS = ["n_children", "n_leaves", "saved_bytes"]
_IDS_PER_CHUNK = 1 << 12


class Trie(NamedTuple):
    """A prefix trie: ``nodes`` has one row per node, and ``ends`` maps each ``conv_id`` to its final :data:`NODE_KEY`.

    Each node has its :data:`NODE_KEY`, :data:`PARENT_KEY` (null for the root), ``depth`` and ``n_children``, the
    minimum ``conv_id`` and count ``n_convs`` of the conversations passing through it, and the ``turn_digest`` and
    UTF-8 ``text_bytes`` of its last turn. Over its subtree, ``n_leaves`` counts the leaf nodes and ``saved_bytes``
    sums ``(n_convs - 1) * text_bytes``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_paths: int = SHARD_PATHS,
    queue_entries: int = QUEUE_ENTRIES,
    shard_levels: int = SHARD_LEVELS,
) -> Trie:
    """Build a trie from ``turns``, which has an integer ``conv_id``, a ``turn`` sort key, a ``role`` and a ``text``.

    ``conversations`` may list additional ``conv_id`` values without turns, which end at the root. A null role or text
    is treated as empty, a null turn sorts first, and rows with a null ``conv_id`` are dropped. Rows are not
    deduplicated; ties on ``turn`` are broken by digest. The trie is empty if there are no conversations.
    Very long conversations are split across tasks, whose sorts and queues spill to disk. ``shard_paths``,
    ``queue_entries`` and ``shard_levels`` do not affect the result.
    """
    if shard_paths < 2 or shard_levels < 1:
        raise Refused("a shard must have room for two paths and one level")
    spark = turns.sparkSession
    path_nodes = _build_path_nodes(turns, conversations, shard_levels)
    path_nodes, metrics = materialize_with_metrics(
        path_nodes, "trie-steps", deep=f"count_if(depth >= {shard_levels})"
    )
    sharded_nodes, max_tier = _assign_node_shards(path_nodes, shard_paths, shard_levels)
    spill_dir = new_scratch_path(spark, "queue-runs")
    propagate_totals = partial(
        _propagate_totals,
        queue_entries,
        FileSystem(spark, spill_dir).qualified(spill_dir),
    )

    tiers = []
    shard_roots = (
        [_compute_band_roots(path_nodes, sharded_nodes, shard_levels)]
        if metrics["deep"]
        else []
    )
    for tier in range(max_tier + 1):
        nodes = _with_child_shard_totals(
            sharded_nodes.filter(F.col("tier") == tier).drop("is_leaf"), shard_roots
        )
        sorted_nodes = nodes.repartition("shard").sortWithinPartitions(
            "shard", F.desc("depth"), *NODE_KEY
        )
        tiers.append(
            materialize(
                sorted_nodes.mapInArrow(propagate_totals, nodes.schema.toNullable()),
                "trie-tier",
            )
        )
        shard_roots.append(
            tiers[-1].filter(f"opens_shard AND depth % {shard_levels} != 0")
        )
    nodes = reduce(DataFrame.unionByName, tiers).drop("tier", "shard", "opens_shard")
    return Trie(nodes, path_nodes.filter("is_last").select("conv_id", *NODE_KEY))


def node_report(trie: Trie) -> DataFrame:
    """Return one row per node, keyed by minimum ``conv_id`` and ``depth``.

    Includes the ``parent_conv_id`` and the digest from :func:`hash_ending_conversations`.
    """
    parents = (
        trie.nodes.filter("n_children > 0")
        .select(*NODE_KEY, "conv_id")
        .toDF(*PARENT_KEY, "parent_conv_id")
    )
    nodes = lookup(
        lookup(trie.nodes, parents, PARENT_KEY, "left"),
        hash_ending_conversations(trie.ends),
        NODE_KEY,
        "left",
    )
    ends_sha256 = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTAL_COLUMNS, ends_sha256
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root), giving the prefix-deduplicated corpus."""
    texts = turns.select(
        F.col("conv_id").cast("long"),
        _turn_digest(),
        _string_or_empty("role"),
        _string_or_empty("text"),
    ).distinct()
    return lookup(nodes, texts, ["conv_id", "turn_digest"], "left")


def hash_ending_conversations(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each node where conversations end: the hash of their sorted, comma-separated ids.

    Ids are first concatenated in bounded chunks, and only those chunks are streamed through the hash.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[tuple[int, int, str]]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    *(batch[name].to_pylist() for name in (*NODE_KEY, "ids"))
                )
            )
            for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
                hasher = hashlib.sha256(next(node_rows)[2].encode())
                for row in node_rows:
                    hasher.update(f",{row[2]}".encode())
                yield *node_key, hasher.hexdigest()

        for rows in batched(iter_digests(), _IDS_PER_CHUNK):
            yield pa.record_batch(list(zip(*rows)), [*NODE_KEY, "ends_sha256"])

    chunks = ends.groupBy(*NODE_KEY, F.expr(f"conv_id DIV {_IDS_PER_CHUNK} AS chunk"))
    chunks = chunks.agg(
        F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids")
    )
    sorted_chunks = chunks.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, "chunk"
    )
    return sorted_chunks.mapInArrow(
        hash_partition, "node_high long, node_low long, ends_sha256 string"
    )


def _string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def _turn_digest() -> Column:
    serialized = F.concat_ws(
        ":",
        F.octet_length(_string_or_empty("role")),
        _string_or_empty("role"),
        _string_or_empty("text"),
    )
    return F.unhex(F.sha2(serialized, 256)).alias("turn_digest")


def _build_path_nodes(
    turns: DataFrame, conversations: DataFrame | None, shard_levels: int = SHARD_LEVELS
) -> DataFrame:
    """Return one row per conversation and node on its path, including the root.

    The node key is derived from the running sums of four hashes of each turn's digest and depth. Conversations that
    exceed one band are ranked and summed in segments.
    """
    conv_id = F.col("conv_id").cast("long")
    digests = turns.select(
        conv_id,
        "turn",
        _turn_digest(),
        F.octet_length(_string_or_empty("text")).alias("text_bytes"),
    )
    digests = materialize(digests, "turn-digests")
    conv_ids = digests.select(conv_id)
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id))
    rows = digests.unionByName(
        conv_ids.distinct().withColumn("text_bytes", F.lit(0)), allowMissingColumns=True
    )
    short_paths, long_paths = split_by_size(
        rows.filter("conv_id IS NOT NULL"), "conv_id", shard_levels
    )

    order_by = [F.isnotnull("turn_digest"), "turn", "turn_digest"]
    hashes = {
        f"sum_{salt}": F.shiftright(F.xxhash64(F.lit(salt), "depth", "turn_digest"), 32)
        for salt in range(4)
    }
    turn_window = Window.partitionBy("conv_id").orderBy(*order_by)
    path_nodes = short_paths.withColumns(
        {
            "depth": F.row_number().over(turn_window).cast("long") - 1,
            "is_last": F.lead("conv_id").over(turn_window).isNull(),
        }
    )
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    path_nodes = path_nodes.withColumns(
        {
            name: F.sum(turn_hash).over(running_window) - turn_hash
            for name, turn_hash in hashes.items()
        }
    )
    if long_paths is not None:
        long_paths = rank_by_range_partition(
            long_paths, "conv_id", order_by, "depth"
        ).withColumn("is_last", F.expr("depth = n_rows - 1"))
        long_paths = materialize(long_paths.drop("n_rows"), "long-paths")
        path_nodes = path_nodes.unionByName(
            with_preceding_aggregates(
                long_paths, ["conv_id"], ["depth"], _depth_band(shard_levels), hashes
            )
        )

    key_columns = {}
    for node_col, parent_col, sum_cols in zip(NODE_KEY, PARENT_KEY, batched(hashes, 2)):
        key_columns[node_col] = F.xxhash64(
            *(F.col(name) + hashes[name] for name in sum_cols)
        )
        key_columns[parent_col] = F.when(F.col("depth") > 0, F.xxhash64(*sum_cols))
    return path_nodes.withColumns(key_columns).drop("turn", *hashes)


def _depth_band(shard_levels: int) -> Column:
    return F.expr(f"depth DIV {shard_levels}")


def _assign_node_shards(
    path_nodes: DataFrame, shard_paths: int, shard_levels: int = SHARD_LEVELS
) -> tuple[DataFrame, int]:
    """Return the distinct nodes with their ``tier`` and ``shard``, along with the maximum tier."""
    thresholds = [
        shard_paths**power for power in range(1, 63) if shard_paths**power < 2**63
    ]
    tier = F.size(
        F.filter(F.lit(thresholds), lambda threshold: threshold <= F.col("count"))
    )
    hot_nodes = (
        path_nodes.groupBy(*NODE_KEY)
        .count()
        .filter(F.col("count") >= shard_paths)
        .select(*NODE_KEY, tier.alias("tier"))
    )
    hot_nodes, metrics = materialize_with_metrics(
        hot_nodes, "crowded-nodes", top="nvl(max(tier), 0)"
    )

    path_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    shard = F.last(F.when(F.col("opens_shard"), F.col(NODE_KEY[0])), ignorenulls=True)
    nodes = (
        lookup(
            path_nodes.withColumn("band", _depth_band(shard_levels)),
            hot_nodes,
            NODE_KEY,
            "left",
        )
        .fillna(0, ["tier"])
        .withColumn(
            "opens_shard", ~F.lag("tier").over(path_window).eqNullSafe(F.col("tier"))
        )
        .withColumn(
            "shard", shard.over(path_window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy(
            *NODE_KEY,
            *PARENT_KEY,
            "depth",
            "turn_digest",
            "text_bytes",
            "tier",
            "shard",
            "opens_shard",
        )
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_last").alias("is_leaf"),
        )
    )
    return materialize(nodes, "trie-nodes"), metrics["top"]


def _compute_band_roots(
    path_nodes: DataFrame, nodes: DataFrame, shard_levels: int
) -> DataFrame:
    """Compute subtree totals for the roots of every band except the first, so that bands can run independently.

    A node's subtree consists of the nodes at or below its depth whose minimum ``conv_id`` is one of its conversations.
    Each conversation therefore aggregates the nodes for which it is the minimum ``conv_id``, with one row per band.
    """
    band = _depth_band(shard_levels).alias("band")
    band_totals = nodes.filter(F.col("depth") >= shard_levels).groupBy("conv_id", band)
    band_totals = band_totals.agg(
        F.expr("count_if(is_leaf) AS n_leaves"),
        F.expr("sum((n_convs - 1) * text_bytes) AS saved_bytes"),
    )
    roots = path_nodes.filter(f"depth > 0 AND depth % {shard_levels} = 0").select(
        "conv_id", band, *NODE_KEY, *PARENT_KEY
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    total_cols = ["n_leaves", "saved_bytes"]
    roots = roots.join(band_totals, ["conv_id", "band"], "left")
    roots = roots.withColumns(
        {name: F.sum(name).over(bottom_up_window) for name in total_cols}
    )
    return materialize(
        roots.groupBy(*NODE_KEY, *PARENT_KEY).agg(
            *(F.sum(name).alias(name) for name in total_cols)
        ),
        "band-roots",
    )


def _with_child_shard_totals(
    nodes: DataFrame, shard_roots: list[DataFrame]
) -> DataFrame:
    """Initialise each node's totals from its children that are roots of other shards."""
    if not shard_roots:
        return nodes.withColumns(dict.fromkeys(_TOTAL_COLUMNS, F.lit(0).cast("long")))
    children = (
        roots.withColumn("n_children", F.lit(1)).select(*PARENT_KEY, *_TOTAL_COLUMNS)
        for roots in shard_roots
    )
    by_parent = (
        reduce(DataFrame.union, children)
        .toDF(*NODE_KEY, *_TOTAL_COLUMNS)
        .groupBy(*NODE_KEY)
    )
    return lookup(
        nodes,
        by_parent.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)),
        NODE_KEY,
        "left",
    ).fillna(0, _TOTAL_COLUMNS)


def _propagate_totals(
    capacity: int, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate subtree totals bottom-up. Nodes must be sorted by shard, descending depth and node key."""
    columns = [
        "depth",
        *NODE_KEY,
        *PARENT_KEY,
        "opens_shard",
        "n_convs",
        "text_bytes",
        *_TOTAL_COLUMNS,
    ]
    with SpillingQueue(capacity, folder) as queue:
        for batch in batches:
            totals = []
            rows = zip(
                *(
                    batch[name].cast(pa.int64()).fill_null(0).to_numpy().tolist()
                    for name in columns
                )
            )
            for (
                depth,
                node_high,
                node_low,
                *parent_key,
                is_shard_root,
                n_convs,
                text_bytes,
                n_children,
                n_leaves,
                saved_bytes,
            ) in rows:
                for *_, child_leaves, child_saved_bytes in queue.pop_all(
                    (-depth, node_high, node_low)
                ):
                    n_children, n_leaves, saved_bytes = (
                        n_children + 1,
                        n_leaves + child_leaves,
                        saved_bytes + child_saved_bytes,
                    )
                n_leaves, saved_bytes = (
                    max(n_leaves, 1),
                    saved_bytes + (n_convs - 1) * text_bytes,
                )
                totals.append((n_children, n_leaves, saved_bytes))
                if not is_shard_root:
                    queue.push((1 - depth, *parent_key, n_leaves, saved_bytes))
            for name, values in zip(_TOTAL_COLUMNS, zip(*totals)):
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    name,
                    pa.array(values, pa.int64()),
                )
            yield batch
