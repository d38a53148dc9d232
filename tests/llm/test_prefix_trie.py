"""Tests for the conversation trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogwatch.llm import prefix_trie as tries
from catalogwatch.llm.prefix_trie import node_report, build_prefix_trie, with_last_turns
from catalogwatch.llm.ranking import rank_by_range_partition
from catalogwatch.llm.spilling_queue import SpillingQueue
from tests.llm.corpora import to_multiset, create_df
from tests.support import spark_settings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    subtrees = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = [tuple(turns[:depth]) for depth in range(len(turns) + 1)]
        for depth, node in enumerate(path):
            members[node].append(conv_id)
            children[node].update(path[depth + 1 : depth + 2])
            subtrees[node].update(path[depth:])
    report = []
    for node, conv_ids in members.items():
        n_leaves = sum(not children[descendant] for descendant in subtrees[node])
        saved_bytes = sum(
            (len(members[descendant]) - 1) * len(descendant[-1][1].encode())
            for descendant in subtrees[node]
            if descendant
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        report.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(children[node]),
                n_leaves,
                saved_bytes,
                digest,
            )
        )
    return report


def create_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    return create_df(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


@pytest.fixture(scope="module")
def forked() -> dict:
    """Conversations that branch at every depth. Most share the same first turn, and one has many duplicates."""
    rng = random.Random(0)
    turns = [
        ("user", "hola"),
        ("assistant", "hola"),
        ("user", "añil ✨"),
        ("", ""),
        ("use", "rhola"),
    ]
    conv_ids = rng.sample(range(-9000, 9000), 300)
    conversations = {
        conv_id: turns[: rng.randrange(4) > 0] + rng.choices(turns, k=rng.randrange(6))
        for conv_id in conv_ids
    }
    return conversations | dict.fromkeys(conv_ids[:80], turns)


@pytest.mark.parametrize(
    ("shard_paths", "queue_entries", "shard_levels"),
    [(1024, 1000, 99), (8, 2, 99), (8, 2, 2)],
)
def test_subtree_aggregates_match_reference(
    spark, forked, shard_paths, queue_entries, shard_levels
):
    conv_ids_df = spark.createDataFrame(zip(forked), "conv_id long")
    trie = build_prefix_trie(
        create_turns_df(spark, forked),
        conv_ids_df,
        shard_paths,
        queue_entries,
        shard_levels,
    )
    assert to_multiset(node_report(trie)) == to_multiset(reference_trie_report(forked))


def test_common_first_turn_does_not_cause_shard_skew(spark, forked):
    nodes, top_tier = tries._assign_node_shards(
        tries._build_path_nodes(create_turns_df(spark, forked), None), shard_paths=8
    )
    max_level_width = (
        nodes.groupBy("shard", "depth").count().selectExpr("max(count)").first()[0]
    )
    assert top_tier == 2 and max_level_width < 8


def test_conversation_with_tied_turns_is_split_across_partitions_and_shards(spark):
    turns = spark.range(8000).selectExpr(
        "1L AS conv_id", "int(NULL) AS turn", "'user' AS role", "'z' AS text"
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for df in (
            rank_by_range_partition(turns, "conv_id", ["turn"], "depth"),
            path_nodes := tries._build_path_nodes(turns, None, 100),
        ):
            assert (
                max(
                    to_multiset(
                        df.selectExpr("spark_partition_id()", "depth >= 0")
                    ).values()
                )
                < 4000
            )
    nodes, _ = tries._assign_node_shards(path_nodes, shard_paths=8, shard_levels=100)
    assert sorted(to_multiset(nodes.select("shard")).values()) == [1] + [100] * 80


def test_handles_nulls_ties_duplicate_rows_and_very_long_text(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, None, None, long_text),
        (1, 0, "user", None),
        (2, -5, "", long_text),
        (2, 7, "user", ""),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 1, "a", "same"), (3, 1, "a", "same")]
    turns = create_df(spark, rows, TURNS_SCHEMA)
    shared_prefix = [("", long_text), ("user", "")]
    trie = build_prefix_trie(turns)
    assert to_multiset(node_report(trie)) == to_multiset(
        reference_trie_report(
            {1: shared_prefix, 2: shared_prefix, 3: [("a", "same")] * 2}
        )
    )
    texts = with_last_turns(trie.nodes, turns).select("depth", "role", "text")
    assert to_multiset(texts) == to_multiset(
        [
            (0, None, None),
            (1, "", long_text),
            (2, "user", ""),
            (1, "a", "same"),
            (2, "a", "same"),
        ]
    )


def test_ties_are_ordered_deterministically_and_long_conversations_are_not_truncated(
    spark,
):
    tied_df = create_df(
        spark,
        [(1, -1, "a", "x"), (1, -1, "b", "y"), (2, -1, "b", "y"), (2, -1, "a", "x")],
        TURNS_SCHEMA,
    )
    long_df = spark.range(60_000).selectExpr(
        "1 + id % 2 AS conv_id", "id DIV 2 AS turn", "'user' AS role", "'z' AS text"
    )
    nodes = build_prefix_trie(long_df.union(tied_df.select(long_df.columns))).nodes
    assert nodes.count() == 30_003
    assert nodes.filter(
        "n_convs != 2 OR n_leaves != 1 OR saved_bytes != least(30003 - depth, 30002)"
    ).isEmpty()


def test_empty_input_returns_no_nodes(spark):
    assert (
        node_report(build_prefix_trie(create_df(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


@settings(max_examples=50)
@given(
    st.lists(
        st.tuples(st.integers(-3, 3), st.integers(-(2**63), 2**63 - 1)), max_size=60
    ),
    st.integers(1, 9),
)
def test_queue_pops_all_entries_by_key_and_deletes_spill_files(
    tmp_path, entries, capacity
):
    with SpillingQueue(capacity, f"file:{tmp_path}") as queue:
        for entry in entries:
            queue.push(entry)
        assert len(list(tmp_path.iterdir())) == len(entries) // capacity
        assert [
            entry for key in range(-3, 4) for entry in sorted(queue.pop_all((key,)))
        ] == sorted(entries)
    assert list(tmp_path.iterdir()) == []
