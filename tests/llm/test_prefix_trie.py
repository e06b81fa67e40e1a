"""Tests for the prefix trie against a tuple-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from seatwright.llm import prefix_trie
from seatwright.llm.prefix_trie import build_prefix_trie
from seatwright.llm.queries import prefix_trie_report
from seatwright.llm.support import digests
from seatwright.operators import hot_keys
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_colliding_columns,
)


def make_turns_df(spark, turns):
    key_types = {"conv_id": pa.int64(), "turn": pa.int64()}
    return table(spark, turns, **key_types, role=pa.string(), text=pa.string())


def group_conversations(turns) -> dict[int, tuple]:
    """Map each non-null conversation id to its (role, text) pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(group))
        for conv_id, group in turns_by_conv.items()
    }


def reference_report(conversations: dict[int, tuple]) -> list[tuple]:
    """Compute the expected trie report from a dictionary of all conversation prefixes."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)
    leaf_counts = Counter()
    saved_bytes = Counter()
    for node, ids in ids_by_prefix.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaf_counts[ancestor] += not child_counts[node]
            saved_bytes[ancestor] += (
                (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
            )
    report = []
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_conv_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(ids), child_counts[node], leaf_counts[node], saved_bytes[node]
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        report.append((ids[0], len(node), parent_conv_id, *counts, digest))
    return sorted(report)


@pytest.mark.parametrize("block_turns", [3, 8])
def test_branching_trie_matches_reference_with_hot_keys_and_many_blocks(
    spark, monkeypatch, block_turns
):
    for module in (prefix_trie, digests):
        monkeypatch.setattr(module, "SPAN_BITS", 2)
    monkeypatch.setattr(hot_keys, "MIN_PIECE_ROWS", 1)
    rng, conversations = random.Random(block_turns), [
        [str(number) for number in range(70)]
    ]
    for _ in range(120):
        prefix = rng.choice(conversations)[: rng.choice([0, 1, 3, 6, 8, 16, 17, 70])]
        conversations.append(
            prefix + rng.choices(["yes", "nö", "maybe so"], k=rng.randrange(1, 9))
        )
    conversations += [conversations[5]] * 60 + [
        conversations[0][:length] for length in (8, 9, 24)
    ]
    turns = [
        (7 * conv_index - 100, 3 * turn_index, "ab"[turn_index % 2], text)
        for conv_index, conversation in enumerate(
            rng.sample(conversations, len(conversations))
        )
        for turn_index, text in enumerate(conversation)
    ]
    expected = reference_report(group_conversations(turns))
    if block_turns == 8:
        assert rows(prefix_trie_report(make_turns_df(spark, turns))) == expected
    else:
        nodes = build_prefix_trie(
            make_turns_df(spark, turns), block_turns=block_turns
        ).nodes
        columns = (
            "conv_id depth parent_conv_id n_convs n_children n_leaves saved".split()
        )
        assert rows(nodes, *columns) == [row[:-1] for row in expected]


def test_report_matches_reference_for_edge_cases(spark):
    turns = [(conv_id, 0, "user", text) for conv_id, text in enumerate(EDGE_CASE_TEXTS)]
    turns += [(20, 5, None, "x"), (20, None, "user", "one"), (21, -9, "user", "one")]
    turns += [(21, 0, "", "x"), (21, 0, "", "x"), (None, 0, "user", "nobody's")]
    turns += [
        (22, 1, "b", "tie"),
        (22, 1, "a", "zz"),
        (22, 1, "a", "tie"),
        (23, 0, "a", "tie"),
    ]
    turns += [
        (24, 0, "at", "ie"),
        *((n, 0, "user", generate_prose(100_000, 1)) for n in (25, 26)),
    ]
    conv_ids = table(spark, [(-1,), (20,), (99,), (99,), (None,)], conv_id=pa.int64())
    report = prefix_trie_report(
        with_colliding_columns(make_turns_df(spark, turns)), conv_ids
    )
    assert rows(report) == reference_report(
        group_conversations(turns) | {-1: (), 99: ()}
    )


def test_nodes_join_to_turns_and_support_token_weights(spark):
    turns = [
        (1, 0, "user", "hi there"),
        (2, 0, "user", "hi there"),
        (2, 1, "bot", "hello"),
    ]
    turns = make_turns_df(spark, turns).selectExpr(
        "*", "size(split(text, ' ')) AS tokens"
    )
    trie = build_prefix_trie(turns, size="tokens")
    expected = [(0, None, 2), (1, "hi there", 2), (2, "hello", 0)]
    assert rows(trie.with_turns(turns), "depth", "text", "saved") == expected
    terminal_nodes = trie.ends.join(trie.nodes.select("node", "depth"), "node")
    assert rows(terminal_nodes, "conv_id", "n_turns", "depth") == [(1, 1, 1), (2, 2, 2)]


def test_empty_input_produces_no_root_node(spark):
    assert rows(prefix_trie_report(make_turns_df(spark, []))) == []
