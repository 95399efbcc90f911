"""The tree of conversation beginnings, compared with one built by plain dictionaries."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablegate.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def _brute_force(conversations):
    """``conversations``: id to list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def _random_conversations(seed, longest):
    """Conversations made up for the test."""
    rng = random.Random(seed)
    return {rng.choice([-1, 1]) * (c * 9001): [(rng.choice("ab"), rng.choice(["", "é", "long text"])) for _ in range(rng.choice([1, 2, 3, longest]))] for c in range(1, 120)}


def _rows(conversations):
    """Rows in no order, with turn numbers that have gaps; the first turn has none."""
    rows = [(c, 3 * k if k else None, role, text or None) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("longest", [1, 8, 9, 40])
def test_nodes_equal_brute_force(spark, longest):
    conversations = _random_conversations(longest, longest)
    table = spark.createDataFrame(_rows(conversations), TURNS)
    found = prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table))
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(conversations)


def test_branches_take_over_first_turns(spark):
    conversations = _random_conversations(3, 12)
    conversations = {i: turns for i, turns in enumerate(conversations.values())}
    del conversations[10]
    table = spark.createDataFrame(_rows(conversations), TURNS)
    branched = prefix_trie.branched(prefix_trie.numbered_turns(table), F.col("conv_id") - F.col("conv_id") % 5, F.col("conv_id") % 7)
    rebuilt = {c: conversations.get(c - c % 5, [])[: c % 7] + turns[c % 7 :] for c, turns in conversations.items()}
    assert any(not turns for turns in rebuilt.values())
    assert sorted(tuple(r) for r in prefix_trie.prefix_nodes(branched).collect()) == _brute_force(rebuilt)


def test_large_group_of_equal_conversations(spark):
    """Its ids are joined in several pieces, which must come in order."""
    table = spark.range(0, 200_000, 2).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("hello").alias("text"))
    nodes = {r.depth: r for r in prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table)).collect()}
    assert nodes[1].ends_sha256 == sha256(",".join(map(str, range(0, 200_000, 2))).encode()).hexdigest()
    assert nodes[1].saved_tokens == nodes[0].saved_tokens == 99_999 * 5


def test_odd_rows(spark):
    """Repeated rows are turns of their own; rows without an id are left out; an empty table has no nodes."""
    rows = [(1, 0, None, None), (1, 0, None, None), (None, 0, "user", "x"), (2, 0, "", "")]
    table = spark.createDataFrame(rows, TURNS).withColumn("conv", F.lit(1)).withColumn("depth", F.lit(1))
    found = prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table))
    assert sorted(tuple(r) for r in found.collect()) == _brute_force({1: [("", "")] * 2, 2: [("", "")]})
    assert prefix_trie.prefix_nodes(prefix_trie.numbered_turns(table.limit(0))).count() == 0
