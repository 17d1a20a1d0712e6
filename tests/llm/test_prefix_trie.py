"""Prefix trees against a plain dictionary of all prefixes.  All conversations are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from viewlog.llm.prefix_trie import COLUMNS, trie


def plain_trie(conversations):
    """``{conv_id: [(role, text), ...]}`` to the set of rows that :func:`trie` gives."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        found = [below(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(leaves for leaves, _ in found) or 1, sum(saved for _, saved in found) + own

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children.get(node, [])), *below(node), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def compare(spark, conversations):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    dice = random.Random(1)
    turns = spark.createDataFrame(dice.sample(rows, len(rows)), "conv_id long, turn int, role string, text string, codes string").repartition(4)
    found = trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert found.columns == list(COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(conversations)


@pytest.mark.parametrize("batch", [3, 10_000])
@pytest.mark.parametrize("seed", range(3))
def test_equals_all_prefixes(spark, batch, seed):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        dice = random.Random(seed)
        compare(spark, {c * 7: [(dice.choice("ua"), dice.choice(["x", "y z", ""])) for _ in range(dice.choice([0, 1, 2, 3, 3, 6]))] for c in range(150)})
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_hot_openings_copies_and_a_long_conversation(spark):
    system = [("system", "be kind " * 50), ("user", "hello")]
    conversations = {c: system for c in range(60)} | {100 + c: [*system, ("assistant", f"a{c % 7}")] for c in range(60)}
    compare(spark, conversations | {500: [("user", str(n)) for n in range(300)], 501: [("user", str(n)) for n in range(299)], 502: []})


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, None, None, "a"), (1, 3, "u", None), (2, 0, "", "a"), (2, 1, "u", ""), (2, 1, "u", ""), (None, 1, "u", "b")], schema)
    got = sorted(map(tuple, trie(turns).collect()), key=str)
    assert got == plain_trie({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", ""), ("u", "")]})
    assert trie(turns.where("false")).count() == 0
