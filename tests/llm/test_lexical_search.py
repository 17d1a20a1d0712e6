"""Ranked search against a plain scan over all documents.  All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from viewlog.llm import lexical_search
from viewlog.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in TERM.findall(text or "")]


def plain_search(documents, items, top):
    counted = [(key, Counter(plain_terms(text))) for key, text in documents]
    counted = [(key, terms, sum(terms.values())) for key, terms in counted if terms]
    total, length = len(counted), sum(n for *_, n in counted)
    holders = Counter(term for _, terms, _ in counted for term in terms)
    rows = []
    for item, text in items:
        scores = []
        for key, terms, n in counted:
            m = 25 + 75 * n * total // length
            score = 0
            for term in plain_terms(text):
                if tf := terms[term]:
                    score += math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, key is None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1)]
    return Counter(rows)


def compare(spark, documents, items, top):
    docs = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, terms string, score int").repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, lexical_search.search(docs, wanted, top=top).collect())) == plain_search(documents, items, top)


@pytest.mark.parametrize("short, block", [(1, 8192), (4, 50), (64, 8192)])
def test_equals_a_plain_scan(spark, monkeypatch, short, block):
    monkeypatch.setattr(lexical_search, "SHORT", short)
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    dice = random.Random(short)
    words = [f"w{n}" for n in range(60)] + ["Été", "ÇA", "9"]
    rare = sorted(words, key=lambda _: dice.random())

    def text(longest):
        return dice.choice([" ", ", ", "-"]).join(dice.choices(rare, weights=range(1, 64), k=dice.randint(1, longest)))

    documents = [(n, text(40)) for n in range(300)]
    documents += [(900 + n, documents[5][1]) for n in range(15)]  # ties
    documents += [(None, documents[7][1]), (2**60 + 1, documents[7][1]), (400, None), (401, ""), (402, " .,"), (403, "w1 " * 20_000), (5, documents[5][1])]
    items = [(n, text(12)) for n in range(20)] + [(50, documents[5][1]), (50, documents[5][1]), (51, None), (52, "unknown"), (None, "w3 W3")]
    compare(spark, documents, items, 10)


def test_empty_tables(spark):
    compare(spark, [], [(1, "a b")], 10)
    compare(spark, [(1, "a b")], [], 10)
    compare(spark, [(1, None)], [(1, "a b")], 10)


def test_batches_of_items(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    compare(spark, [(n, f"a{n % 3} b{n % 5} c") for n in range(40)], [(n, f"a{n % 3} b{n}") for n in range(5)], 3)


def test_benchmark_items(spark, small):
    documents = [(r["doc_id"], r["text"]) for r in read_table(spark, small, "documents").collect()]
    items = [(r["item_id"], r["text"]) for r in read_table(spark, small, "benchmark").collect()]
    assert Counter(map(tuple, lexical_search.benchmark_matches(spark, small).collect())) == plain_search(documents, items, 10)
