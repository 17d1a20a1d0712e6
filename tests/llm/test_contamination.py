"""Benchmark passages against a plain comparison at every place.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from viewlog.llm import contamination


def plain_find(documents, items):
    found = {}
    for key, text in documents:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item_text in items:
            item = re.findall(r"[^\W_]+", (item_text or "").lower())
            if len(item) < contamination.FEWEST:
                continue
            stretch = min(len(item), 13)
            allowed = 0 if len(item) < 8 else stretch * 3 // 13
            for first in range(-len(item), len(words) + 1):
                agree = [0 <= first + i < len(words) and words[first + i] == word for i, word in enumerate(item)]
                if any(sum(agree[i : i + stretch]) >= stretch - allowed for i in range(len(item) - stretch + 1)):
                    ids, best = found.setdefault(key, (set(), 0))
                    found[key] = (ids | {item_id} - {None}, max(best, sum(agree)))
    return {key: (sorted(ids), best) for key, (ids, best) in found.items()}


def compare(spark, documents, items):
    docs = spark.createDataFrame([(*row, 1, "x") for row in documents], "doc_id long, text string, seed int, item_id string").repartition(3)
    found = contamination.find(docs, spark.createDataFrame([(*row, 2) for row in items], "item_id long, text string, at int"))
    got = {r["doc_id"]: (r["item_ids"], r["matched_words"]) for r in found.collect()}
    assert got == plain_find(documents, items)
    return got


@pytest.mark.parametrize("words", range(5, 14))
def test_one_mask_always_fits(words):
    for gone in combinations(range(words), contamination.replaceable(words)):
        assert any(
            not {place + at for place in mask} & set(gone) for mask in contamination.masks(words) for at in range(words - mask[-1])
        )


def test_every_choice_of_three_replaced_words_is_found(spark):
    item = [f"w{n}" for n in range(13)]
    documents = [(n, " ".join(["a b", *("new" if i in gone else w for i, w in enumerate(item)), "c"])) for n, gone in enumerate(combinations(range(13), 3))]
    assert len(compare(spark, documents, [(1, " ".join(item))])) == 286


@pytest.mark.parametrize("most", [contamination.SLICE, 300])
def test_items_of_all_lengths(spark, monkeypatch, most):
    monkeypatch.setattr(contamination, "SLICE", most)
    dice = random.Random(2)
    items = [(n if n % 4 else None, " ".join(f"i{n}w{i}" for i in range(length))) for n, length in enumerate([1, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 30])]
    documents = []
    for _, text in items * 12:
        words = [dice.choice(["other", w]) if dice.random() < 0.3 else w for w in text.split()]
        cut = dice.choice([0, 0, 2])
        documents.append((len(documents), " ".join(["Before,", *words[cut:]][dice.randint(0, 1) :]).upper()))
    assert len(compare(spark, documents, items)) > 50


def test_odd_tables(spark):
    passage = "one two three four five six seven eight nine"
    documents = [(1, None), (2, ""), (3, passage), (3, passage), (4, "x y " * 20_000 + passage), (5, "one"), (None, passage)]
    compare(spark, documents, [(7, passage), (7, passage), (8, None), (9, ""), (None, passage + " ten")])
    compare(spark, documents, [(8, None)])
    compare(spark, [], [(7, passage)])
    compare(spark, documents, [])
