"""Removal of repeated passages against a plain dictionary of all windows.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from viewlog.llm import repeated_passages
from viewlog.sources.tables import read_table

SPAN = repeated_passages.SPAN


def plain_removal(documents):
    """Rows of :func:`remove_repeats` for ``(key, text)`` rows."""
    texts = [(float("inf") if key is None else key, key, (text or "").encode()) for key, text in documents]
    first = {}
    for order, _, text in texts:
        for n in range(len(text) - SPAN + 1):
            window = text[n : n + SPAN]
            first[window] = min(order, first.get(window, order))
    rows = []
    for order, key, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for n in range(len(text) - SPAN + 1):
            if first[text[n : n + SPAN]] < order:
                gone[n : n + SPAN] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        rows.append((key, len(text), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if text else 0, kept))
    return sorted(rows, key=str)


def compare(spark, documents):
    df = spark.createDataFrame([(*row, "x", 1) for row in documents], "doc_id long, text string, kept string, id int").repartition(3)
    found = repeated_passages.remove_repeats(df).collect()
    assert sorted(((*row[:4], bytes(row["kept"])) for row in found), key=str) == plain_removal(documents)


@pytest.mark.parametrize("block, windows", [(2 << 20, 400_000), (3_000, 500)])
def test_equals_all_windows(spark, monkeypatch, block, windows):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    monkeypatch.setattr(repeated_passages, "WINDOWS", windows)
    dice = random.Random(block)

    def fresh(n):
        return "".join(dice.choices("abcdefgh éß\n", k=n))

    shared = [fresh(n) for n in (49, 50, 51, 70, 200, 900)]
    documents = [(n, fresh(dice.randint(0, 80)) + "".join(dice.choice([*shared, fresh(30)]) for _ in range(dice.randint(0, 5)))) for n in range(150)]
    documents += [(200 + n, documents[n][1]) for n in range(20)]  # exact copies
    documents += [(300 + n, text[:300] + "#" + text[300:]) for n, (_, text) in enumerate(documents[:20])]  # near copies
    dice.shuffle(documents)
    compare(spark, documents)


def test_odd_rows(spark):
    text = "".join(random.Random(4).choices("abcdef", k=120))
    compare(spark, [(None, text), (None, text), (3, text + "x"), (3, text), (1, None), (2, ""), (5, "7" * 4_000), (6, "7" * 300), (9, "ab" * 900), (8, "ba" * 300), (2**60, text[:50])])
    compare(spark, [(7, "7" * 300)])
    compare(spark, [])


def test_documents(spark, small):
    documents = [(r["doc_id"], r["text"]) for r in read_table(spark, small, "documents").collect()]
    found = repeated_passages.documents_without_repeats(spark, small).drop("kept_sha256").collect()
    assert sorted(map(tuple, found)) == sorted(row[:4] for row in plain_removal(documents))


def test_texts_are_kept_small_between_the_steps():
    texts = ["".join(random.Random(n).choices("abcdefgh", k=5_000)) for n in range(20)]
    batch = pa.RecordBatch.from_pydict({"row": list(range(20)), "id": list(range(20)), "body": [text.encode() for text in texts]})
    (block,) = [row for part in repeated_passages._pack(iter([batch]), 1 << 20) for row in part.to_pylist()]
    assert len(block["bytes"]) < 20 * 5_000 / 2
    assert repeated_passages._open_block(block)[2].tobytes() == "".join(texts).encode()
