"""Ranked search by words: the best documents for each item, by range-maximum queries over posting lists.

1. One pass over the documents keeps, per document, its length and how often it
   has each term of the items.
2. Blocks of documents are searched one by one.  A block has a posting list for
   every term, in document order, with a sparse table that gives the largest
   impact within any interval of documents.  The sum of these maxima over an
   item's terms bounds every score in the interval.  The interval with the
   highest bound is split at its document of largest impact, again and again,
   until the best documents of the block are certain; short intervals are scored
   outright.
3. The best of all blocks are merged.

Items are searched in batches of bounded size, so what tasks hold does not
depend on the number of items or documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

TOP = 10
#: Items searched at a time, documents in a block, and documents that are scored without further splits.
ITEMS, BLOCK, SHORT = 5_000, 8_192, 64

#: Bytes to terms: ASCII letters in lower case, digits and everything beyond ASCII stay, all else parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Terms of ``text`` in order, as UTF-8: runs of ASCII letters and digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column(1):
            words = terms_of(text.as_py())
            found = Counter(map(vocabulary.get, words))
            found.pop(None, None)
            lengths.append(len(words))
            terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
            counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
        columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_terms", "terms", "counts"])


def _count_documents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """How many documents of a partition hold each term."""
    held = np.zeros(size, np.int64)
    for batch in batches:
        held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
    found = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(held[found])], ["term", "documents"])


class Block:
    """Posting lists of some documents with a sparse table of the largest impacts."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        """Postings in document order: document number (below ``size``), term and impact of each."""
        self.size, self.terms, self.impacts = size, terms, impacts
        self.starts = np.searchsorted(documents, np.arange(size + 1))
        order = np.argsort(terms, kind="stable")
        self.documents = documents[order]
        self.keys = terms[order].astype(np.int64) * (size + 1) + self.documents
        self.tables = [impacts[order]]
        while 2 ** len(self.tables) <= size:
            below, half = self.tables[-1], 2 ** (len(self.tables) - 1)
            self.tables.append(np.maximum(below, np.append(below[half:], np.zeros(min(half, len(below)), np.int64))))
        self.tables = np.stack(self.tables)

    def _bound(self, weights: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[int, int]:
        """Sum of the weighted largest impacts in posting ranges, and the document of the largest one."""
        here = last > first
        first, last = first[here], last[here]
        if not len(first):
            return 0, 0
        level = np.frexp(last - first)[1] - 1
        largest = np.maximum(self.tables[level, first], self.tables[level, last - 2**level]) * weights[here]
        top = int(largest.argmax())
        return int(largest.sum()), int(self.documents[first[top] + self.tables[0, first[top] : last[top]].argmax()])

    def best(self, terms: np.ndarray, repeats: np.ndarray, vocabulary: int, top: int, short: int) -> list[tuple[int, int]]:
        """``(score, document)`` of the ``top`` best documents with a score above 0, equal scores in document order.

        Intervals of up to ``short`` documents are not split further.
        """
        weight_of = np.zeros(vocabulary, np.int64)
        weight_of[terms] = repeats
        base = terms.astype(np.int64) * (self.size + 1)
        ends = np.searchsorted(self.keys, base), np.searchsorted(self.keys, base + self.size)
        bound, split = self._bound(repeats, *ends)
        # Highest bound first, then lowest document: a document comes up once nothing can precede it.
        waiting, found = [(-bound, 0, self.size, split, ends)], []
        while waiting and len(found) < top and waiting[0][0] < 0:
            bound, low, high, split, ends = heapq.heappop(waiting)
            if high - low == 1 and ends is None:
                found.append((-bound, low))
            elif high - low <= short:
                a, b = self.starts[low], self.starts[high]
                sums = np.append(0, np.cumsum(self.impacts[a:b] * weight_of[self.terms[a:b]]))
                scores = np.diff(sums[self.starts[low : high + 1] - a])
                for n in np.argsort(-scores, kind="stable")[: top - len(found)].tolist():
                    heapq.heappush(waiting, (-int(scores[n]), low + n, low + n + 1, 0, None))
            else:
                at = np.searchsorted(self.keys, base + split)
                after = np.searchsorted(self.keys, base + split + 1)
                for start, end, first, last in ((low, split, ends[0], at), (split, split + 1, at, after), (split + 1, high, after, ends[1])):
                    if start < end:
                        bound, next_split = self._bound(repeats, first, last)
                        heapq.heappush(waiting, (-bound, start, end, next_split, None if end - start == 1 else (first, last)))
        return found


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, top: int, sizes: tuple[int, int]):
    """The ``top`` best documents of every block for each item; ``sizes`` are those of blocks and short intervals."""
    most, short = sizes
    names = ["item", "id", "score"]
    for batch in batches:
        for first in range(0, batch.num_rows, most):
            part = batch.slice(first, most)
            part = part.take(pc.sort_indices(part.column("id"), null_placement="at_end"))
            held = pc.binary_length(part.column("terms")).to_numpy() // 4
            terms = np.frombuffer(b"".join(part.column("terms").to_pylist()), np.int32)
            counts = np.frombuffer(b"".join(part.column("counts").to_pylist()), np.int32).astype(np.int64)
            relative = 25 + 75 * part.column("n_terms").to_numpy() * documents // max(length, 1)
            rows = np.repeat(np.arange(part.num_rows), held)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * relative[rows]))
            block = Block(rows, terms, impacts, part.num_rows)
            best = [(item, row, score) for item, own, repeats in items for score, row in block.best(own, repeats, len(weights), top, short)]
            found = np.array(best, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), part.column("id").take(pa.array(found[:, 1])), pa.array(found[:, 2])], names)


def _search_batch(texts: DataFrame, items: list[tuple[int, str | None]], top: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    wanted = []
    for number, text in items:
        own = Counter(vocabulary.setdefault(term, len(vocabulary)) for term in terms_of(text))
        wanted.append((number, np.fromiter(own.keys(), np.int64, len(own)), np.fromiter(own.values(), np.int64, len(own))))
    kind, size = texts.schema["id"].dataType.simpleString(), len(vocabulary)
    counted = texts.mapInArrow(lambda batches: _count_terms(batches, vocabulary), f"id {kind}, n_terms long, terms binary, counts binary")
    index = materialize(counted, "term-counts")
    documents, length = index.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = index.select("terms").mapInArrow(lambda batches: _count_documents(batches, size), "term int, documents long")
    weights = np.zeros(size, np.int64)
    for row in holders.groupBy("term").agg(F.sum("documents").alias("documents")).collect():  # one row per term of the items
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["documents"] + 1)))
    return index.mapInArrow(lambda batches: _search(batches, wanted, weights, documents, length, top, (BLOCK, SHORT)), f"item long, id {kind}, score long")


def search(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", top: int = TOP) -> DataFrame:
    """``(item_key, rank, key, score)``: the ``top`` best documents for every row of ``items``, fewer if fewer share a term.

    Scores are those of BM25 in whole numbers; equal ones are ordered by key,
    null keys last.  Texts may be null or empty: they have no terms, match
    nothing and do not count as documents.  Repeated rows of either table count
    each on their own.  Other columns are not looked at.
    """
    spark, texts = documents.sparkSession, documents.select(F.col(key).alias("id"), F.col(text).alias("body"))
    numbered = materialize(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_key).alias("_name"), F.col(text).alias("body")), "search-items")
    rows, found = numbered.select("item", "body").toLocalIterator(), None
    while part := [tuple(row) for row in islice(rows, ITEMS)]:
        best = materialize(_search_batch(texts, part, top), "block-results")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "item long, score long").withColumn("id", F.lit(None).cast(texts.schema["id"].dataType))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered.drop("body"), "item").select(F.col("_name").alias(item_key), "rank", F.col("id").alias(key), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
