"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes a few words at fixed places of a short window and ignores the
others, so a passage still gives hits when some of its words were replaced.  The
masks are chosen so that every passage that counts gives a hit, wherever its
replaced words stand.  Hits between texts and benchmark items are grouped by how
the item lies on the text, and each such placement is checked word by word: it
counts if enough words agree in some stretch of the item.

Words are runs of letters and digits in lower case.  Everything is built from
DataFrame functions.  Texts are not shuffled: their seeds meet those of the
benchmark where the text is read.  The benchmark's seeds are sent there in slices
of bounded size; a large benchmark takes one pass over the texts for each slice.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm.common import free_name
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

#: An item is in a text if, somewhere in ``STRETCH`` words of it, at most ``REPLACED`` differ; of shorter items, as large a share.
STRETCH, REPLACED = 13, 3
#: Items with fewer words than ``WHOLE`` must be there unchanged, and those with fewer than ``FEWEST`` are no evidence.
WHOLE, FEWEST = 8, 5
#: Words that a seed counts, at most.
WEIGHT = 6
#: Seeds of the benchmark that are sent to every executor at a time, about (24 bytes each).
SLICE = 1_000_000


def replaceable(words: int) -> int:
    """How many words of a stretch of ``words`` words may differ."""
    return 0 if words < WHOLE else words * REPLACED // STRETCH


@lru_cache
def masks(words: int) -> tuple[tuple[int, ...], ...]:
    """Places that seeds count, for stretches of ``words`` words: whatever words are replaced, one mask fits between them.

    Each mask is the one that fits most of the choices of replaced words that no earlier one fits.
    """
    weight = min(WEIGHT, words - replaceable(words)) if replaceable(words) else words
    left = {sum(1 << n for n in places) for places in combinations(range(words), replaceable(words))}
    shapes = [(0, *rest) for rest in combinations(range(1, words), weight - 1)]
    placed = {shape: [sum(1 << n + at for n in shape) for at in range(words - shape[-1])] for shape in shapes}
    found = []
    while left:
        fitting = {shape: {gone for gone in left if any(not gone & mask for mask in spots)} for shape, spots in placed.items()}
        best = max(shapes, key=lambda shape: (len(fitting[shape]), -shape[-1]))
        found.append(best)
        left -= fitting[best]
    return tuple(found)


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words; null for a null text."""
    return F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(df: DataFrame, words: str, lengths: list[int]) -> DataFrame:
    """``df`` with one row for each place ``at`` (from 0) and mask that fits there, and the ``seed``.

    The masks are those for stretches of each of ``lengths`` words.
    """
    shapes = sorted({shape for length in lengths for shape in masks(length)})
    if not shapes:
        return df.select("*", F.lit(0).alias("at"), F.lit(0).cast("long").alias("seed")).where(F.lit(False))
    placed = df.withColumn("at", F.explode(F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))))
    hashes = [
        F.when(F.col("at") + shape[-1] < F.size(words), F.xxhash64(F.lit(n), *[F.get(F.col(words), F.col("at") + place) for place in shape]))
        for n, shape in enumerate(shapes)
    ]
    return placed.withColumn("seed", F.explode(F.array(*hashes))).where(F.col("seed").isNotNull())


def find(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, item_ids, matched_words)``: one row for each document that holds a benchmark item.

    Both tables need ``text``; ``benchmark`` has ``item_id``.  ``item_ids`` lists
    the items in order, without those that have no id; ``matched_words`` is the
    best item's number of agreeing words.  A null text holds nothing, and items of
    fewer than ``FEWEST`` words are in no text.  Documents with equal keys count
    as one, those without a key too.
    """
    row = F.monotonically_increasing_id().alias("item_row")
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).where(F.size("item") >= FEWEST)
    items = materialize(items.select(row, "item_id", "item", F.size("item").alias("item_size")), "benchmark-items")
    lengths = [r[0] for r in items.select(F.least("item_size", F.lit(STRETCH))).distinct().collect()]  # STRETCH values at most
    table = seeds(items, "item", lengths).select("seed", "item_row", "item_size", F.col("at").alias("item_at")).distinct()
    table = materialize(table, "benchmark-seeds")
    texts = documents.where(F.col("text").isNotNull()).select(key, word_hashes(F.col("text")).alias("words"))
    first = F.col("at") - F.col("item_at")  # where the item's first word would stand
    part = F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("item_size")).alias("part")
    slices = table.count() // SLICE + 1
    hits = [
        seeds(texts, "words", lengths).join(F.broadcast(table.where(F.pmod(F.xxhash64("item_row"), F.lit(slices)) == n)), "seed").select(key, "item_row", first.alias("first"), part)
        for n in range(slices)
    ]
    placements = reduce(DataFrame.unionAll, hits).dropDuplicates([key, "item_row", "first"])
    agree = F.transform("item", lambda w, i: (F.get("part", i + F.least(F.col("first"), F.lit(0))) == w).cast("int"))
    stretch = F.least(F.col("item_size"), F.lit(STRETCH))
    allowed = F.when(F.col("item_size") < WHOLE, 0).otherwise(F.floor(stretch * REPLACED / STRETCH))
    matched = placements.join(items.drop("item_size"), "item_row").withColumn("item_size", F.size("item"))
    matched = matched.withColumn("agree", F.transform(agree, lambda a: F.coalesce(a, F.lit(0))))
    near = F.exists(
        F.sequence(F.lit(1), F.col("item_size") - stretch + 1),
        lambda i: F.aggregate(F.slice("agree", i, stretch), F.lit(0), lambda a, b: a + b) >= stretch - allowed,
    )
    return (
        matched.where(near)
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.aggregate("agree", F.lit(0), lambda a, b: a + b)).alias("matched_words"),
        )
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the items."""
    return find(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without those that hold a benchmark item; rows are told apart by id and text, so ids may repeat or be null."""
    row = free_name(documents, "_row")
    keyed = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    found = find(keyed.select(row, "text"), read_table(spark, data_dir, "benchmark"), row)
    # Stored first, so that Spark knows the size of this short list and need not shuffle the texts for it.
    return keyed.join(materialize(found.select(row), "contaminated-documents"), row, "left_anti").select(*documents.columns)
