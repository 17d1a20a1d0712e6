"""Similarity join of texts by the Jaccard index of their five-word shingles.

1. Texts with equal shingle sets form a class; one document stands for it.
2. MinHash values in bands bring together the representatives that may be
   similar.  Following shared bands gives candidate groups; a pair at the
   threshold is in none together with a chance of about one in twenty million.
3. Within a candidate group, pairs are compared by their MinHash values a few at
   a time.  As soon as the posterior probability that the pair reaches the
   threshold falls below a tolerance, it is dropped; what remains is verified on
   the shingles themselves.

Pairs exist only inside a task and leave it as counts per document.  A large
candidate group is dealt out in blocks, so that each task compares two blocks of
bounded size, and no partner is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm.common import free_name, with_struct
from viewlog.operators.graph import components
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
HASHES, BAND = 128, 4
#: MinHash values compared at a time, and the chance below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: Representatives of a candidate group that a block holds on average.
BLOCK = 1_000

_MIX = np.random.default_rng(5).integers(1, 2**63, (2, HASHES), np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are what white space separates.  A text of one to four words has one
    shingle of all its words; a null, empty or blank one has none.
    """
    for first in range(0, len(texts), 500):
        part = pa.array(texts.iloc[first : first + 500], pa.large_string())
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.fill_null(part, "")))
        coded = words.flatten().dictionary_encode()
        known = np.array(coded.dictionary.to_pylist(), object)
        hashes = pd.util.hash_array(known, categorize=False)[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
        hashes = np.append(hashes, np.zeros(SHINGLE, np.uint64))
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        for a, b in zip([0, *ends[:-1]], ends):
            if b - a == 1 and hashes[a] == _BLANK:
                yield np.zeros(0, np.uint64)
                continue
            count = max(b - a - SHINGLE + 1, 1)
            mixed = np.zeros(count, np.uint64)
            for k in range(SHINGLE):
                if a + k < b:
                    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[a + k : a + k + count]
            yield np.unique((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB))


_BLANK = pd.util.hash_array(np.array([""], object), categorize=False)[0]


def _minhashes(shingles: np.ndarray) -> np.ndarray:
    best = np.full(HASHES, 2**32 - 1, np.uint32)
    for first in range(0, len(shingles), 2048):
        values = (shingles[first : first + 2048, None] * _MIX[0] + _MIX[1]) >> np.uint64(32)
        best = np.minimum(best, values.min(axis=0).astype(np.uint32))
    return best


def _sketch(texts: pd.Series) -> pd.DataFrame:
    """Number of shingles, two hashes of the whole set, and the MinHash values."""
    rows = []
    for found in shingle_sets(texts):
        whole = [int(x) for x in (found.sum(dtype=np.uint64), (found * (found >> np.uint64(7))).sum(dtype=np.uint64))]
        rows.append((len(found), *(x - 2**64 if x >= 2**63 else x for x in whole), _minhashes(found).tobytes()))
    return pd.DataFrame(rows, columns=["shingles", "set_a", "set_b", "signature"])


def _shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([found.tobytes() for found in shingle_sets(texts)], dtype=object)


def fewest_matches(threshold: float = THRESHOLD) -> dict[int, int]:
    """For each number of compared values, the fewest equal ones with which a pair is still worth comparing.

    The posterior follows from a uniform prior over the similarity.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    fewest = {}
    for n in range(STEP, HASHES + 1, STEP):
        for matches in range(n + 1):
            density = np.exp(matches * np.log(x) + (n - matches) * np.log1p(-x) - n * np.log(2))
            if density[x >= threshold].sum() >= TOLERANCE * density.sum():
                fewest[n] = matches
                break
    return fewest


def _compare(block: pd.DataFrame, threshold: float, fewest: dict[int, int]) -> pd.DataFrame:
    """Links of every member within two blocks, weighted by copies, and the smallest member it is linked to."""
    first, second = int(block["one"].iloc[0]), int(block["two"].iloc[0])
    block = block.sort_values(["part", "rep"], ignore_index=True)
    size, part = len(block), block["part"].to_numpy()
    signatures = np.frombuffer(b"".join(block["signature"]), np.uint32).reshape(size, HASHES)
    sets = [np.frombuffer(s, np.uint64) for s in block["set"]]
    lengths = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    present = np.zeros(int(codes.max()) + 1, bool)
    copies, links, root = block["copies"].to_numpy(), np.zeros(size, np.int64), np.arange(size)

    def find(n: int) -> int:
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for i in range(size - 1):
        others = np.arange(i + 1, size)
        if first != second:  # pairs inside a block belong to the task of that block
            others = others[part[others] != part[i]]
        equal = np.zeros(len(others), np.int64)
        for n, least in fewest.items():
            if not len(others):
                break
            equal += (signatures[others, n - STEP : n] == signatures[i, n - STEP : n]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        if not len(others):
            continue
        own = codes[starts[i] : starts[i + 1]]
        present[own] = True
        ends = np.cumsum(lengths[others])
        at = np.arange(ends[-1]) + np.repeat(starts[others] - ends + lengths[others], lengths[others])
        shared = np.add.reduceat(present[codes[at]], np.concatenate([[0], ends[:-1]]), dtype=np.int64)
        present[own] = False
        near = others[shared >= threshold * (lengths[i] + lengths[others] - shared)]
        links[i] += copies[near].sum()
        links[near] += copies[i]
        for j in near.tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    reps = block["rep"].to_numpy()
    return pd.DataFrame({"rep": reps, "links": links, "root": reps[[find(n) for n in range(size)]]})


def _classes(df: DataFrame, key: str, text: str, threshold: float) -> DataFrame:
    """``(id, row, class_row, class_id, n_links)`` for every row of ``df``.

    ``row`` is a hash of key and text, so that null or repeated keys do no harm.
    One row of each class has ``row = class_row``, together with its exact repeats.
    """
    sketch = F.pandas_udf(_sketch, "shingles int, set_a long, set_b long, signature binary")("body")
    bodies = df.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("body"))
    sketches = materialize(with_struct(bodies, sketch, "shingles", "set_a", "set_b", "signature").drop("body"), "sketches")
    equal = sketches.where("shingles > 0").groupBy("set_a", "set_b")
    sets = materialize(equal.agg(F.min("row").alias("rep"), F.min("id").alias("first_id"), F.count("*").alias("copies")), "text-sets")
    signed = sketches.join(sets.select("set_a", "set_b", F.col("rep").alias("row"), "copies"), ["set_a", "set_b", "row"]).dropDuplicates(["row"])
    signed = materialize(signed.select(F.col("row").alias("rep"), "copies", "signature"), "representatives")
    width = 4 * BAND
    bands = signed.select(
        F.col("rep").alias("node"),
        F.explode(F.array(*[F.xxhash64(F.lit(n), F.substring("signature", n * width + 1, width)) for n in range(HASHES // BAND)])).alias("via"),
    )
    hubs = bands.groupBy("via").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("via", "hub")
    links = materialize(bands.join(hubs, "via").select("node", F.col("hub").alias("via")).distinct(), "candidate-links")
    groups = components(links.select("node"), links).withColumnRenamed("node", "rep")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = materialize(groups.join(sizes, "component").join(signed, "rep"), "candidates")
    part = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    texts = bodies.select(F.col("row").alias("rep"), "body").join(members, "rep").dropDuplicates(["rep"])
    dealt = (
        texts.withColumn("set", F.pandas_udf(_shingles, "binary")("body"))
        .drop("body")
        .withColumn("part", part)
        .withColumn("other", other)
        .withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
        .drop("other", "blocks")
    )
    fewest = fewest_matches(threshold)
    compared = materialize(
        dealt.groupBy("component", "one", "two").applyInPandas(lambda block: _compare(block, threshold, fewest), "rep long, links long, root long"),
        "compared",
    )
    joined = components(compared.select(F.col("rep").alias("node")), compared.select(F.col("rep").alias("node"), F.col("root").alias("via")))
    linked = compared.groupBy(F.col("rep").alias("node")).agg(F.sum("links").alias("links")).join(joined, "node").withColumnRenamed("node", "rep")
    per_set = sets.join(linked, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    names = per_set.groupBy("component").agg(F.min("first_id").alias("class_id"))
    per_set = materialize(per_set.join(names, "component"), "set-classes")
    worded = F.col("shingles") > 0
    return sketches.join(per_set, ["set_a", "set_b"], "left").select(
        "id",
        "row",
        F.when(worded, F.col("component")).otherwise(F.col("row")).alias("class_row"),
        F.when(worded, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(worded, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
    )


def classify(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``(key, class_id, n_links)``: one row per row of ``df``.

    ``n_links`` counts the other rows whose shingle sets have a Jaccard index of
    at least ``threshold``, equal texts included.  Rows that links connect, also
    through others, share ``class_id``, the smallest key among them (null if
    none has a key).  A text without words has no links and a class of its own.
    """
    return _classes(df, key, text, threshold).select(F.col("id").alias(key), "class_id", "n_links")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return classify(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with one document of each class of near copies; exact repeats of a row count as copies.

    Null and repeated ids are allowed: rows are told apart by id and text.
    """
    row = free_name(documents, "_row")
    keyed = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    found = _classes(documents, "doc_id", "text", THRESHOLD).groupBy(F.col("row").alias(row), "class_row").count()
    # Stored first, so that Spark knows the sizes of these lists when it plans the joins.
    found = materialize(found.where((F.col(row) != F.col("class_row")) | (F.col("count") > 1)), "near-copies")
    repeated = materialize(found.where(F.col(row) == F.col("class_row")).select(row), "repeated-rows")
    kept = keyed.join(found, row, "left_anti").unionByName(keyed.join(repeated, row, "left_semi").dropDuplicates([row]))
    return kept.select(*documents.columns)
