"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words, hashed to buckets.  Beside one weight per
bucket, the model learns a short vector per bucket; the product of two vectors
scores the pair, so that words that are harmless alone can count together, such
as an insult next to the mention of a group.

The model is fitted with numpy on a bounded sample of labelled texts; scoring
every text is map-only.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm.common import bounded_sample, id_fold, with_struct
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

BUCKETS = 1 << 18
#: Labelled texts used for fitting, at most, for each of the two labels.
TRAINING_ROWS = 3_000
#: Buckets with a weight and a vector: those whose frequency differs most between the labels, alone or in pairs.
FEATURES, PAIRED_FEATURES = 256, 256
#: Most frequent buckets whose pairs are looked at, and by how many standard errors a pair must tell more than either of the two.
PAIRED_BUCKETS, PAIR_GAIN = 4_096, 6.5
FACTORS = 4
STEPS = 150
#: Pull of weights and vectors towards zero.
DECAY = 1e-3

_WORDS = re.compile(r"\w+").findall


def terms(text: str | None) -> set[int]:
    """Buckets of the text's distinct words in lower case."""
    return {zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS for word in set(_WORDS(text.lower()))} if text else set()


@dataclass(frozen=True)
class FactorizationMachine:
    """``score = sigmoid(bias + sum of weights + sum of products of vectors over pairs)`` for the buckets in ``column``."""

    column: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, columns: list[int]) -> float:
        own = self.vectors[columns]
        pairs = 0.5 * (np.square(own.sum(axis=0)) - np.square(own).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[columns].sum() + pairs, -30, 30))))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """A model of ``label`` (1 or 0) from at most about ``max_rows`` texts of each label.

    Rows with a null label are left out, a null text counts as empty, and equal
    texts with equal labels count once.  Both labels weigh the same.  With one label or none, every score is 0.5.
    """
    rows = labelled.select(F.col(label).cast("int").alias("label"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = [bounded_sample(rows.where(F.col("label") == value), max_rows, "text").distinct() for value in (0, 1)]

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: sorted(terms(value)))

    sample = parts[0].union(parts[1]).select("label", hashed("text").alias("terms")).toPandas()
    target = sample["label"].to_numpy(float)
    if len(set(target)) < 2:
        return FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    return _train(sample["terms"].tolist(), target)


def telling(with_one: np.ndarray, with_zero: np.ndarray, texts: int) -> np.ndarray:
    """How far shares of the texts of each label differ, in about the same unit for rare and frequent terms."""
    return abs(with_one - with_zero) / np.sqrt(with_one + with_zero + 2 / texts)


def telling_pairs(rows: list[list[int]], each: np.ndarray, target: np.ndarray, buckets: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Those of ``buckets`` whose pairs tell clearly more than they do ``alone``, most telling pairs first."""
    place = np.full(BUCKETS, -1)
    place[buckets] = np.arange(len(buckets))
    held = np.zeros((len(rows), len(buckets)), np.float32)
    for n, row in enumerate(rows):
        at = place[np.asarray(row, int)]
        held[n, at[at >= 0]] = 1
    sides = [(held[target == side], 2 * each[target == side][:, None].astype(np.float32)) for side in (1, 0)]
    error = np.sqrt(2 / min(len(side) for side, _ in sides))
    best = []
    for first in range(0, len(buckets), 512):
        part = slice(first, first + 512)
        shares = [(side[:, part] * weight).T @ side for side, weight in sides]
        gain = telling(*shares, len(rows)) - np.maximum(alone[part, None], alone[None, :])
        one, two = np.nonzero(gain > PAIR_GAIN * error)
        best += zip(-gain[one, two], one + first, two)
    best.sort()
    found = dict.fromkeys(int(n) for _, one, two in best for n in (one, two))
    return buckets[list(found)[:PAIRED_FEATURES]]


def _train(rows: list[np.ndarray], target: np.ndarray) -> FactorizationMachine:
    """Full-batch Adam on the buckets that tell most, alone or in pairs."""
    each = np.where(target > 0, 0.5 / target.sum(), 0.5 / (1 - target).sum())
    flat, owner = np.concatenate(rows).astype(int), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    share = [np.bincount(flat, each[owner] * 2 * (target[owner] == side), BUCKETS) for side in (0, 1)]
    alone = telling(share[1], share[0], len(rows))
    chosen = np.lexsort((-share[0] - share[1], -alone.round(6)))[:FEATURES]  # frequent buckets first where labels tell nothing
    frequent = np.argsort(-share[0] - share[1], kind="stable")[:PAIRED_BUCKETS]
    frequent = frequent[share[0][frequent] + share[1][frequent] > 0]
    paired = telling_pairs(rows, each, target, frequent, alone[frequent])
    chosen = np.concatenate([chosen, paired[~np.isin(paired, chosen)]])
    column = {int(bucket): n for n, bucket in enumerate(chosen)}
    x = np.zeros((len(rows), len(chosen)), np.float32)
    for n, row in enumerate(rows):
        x[n, [column[b] for b in map(int, row) if b in column]] = 1
    random = np.random.default_rng(0)
    start = [np.zeros(1), np.zeros(len(chosen)), random.normal(0, 0.1, (len(chosen), FACTORS))]
    values = [v.astype(np.float32) for v in start]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        bias, weights, vectors = values
        sums = x @ vectors
        z = bias + x @ weights + 0.5 * (np.square(sums).sum(axis=1) - x @ np.square(vectors).sum(axis=1))
        error = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) * each).astype(np.float32)
        held = x.T @ error
        gradients = [
            np.array([error.sum()]),
            held + DECAY * weights,
            x.T @ (error[:, None] * sums) - held[:, None] * vectors + DECAY * vectors,
        ]
        for n, g in enumerate(gradients):
            first[n] = 0.9 * first[n] + 0.1 * g
            second[n] = 0.999 * second[n] + 0.001 * np.square(g)
            values[n] = values[n] - 0.05 * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(column, float(values[0][0]), values[1], values[2])


def score(df: DataFrame, model: FactorizationMachine, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up); same-named columns are replaced.

    Whole texts are read.  A null, empty or wordless text gets the score of an empty text.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, predicted int")
    def judge(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        place: dict[str, int] = {}  # word to column, -1 for words without a weight
        scores = np.empty(len(texts))
        for n, value in enumerate(texts):
            words = set(_WORDS(value.lower())) if value else set()
            for word in words.difference(place):
                place[word] = known.column.get(zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS, -1)
            scores[n] = known.score(list({place[word] for word in words} - {-1}))
            if len(place) > 1_000_000:
                place.clear()
        return pd.DataFrame({"score": scores, "predicted": (scores >= 0.5).astype("int32")})

    return with_struct(df, judge(F.col(text)), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones (``held_out`` marks the rest)."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_fold("doc_id", 5) == 0, F.lit(False))
    labels = materialize(read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic").distinct(), "toxicity-labels")
    # Chosen before their texts are looked up, so that the join is with a short list and shuffles no text.
    chosen = [bounded_sample(labels.where(F.col("toxic") == value), TRAINING_ROWS, "doc_id") for value in (0, 1)]
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    model = fit(materialize(texts, "toxicity-sample"))
    return score(documents.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
