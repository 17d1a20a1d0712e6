"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1.  For each bit, a binary classifier
over hashed character trigrams tells the languages with +1 from those with -1.
A text's language is the one whose codeword lies nearest to the classifiers'
outputs under the logistic loss, each bit weighted by how well its classifier
does on the training texts.  Close second-best codewords mark a text as
ambiguous.

Fitting gathers trigram counts per language with Spark; prediction is map-only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm.common import bounded_sample, free_name, id_fold, with_struct
from viewlog.sources.tables import read_table

BUCKETS = 1 << 16
#: Labelled texts used for fitting, at most.
TRAINING_ROWS = 20_000
#: Codewords for up to this many languages use every possible split into two sides.
EXHAUSTIVE = 5
#: How sharply distances turn into scores.
SHARPNESS = 2.0
#: A text is ambiguous if the runner-up's share of the score reaches this.
AMBIGUOUS_SHARE = 0.35
UNDETERMINED = "und"

#: Whether each code point is a letter.  Signs such as ``½`` and ``Ⅷ`` are none.
_LETTERS = np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool)


def trigrams(text: str | None) -> np.ndarray:
    """Hashed trigrams of the text's letters in lower case, words parted by one space; empty if it has no letter."""
    codes = np.frombuffer(f"{text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTERS[codes]
    if not letters.any():
        return np.zeros(0, np.int64)
    # Of what stands between two words, the first character is kept, as a space.
    kept = letters | np.append(False, letters[:-1])
    codes = np.append(np.uint32(ord(" ")), np.where(letters, codes, np.uint32(ord(" ")))[kept])
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.int64)


def codewords(count: int) -> np.ndarray:
    """One row of +1 and -1 per language; no two rows are equal and every column holds both signs."""
    if count < 2:
        return np.ones((count, 0))
    if count <= EXHAUSTIVE:  # all splits, the first language always on the +1 side
        splits = range(2 ** (count - 1) - 1)
        return np.array([[1.0] * len(splits)] + [[1.0 if s >> i & 1 else -1.0 for s in splits] for i in range(count - 1)])
    random = np.random.default_rng(count)
    while True:
        code = random.choice([-1.0, 1.0], (count, 10 * int(np.ceil(np.log2(count)))))
        if (abs(code.sum(axis=0)) < count).all() and len(np.unique(code, axis=0)) == count:
            return code


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, bit]``: evidence of a trigram for +1; ``trust``: weight of each bit when decoding."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def scores(self, text: str | None) -> np.ndarray | None:
        """Score per language, summing to 1; None without a letter or without languages."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return None
        margin = self.weights[grams].mean(axis=0, dtype=np.float64) * np.sqrt(min(len(grams), 400))
        distance = np.logaddexp(0, -self.code * margin) @ self.trust
        near = np.exp(-SHARPNESS * (distance - distance.min()))
        return near / near.sum()


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model of the languages in column ``language``, from at most about ``max_rows`` rows.

    Rows with a null language or text are left out.  Without any labelled text
    the model knows no language and predicts ``und``.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(
        F.col(language).alias("lang"), F.col(text).alias("text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = np.zeros(BUCKETS, np.int64)
                for value in texts:
                    seen += np.bincount(trigrams(value), minlength=BUCKETS)
                buckets = np.flatnonzero(seen)
                yield pd.DataFrame({"lang": lang, "bucket": buckets, "n": seen[buckets]})

    sample = bounded_sample(rows, max_rows, "text")
    found = sample.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = found.toPandas()  # at most BUCKETS rows a language
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"].astype(int)] = counts["n"]
    share = (table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    code = codewords(len(languages))
    sides = [(share[code[:, b] > 0].mean(axis=0), share[code[:, b] < 0].mean(axis=0)) for b in range(code.shape[1])]
    weights = np.array([np.log(up / down) for up, down in sides]).T.reshape(BUCKETS, -1)
    # A classifier that tells its two sides apart clearly on the training counts gets more say.
    expected = share @ weights if len(languages) else np.zeros((0, 0))
    trust = np.clip((expected * code).min(axis=0), 0.05, None) if code.size else np.zeros(code.shape[1])
    return LanguageModel(languages, code, weights.astype(np.float32), trust / max(trust.sum(), 1e-9))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    Whole texts are read.  A null text or one without a letter gives ``und``
    with score 0, not ambiguous.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def judge(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for value in texts:
            scores = known.scores(value)
            if scores is None:
                rows.append((UNDETERMINED, 0.0, False))
                continue
            best = int(scores.argmax())
            second = np.delete(scores, best).max(initial=0.0)
            rows.append((known.languages[best], float(scores[best]), bool(second >= AMBIGUOUS_SHARE)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return F.pandas_udf(judge, "lang_pred string, score double, ambiguous boolean")(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones (``held_out`` marks the rest)."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_fold("doc_id", 4) == 2, F.lit(False))
    model = fit(documents.where(~held_out))
    judged = documents.select("doc_id", "text", held_out.alias("held_out"))
    return with_struct(judged, identify(F.col("text"), model), "lang_pred", "score", "ambiguous").drop("text")


def keep_identified(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose text has an identified language; those without a letter or with an unclear one go."""
    held = free_name(documents, "_language")
    judged = documents.withColumn(held, identify(F.col("text"), fit(documents)))
    return judged.where((F.col(held)["lang_pred"] != UNDETERMINED) & ~F.col(held)["ambiguous"]).drop(held)
