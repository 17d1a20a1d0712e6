"""Personal data in texts: exact patterns, and a span classifier trained by weak supervision.

Four patterns find e-mail addresses, IP addresses, card numbers and telephone
numbers; these spans always count.  Other strings with digits are candidates.
Several labelers vote on each candidate by its form, by a word list and by what
stands around it, or abstain.  Expectation-maximisation estimates how reliable
each labeler is from how they agree, without any true label.  The resulting
probabilities train a logistic classifier over the candidate's form and
surroundings, which makes the final decision.

All texts are searched with DataFrame functions in one map-only pass.  Votes and
features are yes-or-no values, so training needs only how often each combination
occurs: at most a few hundred rows, whatever the number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.llm.common import free_name
from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "number")
#: What starts in the middle of a longer run could never be the leftmost match; saying so keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: Strings of eight or more letters and digits with a digit, or digits in groups.
CANDIDATE = r"(?<![A-Za-z0-9])(?:[0-9]++(?:[\x20.-][0-9]++)++|(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+)"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
#: Words that announce a secret or a personal number.
GAZETTEER = ("token", "key", "apikey", "secret", "password", "passwd", "pwd", "ssn", "iban", "passport", "account", "phone", "tel", "card", "visa")


def spans_of(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: array of ``(start, end, found, before)`` in code points, end exclusive.

    ``before`` holds up to 24 characters between the previous match and this one.
    """
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("array()").cast("array<struct<start:int,end:int,found:string,before:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["gap"], F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])


def _luhn(digits: Column) -> Column:
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]+", "")
    if kind == "ip":
        return found.rlike(OCTETS)
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _votes(c: Column) -> list[Column]:
    """The labelers: 1 for personal data, -1 against it, 0 to abstain."""
    found, before = c["found"], F.lower(c["before"])
    digits = F.length(F.regexp_replace(found, "[^0-9]+", ""))
    announced = before.rlike(r"\b(?:" + "|".join(GAZETTEER) + r")\b[^\p{L}]{0,6}$")
    return [
        F.when(found.rlike("^(?:[0-9a-fA-F]{32,}|[A-Za-z0-9]{20,})$"), 1).when(F.length(found) < 10, -1).otherwise(0),
        F.when(digits.between(13, 19), 1).when(digits < 7, -1).otherwise(0),
        F.when(announced, 1).otherwise(0),
        F.when(before.rlike(r"[=:]\s?[\"']?$"), 1).when(before.rlike(r"\p{L}\s$"), -1).otherwise(0),
    ]


def _features(c: Column) -> list[Column]:
    """What the final classifier sees: yes or no."""
    found, before = c["found"], F.lower(c["before"])
    digits = F.length(F.regexp_replace(found, "[^0-9]+", ""))
    return [
        found.rlike("[A-Za-z]"),
        F.length(found) >= 20,
        digits >= 13,
        digits < 7,
        found.rlike(r"[\x20.-]"),
        before.rlike(r"(?:" + "|".join(GAZETTEER) + r")[^\p{L}]{0,6}$"),
        before.rlike(r"[=:]\s?[\"']?$"),
    ]


def search(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``base`` (pattern spans in order) and ``candidates`` (other spans with votes and features).

    Same-named columns are replaced.  A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.expr("array()").cast("array<struct<start:int,end:int,found:string,before:string>>")
    has_digit = body.rlike("[0-9]")
    found = []
    for order, kind in enumerate(KINDS[:4]):
        possible = F.contains(body, F.lit(NEEDED[kind])) if NEEDED[kind] else has_digit
        spans = F.when(possible, spans_of(body, PATTERNS[kind])).otherwise(none)
        found.append(_kept(spans, kind, order))
    base, held = free_name(df, "_base"), free_name(df, "_held")
    candidates = F.transform(
        F.filter(F.col(held), lambda c: ~F.exists(F.col(base), lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))),
        lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.array(*_votes(c)).alias("votes"), F.array(*_features(c)).alias("features")),
    )
    return (
        df.withColumns({base: F.sort_array(F.concat(*found)), held: F.when(has_digit, spans_of(body, CANDIDATE)).otherwise(none)})
        .withColumn("candidates", candidates)
        .withColumn("base", F.col(base))
        .drop(base, held)
    )


def _kept(spans: Column, kind: str, order: int) -> Column:
    """Spans that pass the checks of their kind, as ``(start, kind_order, end)``."""
    return F.transform(
        F.filter(spans, lambda s: _valid(kind, s["found"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end")),
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of the features; ``reliability`` is each labeler's chance to be right when it votes."""

    bias: float
    weights: tuple[float, ...]
    reliability: tuple[float, ...]

    def accepts(self, features: Column) -> Column:
        total = F.lit(self.bias)
        for n, weight in enumerate(self.weights):
            total = total + F.when(features[n], weight).otherwise(0.0)
        return total >= 0


def fit(searched: DataFrame) -> SpanClassifier:
    """Train on all candidates of ``searched`` (see ``search``).  Without candidates, nothing is accepted."""
    each = searched.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").count()
    rows = each.collect()  # one row for each combination of a few votes and yes-or-no features
    if not rows:
        return SpanClassifier(-1.0, (), ())
    votes = np.array([r["votes"] for r in rows])
    features = np.array([[1.0, *r["features"]] for r in rows], float)
    count = np.array([r["count"] for r in rows], float)
    belief, reliability = _agree(votes, count)
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # Newton's method with a small penalty
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (count * (belief - chance)) - weights
        bend = (features * (count * chance * (1 - chance))[:, None]).T @ features + np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return SpanClassifier(float(weights[0]), tuple(map(float, weights[1:])), tuple(map(float, reliability)))


def _agree(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: each combination's chance to be personal data, and each labeler's reliability."""
    reliability, prior = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        says = votes * np.log(reliability / (1 - reliability))
        belief = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + says.sum(axis=1))))
        right = np.where(votes > 0, belief[:, None], 1 - belief[:, None]) * (votes != 0)
        voted = ((votes != 0) * count[:, None]).sum(axis=0)
        reliability = np.clip(((right * count[:, None]).sum(axis=0) + 8) / (voted + 10), 0.55, 0.99)
        prior = np.clip((belief @ count + 1) / (count.sum() + 2), 0.01, 0.99)
    return belief, reliability


def decide(searched: DataFrame, model: SpanClassifier) -> DataFrame:
    """``searched`` with ``spans`` in place of ``candidates``: base spans and accepted candidates in order."""
    added = F.transform(
        F.filter("candidates", lambda c: model.accepts(c["features"])),
        lambda c: F.struct(c["start"].alias("start"), F.when(c["features"][0], 4).otherwise(5).alias("kind"), c["end"].alias("end")),
    )
    return searched.withColumn("spans", F.sort_array(F.concat("base", added))).drop("candidates")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets, such as ``[EMAIL]``; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), names[s["kind"]])
        parts = F.when(s["start"] >= state["at"], F.array_append(state["parts"], piece)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    cleaned = F.aggregate(spans, start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each pattern, a digest of the pattern spans, and all spans of every document."""
    searched = materialize(search(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "personal-data")
    counts = [F.size(F.filter("base", _is(n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS[:4])]
    return decide(searched, fit(searched)).select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def _is(order: int):
    return lambda span: span["kind"] == order


def redact_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; ``n_chars``, if there, is brought up to date."""
    whole = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    model = fit(search(documents.select("text")))
    cleaned = decide(search(whole), model).select("row", redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in documents.columns])
