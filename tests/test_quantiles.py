"""Exact lower quantiles against a brute-force sort, on skewed made-up values spread over partitions."""

from __future__ import annotations

import math
import random

import pytest

from viewlog.operators.quantiles import lower_quantiles

SHARES = {"q0": 0.0001, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q100": 1.0}


@pytest.mark.parametrize("seed", [1, 2])
def test_lower_quantiles_brute_force(spark, seed):
    rng = random.Random(seed)
    # a third of the rows share one value, plus negatives, repeats and NULLs
    values = [5] * 3000 + [rng.randint(-50, 10_000) for _ in range(6000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    got = lower_quantiles(df, "v", SHARES).first().asDict()
    ordered = sorted(v for v in values if v is not None)
    want = {k: ordered[max(math.ceil(p * len(ordered)), 1) - 1] for k, p in SHARES.items()}
    assert got == want


def test_lower_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "v bigint")
    assert lower_quantiles(df, "v", {"q": 0.5}).first()["q"] is None
