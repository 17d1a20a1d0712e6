"""The frequent-values sketch against exact counts."""

from __future__ import annotations

from collections import Counter

from viewlog.operators.approx import frequent_values


def test_frequent_values_are_found_and_rare_ones_are_not(spark):
    """Made-up rows: five frequent values among very many that occur once or twice, and NULLs."""
    rows = spark.range(200_000).selectExpr(
        "case when id % 10 = 0 then 'v' || (id div 10 % 5) when id % 7 = 0 then null else 'rare' || (id div 2) end as v"
    )
    exact = Counter(r["v"] for r in rows.where("v is not null").collect())
    total = sum(exact.values())
    found = {r["v"]: r for r in frequent_values(rows, "v", 0.01).collect()}
    assert set(found) == {f"v{n}" for n in range(5)}
    assert all(abs(r["rows"] - exact[v]) <= 0.0005 * total and r["share"] == r["rows"] / total for v, r in found.items())
    assert frequent_values(rows.where("false"), "v", 0.01).count() == 0
