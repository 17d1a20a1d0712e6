"""Model and graph jobs: held-out quality, determinism, size bounds and a brute-force household check."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from viewlog.operators.graph import components


def test_components_against_brute_force(spark):
    # made-up chain a-b-c through two devices, a pair d-e, and a lone f
    links = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("e", "z")]
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node string")
    got = {r["node"]: r["component"] for r in components(nodes, spark.createDataFrame(links, "node string, via string")).collect()}
    by_via = defaultdict(set)
    for n, v in links:
        by_via[v].add(n)
    parent = {n: n for n in "abcdef"}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for members in by_via.values():
        members = sorted(members)
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    groups = defaultdict(set)
    for n in "abcdef":
        groups[find(n)].add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_components_of_a_long_chain(spark):
    links = spark.range(1000).selectExpr("explode(array(id, id + 1)) AS via", "id AS node").selectExpr("node", "via")
    found = components(links.select("node"), links)
    assert found.count() == 1000 and found.where("component <> 0").count() == 0


def _log_with_undated_viewers(spark, root):
    """Tables made up for the test: every tenth contract only has records from a file without a date."""
    contracts = spark.range(300).selectExpr("id", "concat('C', id) AS contract", "id % 3 = 0 AS quiet")
    days = contracts.selectExpr("*", "explode(sequence(1, if(quiet, 9, 28), 3)) AS day")
    name = "if(id % 10 = 0, 'late.json', concat('202403', lpad(day, 2, '0'), '.json')) AS file_path"
    source = "named_struct('Contract', contract, 'Mac', contract, 'TotalDuration', 60 * day + id, 'AppName', 'KPLUS') AS _source"
    days.selectExpr("concat(contract, '-', day) AS _id", source, name).write.parquet(f"{root}/view_records.parquet")
    spark.sql("SELECT 'PERIOD' AS preset, 'KPLUS' AS app_name, 'tv' AS category").write.parquet(f"{root}/app_taxonomy.parquet")
    contracts.selectExpr("contract", "cast(quiet AS int) AS churned").write.parquet(f"{root}/churn_labels.parquet")
