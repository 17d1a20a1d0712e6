"""App rules against SQL and limits met exactly; recommendations against plain rules and the most popular apps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from viewlog.plans import packages


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_rules_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(packages.app_bundle_rules(spark, root), root, packages.APP_BUNDLE_RULES_SQL)


def test_both_limits_are_inclusive(spark):
    """30 baskets made up for the test: 3 of them (exactly a tenth) hold A and B, half of the 6 with A."""
    found = [(["A", "B"],)] * 3 + [(["A"],)] * 3 + [(["B"],)] * 4 + [(["C"],)] * 20
    rules = packages.bundle_rules(spark.createDataFrame(found, "apps array<string>")).collect()
    assert [tuple(r) for r in rules] == [("A", "B", 3, 0.5, 0.5 / (7 / 30))]


def test_no_baskets_give_no_rules(spark):
    assert packages.bundle_rules(spark.createDataFrame([], "apps array<string>")).count() == 0


def test_recommendations(spark, medium, tmp_path):
    rows = packages.recommend_apps(spark, medium, str(tmp_path / "model"))
    watched = {r["contract"]: set(r["apps"]) for r in packages.baskets(spark, medium).collect()}
    apps = packages.catalogue(spark, medium).count()
    offered = {}
    for r in rows.orderBy("contract", "rank").collect():
        offered.setdefault(r["contract"], []).append(r)
    assert set(offered) == {c for c, seen in watched.items() if len(seen) < apps}
    for contract, found in offered.items():
        names = [r["app_name"] for r in found]
        assert [r["rank"] for r in found] == list(range(1, min(3, apps - len(watched[contract])) + 1))
        assert len(set(names)) == len(names) and not set(names) & watched[contract]
        assert [r["score"] for r in found] == sorted((r["score"] for r in found), reverse=True)
    metrics = spark.read.parquet(str(tmp_path / "model/metrics")).first()
    assert metrics["hidden_apps"] >= 200 and metrics["hit_rate"] > metrics["popular_hit_rate"]
    again = packages.recommend_apps(spark, medium)
    assert rows.exceptAll(again).isEmpty() and spark.read.parquet(str(tmp_path / "model/affinity")).where(F.col("weight") != 0).count() > 0
