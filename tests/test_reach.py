"""Reach from stored sketches against exact counts, and the usage cube against SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from viewlog.plans import reach
from viewlog.plans.common import PERIOD_END, PERIOD_START, load_records


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_reach_is_close_to_the_exact_count(spark, request, folder):
    root = request.getfixturevalue(folder)
    seen = {}
    for r in load_records(spark, root).where("contract is not null and log_date is not null").select("log_date", "contract").distinct().collect():
        seen.setdefault(r["log_date"], set()).add(r["contract"])
    rows = reach.reach_any_range(spark, root).collect()
    assert len({(r["first_day"], r["last_day"]) for r in rows}) == len(rows) == 465
    for r in rows:
        assert PERIOD_START <= r["first_day"] <= r["last_day"] < PERIOD_END
        exact = len(set().union(*[c for day, c in seen.items() if r["first_day"] <= day <= r["last_day"]]))
        assert abs(r["approx_contracts"] - exact) <= 0.05 * exact + 1


def test_a_new_day_leaves_the_others(spark, tmp_path):
    """Records made up for the test."""
    day = [dt.date(2024, 3, n) for n in range(1, 5)]
    records = spark.createDataFrame([("A", day[0]), ("B", day[0]), ("B", day[1]), (None, day[1]), ("C", None)], "contract string, log_date date")
    store = str(tmp_path)
    reach.summarise_days(records, store, day[0], day[2])
    reach.summarise_days(spark.createDataFrame([("C", day[2])], records.schema), store, day[2], day[3])
    ranges = spark.createDataFrame([(a, b) for a in day for b in day if a <= b], "first_day date, last_day date")
    got = {(r["first_day"].day, r["last_day"].day): r["approx_contracts"] for r in reach.reach_between(store, ranges).collect()}
    assert got == {(1, 1): 2, (1, 2): 2, (1, 3): 3, (1, 4): 3, (2, 2): 1, (2, 3): 2, (2, 4): 2, (3, 3): 1, (3, 4): 1, (4, 4): 0}


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_cube_matches_sql_and_adds_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    cube = reach.usage_cube(spark, root)
    assert_same(cube, root, reach.USAGE_CUBE_SQL)
    sums = cube.groupBy("level").agg(F.sum("records").alias("r"), F.sum("total_duration").alias("d")).collect()
    assert len(sums) == 6 and len({(s["r"], s["d"]) for s in sums}) == 1


def test_more_records_make_more_tasks(spark, monkeypatch):
    """Records made up for the test."""
    monkeypatch.setattr(reach, "ROWS_PER_TASK", 100)
    columns = ["date'2024-03-01' AS log_date", "'tv' AS category", "'KPLUS' AS app_name", "cast(id % 400 AS string) AS contract", "id AS duration"]
    levels = reach.usage_levels(spark.range(1000).selectExpr(*columns))
    assert ", 11), REPARTITION_BY_NUM" in levels._jdf.queryExecution().toString()
    assert {(r["records"], r["contracts"], r["total_duration"]) for r in levels.collect()} == {(1000, 400, 499_500)}
