"""Physical-plan checks: pruned scans, no Python evaluation, no windows over records, partial top-k."""

from __future__ import annotations

import inspect

import pytest

from viewlog.plans import feeds, profiles, reports


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_profile_plan(spark, small):
    plan = physical(profiles.current_profile(spark, small))
    assert plan.count("view_records.parquet") == 1
    assert "ReadSchema: struct<_source:struct<Contract:string,TotalDuration:bigint,AppName:string>,file_path:string>" in plan
    for banned in ("Window", "EvalPython", "SortMergeJoin", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_top_k_cuts_before_the_shuffle(spark, small):
    plan = physical(profiles.top_contracts_per_category(spark, small))
    assert "WindowGroupLimit" in plan


def _jobs():
    for module in (profiles, reports, feeds):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and name not in {"period_profile_from_json"}:
                yield name, fn


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_python_evaluation_or_cartesian_product(spark, small, name, job):
    plan = physical(job(spark, small))
    for banned in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, (name, banned)


def test_staged_records_need_no_shuffle(spark, small, scratch):
    import os
    import uuid

    from viewlog.operators import profiles as prof
    from viewlog.plans.common import load_preset, load_records
    from viewlog.sources.staging import stage_records, staged_records

    name = f"records_{uuid.uuid4().hex[:8]}"
    stage_records(load_records(spark, small), name, buckets=8, path=os.path.join(scratch, name))
    preset = load_preset(spark, small, "PERIOD")
    staged = prof.period_profile(staged_records(spark, name), preset)
    plan = physical(staged)
    record_side = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in record_side.replace("AdaptiveSparkPlan", "")
    plain = prof.period_profile(load_records(spark, small), preset)
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, plain.collect()))


def test_command_line_runs_a_job(spark, small, scratch):
    import os
    import uuid

    from viewlog.__main__ import main

    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    main(["daily_profile", small, out, "--start", "2024-03-01", "--end", "2024-03-03", "--partition-by", "log_date"])
    stored = spark.read.parquet(out)
    assert {str(r[0]) for r in stored.select("log_date").distinct().collect()} <= {"2024-03-01", "2024-03-02"}
    assert stored.count() > 0


def test_period_profile_over_a_period(spark, small):
    import datetime as dt

    from tests.compare import assert_same
    from viewlog.plans.common import sql_period_profile

    sql = sql_period_profile("r.log_date >= DATE '2024-03-01' AND r.log_date < DATE '2024-03-31'") + """
SELECT contract, activeness, entertainment_duration, film_duration, sport_duration, children_duration,
       tv_duration, most_watch, taste FROM profile"""
    df = profiles.current_profile(spark, small, start=dt.date(2024, 3, 1), end=dt.date(2024, 3, 31))
    assert_same(df, small, sql)
