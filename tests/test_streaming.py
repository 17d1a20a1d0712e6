"""Streaming jobs: final results against SQL, and restarts that add files between runs."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from viewlog.plans.profiles import PERIOD_PROFILE_SQL
from viewlog.streaming import jobs as J

CASES = [
    (J.streaming_period_profile, J.STREAMING_PERIOD_PROFILE_SQL),
    (J.streaming_daily_category_totals, J.STREAMING_DAILY_CATEGORY_TOTALS_SQL),
    (J.streaming_daily_active_contracts, J.STREAMING_DAILY_ACTIVE_CONTRACTS_SQL),
    (J.streaming_totals_with_lateness, J.STREAMING_TOTALS_WITH_LATENESS_SQL),
    (J.streaming_line_ingest, J.STREAMING_LINE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


@pytest.fixture()
def landing(small, scratch):
    """A folder with the small tables where view_records arrives in three files, added one at a time."""
    root = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    os.makedirs(root)
    for t in ("app_taxonomy", "landed_files", "log_lines", "profile_store"):
        pq.write_table(pq.read_table(os.path.join(small, f"{t}.parquet")), os.path.join(root, f"{t}.parquet"))
    records = pq.read_table(os.path.join(small, "view_records.parquet"))
    n = records.num_rows
    parts = [records.slice(0, n // 3), records.slice(n // 3, n // 3), records.slice(2 * (n // 3))]
    return root, parts


def test_period_profile_resumes_after_restart(spark, small, landing, scratch):
    root, parts = landing
    state = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(root, f"view_records-{i}.parquet"))
        J.streaming_period_profile(spark, root, state, max_files=1)
    # a run with nothing new changes nothing; the landed parts together are the small table
    result = J.streaming_period_profile(spark, root, state, max_files=1)
    assert_same(result, small, PERIOD_PROFILE_SQL)


def test_daily_totals_resume_after_restart(spark, landing, scratch):
    root, parts = landing
    state = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(root, f"view_records-{i}.parquet"))
        result = J.streaming_daily_active_contracts(spark, root, state)
    rows = {r["log_date"]: (r["active_contracts"], r["records"]) for r in result.collect()}
    batch = J.streaming_daily_active_contracts(spark, root)
    assert rows == {r["log_date"]: (r["active_contracts"], r["records"]) for r in batch.collect()}


def test_update_log_compaction_keeps_current_rows(spark, scratch):
    from viewlog.streaming.sinks import UpdateLog

    sink = UpdateLog(os.path.join(scratch, f"log-{uuid.uuid4().hex}"))
    # made-up updates of three keys over four batches; batch 2 is replayed after a failure
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 5), ("b", 3)],
        [("c", 6)],
    ]
    for i, rows in enumerate(batches[:3]):
        sink(spark.createDataFrame(rows, "k string, v bigint"), i)
    sink(spark.createDataFrame(batches[2], "k string, v bigint"), 2)
    assert {tuple(r) for r in sink.current(spark, ["k"]).collect()} == {("a", 2), ("b", 3), ("c", 5)}
    sink.compact(spark, ["k"])
    assert sink.batches_since_snapshot(spark) == 0
    sink(spark.createDataFrame(batches[3], "k string, v bigint"), 3)
    assert sink.batches_since_snapshot(spark) == 1
    assert {tuple(r) for r in sink.current(spark, ["k"]).collect()} == {("a", 2), ("b", 3), ("c", 6)}


def test_table_stored_as_folder_streams_alike(spark, small, tmp_path):
    from viewlog.streaming import jobs

    for name in ("view_records", "log_lines", "app_taxonomy", "landed_files"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.streaming_daily_active_contracts, jobs.streaming_line_ingest):
        one, many = (sorted(map(str, job(spark, root).collect())) for root in (small, str(tmp_path)))
        assert one and one == many


def test_lateness_does_not_depend_on_file_order(spark, small, tmp_path):
    records = pq.read_table(f"{small}/view_records.parquet").sort_by([("file_path", "descending")])
    size = records.num_rows // 4 + 1
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    spark.read.parquet(f"{small}/landed_files.parquet").write.parquet(f"{root}/landed_files.parquet")
    for i in range(4):  # newest days first, one run for each file
        pq.write_table(records.slice(i * size, size), f"{root}/view_records-{i}.parquet")
        result = J.streaming_totals_with_lateness(spark, root, state)
    expected = J.streaming_totals_with_lateness(spark, small).collect()
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected)) != []
