"""Load jobs: JSON files that lose nothing, the log laid out by day, and dated scans that skip other days."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from viewlog.plans import landing, reports
from viewlog.schema import RAW_RECORDS
from viewlog.sources.state import shared_warehouse


def _same_rows(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_json_files_hold_the_whole_log(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert _same_rows(landing.json_round_trip(spark, root), spark.read.parquet(f"{root}/view_records.parquet"))


def test_json_files_keep_odd_values(spark, tmp_path):
    # made-up records with missing parts, white space, quotes, line breaks and letters of several alphabets
    rows = [
        (None, None, None, None, None, "/log/20240301.json"),
        ("", "", " x ", 2**62, (None, None, None, None), "/log/a b=%2F/20240301.json"),
        ("i", "t", 'line\r\nbreak  "quoted" \\', -1, ("Đặng 🎬", "", 0, "\t"), None),
        ("i", "t", "twice", 1, ("C", "M", 5, "A"), "hdfs://host:1/20240302.json"),
        ("i", "t", "twice", 1, ("C", "M", 5, "A"), "hdfs://host:1/20240302.json"),
    ]
    spark.createDataFrame(rows, RAW_RECORDS).write.parquet(f"{tmp_path}/view_records.parquet")
    back = landing.json_round_trip(spark, str(tmp_path))
    assert sorted(back.collect(), key=str) == sorted(spark.createDataFrame(rows, RAW_RECORDS).collect(), key=str)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_by_day(spark, request, folder, tmp_path):
    root, table = request.getfixturevalue(folder), f"{tmp_path}/log"
    for _ in range(2):  # a repeated load adds nothing
        assert_same(landing.stage_log_by_day(spark, root, table), root, landing.STAGE_LOG_BY_DAY_SQL)
    day = landing.staged_log(spark, table).where("log_date = '2024-03-05'")
    assert {path.split("/")[-2] for path in day.inputFiles()} >= {"log_date=2024-03-05"}
    assert "PartitionFilters: [isnotnull(log_date" in day._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_restated_profiles_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(reports.restated_daily_profiles(spark, root), root, reports.RESTATED_DAILY_PROFILES_SQL)


def test_local_warehouse_is_refused_on_a_cluster():
    assert shared_warehouse("file:/home/me/spark-warehouse", "local[4]") == "file:/home/me/spark-warehouse"
    assert shared_warehouse("hdfs://store/warehouse", "yarn") == "hdfs://store/warehouse"
    with pytest.raises(ValueError):
        shared_warehouse("file:/home/me/spark-warehouse", "yarn")


def test_dated_scan_filters_files_in_parquet(spark, small):
    scan = reports.scan_date_range(spark, small, dt.date(2024, 3, 5), dt.date(2024, 3, 7))
    plan = scan._jdf.queryExecution().toString()
    assert "StringEndsWith(file_path,20240305.json)" in plan and "20240307.json" not in plan
