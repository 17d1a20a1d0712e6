"""Jobs whose purpose is a table store it: read back, it holds the same rows."""

from __future__ import annotations

import datetime as dt
import os

from tests.compare import assert_same
from viewlog.plans import feeds, profiles


def test_profiles_are_stored(spark, small, tmp_path):
    for job, sql in ((profiles.period_profile, profiles.PERIOD_PROFILE_SQL), (feeds.period_profile_all_feeds, feeds.PERIOD_PROFILE_ALL_FEEDS_SQL)):
        path = str(tmp_path / job.__name__)
        job(spark, small, output=path)
        job(spark, small, output=path)  # a rerun replaces the table
        assert_same(spark.read.parquet(path), small, sql)
        stored = {os.path.dirname(f) for f in job(spark, small).inputFiles()}
        assert len(stored) == 1 and job.__name__ in stored.pop()


def test_daily_profile_is_stored_by_day(spark, small, tmp_path):
    path = str(tmp_path / "daily")
    daily = profiles.daily_profile(spark, small, output=path)
    assert_same(daily, small, profiles.DAILY_PROFILE_SQL)
    assert {f"log_date={r['log_date']}" for r in daily.select("log_date").distinct().collect()} == {f for f in os.listdir(path) if f.startswith("log")}
    assert profiles.daily_profile(spark, small, dt.date(2024, 3, 5), dt.date(2024, 3, 5)).count() == 0


def test_every_line_is_stored_once(spark, small, tmp_path):
    accepted, quarantined = str(tmp_path / "accepted"), str(tmp_path / "quarantined")
    assert_same(feeds.quarantine_log_lines(spark, small, accepted, quarantined), small, feeds.QUARANTINE_LOG_LINES_SQL)
    lines = [spark.read.parquet(p).select("file_path", "line_no") for p in (accepted, quarantined)]
    assert_same(lines[0].unionAll(lines[1]), small, "SELECT file_path, line_no FROM log_lines")
