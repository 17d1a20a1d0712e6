"""Profiles known at viewing time: against SQL, a brute-force search over made-up writes, and in any time zone."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same
from viewlog.plans import known_profiles


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_records_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(known_profiles.profile_at_viewing(spark, root), root, known_profiles.PROFILE_AT_VIEWING_SQL)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Ho_Chi_Minh"])
def test_brute_force(spark, zone):
    dice, utc = random.Random(3), dt.timezone.utc
    writes = []
    for n in range(120):
        moment = dt.datetime(2024, 3, dice.randint(1, 9), dice.choice([0, 0, 12, 23]), 0, 0, tzinfo=utc)
        writes.append((dice.choice("ABC"), dt.date(2024, dice.randint(1, 2), 28), moment, f"a{n}", "m", None))
    records = [(n, dice.choice(["A", "B", "D", None]), dt.date(2024, 3, dice.randint(1, 11))) for n in range(200)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        store = spark.createDataFrame(writes, "contract string, period_end date, written_at timestamp, activeness string, most_watch string, usage_tier string")
        got = known_profiles.with_known_profile(spark.createDataFrame(records, "n long, contract string, log_date date"), store).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(got) == len(records)
    for r in got:
        start = dt.datetime(r["log_date"].year, r["log_date"].month, r["log_date"].day, tzinfo=utc)
        known = [w[1:4] for w in writes if w[0] == r["contract"] and w[2] < start]
        assert (r["profile_end"], r["activeness"]) == ((max(known)[0], max(known)[2]) if known else (None, None))
