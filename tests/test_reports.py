"""Report jobs against their SQL statements; approximate reports against exact counts."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck_rows
from viewlog.plans import reports as R
from viewlog.plans.common import RECORDS_CTE, preset_cte

CASES = [
    (R.scan_log_folder, R.SCAN_LOG_FOLDER_SQL),
    (R.scan_date_range, R.SCAN_DATE_RANGE_SQL),
    (R.missing_days, R.MISSING_DAYS_SQL),
    (R.late_files, R.LATE_FILES_SQL),
    (R.daily_active_contracts, R.DAILY_ACTIVE_CONTRACTS_SQL),
    (R.rolling_active_contracts, R.ROLLING_ACTIVE_CONTRACTS_SQL),
    (R.category_daily_usage, R.CATEGORY_DAILY_USAGE_SQL),
    (R.app_daily_usage, R.APP_DAILY_USAGE_SQL),
    (R.contract_day_activity, R.CONTRACT_DAY_ACTIVITY_SQL),
    (R.activity_streaks, R.ACTIVITY_STREAKS_SQL),
    (R.first_seen_retention, R.FIRST_SEEN_RETENTION_SQL),
    (R.active_days_window, R.ACTIVE_DAYS_WINDOW_SQL),
    (R.daily_activeness_window, R.DAILY_ACTIVENESS_WINDOW_SQL),
    (R.representative_record, R.REPRESENTATIVE_RECORD_SQL),
    (R.devices_per_contract, R.DEVICES_PER_CONTRACT_SQL),
    (R.shared_devices, R.SHARED_DEVICES_SQL),
    (R.contract_key_variants, R.CONTRACT_KEY_VARIANTS_SQL),
    (R.duplicate_record_ids, R.DUPLICATE_RECORD_IDS_SQL),
    (R.dedup_view_records, R.DEDUP_VIEW_RECORDS_SQL),
    (R.distinct_apps, R.DISTINCT_APPS_SQL),
    (R.unknown_app_codes, R.UNKNOWN_APP_CODES_SQL),
    (R.record_quality_report, R.RECORD_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_scan_date_range_rejects_reversed_range(spark, small):
    import datetime as dt

    with pytest.raises(ValueError):
        R.scan_date_range(spark, small, dt.date(2024, 3, 5), dt.date(2024, 3, 1))


def test_scan_date_range_empty_range_keeps_schema(spark, small):
    import datetime as dt

    df = R.scan_date_range(spark, small, dt.date(2024, 3, 5), dt.date(2024, 3, 5))
    assert df.count() == 0
    assert df.columns == ["record_id", "contract", "mac", "duration", "app_name", "log_date"]


def _within(est, exact, rel=0.05):
    return abs(est - exact) <= rel * exact + 1


def test_approx_daily_active_contracts(spark, medium):
    got = {r["log_date"]: (r["approx_contracts"], r["records"]) for r in R.approx_daily_active_contracts(spark, medium).collect()}
    _, exact = duck_rows(medium, "WITH " + RECORDS_CTE + " SELECT log_date, count(DISTINCT contract), count(*) FROM records WHERE log_date IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for day, contracts, records in exact:
        est, n = got[day]
        assert n == records and _within(est, contracts)


def test_approx_category_reach(spark, medium):
    got = {r["category"]: r for r in R.approx_category_reach(spark, medium).collect()}
    _, exact = duck_rows(
        medium,
        "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + " SELECT p.category, count(*), count(DISTINCT contract),"
        " count(DISTINCT mac) FROM records r JOIN period p USING (app_name) GROUP BY 1",
    )
    assert len(got) == len(exact)
    for cat, n, contracts, macs in exact:
        r = got[cat]
        assert r["records"] == n and _within(r["approx_contracts"], contracts) and _within(r["approx_devices"], macs)


def test_approx_duration_quantiles(spark, medium):
    got = {r["category"]: r for r in R.approx_duration_quantiles(spark, medium).collect()}
    _, values = duck_rows(
        medium,
        "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + " SELECT p.category, list_sort(list(duration))"
        " FROM records r JOIN period p USING (app_name) WHERE duration IS NOT NULL GROUP BY 1",
    )
    for cat, vals in values:
        r = got[cat]
        n = len(vals)
        assert r["n"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # some rank of v among the values lies within 0.01 n of p n
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_heavy_viewers(spark, medium):
    rows = R.approx_heavy_viewers(spark, medium).collect()
    _, exact = duck_rows(medium, "WITH " + RECORDS_CTE + " SELECT contract, count(*), sum(count(*)) OVER () FROM records WHERE contract IS NOT NULL GROUP BY 1")
    counts = {c: n for c, n, _ in exact}
    total = exact[0][2]
    listed = {r["contract"]: r["est_records"] for r in rows}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in listed
        if n < 0.005 * total:
            assert c not in listed
    for c, est in listed.items():
        assert abs(est - counts[c]) <= 0.005 * total


def test_approx_usage_tier_consistent(spark, medium):
    rows = R.approx_usage_tier(spark, medium).collect()
    totals = sorted(r["total_duration"] for r in rows)
    n = len(totals)
    low, high = rows[0]["low_cut"], rows[0]["high_cut"]
    for cut, p in ((low, 0.25), (high, 0.75)):
        lo = sum(1 for x in totals if x < cut)
        hi = sum(1 for x in totals if x <= cut)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    for r in rows:
        t = r["total_duration"]
        want = "Low" if t <= low else "Medium" if t <= high else "High"
        assert r["usage_tier"] == want


def test_annotate_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from viewlog.operators.activity import annotate

    # made-up records: one contract holds most rows, one row has no contract
    rows = [(f"r{i}", "HOT" if i % 3 else f"C{i % 7}") for i in range(3000)] + [("rn", None)]
    records = spark.createDataFrame(rows, "record_id string, contract string")
    per_key = records.groupBy("contract").agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("_rows"))
    out = annotate(records, per_key, ["contract"], buckets=8).collect()
    assert len(out) == len(rows)
    want = {c: n for c, n in [(r["contract"], r["n"]) for r in per_key.collect()]}
    assert all(r["n"] == want[r["contract"]] for r in out)
