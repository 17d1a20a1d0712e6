"""Properties of the period profile on generated records, against a brute-force Python version.

The generated contracts, devices and app codes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewlog.operators import profiles as prof
from viewlog.operators.usage import daily_category_totals
from viewlog.schema import RECORDS
from viewlog.taxonomy import PERIOD

CODES = list(PERIOD.codes) + ["APP", "vod", "Sport", "", None, "DSHD"]

record = st.tuples(
    st.sampled_from(["C1", "C2", "c1", " C1", "C3", None]),
    st.sampled_from(CODES),
    st.one_of(st.none(), st.integers(-20, 50)),
    st.one_of(st.none(), st.integers(1, 20)),
)


def to_rows(items):
    rows = []
    for i, (contract, app, duration, day) in enumerate(items):
        date = dt.date(2024, 3, day) if day is not None else None
        name = f"{date:%Y%m%d}.json" if date else "export_notes.json"
        rows.append((f"r{i}", contract, "M", duration, app, f"landing/c/{name}", name, date, True))
    return rows


def brute_force(items, threshold=15):
    totals = defaultdict(lambda: dict.fromkeys(PERIOD.labels, 0))
    days = defaultdict(set)
    mapped = defaultdict(int)
    for contract, app, duration, day in items:
        if contract is None:
            continue
        if day is not None:
            days[contract].add(day)
        category = PERIOD.codes.get(app) if app is not None else None
        totals[contract]
        if category is not None:
            mapped[contract] += 1
            if duration is not None:
                totals[contract][category] += duration
    out = set()
    for contract, t in totals.items():
        if not mapped[contract]:
            continue
        peak = max(t.values())
        favourite = next(PERIOD.labels[k] for k in PERIOD.tie_order if t[k] == peak)
        taste = "-".join(PERIOD.labels[k] for k in PERIOD.taste_order if t[k] > 0)
        band = "High Active" if len(days[contract]) >= threshold else "Low Active"
        out.add((contract, band, t["entertainment"], t["film"], t["sport"], t["children"], t["tv"], favourite, taste))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, max_size=60), st.integers(1, 5))
def test_period_profile_matches_brute_force(spark, items, threshold):
    df = spark.createDataFrame(to_rows(items), RECORDS)
    got = {tuple(r) for r in prof.period_profile(df, PERIOD, threshold).collect()}
    assert got == brute_force(items, threshold)


def test_profile_does_not_depend_on_partitioning(spark, small):
    from viewlog.plans.common import load_records

    records = load_records(spark, small)
    base = {tuple(r) for r in prof.period_profile(records, PERIOD).collect()}
    for n in (1, 3, 17):
        assert {tuple(r) for r in prof.period_profile(records.repartition(n), PERIOD).collect()} == base


def test_daily_totals_add_up_to_period_totals(spark, small):
    from pyspark.sql import functions as F

    from viewlog.plans.common import load_records

    records = load_records(spark, small).where(F.col("contract").isNotNull())
    daily = daily_category_totals(records, PERIOD).groupBy("contract").agg(
        *[F.sum(c).alias(c) for c in ("tv_duration", "film_duration", "entertainment_duration", "children_duration", "sport_duration")]
    )
    period = prof.period_profile(records, PERIOD)
    cols = ["tv_duration", "film_duration", "entertainment_duration", "children_duration", "sport_duration"]
    summed = {r["contract"]: tuple(r[c] for c in cols) for r in daily.collect()}
    for r in period.collect():
        assert summed[r["contract"]] == tuple(r[c] for c in cols)
