"""Profile jobs against their SQL statements, on the small tables and on the odd copy."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from viewlog.plans import profiles as P

CASES = [
    (P.period_profile, P.PERIOD_PROFILE_SQL),
    (P.usage_matrix, P.USAGE_MATRIX_SQL),
    (P.category_totals, P.CATEGORY_TOTALS_SQL),
    (P.profile_summary, P.PROFILE_SUMMARY_SQL),
    (P.taste_by_presence, P.TASTE_BY_PRESENCE_SQL),
    (P.customer_segment, P.CUSTOMER_SEGMENT_SQL),
    (P.segment_sizes, P.SEGMENT_SIZES_SQL),
    (P.segment_cardinality, P.SEGMENT_CARDINALITY_SQL),
    (P.usage_tier, P.USAGE_TIER_SQL),
    (P.category_share, P.CATEGORY_SHARE_SQL),
    (P.top_contracts_per_category, P.TOP_CONTRACTS_PER_CATEGORY_SQL),
    (P.weekly_profile, P.WEEKLY_PROFILE_SQL),
    (P.daily_profile, P.DAILY_PROFILE_SQL),
    (P.daily_taste_sql, P.DAILY_TASTE_SQL_SQL),
    (P.active_days_in_period, P.ACTIVE_DAYS_IN_PERIOD_SQL),
    (P.preview_profile, P.PREVIEW_PROFILE_SQL),
    (P.categorize_period, P.CATEGORIZE_PERIOD_SQL),
    (P.categorize_daily, P.CATEGORIZE_DAILY_SQL),
    (P.contract_activeness, P.CONTRACT_ACTIVENESS_SQL),
    (P.category_pivot, P.CATEGORY_PIVOT_SQL),
    (P.daily_category_totals, P.DAILY_CATEGORY_TOTALS_SQL),
    (P.join_activeness, P.JOIN_ACTIVENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql) >= 0


def test_period_profile_medium(spark, medium):
    assert assert_same(P.period_profile(spark, medium), medium, P.PERIOD_PROFILE_SQL) > 100
