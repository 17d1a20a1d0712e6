"""Subscriber profiles: the period profile and the daily profile.

Period profile: one row per contract over a whole period, with five category
totals, the favourite category (``most_watch``), the taste string and the
activeness band.  It needs one scan and two small aggregations and no join:
contracts whose records are all unmapped are removed by a filter on the
number of mapped records.

Daily profile: one row per day and contract with the daily preset's totals,
its taste string and an activeness flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.labels import HIGH_ACTIVE_DAYS, activeness, most_watched, taste
from viewlog.operators.usage import daily_category_totals, period_usage, totals_of
from viewlog.schema import DAILY_PROFILE_COLUMNS, PERIOD_PROFILE_COLUMNS
from viewlog.taxonomy import DAILY, PERIOD, Preset


def label_profile(usage: DataFrame, preset: Preset = PERIOD, threshold: int = HIGH_ACTIVE_DAYS) -> DataFrame:
    """Add ``activeness``, ``most_watch`` and ``taste`` to zero-filled totals with ``active_days``."""
    totals = totals_of(usage)
    return usage.select(
        "*",
        activeness(F.col("active_days"), threshold).alias("activeness"),
        most_watched(totals, preset).alias("most_watch"),
        taste(totals, preset).alias("taste"),
    )


def period_profile_with_days(records: DataFrame, preset: Preset = PERIOD, threshold: int = HIGH_ACTIVE_DAYS) -> DataFrame:
    """The period profile with ``active_days``, ``mapped_records`` and ``records`` kept."""
    return label_profile(period_usage(records, preset), preset, threshold)


def period_profile(records: DataFrame, preset: Preset = PERIOD, threshold: int = HIGH_ACTIVE_DAYS) -> DataFrame:
    """One profile row per non-NULL contract with at least one mapped record.

    Totals sum durations of mapped records as given (NULL ignored, negatives
    kept, 0 if none).  ``activeness`` counts distinct file dates over all of
    the contract's records, mapped or not.  ``most_watch`` is the label of the
    largest total, ties going to tv, children, sport, film, entertainment;
    ``taste`` joins labels of totals above zero.
    """
    return period_profile_with_days(records, preset, threshold).select(*PERIOD_PROFILE_COLUMNS)


def daily_profile(records: DataFrame, preset: Preset = DAILY) -> DataFrame:
    """One row per ``(log_date, contract)`` of ``records`` (NULL contract its own group).

    Totals are zero-filled sums under ``preset``; ``taste`` uses the preset's
    words, order and separator; ``total_activeness`` is 1 for a non-NULL
    contract and 0 otherwise.  Callers restrict ``records`` to their range.
    """
    totals = daily_category_totals(records, preset)
    return totals.select(
        "log_date",
        "contract",
        *[c for c in DAILY_PROFILE_COLUMNS if c.endswith("_duration")],
        taste(totals_of(totals), preset).alias("taste"),
        F.col("contract").isNotNull().cast("bigint").alias("total_activeness"),
    )


def profile_summary(profile: DataFrame) -> DataFrame:
    """Contract, most watched category, taste and activeness of a period profile."""
    return profile.select("contract", "most_watch", "taste", "activeness")


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a checkable preview (a top-n, not a sample)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
