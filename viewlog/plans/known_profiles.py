"""Viewing records with the subscriber profile that was known when they were made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.operators.activity import annotate
from viewlog.plans.common import RECORDS_CTE, load_records
from viewlog.sources.tables import read_table

PROFILE_FIELDS = ("activeness", "most_watch", "usage_tier")


def _first_day_after(moment: Column) -> Column:
    """First day (UTC, whatever the session's time zone) that starts after ``moment``."""
    return F.date_from_unix_date((F.floor(F.unix_seconds(moment) / 86_400) + 1).cast("int"))


def known_from(store: DataFrame) -> DataFrame:
    """``(contract, since, until, profile)``: which stored profile was the current one on which days, per contract.

    The current profile has the latest period, and of several writes of that
    period the latest; equal ones are told apart by their values.  ``until``
    is excluded, and NULL for the last one.
    """
    profile = F.struct(F.col("period_end").alias("profile_end"), "written_at", *PROFILE_FIELDS)
    days = store.where("contract is not null and written_at is not null").groupBy("contract", _first_day_after(F.col("written_at")).alias("since")).agg(F.max(profile).alias("profile"))
    by_day = Window.partitionBy("contract").orderBy("since")  # a contract has one row per day with a write
    return days.select("contract", "since", F.lead("since").over(by_day).alias("until"), F.max("profile").over(by_day).alias("profile"))


def with_known_profile(records: DataFrame, store: DataFrame) -> DataFrame:
    """``records`` with the profile known at the start of their ``log_date`` (00:00 UTC), NULLs if there was none.

    The profile is looked up once per contract and day, then joined back to
    the records; contracts with a large share of all records are split there.
    """
    days = records.groupBy("contract", "log_date").agg(F.count("*").alias("_rows"))
    known = known_from(store).withColumnRenamed("contract", "_contract")
    valid = (F.col("contract") == F.col("_contract")) & (F.col("log_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("log_date") < F.col("until")))
    looked_up = days.join(known, valid, "left").select("contract", "log_date", "_rows", "profile.profile_end", *[f"profile.{c}" for c in PROFILE_FIELDS])
    return annotate(records, looked_up, ["contract", "log_date"])


def profile_at_viewing(spark: SparkSession, root: str) -> DataFrame:
    """Every dated record with the profile that had been written before its day, so that no model learns from the future."""
    records = load_records(spark, root).where("log_date is not null").select("record_id", "contract", "log_date", "app_name", "duration")
    return with_known_profile(records, read_table(spark, root, "profile_store"))


PROFILE_AT_VIEWING_SQL = "WITH " + RECORDS_CTE + """,
pairs AS (SELECT DISTINCT contract, log_date FROM records WHERE log_date IS NOT NULL AND contract IS NOT NULL),
known AS (
  SELECT d.contract, d.log_date, p.period_end, p.activeness, p.most_watch, p.usage_tier
  FROM pairs d JOIN profile_store p ON p.contract = d.contract AND p.written_at < d.log_date::TIMESTAMP AT TIME ZONE 'UTC'
  QUALIFY row_number() OVER (PARTITION BY d.contract, d.log_date ORDER BY p.period_end DESC, p.written_at DESC,
    p.activeness DESC, p.most_watch DESC, p.usage_tier DESC NULLS LAST) = 1
)
SELECT r.record_id, r.contract, r.log_date, r.app_name, r.duration, k.period_end AS profile_end, k.activeness, k.most_watch, k.usage_tier
FROM records r LEFT JOIN known k ON r.contract = k.contract AND r.log_date = k.log_date
WHERE r.log_date IS NOT NULL"""
