"""Customer segments and usage tiers built on a period profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlog.operators.quantiles import lower_quantiles
from viewlog.schema import DURATION_COLUMNS
from viewlog.sources.state import materialize

SEGMENT_SEPARATOR = " / "
# Shares of profile rows at the default usage-tier cut-offs (lower discrete quartiles).
LOW_SHARE = 0.25
HIGH_SHARE = 0.75


def total_duration(df: DataFrame) -> Column:
    """Sum of the five category totals."""
    return sum((F.col(c) for c in DURATION_COLUMNS[1:]), F.col(DURATION_COLUMNS[0]))


def segment_of(most_watch: Column, taste: Column, activeness: Column) -> Column:
    """``most_watch / taste / activeness``; an empty taste stays an empty part."""
    return F.concat_ws(SEGMENT_SEPARATOR, most_watch, taste, activeness)


def customer_segment(profile: DataFrame) -> DataFrame:
    """Contract, most watched category, taste, activeness and the segment they form."""
    return profile.select(
        "contract",
        "most_watch",
        "taste",
        "activeness",
        segment_of(F.col("most_watch"), F.col("taste"), F.col("activeness")).alias("segment"),
    )


def segment_counts(profile: DataFrame) -> DataFrame:
    """Contracts and summed total viewing time per ``(most_watch, taste, activeness)``.

    A profile has few segments (five favourites, 32 tastes, two bands), so
    everything built on this table is small.
    """
    return profile.groupBy("most_watch", "taste", "activeness").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(total_duration(profile)).alias("_total"),
    )


def segment_sizes(profile: DataFrame) -> DataFrame:
    """Per segment: contracts, their share of all profiles and mean total viewing time."""
    counts = segment_counts(profile)
    everyone = F.sum("contracts").over(Window.partitionBy())
    return counts.select(
        "most_watch",
        "taste",
        "activeness",
        "contracts",
        (F.col("contracts") / everyone).alias("share"),
        (F.col("_total") / F.col("contracts")).cast("double").alias("avg_total_duration"),
    )


def segment_cardinality(profile: DataFrame) -> DataFrame:
    """One row: profile rows and numbers of distinct favourites, tastes, bands and segments.

    An empty profile gives one row of zeros.
    """
    counts = segment_counts(profile)
    return counts.agg(
        F.coalesce(F.sum("contracts"), F.lit(0)).cast("bigint").alias("contracts"),
        F.count_distinct("most_watch").alias("most_watch_values"),
        F.count_distinct("taste").alias("taste_values"),
        F.count_distinct("activeness").alias("activeness_values"),
        F.count(F.lit(1)).alias("segment_values"),
    )


def tier_of(total: Column, low_cut: Column, high_cut: Column) -> Column:
    """``Low`` up to ``low_cut``, ``Medium`` up to ``high_cut`` (both inclusive), else ``High``."""
    return F.when(total <= low_cut, F.lit("Low")).when(total <= high_cut, F.lit("Medium")).otherwise(F.lit("High"))


def usage_tier(profile: DataFrame, cutoffs: tuple[int, int] | None = None) -> DataFrame:
    """Contract, total viewing time, usage tier and the cut-offs used.

    Default cut-offs are the lower discrete quartiles of the totals over all
    profile rows (smallest total whose cumulative share reaches 0.25 and
    0.75), computed exactly by :func:`viewlog.operators.quantiles.lower_quantiles`
    and read back as scalar subqueries (evaluated once, no join).  Equal
    totals always share a tier.
    """
    tiered = add_usage_tier(profile, cutoffs)
    return tiered.select("contract", "total_duration", "usage_tier", "low_cut", "high_cut")


def add_usage_tier(profile: DataFrame, cutoffs: tuple[int, int] | None = None) -> DataFrame:
    """``profile`` with ``total_duration``, ``usage_tier``, ``low_cut`` and ``high_cut`` added."""
    totals = profile.withColumn("total_duration", total_duration(profile))
    if cutoffs is None:
        # the profile feeds both the cut-offs and the rows: write it once (this runs a job now)
        totals = materialize(totals, "tier-totals")
        cuts = lower_quantiles(totals, "total_duration", {"low_cut": LOW_SHARE, "high_cut": HIGH_SHARE})
        both = cuts.select(F.struct("low_cut", "high_cut")).scalar()
        low, high = both.getField("low_cut"), both.getField("high_cut")
    else:
        low, high = F.lit(cutoffs[0]), F.lit(cutoffs[1])
    return totals.select(
        "*",
        tier_of(F.col("total_duration"), low, high).alias("usage_tier"),
        low.cast("bigint").alias("low_cut"),
        high.cast("bigint").alias("high_cut"),
    )


def with_tier(totals: DataFrame, low: Column, high: Column) -> DataFrame:
    """Add ``usage_tier``, ``low_cut`` and ``high_cut`` to rows with a ``total_duration``."""
    return totals.select(
        "contract",
        "total_duration",
        tier_of(F.col("total_duration"), low, high).alias("usage_tier"),
        low.cast("bigint").alias("low_cut"),
        high.cast("bigint").alias("high_cut"),
    )
