"""Approximate aggregates for very large logs: sketches with bounded memory per group.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) at a 1 %
  relative standard deviation, about 16 KB of registers per group;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  at an accuracy of 10,000, a rank error of at most 0.01 % of the group;
* frequent values use a frequent-items sketch (``approx_top_k``), which tracks
  a fixed number of counters however many values there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.operators.segments import with_tier

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
# Most counters that a frequent-items sketch can have.
MOST_COUNTERS = 1_000_000


def approx_distinct(col: str):
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.approx_count_distinct(col, DISTINCT_RSD)


def approx_quantiles(col: str, probs: list[float]):
    """Approximate values of ``col`` at ``probs`` (an array)."""
    return F.percentile_approx(col, probs, QUANTILE_ACCURACY)


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """``(column, rows, share)`` of the values that make up ``share`` or more of the non-NULL ones, from one pass.

    A count is off by at most a twentieth of ``share`` of all rows.  Values
    down to three quarters of ``share`` may be listed, so none at or above it
    is missed.
    """
    counters = min(int(100 / share), MOST_COUNTERS)
    listed = int(2 / share)  # more than can reach three quarters of the share
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {listed}, {counters})").alias("top"), F.count("*").alias("total")
    )
    found = sketch.select("total", F.inline("top")).where(F.col("count") >= F.lit(0.75 * share) * F.col("total"))
    return found.select(F.col("item").alias(column), F.col("count").alias("rows"), (F.col("count") / F.col("total")).alias("share"))


def approx_usage_tier(totals: DataFrame) -> DataFrame:
    """Usage tier from approximate quartile cut-offs of ``total_duration`` (one sketch, read back as scalar subqueries)."""
    cuts = totals.agg(approx_quantiles("total_duration", [0.25, 0.75]).alias("q"))
    low = cuts.select(F.col("q")[0]).scalar()
    high = cuts.select(F.col("q")[1]).scalar()
    return with_tier(totals, low, high).select("contract", "total_duration", "low_cut", "high_cut", "usage_tier")
