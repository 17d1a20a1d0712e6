"""Exact lower quantiles of a column, computed without gathering values in one task.

``percentile_disc`` keeps every distinct value of the whole input in a single
final buffer.  Here the distinct values (with their multiplicities) are
range-partitioned by Spark, tagged with their partition number and written
to the shared checkpoint folder, which fixes which partition holds which
values (range bounds come from sampling, so a recomputation could move them)
and cuts the lineage.  Each partition's row count is a tiny table
(one row per partition) whose running sum gives every partition its starting
rank; a per-partition running sum then gives each distinct value its
cumulative count.  The quantile for share ``p`` is the smallest value whose
cumulative count reaches ``ceil(p * n)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.sources.state import materialize


def cumulative_counts(df: DataFrame, value: str) -> DataFrame:
    """Distinct non-NULL values of ``value`` with ``rows`` and ``cum_rows`` (rows with a value <= it), plus ``n``."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    ranged = materialize(
        counts.repartitionByRange(F.col(value)).withColumn("_part", F.spark_partition_id()), "quantile-ranges"
    )
    parts = ranged.groupBy("_part").agg(F.sum("rows").alias("_part_rows"), F.min(value).alias("_part_min"))
    # one row per partition: bounded by the number of shuffle partitions
    offsets = parts.select(
        "_part",
        (F.sum("_part_rows").over(Window.orderBy("_part_min")) - F.col("_part_rows")).alias("_offset"),
        F.sum("_part_rows").over(Window.partitionBy()).alias("n"),
    )
    joined = ranged.join(F.broadcast(offsets), "_part")
    within = Window.partitionBy("_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        value,
        "rows",
        (F.col("_offset") + F.sum("rows").over(within)).alias("cum_rows"),
        "n",
    )


def lower_quantiles(df: DataFrame, value: str, probs: dict[str, float]) -> DataFrame:
    """One row with a column per name in ``probs``: the smallest ``value`` whose cumulative share is at least the probability.

    Gives one row of NULLs when ``df`` has no non-NULL value.
    """
    cum = cumulative_counts(df, value)
    aggs = [
        F.min(F.when(F.col("cum_rows") >= F.ceil(F.col("n") * F.lit(p)), F.col(value))).alias(name)
        for name, p in probs.items()
    ]
    return cum.agg(*aggs)
