"""Activity: on which days contracts were active, reach per day, streaks and retention.

Everything starts from the distinct ``(contract, log_date)`` pairs (or a
per-day aggregate), a table bounded by contracts times days whatever the
number of records.  Windows only run over those pairs, partitioned by
contract, so a partition holds at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.sources.state import materialize


def active_pairs(records: DataFrame) -> DataFrame:
    """Distinct ``(contract, log_date)`` of records with both set."""
    return (
        records.where(F.col("contract").isNotNull() & F.col("log_date").isNotNull())
        .select("contract", "log_date")
        .distinct()
    )


def calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day of ``[start, end]`` (both included)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name))


def missing_days(records: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days of ``[start, end)`` with no record dated by its file name (an empty file does not count)."""
    if start >= end:
        return records.sparkSession.createDataFrame([], "missing_date date")
    present = (
        records.where((F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end)))
        .select(F.col("log_date").alias("missing_date"))
        .distinct()
    )
    days = calendar(records.sparkSession, start, end - dt.timedelta(days=1), "missing_date")
    return days.join(present, "missing_date", "left_anti")


def daily_reach(records: DataFrame) -> DataFrame:
    """Per non-NULL ``log_date``: distinct non-NULL contracts, records and total duration.

    Contracts are first reduced per day (map-side combined), then counted.
    """
    per_contract = (
        records.where(F.col("log_date").isNotNull())
        .groupBy("log_date", "contract")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("duration").alias("total_duration"))
    )
    return per_contract.groupBy("log_date").agg(
        F.count("contract").alias("active_contracts"),
        F.sum("records").alias("records"),
        F.sum("total_duration").alias("total_duration"),
    )


def keyed_usage(records: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: records, distinct non-NULL contracts and summed duration (NULL if all NULL)."""
    per_contract = records.groupBy(*keys, "contract").agg(
        F.count(F.lit(1)).alias("records"), F.sum("duration").alias("total_duration")
    )
    return per_contract.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.count("contract").alias("contracts"),
        F.sum("total_duration").alias("total_duration"),
    )


def rolling_reach(records: DataFrame, start: dt.date, end: dt.date, days: int = 7) -> DataFrame:
    """Per day ``d`` of ``[start, end]``: contracts active on ``d`` and on any of ``d - days + 1 .. d``.

    An active day counts for the following ``days - 1`` days too, up to the
    contract's next active day.  These spans do not overlap, so a plain count
    per day gives distinct contracts.  Every day of the range is listed, with
    zeros where nothing was active.
    """
    pairs = active_pairs(records).where(
        (F.col("log_date") >= F.lit(start - dt.timedelta(days=days - 1))) & (F.col("log_date") <= F.lit(end))
    )
    following = F.lead("log_date").over(Window.partitionBy("contract").orderBy("log_date"))
    last = F.least(F.date_add("log_date", days - 1), F.date_sub(following, 1), F.lit(end))
    spans = pairs.withColumn("last", last).select("log_date", F.explode(F.sequence("log_date", "last")).alias("day"))
    counts = spans.where(F.col("day") >= F.lit(start)).groupBy("day").agg(
        F.count(F.lit(1)).alias("active_7d"),
        F.count(F.when(F.col("log_date") == F.col("day"), 1)).alias("active_1d"),
    )
    days_df = calendar(records.sparkSession, start, end)
    return days_df.join(counts, "day", "left").select(
        "day",
        F.coalesce(F.col("active_1d"), F.lit(0)).cast("bigint").alias("active_1d"),
        F.coalesce(F.col("active_7d"), F.lit(0)).cast("bigint").alias("active_7d"),
    )


def streaks(pairs: DataFrame) -> DataFrame:
    """Per contract: active days, longest run of consecutive days, its first day, last active day.

    Gaps and islands: within a contract, ``log_date - row_number`` is constant
    along a run of consecutive days.  The earliest run wins a tie.
    """
    by_contract = Window.partitionBy("contract").orderBy("log_date")
    islands = pairs.select(
        "contract",
        "log_date",
        F.date_sub(F.col("log_date"), F.row_number().over(by_contract)).alias("_island"),
    )
    runs = islands.groupBy("contract", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("log_date").alias("start")
    )
    best = runs.groupBy("contract").agg(
        F.sum("length").alias("active_days"),
        F.min_by(F.struct("length", "start"), F.struct((-F.col("length")).alias("l"), F.col("start"))).alias("_best"),
        F.max(F.date_add(F.col("start"), F.col("length").cast("int") - 1)).alias("last_active"),
    )
    return best.select(
        "contract",
        F.col("active_days").cast("bigint").alias("active_days"),
        F.col("_best.length").cast("bigint").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
        "last_active",
    )


def retention(pairs: DataFrame, end: dt.date) -> DataFrame:
    """Cohort retention: per first active day and offset ``k`` up to ``end``, cohort size and contracts active ``k`` days later."""
    first = F.min("log_date").over(Window.partitionBy("contract"))
    tagged = pairs.select("contract", "log_date", first.alias("cohort_date"))
    active = tagged.groupBy("cohort_date", F.datediff("log_date", "cohort_date").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active")
    )
    cohorts = active.where(F.col("day_offset") == 0).select("cohort_date", F.col("active").alias("cohort_size"))
    grid = cohorts.select(
        "cohort_date",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff(F.lit(end), F.col("cohort_date")))).alias("day_offset"),
    )
    return grid.join(active, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"),
    )


# Keys holding at least this share of all records are split across salt buckets.
HOT_SHARE = 0.01
SALT_BUCKETS = 32


def annotate(
    records: DataFrame,
    per_key: DataFrame,
    keys: list[str],
    rows: str = "_rows",
    hot_share: float = HOT_SHARE,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join per-key values back to every record, NULL keys matching NULL keys.

    ``per_key`` has one row per key and a ``rows`` column with the key's
    record count.  Keys holding at least ``hot_share`` of all records (so at
    most ``1 / hot_share`` keys: a bounded table, broadcast) are salted: their
    records spread over ``buckets`` salt values by a hash of the row, and
    their per-key row is repeated once per salt value.  A key with a third of
    all records is then joined by ``buckets`` tasks instead of one.  The salt
    is a deterministic hash, so a retried task salts its rows the same way.
    The per-key table feeds three parts of the plan, so it is written once
    to the shared checkpoint folder first (one row per key).
    """
    per_key = materialize(per_key, "annotate-keys")
    total = per_key.agg(F.sum(rows)).scalar()
    hot = per_key.where(F.col(rows) >= total * F.lit(hot_share)).select(
        *[F.col(k).alias(f"_h_{k}") for k in keys], F.lit(True).alias("_hot")
    )
    hot_match = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_h_{k}"))
        hot_match = c if hot_match is None else hot_match & c
    flagged = records.join(F.broadcast(hot), hot_match, "left").drop(*[f"_h_{k}" for k in keys])
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*records.columns), F.lit(buckets))).otherwise(F.lit(0))
    salted = flagged.withColumn("_salt", salt.cast("int")).drop("_hot")

    keyed = per_key.join(F.broadcast(hot), hot_match, "left").drop(*[f"_h_{k}" for k in keys])
    spread = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    replicated = keyed.select(*[c for c in per_key.columns if c != rows], F.explode(spread).alias("_k_salt"))
    for k in keys:
        replicated = replicated.withColumnRenamed(k, f"_k_{k}")
    cond = salted["_salt"] == replicated["_k_salt"]
    for k in keys:
        cond = cond & salted[k].eqNullSafe(replicated[f"_k_{k}"])
    joined = salted.join(replicated, cond, "left")
    return joined.drop("_salt", "_k_salt", *[f"_k_{k}" for k in keys])
