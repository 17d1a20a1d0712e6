"""Answers from small stored summaries: reach over any range of days, and a cube of usage by day, category and app."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from viewlog.operators.activity import calendar
from viewlog.plans.common import PERIOD_END, PERIOD_START, RECORDS_CTE, load_days, load_preset, load_records, preset_cte
from viewlog.sources.state import fresh_state_path
from viewlog.sources.versioned import publish, publish_dates, read_dates, read_latest
from viewlog.taxonomy import categorize

# ---------------------------------------------------------------- reach

# A sketch has 2^14 registers (16 KB) at most; its estimates have a standard error of 0.8 %.
SKETCH_SIZE = 14
DAILY_SKETCHES = StructType([StructField("log_date", DateType()), StructField("contracts", BinaryType())])


def summarise_days(records: DataFrame, store: str, start: dt.date, end: dt.date) -> None:
    """Store one sketch of the distinct contracts for each day of ``[start, end)``; summaries of other days stay.

    ``records`` must hold all records of those days.  A day without any keeps no sketch.
    """
    wanted = records.where((F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end)) & F.col("contract").isNotNull())
    sketches = wanted.groupBy("log_date").agg(F.hll_sketch_agg("contract", F.lit(SKETCH_SIZE)).alias("contracts"))
    publish_dates(sketches, store, "log_date", start, end)


def reach_between(store: str, ranges: DataFrame) -> DataFrame:
    """``(first_day, last_day, approx_contracts)`` for each distinct range of ``ranges``, both days included, from stored sketches alone."""
    sketches = read_dates(ranges.sparkSession, store, "log_date", DAILY_SKETCHES)
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("log_date"))
    merged = days.join(sketches, "log_date", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("contracts").alias("contracts"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("contracts"), F.lit(0)).cast("long").alias("approx_contracts"))


def reach_any_range(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Estimated distinct viewers for every range of days in March.

    The records are read once, into one small sketch a day; every range merges
    the sketches of its days, so a contract seen on several days counts once.
    """
    store = store or fresh_state_path(spark, "reach_any_range")
    summarise_days(load_days(spark, root, PERIOD_START, PERIOD_END), store, PERIOD_START, PERIOD_END)
    days = calendar(spark, PERIOD_START, PERIOD_END - dt.timedelta(days=1), "first_day")
    last = F.explode(F.sequence("first_day", F.lit(PERIOD_END - dt.timedelta(days=1))))
    return reach_between(store, days.select("first_day", last.alias("last_day")))


# ---------------------------------------------------------------- cube

DIMENSIONS = ("log_date", "category", "app_name")
# Levels of the cube and the columns they group by.
LEVELS = {
    "all": (),
    "category": ("category",),
    "app": ("category", "app_name"),
    "day": ("log_date",),
    "day category": ("log_date", "category"),
    "day app": DIMENSIONS,
}
# Records that a task adds up for all levels, about.
ROWS_PER_TASK = 250_000


def usage_levels(records: DataFrame) -> DataFrame:
    """Records, distinct contracts and total viewing time of ``records`` at every level of ``LEVELS``.

    Records are first added up per day, app and contract.  Each level then
    groups by contract too, which makes distinct contracts a plain count and
    leaves no group larger than the number of contracts.  A task holds the
    groups of all levels for its records, so more records make more tasks.
    """
    tasks = records.count() // ROWS_PER_TASK + 1
    dealt = records.select(*DIMENSIONS, "contract", "duration").repartition(tasks, "log_date", "app_name", "contract")
    fine = dealt.groupBy(*DIMENSIONS, "contract").agg(F.count("*").alias("records"), F.sum("duration").alias("total_duration"))
    sets = [[*(F.col(c) for c in columns), F.col("contract")] for columns in LEVELS.values()]
    level = None
    for name, columns in LEVELS.items():
        test = F.concat(*[F.grouping(c) for c in DIMENSIONS]) == "".join("0" if c in columns else "1" for c in DIMENSIONS)
        level = F.when(test, name) if level is None else level.when(test, name)
    sums = [F.sum(c).alias(c) for c in ("records", "total_duration")]
    per_contract = fine.groupingSets(sets, *DIMENSIONS, "contract").agg(level.alias("level"), *sums)
    return per_contract.groupBy("level", *DIMENSIONS).agg(F.count("contract").alias("contracts"), *sums).select(
        "level", *DIMENSIONS, "records", "contracts", "total_duration"
    )


def usage_cube(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Usage at every level of day, category and app, grand total included, stored as a table for reports to read.

    Apps that the period preset does not list, and NULL, have the category
    ``unmapped``; undated records have a NULL day.  A rerun with the same
    ``store`` replaces the table.
    """
    store = store or fresh_state_path(spark, "usage_cube")
    records = categorize(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    publish(usage_levels(records.withColumn("category", F.coalesce("category", F.lit("unmapped")))), store)
    return read_latest(spark, store)


USAGE_CUBE_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """,
labelled AS (
  SELECT r.log_date, r.app_name, r.contract, r.duration, coalesce(p.category, 'unmapped') AS category
  FROM records r LEFT JOIN period p ON r.app_name = p.app_name
)
SELECT CASE GROUPING(log_date, category, app_name)
    WHEN 7 THEN 'all' WHEN 5 THEN 'category' WHEN 4 THEN 'app' WHEN 3 THEN 'day' WHEN 1 THEN 'day category' ELSE 'day app' END AS level,
  log_date, category, app_name, count(*) AS records, count(DISTINCT contract) AS contracts, sum(duration)::BIGINT AS total_duration
FROM labelled
GROUP BY GROUPING SETS ((), (category), (category, app_name), (log_date), (log_date, category), (log_date, category, app_name))"""
