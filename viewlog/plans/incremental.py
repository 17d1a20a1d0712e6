"""Restartable, exactly-once folding of newly landed files into running per-contract totals.

The ``landed_files`` listing says when each file became visible.  Files are
taken in landing-time windows (batches) up to a cut-off.  One run reads the
records of all its pending files in a single scan, writes each batch's
per-(contract, day) partial sums to its own folder, then commits the run by
appending one row to the commit log.  Sums and file lists of runs that are not
in the log are never read, and files of committed runs are never processed
again, so the outcome is the same whether the job runs once, stops anywhere, or
is run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from viewlog.operators.usage import contract_day_usage, contract_usage
from viewlog.plans.common import load_preset, load_records
from viewlog.taxonomy import PERIOD, Preset
from viewlog.schema import DURATION_COLUMNS
from viewlog.sources.json_logs import scan_log_folder
from viewlog.sources.tables import read_table

# Landing-time window of one batch: a week of files, so a catch-up over a month runs a handful of batches.
BATCH_HOURS = 7 * 24
# Most paths of JSON files handed to one scan.
PATHS_PER_SCAN = 200_000


def _committed(spark: SparkSession, state: str) -> DataFrame | None:
    """Files of the committed runs with their batch, or None before the first commit."""
    try:
        runs = spark.read.parquet(f"{state}/commits")
    except AnalysisException:
        return None
    return spark.read.parquet(f"{state}/files").join(runs.select("run"), "run", "left_semi").select("file_path", "batch")


def _pending(files: DataFrame, state: str, run: str, batch_hours: int) -> DataFrame:
    """Store the files that no committed run has, with their landing window, as the file list of ``run``."""
    done = _committed(files.sparkSession, state)
    if done is not None:
        files = files.join(done.select("file_path"), "file_path", "left_anti")
    window = F.floor(F.unix_seconds(F.col("landed_at")) / F.lit(batch_hours * 3600)).cast("bigint")
    batch = F.concat(F.lit("w"), F.lpad(window.cast("string"), 10, "0"), F.lit(f"-{run}"))
    path = f"{state}/files/run={run}"
    files.select("file_path", batch.alias("batch")).write.mode("errorifexists").parquet(path)
    return files.sparkSession.read.parquet(path)


def _commit(spark: SparkSession, state: str, run: str) -> None:
    """Make everything that ``run`` has written count, by one row in one file."""
    entry = spark.createDataFrame([(run,)], "run string").withColumn("committed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{state}/commits")


def run_batches(spark: SparkSession, root: str, cutoff: dt.datetime, state: str, batch_hours: int = BATCH_HOURS) -> list[str]:
    """Process every landed, uncommitted file with ``landed_at <= cutoff``; return the new batch ids.

    Batches are landing-time windows of ``batch_hours``.  All pending
    batches share one scan of the records: partial sums are grouped by
    batch too and written partitioned by batch, and the commit that follows
    makes them visible.
    """
    run = f"r{uuid.uuid4().hex[:12]}"
    files = read_table(spark, root, "landed_files").where(F.col("landed_at") <= F.lit(cutoff))
    pending = _pending(files, state, run, batch_hours)
    # one value per landing window: the orchestration list, not data
    batches = sorted(r["batch"] for r in pending.select("batch").distinct().collect())
    if not batches:
        return []
    records = load_records(spark, root).where(F.col("contract").isNotNull())
    mine = records.join(pending, "file_path")
    partial = contract_day_usage(mine, load_preset(spark, root, "PERIOD"), keys=("batch",))
    partial.write.mode("errorifexists").partitionBy("batch").parquet(f"{state}/totals/run={run}")
    _commit(spark, state, run)
    return batches


# Write a snapshot of the committed sums once this many committed batches are not yet in one.
COMPACT_AFTER = 20


def _sums(df: DataFrame) -> DataFrame:
    """Per-(contract, log_date) sums of partial rows."""
    return df.groupBy("contract", "log_date").agg(
        *[F.sum(c).alias(c) for c in DURATION_COLUMNS],
        F.sum("mapped_records").alias("mapped_records"),
        F.sum("records").alias("records"),
    )


def _latest_snapshot(spark: SparkSession, state: str) -> str | None:
    try:
        log = spark.read.parquet(f"{state}/snapshots/log")
    except AnalysisException:
        return None
    return log.agg(F.max("snapshot")).first()[0]


def _uncovered(spark: SparkSession, state: str, snapshot: str | None) -> DataFrame:
    """Committed batches that the snapshot does not hold."""
    batches = _committed(spark, state).select("batch").distinct()
    if snapshot is None:
        return batches
    log = spark.read.parquet(f"{state}/snapshots/log").where(F.col("snapshot") == F.lit(snapshot))
    covered = log.select(F.explode("covered").alias("batch"))
    return batches.join(covered, "batch", "left_anti")


def committed_days(spark: SparkSession, state: str) -> DataFrame | None:
    """Per-(contract, log_date) sums over all committed batches: the newest snapshot plus the batches after it."""
    if _committed(spark, state) is None:
        return None
    snapshot = _latest_snapshot(spark, state)
    parts = spark.read.parquet(f"{state}/totals").join(_uncovered(spark, state, snapshot), "batch", "left_semi")
    cols = ["contract", "log_date", *DURATION_COLUMNS, "mapped_records", "records"]
    parts = parts.select(*cols)
    if snapshot is not None:
        parts = parts.unionByName(spark.read.parquet(f"{state}/snapshots/data/snapshot={snapshot}").select(*cols))
    return _sums(parts)


def compact(spark: SparkSession, state: str) -> str | None:
    """Write the committed sums as a snapshot naming the batches it covers; return its id."""
    days = committed_days(spark, state)
    if days is None:
        return None
    snapshot = dt.datetime.now(dt.timezone.utc).strftime("s%Y%m%dT%H%M%S%f") + uuid.uuid4().hex[:6]
    covered = _committed(spark, state).agg(F.collect_set("batch").alias("covered"))
    days.write.mode("errorifexists").parquet(f"{state}/snapshots/data/snapshot={snapshot}")
    entry = covered.select(F.lit(snapshot).alias("snapshot"), "covered", F.current_timestamp().alias("created_at"))
    entry.coalesce(1).write.mode("append").parquet(f"{state}/snapshots/log")
    return snapshot


def committed_totals(spark: SparkSession, state: str, compact_after: int = COMPACT_AFTER) -> DataFrame | None:
    """Per contract: the five category sums and distinct active days over all committed batches.

    Compacts first when ``compact_after`` committed batches are outside the
    newest snapshot, so a read scans one snapshot and a few batches.
    """
    if _committed(spark, state) is None:
        return None
    if _uncovered(spark, state, _latest_snapshot(spark, state)).count() >= compact_after:
        compact(spark, state)
    return contract_usage(committed_days(spark, state)).select("contract", *DURATION_COLUMNS, "active_days")


def fold_landed_files(spark: SparkSession, root: str, cutoff: dt.datetime, state: str, batch_hours: int = BATCH_HOURS) -> DataFrame:
    """Run the pending batches, then return the committed per-contract totals."""
    run_batches(spark, root, cutoff, state, batch_hours)
    totals = committed_totals(spark, state)
    if totals is None:
        return spark.createDataFrame(
            [], "contract string, " + ", ".join(f"{c} bigint" for c in DURATION_COLUMNS) + ", active_days bigint"
        )
    return totals


def run_json_batches(
    spark: SparkSession,
    listing: DataFrame,
    cutoff: dt.datetime,
    state: str,
    preset: Preset = PERIOD,
    batch_hours: int = BATCH_HOURS,
    max_paths: int = PATHS_PER_SCAN,
) -> list[str]:
    """As :func:`run_batches`, for a landing folder: read only the pending JSON files themselves.

    ``listing`` has ``file_path`` (readable paths) and ``landed_at``.  Each
    pending batch's paths are read with the declared envelope schema, at most
    ``max_paths`` per read, and its partial sums written; the commit follows
    once every batch of the run is written.
    """
    run = f"r{uuid.uuid4().hex[:12]}"
    pending = _pending(listing.where(F.col("landed_at") <= F.lit(cutoff)), state, run, batch_hours)
    batches = sorted(r["batch"] for r in pending.select("batch").distinct().collect())
    for b in batches:
        # the paths of one landing window: a file listing, read in bounded chunks
        paths = [r["file_path"] for r in pending.where(F.col("batch") == b).select("file_path").collect()]
        for i in range(0, len(paths), max_paths):
            records = scan_log_folder(spark, paths[i : i + max_paths]).where(F.col("contract").isNotNull())
            partial = contract_day_usage(records, preset).withColumn("batch", F.lit(b))
            partial.write.mode("append").partitionBy("batch").parquet(f"{state}/totals/run={run}")
    if batches:
        _commit(spark, state, run)
    return batches


def fold_landing_folder(
    spark: SparkSession,
    listing: DataFrame,
    cutoff: dt.datetime,
    state: str,
    preset: Preset = PERIOD,
    batch_hours: int = BATCH_HOURS,
) -> DataFrame | None:
    """Fold the newly landed JSON files of ``listing`` into the running totals at ``state`` and return them."""
    run_json_batches(spark, listing, cutoff, state, preset, batch_hours)
    return committed_totals(spark, state)
