"""Streaming jobs: continuously maintained profiles and daily totals.

Every job takes ``(spark, data_dir)``, optional ``state`` (where checkpoints
and sinks live; a fresh folder below the shared checkpoint folder when not
given) and ``max_files`` (files per micro-batch).  It runs the stream on all
data available now (``trigger(availableNow=True)``), so running it again with
the same ``state`` resumes from the checkpoint and folds in only what landed
since, and returns the sink's current result as a batch DataFrame.

For a long-running deployment, start the same writers with a processing-time
trigger instead; the sinks and the final read are the same.  Update logs
compact themselves into a snapshot every ``COMPACT_AFTER`` batches when read,
so reads stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.functions.labels import HIGH_ACTIVE_DAYS
from viewlog.operators.profiles import label_profile
from viewlog.operators.usage import category_sums, contract_usage
from viewlog.plans.common import load_preset
from viewlog.plans.common import sql_normalised
from viewlog.plans.feeds import LINES_CTE
from viewlog.plans.profiles import PERIOD_PROFILE_SQL
from viewlog.plans.reports import CATEGORY_DAILY_USAGE_SQL, DAILY_ACTIVE_CONTRACTS_SQL
from viewlog.schema import PERIOD_PROFILE_COLUMNS
from viewlog.sources.lines import PARSED_COLUMNS, classify_log_lines
from viewlog.sources.state import fresh_state_path
from viewlog.sources.tables import read_table
from viewlog.streaming.sinks import SumLog, UpdateLog, current_compacted, run_available
from viewlog.streaming.sources import json_log_stream, line_stream, record_stream
from viewlog.taxonomy import PERIOD, Preset, categorize

# Days after a log day ends during which its late files still count.
CLOSE_AFTER_DAYS = 3


def _state(spark: SparkSession, state: str | None, job: str) -> str:
    return (state or fresh_state_path(spark, job)).rstrip("/")


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# ---------------------------------------------------------------- period profile


def streaming_period_profile(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Period profile maintained from the arriving records.

    The streaming aggregation keeps per-(contract, day) category sums and
    record counts in checkpointed state; each micro-batch's changed groups go
    to an exactly-once update log.  The profile is rolled up from the current
    groups, so late records of any day update their contract's profile and
    nothing is counted twice across restarts.
    """
    state = _state(spark, state, "streaming_period_profile")
    preset = load_preset(spark, root, "PERIOD")
    return maintain_period_profile(record_stream(spark, root, max_files), preset, state)


def streaming_period_profile_from_json(
    spark: SparkSession, log_folder: str, state: str, max_files: int | None = None, preset: Preset = PERIOD
) -> DataFrame:
    """Period profile maintained from daily JSON files as they land in ``log_folder``."""
    return maintain_period_profile(json_log_stream(spark, log_folder, max_files), preset, state)


def maintain_period_profile(records: DataFrame, preset: Preset, state: str) -> DataFrame:
    """Run the period-profile aggregation over a stream of flat records and return the current profile."""
    spark = records.sparkSession
    records = records.where(F.col("contract").isNotNull())
    labelled = categorize(records.select("contract", "log_date", "duration", "app_name"), preset)
    groups = labelled.groupBy("contract", "log_date").agg(
        *category_sums(F.col("category"), F.col("duration")),
        F.count("category").alias("mapped_records"),
        F.count(F.lit(1)).alias("records"),
    )
    sink = UpdateLog(f"{state}/groups")
    run_available(groups.writeStream.outputMode("update").foreachBatch(sink), f"{state}/checkpoint")
    current = current_compacted(sink, spark, ["contract", "log_date"])
    if current is None:
        return _empty(spark, "contract string, activeness string, " + ", ".join(f"{c} bigint" for c in PERIOD_PROFILE_COLUMNS[2:7]) + ", most_watch string, taste string")
    usage = contract_usage(current).where(F.col("mapped_records") > 0)
    return label_profile(usage, preset, HIGH_ACTIVE_DAYS).select(*PERIOD_PROFILE_COLUMNS)


STREAMING_PERIOD_PROFILE_SQL = PERIOD_PROFILE_SQL


# ---------------------------------------------------------------- daily totals


def streaming_daily_category_totals(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per day and period category (``unmapped`` otherwise): records and total viewing time, updated as files arrive.

    The aggregation runs in ``update`` mode, so a late file re-emits its
    day's rows; the update log keeps every emitted version and the latest
    one per key is current.
    """
    state = _state(spark, state, "streaming_daily_category_totals")
    preset = load_preset(spark, root, "PERIOD")
    records = record_stream(spark, root, max_files).where(F.col("log_date").isNotNull())
    labelled = categorize(records, preset).withColumn("category", F.coalesce(F.col("category"), F.lit("unmapped")))
    totals = labelled.groupBy("log_date", "category").agg(
        F.count(F.lit(1)).alias("records"), F.sum("duration").alias("total_duration")
    )
    sink = UpdateLog(f"{state}/totals")
    run_available(totals.writeStream.outputMode("update").foreachBatch(sink), f"{state}/checkpoint")
    current = current_compacted(sink, spark, ["log_date", "category"])
    if current is None:
        return _empty(spark, "log_date date, category string, records bigint, total_duration bigint")
    return current.select("log_date", "category", "records", "total_duration")


STREAMING_DAILY_CATEGORY_TOTALS_SQL = (
    CATEGORY_DAILY_USAGE_SQL.replace("count(DISTINCT r.contract) AS contracts, ", "")
)


def streaming_daily_active_contracts(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Exact distinct active contracts and records per day from the arriving records.

    State is kept per (day, contract), a grain where a hot contract is one
    row per day; the day counts are rolled up from the current groups.
    """
    state = _state(spark, state, "streaming_daily_active_contracts")
    records = record_stream(spark, root, max_files).where(F.col("log_date").isNotNull())
    groups = records.groupBy("log_date", "contract").agg(F.count(F.lit(1)).alias("records"))
    sink = UpdateLog(f"{state}/groups")
    run_available(groups.writeStream.outputMode("update").foreachBatch(sink), f"{state}/checkpoint")
    current = current_compacted(sink, spark, ["log_date", "contract"])
    if current is None:
        return _empty(spark, "log_date date, active_contracts bigint, records bigint")
    return current.groupBy("log_date").agg(
        F.count("contract").alias("active_contracts"), F.sum("records").cast("bigint").alias("records")
    )


STREAMING_DAILY_ACTIVE_CONTRACTS_SQL = DAILY_ACTIVE_CONTRACTS_SQL.replace(
    ", count(*) AS records,\n  CAST(sum(duration) AS BIGINT) AS total_duration", ", count(*) AS records"
)


def streaming_totals_with_lateness(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    max_files: int | None = None,
    close_after_days: int = CLOSE_AFTER_DAYS,
) -> DataFrame:
    """Daily totals where each day closes ``close_after_days`` days after it ends; later rows are only counted apart.

    Event time is the landing time of a row's file, looked up in
    ``landed_files`` as it stands when the batch runs.  A row of day ``d``
    counts when it landed before ``d + close_after_days + 1`` at 00:00 UTC;
    rows of later or unlisted files are reported as ``dropped_rows``.  The
    landing time alone decides, so the order in which files are read does not
    matter.  Each batch stores its sums per day and contract, late rows apart
    (see :func:`lateness_sums`); the stream itself keeps no state of any day.
    """
    state = _state(spark, state, "streaming_totals_with_lateness")
    log = SumLog(f"{state}/totals")

    def add(batch: DataFrame, batch_id: int) -> None:
        log(lateness_sums(batch, read_table(batch.sparkSession, root, "landed_files"), close_after_days), batch_id)

    records = record_stream(spark, root, max_files).where(F.col("log_date").isNotNull())
    run_available(records.writeStream.foreachBatch(add), f"{state}/checkpoint")
    current = current_compacted(log, spark, ["log_date", "contract", "late"])
    if current is None:
        return _empty(spark, "log_date date, records bigint, contracts bigint, total_duration bigint, dropped_rows bigint")
    in_time = ~F.col("late")
    return current.groupBy("log_date").agg(
        F.sum(F.when(in_time, F.col("records"))).alias("records"),
        F.count(F.when(in_time, F.col("contract"))).alias("contracts"),
        F.sum(F.when(in_time, F.col("total_duration"))).alias("total_duration"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("records"))), F.lit(0)).alias("dropped_rows"),
    ).where(F.col("records").isNotNull())


def lateness_sums(records: DataFrame, landed: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Records and viewing time per day and contract, with the rows that landed after their day closed under ``late``."""
    closes_at = F.timestamp_seconds(F.unix_date(F.date_add(F.col("log_date"), close_after_days + 1)) * 86400)
    late = F.coalesce(F.col("landed_at") >= closes_at, F.lit(True))
    events = records.join(landed.select("file_path", "landed_at"), "file_path", "left")
    return events.groupBy("log_date", "contract", late.alias("late")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("duration").alias("total_duration")
    )


STREAMING_TOTALS_WITH_LATENESS_SQL = r"""
WITH records AS (
  SELECT v._source.Contract AS contract, v._source.TotalDuration AS duration, l.landed_at,
    CASE WHEN regexp_full_match(regexp_extract(v.file_path, '[^/]*$'), '[0-9]{8}\.json')
         THEN CAST(try_strptime(left(regexp_extract(v.file_path, '[^/]*$'), 8), '%Y%m%d') AS DATE) END AS log_date
  FROM view_records v LEFT JOIN landed_files l USING (file_path)
), flagged AS (
  SELECT *, landed_at IS NOT NULL AND landed_at < CAST(log_date + 4 AS TIMESTAMP) AT TIME ZONE 'UTC' AS counted
  FROM records WHERE log_date IS NOT NULL
)
SELECT log_date, count(*) FILTER (WHERE counted) AS records, count(DISTINCT contract) FILTER (WHERE counted) AS contracts,
  CAST(sum(duration) FILTER (WHERE counted) AS BIGINT) AS total_duration,
  count(*) FILTER (WHERE NOT counted) AS dropped_rows
FROM flagged GROUP BY log_date HAVING count(*) FILTER (WHERE counted) > 0"""


# ---------------------------------------------------------------- raw line ingest


def streaming_line_ingest(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parse the arriving raw lines into records, routing rejected lines to a quarantine.

    Two streaming writers share the classified stream: accepted records and
    quarantined lines (with their reason) go to Parquet file sinks, which are
    exactly-once through their own commit logs.  Every line lands in exactly
    one of the two.  Returns the accepted records.
    """
    state = _state(spark, state, "streaming_line_ingest")
    classified = classify_log_lines(line_stream(spark, root, max_files))
    accepted = classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason", "line")
    for name, df in (("accepted", accepted), ("quarantine", rejected)):
        run_available(
            df.writeStream.outputMode("append").format("parquet").option("path", f"{state}/{name}"),
            f"{state}/checkpoint-{name}",
        )
    return spark.read.parquet(f"{state}/accepted").select(*PARSED_COLUMNS)


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """The quarantine written by :func:`streaming_line_ingest` at ``state``."""
    return spark.read.parquet(f"{state}/quarantine")


_LINE_INGEST_WHERE = f"""
  AND source_type = 'OBJECT' AND contract IS NOT NULL AND {sql_normalised('contract')} <> ''
  AND (duration_type IS NULL OR duration_type IN ('NULL', 'BIGINT', 'UBIGINT'))"""

STREAMING_LINE_INGEST_SQL = "WITH " + LINES_CTE + """
SELECT file_path, line_no, record_id, contract, mac, duration, app_name, log_date
FROM lines_parsed WHERE is_object""" + _LINE_INGEST_WHERE

