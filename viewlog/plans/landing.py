"""Load jobs over the landed log: daily JSON files written and read back, and one table laid out by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.plans.common import RECORDS_CTE, load_records
from viewlog.schema import STAGED_LOG
from viewlog.sources import versioned
from viewlog.sources.json_logs import read_filed_records, write_filed_records
from viewlog.sources.state import fresh_state_path
from viewlog.sources.tables import read_table


def json_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the parsed log as JSON files, the collectors' format, and return the rows read back from them.

    The result equals ``view_records``: an export can replace the table.
    ``folder`` must not exist yet; a fresh one is used when not given.
    """
    folder = folder or fresh_state_path(spark, "json_log")
    write_filed_records(read_table(spark, root, "view_records"), folder)
    return read_filed_records(spark, folder)


def stage_log_by_day(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store the whole log partitioned by log date and return what each day of the stored table holds.

    Every load writes a new version and commits it in one step: loading again
    adds nothing, and a load that stops leaves the earlier version readable.
    Read the records with :func:`staged_log`.
    """
    table = table or fresh_state_path(spark, "log_by_day")
    records = load_records(spark, root).select(*STAGED_LOG.fieldNames())
    # Neighbouring days share a task, and a day with very many records is split by their ids.
    spread = records.repartitionByRange("log_date", F.xxhash64("record_id", "contract"))
    versioned.publish(spread, table, partition_by=["log_date"])
    files = staged_log(spark, table).groupBy("log_date", "file_path").agg(
        F.count(F.lit(1)).alias("records"), F.sum("duration").alias("total_duration")
    )
    return files.groupBy("log_date").agg(
        F.sum("records").alias("records"),
        F.count("file_path").alias("source_files"),
        F.sum("total_duration").alias("total_duration"),
    )


def staged_log(spark: SparkSession, table: str) -> DataFrame:
    """The records stored at ``table``; a filter on ``log_date`` reads only the folders of those days."""
    stored = versioned.read_latest(spark, table, STAGED_LOG)
    return spark.createDataFrame([], STAGED_LOG) if stored is None else stored


STAGE_LOG_BY_DAY_SQL = "WITH " + RECORDS_CTE + """
SELECT log_date, count(*) AS records, count(DISTINCT file_path) AS source_files, CAST(sum(duration) AS BIGINT) AS total_duration
FROM records GROUP BY log_date"""
