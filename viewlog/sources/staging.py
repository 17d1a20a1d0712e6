"""Staging flat records as a table bucketed and sorted by contract.

Most jobs group by contract first (profiles, daily and weekly totals, streaks,
devices).  On a table bucketed by ``contract``, Spark knows every contract's
records already sit in one bucket, so those aggregations and the per-key
joins run without any shuffle of the records; the buckets are also sorted by
``contract, log_date``.  Stage once after a landing, then run the
``viewlog.operators`` functions on :func:`staged_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlog.sources.state import state_path

# Buckets per staged table; size them so one bucket file stays within a few hundred MB.
DEFAULT_BUCKETS = 64


def stage_records(records: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS, path: str | None = None) -> str:
    """Write flat ``records`` as catalog table ``table``, bucketed by contract; return the table name.

    The files go to ``path`` (below the shared state folder when not given),
    so the table is external and survives the session's catalog.
    """
    spark = records.sparkSession
    location = path or state_path(spark, "staged", table)
    (
        records.write.mode("overwrite")
        .bucketBy(buckets, "contract")
        .sortBy("contract", "log_date")
        .option("path", location)
        .saveAsTable(table)
    )
    return table


def staged_records(spark: SparkSession, table: str) -> DataFrame:
    """The staged records of ``table``, with their bucketing known to the planner."""
    return spark.table(table)
