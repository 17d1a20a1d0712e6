"""A table published in whole versions, with an append-only commit log.

Each write goes to a new version folder; once it is complete, one row naming
it is appended to the table's commit log.  Readers take the newest committed
version, so they see either the old or the new table, never a half-written
one, and an interrupted write leaves only an uncommitted folder that no
reader looks at.  Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "commits"
VERSIONS = "versions"


def new_version_id() -> str:
    """A version id that sorts by creation time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:12]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Id of the newest committed version of the table at ``path``, or None."""
    try:
        log = spark.read.parquet(f"{path}/{COMMITS}")
    except AnalysisException:
        return None
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row is not None else None


def read_latest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of the table at ``path``, or None when nothing was published.

    A partitioned table needs its ``schema``, as folder names carry no types.
    """
    version = latest_version(spark, path)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{VERSIONS}/{version}")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``path`` and commit it; return the version id."""
    version = new_version_id()
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path}/{VERSIONS}/{version}")
    spark = df.sparkSession
    entry = spark.createDataFrame([(version,)], "version string").withColumn("committed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")
    return version


def publish_dates(df: DataFrame, path: str, column: str, start: dt.date, end: dt.date) -> str:
    """Let ``df`` replace all rows of the dates ``[start, end)`` in the table at ``path``; return the version id.

    The rows are stored partitioned by the date in ``column``.  One commit row
    names the whole range, so dates for which ``df`` has no rows become empty.
    """
    version = new_version_id()
    df.write.mode("errorifexists").partitionBy(column).parquet(f"{path}/{VERSIONS}/version={version}")
    entry = df.sparkSession.createDataFrame([(version, start, end)], "version string, start date, end date")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")
    return version


def read_dates(spark: SparkSession, path: str, column: str, schema: StructType) -> DataFrame:
    """The table that :func:`publish_dates` keeps at ``path``: each date as the newest commit covering it left it."""
    try:
        log = spark.read.parquet(f"{path}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    days = F.explode(F.sequence("start", F.date_sub("end", 1)))
    newest = log.select("version", days.alias(column)).groupBy(column).agg(F.max("version").alias("version"))
    stored = spark.read.schema(StructType([*schema.fields, StructField("version", StringType())])).parquet(f"{path}/{VERSIONS}")
    return stored.join(newest, [column, "version"], "left_semi").select(*schema.names)
