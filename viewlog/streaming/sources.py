"""Streaming sources: Parquet tables or JSON landing folders, read file by file as they appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.schema import ENVELOPE, LOG_LINES, RAW_RECORDS
from viewlog.sources.records import flatten_records


# Declared schemas of the tables read as streams.
STREAM_SCHEMAS = {"view_records": RAW_RECORDS, "log_lines": LOG_LINES}


def _table_stream(spark: SparkSession, root: str, name: str, max_files: int | None) -> DataFrame:
    """Table ``name`` of folder ``root`` as a stream, whether ``<name>.parquet`` is one file or a folder of part files.

    Files added later, in the folder or beside it as ``<name>*.parquet``, are picked up.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def record_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Flat viewing records of the ``view_records`` table of ``root``, as a stream."""
    return flatten_records(_table_stream(spark, root, "view_records", max_files))


def json_log_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Flat viewing records of daily JSON files as they land in ``folder`` (declared schema, permissive)."""
    reader = spark.readStream.schema(ENVELOPE).option("mode", "PERMISSIVE").option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.json(folder)
    return flatten_records(raw.select(*ENVELOPE.fieldNames(), F.col("_metadata.file_path").alias("file_path")))


def line_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Raw JSON lines of the ``log_lines`` table of ``root``, as a stream."""
    return _table_stream(spark, root, "log_lines", max_files)
