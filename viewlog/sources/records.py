"""Envelope rows to flat viewing records.

Input is any DataFrame with the envelope columns (``_id``, ``_source``) and a
``file_path``, such as :func:`viewlog.sources.json_logs.read_json_log` output
or a stored ``view_records`` table.  Nothing is filtered and no key is
cleaned: contract, device and app code are compared exactly as given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.dates import file_name_of, log_date_of

RECORD_COLUMNS = (
    "record_id", "contract", "mac", "duration", "app_name", "file_path", "file_name", "log_date", "has_source",
)


def flatten_records(raw: DataFrame) -> DataFrame:
    """One flat row per envelope row.

    Columns: record_id, contract, mac, duration, app_name, file_path,
    file_name, log_date and has_source.  A NULL ``_source`` (a broken line)
    gives NULL payload fields and ``has_source = false``.  Only the
    columns a caller keeps are read from Parquet: Catalyst prunes the nested
    ``_source`` fields that are not used.
    """
    return raw.select(
        F.col("_id").alias("record_id"),
        F.col("_source.Contract").alias("contract"),
        F.col("_source.Mac").alias("mac"),
        F.col("_source.TotalDuration").alias("duration"),
        F.col("_source.AppName").alias("app_name"),
        F.col("file_path"),
        file_name_of(F.col("file_path")).alias("file_name"),
        log_date_of(F.col("file_path")).alias("log_date"),
        F.col("_source").isNotNull().alias("has_source"),
    )


def in_period(records: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Records with ``start <= log_date < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("log_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("log_date") < F.lit(end))
    return records if start is None and end is None else records.where(cond)
