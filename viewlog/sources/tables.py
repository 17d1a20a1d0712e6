"""Named Parquet tables of a data folder (``<folder>/<name>.parquet``).

Tables of the viewing-log domain:

* ``view_records``  -- parsed log records: envelope columns plus ``file_path``
* ``log_lines``     -- raw JSON lines of the push feed: ``file_path``, ``line_no``, ``line``
* ``landed_files``  -- listing of landed files with their landing time
* ``app_taxonomy``  -- app code presets
* ``profile_store`` -- period profiles written by earlier runs
* ``churn_labels``  -- cancellation labels per contract
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))
