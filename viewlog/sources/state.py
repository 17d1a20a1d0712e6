"""Where jobs keep durable state: stored tables, stream checkpoints, processed-file logs.

Everything lives below the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Where that is unset, the session's
warehouse folder (``spark.sql.warehouse.dir``, the home of managed tables) is
used instead, unless it lies on the local disk of a cluster's machine.  Jobs take an explicit location argument that overrides both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_FOLDER = "viewlog"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder; None when unset or when the session has no local context."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for durable job state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root:
        root = shared_warehouse(spark.conf.get("spark.sql.warehouse.dir"), spark.conf.get("spark.master", "local"))
    return root.rstrip("/")


def shared_warehouse(warehouse: str, master: str) -> str:
    """``warehouse``, if every executor of ``master`` can read what another one wrote there; else ``ValueError``."""
    if warehouse.startswith("file:") and not master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    return warehouse


def state_path(spark: SparkSession, *parts: str) -> str:
    """A location below the shared folder: ``<root>/viewlog/<parts...>``."""
    return "/".join([shared_root(spark), STATE_FOLDER, *parts])


def fresh_state_path(spark: SparkSession, job: str) -> str:
    """A new, unused location for one run of ``job``."""
    return state_path(spark, job, uuid.uuid4().hex)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes ``df`` once and
    stores it columnar; a lost executor re-reads the files instead of
    recomputing the plan.  Each call makes a new folder.
    """
    spark = df.sparkSession
    root = _context_checkpoint_dir(spark) or state_path(spark, "checkpoints")
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
