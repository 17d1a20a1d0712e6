"""Exactly-once sinks for streaming aggregations in ``update`` mode.

:class:`UpdateLog` is a ``foreachBatch`` sink: every micro-batch's updated
rows (the full current value of each changed key) are appended to a new
folder, and the batch is then recorded in a commit log.  A batch replayed
after a failure lands in another folder; readers take one committed copy per
batch id and, per key, the row of the latest batch.  The result is the
aggregation's current table, whatever failures or restarts happened, and no
file is ever rewritten or deleted.

:meth:`UpdateLog.compact` writes the current rows as a snapshot and commits
it like a batch; readers start from the newest snapshot, so what a read
scans stays bounded however long the stream runs.

:class:`SumLog` does the same for batches that hold partial sums.  It needs no
streaming state, so rows may arrive in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


BATCH_PREFIX = "attempt=b"


def _folder(kind: str, batch_id: int, token: str) -> str:
    return f"attempt={kind[0]}{batch_id:012d}-{token}"


class UpdateLog:
    """``foreachBatch`` target keeping the latest value of each key of a streaming aggregation."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        token = uuid.uuid4().hex[:12]
        tagged = rows.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).withColumn("_token", F.lit(token))
        tagged.write.mode("errorifexists").parquet(f"{self.path}/data/{_folder(kind, batch_id, token)}")
        spark = rows.sparkSession
        commit = spark.createDataFrame([(batch_id, token, kind)], "batch_id bigint, token string, kind string")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, batch_id, "batch")

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/commits")
        except AnalysisException:
            return None

    def _folders(self, spark: SparkSession) -> list[str]:
        """Folders of the newest snapshot and of the batches committed after it, one copy of each."""
        commits = self._commits(spark)
        if commits is None:
            return []
        last = F.coalesce(commits.where("kind = 'snapshot'").agg(F.max("batch_id")).scalar(), F.lit(-1))
        needed = commits.where(
            ((F.col("kind") == "batch") & (F.col("batch_id") > last)) | ((F.col("kind") == "snapshot") & (F.col("batch_id") == last))
        )
        chosen = needed.groupBy("batch_id", "kind").agg(F.min("token").alias("token")).collect()
        return [_folder(row["kind"], row["batch_id"], row["token"]) for row in chosen]

    def committed(self, spark: SparkSession) -> DataFrame | None:
        """Rows of the newest snapshot and the batches after it, or None before the first commit.  Nothing else is read."""
        folders = self._folders(spark)
        return spark.read.parquet(*[f"{self.path}/data/{f}" for f in folders]) if folders else None

    def current(self, spark: SparkSession, keys: list[str]) -> DataFrame | None:
        """Latest committed row of every key, or None before the first commit."""
        rows = self.committed(spark)
        if rows is None:
            return None
        latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc()))
        return rows.withColumn("_rn", latest).where(F.col("_rn") == 1).drop("_rn", "_batch_id", "_token")

    def batches_since_snapshot(self, spark: SparkSession) -> int:
        """Committed batches newer than the newest snapshot."""
        return sum(f.startswith(BATCH_PREFIX) for f in self._folders(spark))

    def compact(self, spark: SparkSession, keys: list[str]) -> None:
        """Commit the current rows as a snapshot at the newest committed batch id."""
        commits = self._commits(spark)
        if commits is None:
            return
        newest = commits.agg(F.max("batch_id")).first()[0]
        self._write(self.current(spark, keys), int(newest), "snapshot")


class SumLog(UpdateLog):
    """``foreachBatch`` target for partial sums: a key's value is the sum of its rows over all batches."""

    def current(self, spark: SparkSession, keys: list[str]) -> DataFrame | None:
        """Sums of every key over the committed batches, or None before the first commit."""
        rows = self.committed(spark)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*keys, "_batch_id", "_token")]
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


# Compact an update log once this many batches were committed after its newest snapshot.
COMPACT_AFTER = 50


def current_compacted(sink: UpdateLog, spark: SparkSession, keys: list[str], every: int = COMPACT_AFTER) -> DataFrame | None:
    """The sink's current rows, compacting it first when enough batches piled up since its last snapshot."""
    if sink.batches_since_snapshot(spark) >= every:
        sink.compact(spark, keys)
    return sink.current(spark, keys)


def run_available(query_builder, checkpoint: str):
    """Start a streaming writer on all data available now, wait for it, and return the query."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
