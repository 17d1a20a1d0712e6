"""Erasing subscribers from every table that names them.

The tables are kept as lists of Parquet files under one location, the store.
An erasure finds the files that hold a cancelled subscriber, rewrites only
those without the matching rows, and then publishes the new file lists of all
tables in one commit.  Readers see either all tables before it or all tables
after it; a stopped run leaves the tables as they were and can be repeated.

Replaced files stay where they are until their owner deletes them:
:func:`replaced_files` lists them.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.functions.keys import normalise_contract
from viewlog.plans.common import sql_normalised
from viewlog.plans.feeds import LINES_CTE
from viewlog.sources.lines import json_contract
from viewlog.sources.state import fresh_state_path, materialize
from viewlog.sources.tables import read_table
from viewlog.sources.versioned import publish, read_latest

# Tables that name subscribers, and the receipt's count of rows removed from each.
RECEIPT_COLUMNS = {"view_records": "records_removed", "log_lines": "lines_removed", "profile_store": "profiles_removed"}


def _contract_of(table: str, rows: DataFrame) -> tuple[Column, Column]:
    """The normalised contract that a row of ``table`` names, and whether the row cannot be checked."""
    if table == "log_lines":
        is_object, contract = json_contract(rows)
        return normalise_contract(contract), ~is_object
    contract = F.col("_source.Contract") if table == "view_records" else F.col("contract")
    return normalise_contract(contract), F.lit(False)


def cancelled_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised keys of the contracts that either month's labels report as cancelled; blank keys are left out."""
    labels = [read_table(spark, root, name).select("contract", "churned") for name in ("churn_labels", "churn_labels_march")]
    keys = reduce(DataFrame.unionByName, labels).where("churned = 1").select(normalise_contract(F.col("contract")).alias("contract"))
    return keys.where(F.col("contract") != "").distinct()


def _files(spark: SparkSession, root: str, store: str) -> dict[str, list[str]]:
    """Files of each table: those of the store's newest commit, or those of the tables in ``root`` before the first one."""
    listed = read_latest(spark, f"{store}/files")
    if listed is None:
        return {name: [unquote(f) for f in read_table(spark, root, name).inputFiles()] for name in RECEIPT_COLUMNS}
    rows = listed.where("replaced_by is null").collect()  # one row per file, as Spark lists for any scan
    return {name: [r["file"] for r in rows if r["table"] == name] for name in RECEIPT_COLUMNS}


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Table ``name`` as the newest erasure in ``store`` left it."""
    return spark.read.parquet(*_files(spark, "", store)[name])


def replaced_files(spark: SparkSession, store: str) -> DataFrame:
    """``(table, file)`` of the files that still hold erased subscribers and are ready to be deleted by their owner."""
    return read_latest(spark, f"{store}/files").where("replaced_by is not null").select("table", "file")


def find_matches(table: str, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``(file, contract, rows)`` to remove; the contract is NULL for lines that cannot be checked.

    Rows are counted per file and contract before the join, so a contract with
    a large share of all rows is no larger than others there.
    """
    contract, unreadable = _contract_of(table, rows)
    named = rows.select(F.col("_metadata.file_path").alias("file"), F.when(~unreadable, contract).alias("contract"), unreadable.alias("unreadable"))
    counts = named.where("unreadable or contract is not null").groupBy("file", "contract", "unreadable").agg(F.count("*").alias("rows"))
    found = counts.where("not unreadable").join(keys, "contract", "left_semi").select("file", "contract", "rows")
    return found.unionByName(counts.where("unreadable").select("file", "contract", "rows"))


def without(table: str, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without those naming one of ``keys`` and those that cannot be checked; all others unchanged."""
    contract, unreadable = _contract_of(table, rows)
    gone = keys.select(F.col("contract").alias("_erased"))
    return rows.where(~unreadable).join(gone, contract == F.col("_erased"), "left_anti")


def erase(spark: SparkSession, root: str, keys: DataFrame, store: str) -> DataFrame:
    """Remove ``keys`` (normalised, distinct) from all tables; one receipt row per key, also kept in the store.

    The first run starts from the tables in ``root``, later ones from what the
    store's newest commit holds.  Fails without a commit if a rewritten file
    still has a matching row.
    """
    keys = materialize(keys, "erased-keys")  # read by every table; Spark knows its size when it plans the joins
    files, entries, receipts = _files(spark, root, store), [], []
    for table, paths in files.items():
        matches = materialize(find_matches(table, spark.read.parquet(*paths), keys), f"matches-{table}")
        hit = {unquote(r["file"]) for r in matches.select("file").distinct().collect()}
        hit = [p for p in paths if _same_file(p) in {_same_file(h) for h in hit}]
        kept = [(table, p, None) for p in paths if p not in hit]
        if hit:
            part = fresh_state_path(spark, f"erased/{table}")
            without(table, spark.read.parquet(*hit), keys).write.parquet(part)
            rewritten = spark.read.parquet(part)
            if not find_matches(table, rewritten, keys).isEmpty():
                raise RuntimeError(f"{table} still holds erased contracts after the rewrite; nothing was published.")
            kept += [(table, unquote(p), None) for p in rewritten.inputFiles()] + [(table, p, part) for p in hit]
        entries += kept
        receipts.append(matches.where("contract is not null").select("contract", F.lit(table).alias("table"), "rows"))
    publish(spark.createDataFrame(entries, "table string, file string, replaced_by string"), f"{store}/files")
    removed = reduce(DataFrame.unionByName, receipts).groupBy("contract").agg(
        *[F.sum(F.when(F.col("table") == table, F.col("rows"))).alias(column) for table, column in RECEIPT_COLUMNS.items()]
    )
    receipt = keys.join(removed, "contract", "left").na.fill(0)
    publish(receipt, f"{store}/receipts")
    return read_latest(spark, f"{store}/receipts")


def _same_file(path: str) -> str:
    """``path`` without the slashes in which listings of the same file differ (``file:/a``, ``file:///a``)."""
    scheme, _, rest = path.partition(":")
    return f"{scheme}:{rest.lstrip('/')}"


def forget_contracts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Erase all cancelled contracts from the log, the raw lines and the profile store.

    Keys match whatever their case and surrounding white space.  Lines that
    are not one JSON object cannot be checked and go too, counted for no
    contract.  Returns one row per cancelled contract with the rows removed
    for it.  With the same ``store``, a second run goes on from what the first
    one left.
    """
    return erase(spark, root, cancelled_contracts(spark, root), store or fresh_state_path(spark, "forget_contracts"))


FORGET_CONTRACTS_SQL = "WITH " + LINES_CTE + f""",
cancelled AS (
  SELECT DISTINCT {sql_normalised('contract')} AS contract
  FROM (SELECT contract, churned FROM churn_labels UNION ALL SELECT contract, churned FROM churn_labels_march)
  WHERE churned = 1
),
found AS (
  SELECT {sql_normalised('_source.Contract')} AS contract, 'r' AS kind FROM view_records
  UNION ALL SELECT {sql_normalised('contract')}, 'l' FROM lines_parsed WHERE is_object
  UNION ALL SELECT {sql_normalised('contract')}, 'p' FROM profile_store
)
SELECT c.contract,
  count(*) FILTER (WHERE f.kind = 'r') AS records_removed,
  count(*) FILTER (WHERE f.kind = 'l') AS lines_removed,
  count(*) FILTER (WHERE f.kind = 'p') AS profiles_removed
FROM cancelled c LEFT JOIN found f USING (contract)
WHERE c.contract <> ''
GROUP BY c.contract"""
