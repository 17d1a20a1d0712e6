"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def id_fold(id_column: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of the id's text, modulo ``folds``.  A null id gives null."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all of them if there are fewer), chosen by a hash of ``keys``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.xxhash64(*keys) < (rows << 64) // total - (1 << 63))  # hashes fill the whole range of a long


def with_struct(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """``df`` with the named ``fields`` of ``struct`` as columns; same-named columns of ``df`` are replaced."""
    held = free_name(df, "_result")
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in {f.lower() for f in fields}]
    return df.withColumn(held, struct).select(*kept, *(F.col(f"{held}.{f}").alias(f) for f in fields))
