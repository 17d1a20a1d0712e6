"""Data quality of landed logs: defects per file, duplicate deliveries, dirty keys, unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlog.functions.dates import log_date_of
from viewlog.functions.keys import normalise_contract
from viewlog.schema import ENVELOPE


def known_codes(taxonomy: DataFrame) -> DataFrame:
    """Distinct app codes listed in any preset of ``taxonomy``."""
    return taxonomy.where(F.col("app_name").isNotNull()).select("app_name").distinct()


def with_known_flag(records: DataFrame, known: list[str] | DataFrame, out: str = "known_app") -> DataFrame:
    """Add boolean ``out``: the app code is listed (exact match); NULL codes are not."""
    if isinstance(known, list):
        return records.withColumn(out, F.coalesce(F.col("app_name").isin(*known), F.lit(False)))
    flags = known.select(F.col("app_name").alias("_code"), F.lit(True).alias(out))
    joined = records.join(flags, records["app_name"] == flags["_code"], "left").drop("_code")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def file_quality(raw: DataFrame, known: list[str] | DataFrame) -> DataFrame:
    """Per file: records and counts of each defect, and whether the name is a valid day.

    ``duplicate_rows`` is rows minus distinct rows within the file.  Rows are
    first grouped by their full content (so exact copies collapse
    map-side), then the per-file counts are rolled up from those groups.
    """
    cols = list(ENVELOPE.fieldNames()) + ["file_path"]
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    flat = groups.select(
        "file_path",
        "_n",
        F.col("_source").isNull().alias("_broken"),
        F.col("_source.Contract").alias("contract"),
        F.col("_source.TotalDuration").alias("duration"),
        F.col("_source.AppName").alias("app_name"),
    )
    flat = with_known_flag(flat, known)
    present = ~F.col("_broken")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0)))

    out = flat.groupBy("file_path").agg(
        F.sum("_n").alias("records"),
        rows_where(F.col("_broken")).alias("broken"),
        rows_where(present & (F.col("contract").isNull() | (F.col("contract") == F.lit("")))).alias("null_contract"),
        rows_where(present & F.col("duration").isNull()).alias("null_duration"),
        rows_where(F.col("duration") <= 0).alias("nonpositive_duration"),
        rows_where(present & ~F.col("known_app")).alias("unmapped_app"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_rows"),
    )
    return out.select(
        "file_path",
        log_date_of(F.col("file_path")).isNotNull().alias("dated"),
        *[F.col(c).cast("bigint").alias(c) for c in (
            "records", "broken", "null_contract", "null_duration", "nonpositive_duration", "unmapped_app", "duplicate_rows"
        )],
    )


def unknown_app_codes(records: DataFrame, known: list[str] | DataFrame) -> DataFrame:
    """App codes (NULL included) of records with a payload that no preset lists, with their volume."""
    flagged = with_known_flag(records.where(F.col("has_source")), known)
    unknown = flagged.where(~F.col("known_app"))
    per_contract = unknown.groupBy("app_name", "contract").agg(
        F.count(F.lit(1)).alias("records"), F.sum("duration").alias("total_duration")
    )
    return per_contract.groupBy("app_name").agg(
        F.sum("records").alias("records"),
        F.count("contract").alias("contracts"),
        F.sum("total_duration").alias("total_duration"),
    )


def contract_key_variants(records: DataFrame) -> DataFrame:
    """Normalised contract keys (trimmed, upper-cased, non-empty) written in two or more raw ways."""
    raw = (
        records.where(F.col("contract").isNotNull())
        .groupBy("contract")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("normalised", normalise_contract(F.col("contract")))
        .where(F.col("normalised") != F.lit(""))
    )
    grouped = raw.groupBy("normalised").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("contract")).alias("raw_values"),
        F.sum("records").alias("records"),
    )
    return grouped.where(F.col("variants") >= 2).select(
        "normalised", "variants", "raw_values", F.col("records").cast("bigint").alias("records")
    )


def duplicate_record_ids(records: DataFrame) -> DataFrame:
    """Record ids delivered more than once: copies, distinct files, distinct payload versions, double-counted duration."""
    version = F.struct("contract", "mac", "duration", "app_name")
    grouped = records.where(F.col("record_id").isNotNull()).groupBy("record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("file_path")).alias("files"),
        F.size(F.collect_set(version)).alias("versions"),
        F.sum("duration").alias("_sum"),
        F.max("duration").alias("_max"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "record_id",
        "copies",
        F.col("files").cast("bigint").alias("files"),
        F.col("versions").cast("bigint").alias("versions"),
        F.coalesce(F.col("_sum") - F.col("_max"), F.lit(0)).cast("bigint").alias("extra_duration"),
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """One record per record id: the latest file date, then the largest duration, then the smallest contract, device, app.

    NULL dates and durations rank lowest, NULL contract, device and app code
    last.  ``copies`` counts the id's rows.  Record ids are nearly unique and
    have no hot value, so one shuffle by id and one sort within each task
    (a window) is the cheapest exact plan; an aggregate with a string-valued
    ``min_by`` would sort every record on both sides of the shuffle.
    """
    keyed = records.where(F.col("record_id").isNotNull())
    order = Window.partitionBy("record_id").orderBy(
        F.col("log_date").desc_nulls_last(),
        F.col("duration").desc_nulls_last(),
        F.col("contract").asc_nulls_last(),
        F.col("mac").asc_nulls_last(),
        F.col("app_name").asc_nulls_last(),
    )
    ranked = keyed.select(
        "record_id",
        "contract",
        "mac",
        "duration",
        "app_name",
        "log_date",
        F.row_number().over(order).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("record_id")).alias("copies"),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")
