"""Devices: boxes per contract, boxes shared between contracts, households linked by shared boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlog.functions.keys import normalise_contract, normalise_device


def devices_per_contract(records: DataFrame) -> DataFrame:
    """Per non-NULL contract: distinct normalised devices, records, and the device with most rows (ties to the smallest)."""
    per_device = (
        records.where(F.col("contract").isNotNull())
        .select("contract", normalise_device(F.col("mac")).alias("device"))
        .groupBy("contract", "device")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.when(F.col("device").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("device")))
    return per_device.groupBy("contract").agg(
        F.count("device").alias("devices"),
        F.sum("n").alias("records"),
        F.min_by(F.col("device"), rank).alias("top_device"),
    ).select("contract", "devices", F.col("records").cast("bigint").alias("records"), "top_device")


def device_links(records: DataFrame) -> DataFrame:
    """Distinct ``(device, contract)`` links with row counts: normalised device and normalised, non-empty contract."""
    rows = records.where(F.col("mac").isNotNull() & F.col("contract").isNotNull()).select(
        normalise_device(F.col("mac")).alias("device"),
        normalise_contract(F.col("contract")).alias("contract"),
    )
    return rows.where(F.col("contract") != F.lit("")).groupBy("device", "contract").agg(F.count(F.lit(1)).alias("n"))


def shared_devices(records: DataFrame) -> DataFrame:
    """Devices seen under two or more normalised contracts, with the sorted contract list and their rows."""
    links = device_links(records)
    per_device = links.groupBy("device").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.array_sort(F.collect_list("contract")).alias("contract_list"),
        F.sum("n").alias("records"),
    )
    return per_device.where(F.col("contracts") >= 2).select(
        "device", "contracts", "contract_list", F.col("records").cast("bigint").alias("records")
    )
