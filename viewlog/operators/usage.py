"""Viewing time per contract and content category.

The core aggregate runs in two levels.  Records are first reduced to one row
per ``(contract, log_date)`` holding the five category sums and record
counts; Spark combines them map-side before the shuffle, so even a contract
holding a third of all rows ships at most one row per day per task.  Contract
totals and the number of active days are then rolled up from that small
table, which replaces a ``count(DISTINCT log_date)`` (an extra expanded
shuffle of every record) with a plain ``count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.schema import CATEGORIES, DURATION_COLUMNS, duration_column
from viewlog.taxonomy import PERIOD, Preset, categorize, label_of


def category_sums(category: Column, duration: Column) -> list[Column]:
    """Five conditional sums of ``duration``, one per category (NULL when nothing to sum)."""
    return [F.sum(F.when(category == F.lit(c), duration)).alias(duration_column(c)) for c in CATEGORIES]


def zero_filled(columns=DURATION_COLUMNS) -> list[Column]:
    """The duration columns with NULL replaced by 0."""
    return [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]


def totals_of(df: DataFrame) -> dict[str, Column]:
    """``category key -> Column`` of the five duration columns of ``df``."""
    return {c: F.col(duration_column(c)) for c in CATEGORIES}


def contract_day_usage(records: DataFrame, preset: Preset = PERIOD, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(*keys, contract, log_date)``: five category sums, mapped and all records.

    NULL contracts and NULL dates form groups of their own; callers filter.
    Sums are NULL when the group has no mapped duration.
    """
    labelled = categorize(records.select(*keys, "contract", "log_date", "duration", "app_name"), preset)
    return labelled.groupBy(*keys, "contract", "log_date").agg(
        *category_sums(F.col("category"), F.col("duration")),
        F.count("category").alias("mapped_records"),
        F.count(F.lit(1)).alias("records"),
    )


def contract_usage(day_usage: DataFrame) -> DataFrame:
    """Roll :func:`contract_day_usage` up to one row per contract.

    Adds ``active_days`` (distinct non-NULL dates over all records, mapped or
    not), ``mapped_records`` and ``records``.  Durations are zero-filled.
    """
    rolled = day_usage.groupBy("contract").agg(
        *[F.sum(c).alias(c) for c in DURATION_COLUMNS],
        F.count("log_date").alias("active_days"),
        F.sum("mapped_records").alias("mapped_records"),
        F.sum("records").alias("records"),
    )
    return rolled.select("contract", *zero_filled(), "active_days", "mapped_records", "records")


def period_usage(records: DataFrame, preset: Preset = PERIOD) -> DataFrame:
    """Per non-NULL contract with at least one mapped record: zero-filled totals and active days."""
    day_usage = contract_day_usage(records.where(F.col("contract").isNotNull()), preset)
    return contract_usage(day_usage).where(F.col("mapped_records") > 0)


def usage_matrix(records: DataFrame, preset: Preset = PERIOD) -> DataFrame:
    """Wide table: one row per non-NULL contract with a mapped record, five zero-filled totals.

    Only mapped records are read, so unmapped ones are dropped before the
    shuffle; all five columns exist even when a category never occurs.
    """
    labelled = categorize(records.where(F.col("contract").isNotNull()), preset).where(
        F.col("category").isNotNull()
    )
    wide = labelled.groupBy("contract").agg(*category_sums(F.col("category"), F.col("duration")))
    return wide.select(
        "contract",
        *zero_filled(("entertainment_duration", "film_duration", "sport_duration", "children_duration", "tv_duration")),
    )


def category_totals(records: DataFrame, preset: Preset = PERIOD) -> DataFrame:
    """Long table: one row per ``(contract, category)`` with a mapped record.

    ``total_duration`` sums durations (NULL when all are NULL); ``records``
    counts rows; ``label`` is the preset's label of the category.
    """
    labelled = categorize(records.where(F.col("contract").isNotNull()), preset).where(
        F.col("category").isNotNull()
    )
    out = labelled.groupBy("contract", "category").agg(
        F.sum("duration").alias("total_duration"),
        F.count(F.lit(1)).alias("records"),
    )
    return out.select(
        "contract",
        "category",
        label_of(F.col("category"), preset.labels).alias("label"),
        "total_duration",
        "records",
    )


def daily_category_totals(records: DataFrame, preset: Preset) -> DataFrame:
    """One row per ``(log_date, contract)`` with five zero-filled sums under ``preset``.

    Unmapped records still form groups and add nothing; a NULL contract is a
    group of its own.
    """
    labelled = categorize(records.select("log_date", "contract", "duration", "app_name"), preset)
    wide = labelled.groupBy("log_date", "contract").agg(*category_sums(F.col("category"), F.col("duration")))
    return wide.select("log_date", "contract", *zero_filled())


def distinct_apps(records: DataFrame) -> DataFrame:
    """Every app code present among records with a payload, NULL included, with its row count."""
    return (
        records.where(F.col("has_source"))
        .groupBy("app_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def pivot_categories(long: DataFrame, fill: bool = True) -> DataFrame:
    """Long ``(contract, category, total_duration)`` to one column per category.

    The category values come from the schema, so no extra pass discovers them
    and all five columns always exist.  A category the contract never watched
    is 0 with ``fill`` and NULL without.
    """
    wide = long.groupBy("contract").pivot("category", list(CATEGORIES)).agg(F.sum("total_duration"))
    cols = [F.coalesce(F.col(c), F.lit(0)) if fill else F.col(c) for c in CATEGORIES]
    return wide.select("contract", *[c.cast("bigint").alias(duration_column(k)) for c, k in zip(cols, CATEGORIES)])
