"""Category presets: which app code belongs to which content category, and how
categories are labelled, ranked and joined into a taste string.

Two presets exist.  ``PERIOD`` drives the period profile, ``DAILY`` the daily
profile; they differ on two app codes and on every label, order and separator.
The app-code part can also be loaded from an ``app_taxonomy`` table
(``preset``, ``app_name``, ``category``, ``label``) with :func:`load_mapping`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlog.schema import CATEGORIES

@dataclass(frozen=True)
class Preset:
    """One rule set for labelling and describing category totals."""

    name: str
    # app code -> category key; codes not listed are unmapped
    codes: dict[str, str]
    # category key -> display label
    labels: dict[str, str]
    # category keys in the order that wins a tie for the largest total
    tie_order: tuple[str, ...]
    # category keys in the order they appear in a taste string
    taste_order: tuple[str, ...]
    # category key -> word used in a taste string
    taste_tokens: dict[str, str]
    taste_separator: str
    # taste string when no total is above zero
    taste_empty: str
    # (app_name, category) table used instead of ``codes`` when too large to inline
    code_table: DataFrame | None = field(default=None, compare=False)

    def with_codes(self, codes: dict[str, str] | DataFrame) -> "Preset":
        """The same preset with another app-code mapping (a dict or a table)."""
        if isinstance(codes, DataFrame):
            return replace(self, codes={}, code_table=codes)
        return replace(self, codes=dict(codes), code_table=None)


# App codes of the period preset, by category.
PERIOD_CODES = {
    "CHANNEL": "tv", "KPLUS": "tv", "KPlus": "tv",
    "VOD": "film", "VOD_RES": "film", "FIMS": "film", "FIMS_RES": "film",
    "BHD": "film", "BHD_RES": "film", "DANET": "film",
    "RELAX": "entertainment",
    "CHILD": "children",
    "SPORT": "sport",
}

# App codes of the daily preset: as the period preset, with DSHD and without KPlus.
DAILY_CODES = {
    "CHANNEL": "tv", "KPLUS": "tv", "DSHD": "tv",
    "VOD": "film", "VOD_RES": "film", "FIMS": "film", "FIMS_RES": "film",
    "BHD": "film", "BHD_RES": "film", "DANET": "film",
    "RELAX": "entertainment",
    "CHILD": "children",
    "SPORT": "sport",
}

# Period labels (Vietnamese) of the five categories.
PERIOD_LABELS = {
    "tv": "Truyen Hinh",
    "film": "Phim Truyen",
    "entertainment": "Giai Tri",
    "children": "Thieu Nhi",
    "sport": "The Thao",
}

# Daily labels of the five categories.
DAILY_LABELS = {
    "tv": "Television",
    "film": "Film",
    "entertainment": "Entertainment",
    "children": "Children",
    "sport": "Sport",
}

# Words of the daily taste string; "EntertainMent" is spelled this way on purpose.
DAILY_TASTE_TOKENS = {
    "tv": "TV",
    "film": "Film",
    "entertainment": "EntertainMent",
    "children": "Children",
    "sport": "Sport",
}

# A tie for the largest total goes to the first category of this list.
TIE_ORDER = ("tv", "children", "sport", "film", "entertainment")

PERIOD = Preset(
    name="PERIOD",
    codes=PERIOD_CODES,
    labels=PERIOD_LABELS,
    tie_order=TIE_ORDER,
    taste_order=("entertainment", "film", "sport", "children", "tv"),
    taste_tokens=PERIOD_LABELS,
    taste_separator="-",
    taste_empty="",
)

DAILY = Preset(
    name="DAILY",
    codes=DAILY_CODES,
    labels=DAILY_LABELS,
    tie_order=TIE_ORDER,
    taste_order=("tv", "film", "entertainment", "children", "sport"),
    taste_tokens=DAILY_TASTE_TOKENS,
    taste_separator=" - ",
    taste_empty="Nothing",
)

PRESETS = {"PERIOD": PERIOD, "DAILY": DAILY}


def load_mapping(taxonomy: DataFrame, preset: str) -> DataFrame:
    """``(app_name, category)`` of one preset of an ``app_taxonomy`` table, one row per code."""
    return (
        taxonomy.where(F.col("preset") == F.lit(preset))
        .select("app_name", "category")
        .where(F.col("category").isin(*CATEGORIES))
        .dropDuplicates(["app_name"])
    )


def preset_from_table(taxonomy: DataFrame | None, preset: str) -> Preset:
    """The named preset with its app codes taken from ``taxonomy`` (the built-in codes when None).

    The codes stay a DataFrame: :func:`categorize` joins them, and Spark
    broadcasts the mapping when its size statistics fall under the session's
    broadcast threshold (a fixed configuration table always does), or plans a
    shuffle join otherwise.  Nothing is read back to the driver.
    """
    base = PRESETS[preset]
    if taxonomy is None:
        return base
    return base.with_codes(load_mapping(taxonomy, preset))


def category_of(app_name: Column, preset: Preset) -> Column:
    """Category key of an app code under ``preset``; NULL when unmapped.

    Matching is exact: case, spaces and Unicode count.
    """
    expr = None
    for category in CATEGORIES:
        codes = sorted(c for c, k in preset.codes.items() if k == category)
        if not codes:
            continue
        test = app_name.isin(*codes)
        expr = F.when(test, F.lit(category)) if expr is None else expr.when(test, F.lit(category))
    return expr if expr is not None else F.lit(None).cast("string")


def categorize(records: DataFrame, preset: Preset, out: str = "category") -> DataFrame:
    """Add the category of ``app_name`` under ``preset`` as column ``out``.

    Built-in codes become a ``CASE`` over hashed ``IN`` sets inside the
    scan's code-generated stage.  A preset holding a ``code_table`` is
    left-joined on the code; Spark picks a broadcast or a shuffle join from
    the table's size statistics.
    """
    if preset.code_table is None:
        return records.withColumn(out, category_of(F.col("app_name"), preset))
    mapping = preset.code_table.select(F.col("app_name").alias("_code"), F.col("category").alias(out))
    return records.join(mapping, records["app_name"] == mapping["_code"], "left").drop("_code")


def label_of(category: Column, labels: dict[str, str]) -> Column:
    """Display label of a category key column."""
    expr = None
    for key in CATEGORIES:
        test = category == F.lit(key)
        expr = F.when(test, F.lit(labels[key])) if expr is None else expr.when(test, F.lit(labels[key]))
    return expr
