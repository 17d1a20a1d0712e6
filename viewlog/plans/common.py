"""Shared loading for jobs: flat records and presets from a data folder, plus SQL fragments."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.sources.json_logs import in_range, range_end
from viewlog.sources.records import flatten_records
from viewlog.sources.tables import read_table
from viewlog.taxonomy import Preset, preset_from_table

# The reporting period of the shipped jobs: March 2024, end excluded.
PERIOD_START = dt.date(2024, 3, 1)
PERIOD_END = dt.date(2024, 3, 31)
# Period end of the stored February profiles compared against March.
PREVIOUS_PERIOD_END = dt.date(2024, 2, 29)
# Longest range of days whose file names are listed in a scan's filter.
LISTED_DAYS = 62


def load_records(spark: SparkSession, root: str) -> DataFrame:
    """Flat, dated viewing records of the ``view_records`` table of ``root``."""
    return flatten_records(read_table(spark, root, "view_records"))


def load_days(spark: SparkSession, root: str, start: dt.date, end: dt.date, end_inclusive: bool = False) -> DataFrame:
    """Flat viewing records of the files dated in ``[start, end)`` (``end`` included when ``end_inclusive``).

    For ranges up to ``LISTED_DAYS``, the names of the daily files are also
    tested in the scan, where Parquet skips row groups without any of them.
    """
    wanted = in_range(F.col("log_date"), start, end, end_inclusive)
    days = (range_end(end, end_inclusive) - start).days
    raw = read_table(spark, root, "view_records")
    if 0 < days <= LISTED_DAYS:
        names = [f"{start + dt.timedelta(days=n):%Y%m%d}.json" for n in range(days)]
        raw = raw.where(reduce(or_, [F.col("file_path").endswith(name) for name in names]))
    return flatten_records(raw).where(wanted)


def load_preset(spark: SparkSession, root: str, name: str = "PERIOD") -> Preset:
    """Preset ``name`` with its app codes from the ``app_taxonomy`` table of ``root``."""
    return preset_from_table(read_table(spark, root, "app_taxonomy"), name)


# SQL fragments for the cross-check statements: flat records, presets, labels.
RECORDS_CTE = r"""
records AS (
  SELECT _id AS record_id,
         _source.Contract AS contract,
         _source.Mac AS mac,
         _source.TotalDuration AS duration,
         _source.AppName AS app_name,
         file_path,
         regexp_extract(file_path, '[^/]*$') AS file_name,
         CASE WHEN regexp_full_match(regexp_extract(file_path, '[^/]*$'), '[0-9]{8}\.json')
              THEN CAST(try_strptime(left(regexp_extract(file_path, '[^/]*$'), 8), '%Y%m%d') AS DATE)
         END AS log_date,
         _source IS NOT NULL AS has_source
  FROM view_records
)"""


# SQL (RE2) for a contract key with surrounding Unicode white space removed, upper-cased.
SQL_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def sql_normalised(col: str) -> str:
    """SQL for the normalised form of contract column ``col``."""
    return f"upper(regexp_replace({col}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g'))"


def preset_cte(name: str, alias: str | None = None) -> str:
    """``<alias> AS (app_name, category)`` of one preset of ``app_taxonomy``."""
    return f"""
{alias or name.lower()} AS (
  SELECT DISTINCT app_name, category FROM app_taxonomy WHERE preset = '{name}'
)"""


def sql_most_watch(tv: str = "tv", film: str = "film", ent: str = "ent", children: str = "children", sport: str = "sport") -> str:
    """SQL for the period label of the largest of five totals, ties to tv, children, sport, film, entertainment."""
    peak = f"greatest({tv}, {film}, {ent}, {children}, {sport})"
    return (
        f"CASE WHEN {tv} = {peak} THEN 'Truyen Hinh' WHEN {children} = {peak} THEN 'Thieu Nhi' "
        f"WHEN {sport} = {peak} THEN 'The Thao' WHEN {film} = {peak} THEN 'Phim Truyen' ELSE 'Giai Tri' END"
    )


def sql_taste(tv: str = "tv", film: str = "film", ent: str = "ent", children: str = "children", sport: str = "sport") -> str:
    """SQL for the period taste string of five totals."""
    return (
        f"concat_ws('-', CASE WHEN {ent} > 0 THEN 'Giai Tri' END, CASE WHEN {film} > 0 THEN 'Phim Truyen' END, "
        f"CASE WHEN {sport} > 0 THEN 'The Thao' END, CASE WHEN {children} > 0 THEN 'Thieu Nhi' END, "
        f"CASE WHEN {tv} > 0 THEN 'Truyen Hinh' END)"
    )


def sql_activeness(days: str = "days") -> str:
    """SQL for the activeness band of a day count."""
    return f"CASE WHEN {days} >= 15 THEN 'High Active' ELSE 'Low Active' END"


def sql_period_totals(where: str = "TRUE") -> str:
    """SQL CTEs ``labelled`` and ``totals``: period totals per non-NULL contract with a mapped record."""
    sums = ",\n    ".join(
        f"CAST(coalesce(sum(CASE WHEN category = '{k}' THEN duration END), 0) AS BIGINT) AS {a}"
        for k, a in (("tv", "tv"), ("film", "film"), ("entertainment", "ent"), ("children", "children"), ("sport", "sport"))
    )
    return f"""
labelled AS (
  SELECT r.*, p.category FROM records r LEFT JOIN period p ON r.app_name = p.app_name
  WHERE r.contract IS NOT NULL AND ({where})
),
totals AS (
  SELECT contract,
    {sums},
    count(DISTINCT log_date) AS days,
    count(category) AS mapped
  FROM labelled GROUP BY contract
  HAVING count(category) > 0
)"""


def sql_period_profile(where: str = "TRUE") -> str:
    """SQL CTEs ending in ``profile``: the period profile over records matching ``where``."""
    return (
        "WITH "
        + RECORDS_CTE
        + ","
        + preset_cte("PERIOD")
        + ","
        + sql_period_totals(where)
        + f""",
profile AS (
  SELECT contract, {sql_activeness()} AS activeness,
    ent AS entertainment_duration, film AS film_duration, sport AS sport_duration,
    children AS children_duration, tv AS tv_duration,
    {sql_most_watch()} AS most_watch,
    {sql_taste()} AS taste,
    tv + film + ent + children + sport AS total
  FROM totals
)"""
    )
