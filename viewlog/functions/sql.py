"""Session SQL functions.

``daily_taste(tv, film, entertainment, children, sport)`` is the daily taste
string as a SQL function, so that SQL users and BI tools can call it by name.
It is a SQL-bodied function: Spark inlines its body, so it runs inside
code-generated stages like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from viewlog.taxonomy import DAILY, Preset

DAILY_TASTE_FUNCTION = "daily_taste"


def taste_function_sql(name: str, preset: Preset = DAILY) -> str:
    """``CREATE TEMPORARY FUNCTION`` text for the taste of ``preset``; NULL arguments count as zero."""
    args = ", ".join(f"{k} BIGINT" for k in ("tv", "film", "entertainment", "children", "sport"))
    parts = ", ".join(
        f"CASE WHEN coalesce({k}, 0) > 0 THEN '{preset.taste_tokens[k]}' END" for k in preset.taste_order
    )
    joined = f"concat_ws('{preset.taste_separator}', {parts})"
    body = joined if preset.taste_empty == "" else f"coalesce(nullif({joined}, ''), '{preset.taste_empty}')"
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS STRING RETURN {body}"


def register_daily_taste(spark: SparkSession, name: str = DAILY_TASTE_FUNCTION) -> str:
    """Register the daily taste function in ``spark``'s session and return its name."""
    spark.sql(taste_function_sql(name, DAILY))
    return name
