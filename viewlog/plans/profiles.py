"""Profile jobs over the ``view_records`` and ``app_taxonomy`` tables.

The period profile is the flagship: one row per subscriber contract with five
category totals, favourite category, taste and activeness.  The other jobs
here are views of the same aggregate (wide and long totals, summary,
segments, tiers, shares, rankings) and the daily and weekly profiles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.functions.dates import week_start_of
from viewlog.functions.labels import activeness as prof_activeness
from viewlog.functions.labels import most_watched, taste as prof_taste
from viewlog.functions.labels import taste_by_presence as presence_taste
from viewlog.functions.sql import register_daily_taste
from viewlog.operators import profiles as prof
from viewlog.operators import segments as seg
from viewlog.operators import usage
from viewlog.plans.common import (
    PERIOD_END,
    PERIOD_START,
    RECORDS_CTE,
    load_days,
    load_preset,
    load_records,
    preset_cte,
    sql_most_watch,
    sql_period_profile,
)
from viewlog.schema import CATEGORIES, DURATION_COLUMNS, duration_column
from viewlog.sources.json_logs import in_range
from viewlog.sources.records import in_period
from viewlog.sources.sinks import store_table, write_table
from viewlog.sources.state import fresh_state_path
from viewlog.taxonomy import categorize

# ---------------------------------------------------------------- period profile


def current_profile(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Period profile of every contract over all landed records, or over the file dates ``[start, end)``, not stored."""
    return prof.period_profile(in_period(load_records(spark, root), start, end), load_preset(spark, root, "PERIOD"))


def period_profile(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Period profile of every contract over all landed records, or over the file dates ``[start, end)``.

    The profile is stored as Parquet in ``output``, a fresh folder below the
    shared checkpoint folder when not given, and returned from there.  For
    landing folders of raw JSON files use :func:`period_profile_from_json`.
    """
    return store_table(current_profile(spark, root, start, end), output or fresh_state_path(spark, "period_profile"))


def period_profile_from_json(spark: SparkSession, log_folder: str, output: str | None = None, taxonomy: DataFrame | None = None) -> DataFrame:
    """Period profile of a landing folder of daily JSON files, read with the declared envelope schema."""
    from viewlog.sources.json_logs import scan_log_folder
    from viewlog.taxonomy import preset_from_table

    profile = prof.period_profile(scan_log_folder(spark, log_folder), preset_from_table(taxonomy, "PERIOD"))
    if output is not None:
        write_table(profile, output)
    return profile


PERIOD_PROFILE_SQL = sql_period_profile() + """
SELECT contract, activeness, entertainment_duration, film_duration, sport_duration, children_duration,
       tv_duration, most_watch, taste
FROM profile"""


def usage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide table of mapped viewing time per contract and category, zero-filled."""
    return usage.usage_matrix(load_records(spark, root), load_preset(spark, root, "PERIOD"))


USAGE_MATRIX_SQL = sql_period_profile() + """
SELECT contract, entertainment_duration, film_duration, sport_duration, children_duration, tv_duration
FROM profile"""


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Long table of viewing time and records per contract and mapped category."""
    return usage.category_totals(load_records(spark, root), load_preset(spark, root, "PERIOD"))


CATEGORY_TOTALS_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """
SELECT r.contract, p.category,
  CASE p.category WHEN 'tv' THEN 'Truyen Hinh' WHEN 'film' THEN 'Phim Truyen' WHEN 'entertainment' THEN 'Giai Tri'
    WHEN 'children' THEN 'Thieu Nhi' WHEN 'sport' THEN 'The Thao' END AS label,
  CAST(sum(r.duration) AS BIGINT) AS total_duration, count(*) AS records
FROM records r JOIN period p ON r.app_name = p.app_name
WHERE r.contract IS NOT NULL
GROUP BY r.contract, p.category"""


def profile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Contract, favourite category, taste and activeness of the period profile."""
    return prof.profile_summary(current_profile(spark, root))


PROFILE_SUMMARY_SQL = sql_period_profile() + """
SELECT contract, most_watch, taste, activeness FROM profile"""


def preview_profile(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` period-profile rows in contract order (binary string order)."""
    return prof.preview(current_profile(spark, root), ["contract"], n)


PREVIEW_PROFILE_SQL = PERIOD_PROFILE_SQL + """
ORDER BY contract LIMIT 20"""


def taste_by_presence(spark: SparkSession, root: str) -> DataFrame:
    """Taste from the categories a contract watched at all (a non-NULL duration), whatever the amounts."""
    preset = load_preset(spark, root, "PERIOD")
    records = load_records(spark, root).where(F.col("contract").isNotNull())
    labelled = categorize(records, preset).where(F.col("category").isNotNull())
    seen = labelled.groupBy("contract").agg(
        *[F.count(F.when(F.col("category") == F.lit(k), F.col("duration"))).alias(k) for k in CATEGORIES]
    )
    return seen.select("contract", presence_taste({k: F.col(k) > 0 for k in CATEGORIES}, preset).alias("taste"))


TASTE_BY_PRESENCE_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """,
seen AS (
  SELECT r.contract,
    count(CASE WHEN p.category = 'entertainment' THEN r.duration END) AS ent,
    count(CASE WHEN p.category = 'film' THEN r.duration END) AS film,
    count(CASE WHEN p.category = 'sport' THEN r.duration END) AS sport,
    count(CASE WHEN p.category = 'children' THEN r.duration END) AS children,
    count(CASE WHEN p.category = 'tv' THEN r.duration END) AS tv
  FROM records r JOIN period p ON r.app_name = p.app_name
  WHERE r.contract IS NOT NULL GROUP BY r.contract
)
SELECT contract, concat_ws('-', CASE WHEN ent > 0 THEN 'Giai Tri' END, CASE WHEN film > 0 THEN 'Phim Truyen' END,
  CASE WHEN sport > 0 THEN 'The Thao' END, CASE WHEN children > 0 THEN 'Thieu Nhi' END,
  CASE WHEN tv > 0 THEN 'Truyen Hinh' END) AS taste
FROM seen"""


# ---------------------------------------------------------------- segments and tiers


def customer_segment(spark: SparkSession, root: str) -> DataFrame:
    """Segment ``most_watch / taste / activeness`` of every period-profile contract."""
    return seg.customer_segment(current_profile(spark, root))


CUSTOMER_SEGMENT_SQL = sql_period_profile() + """
SELECT contract, most_watch, taste, activeness, most_watch || ' / ' || taste || ' / ' || activeness AS segment
FROM profile"""


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Contracts, share and mean total viewing time per segment of the period profile."""
    return seg.segment_sizes(current_profile(spark, root))


SEGMENT_SIZES_SQL = sql_period_profile() + """
SELECT most_watch, taste, activeness, count(*) AS contracts,
  count(*) / (SELECT count(*) FROM profile) AS share,
  avg(total) AS avg_total_duration
FROM profile GROUP BY most_watch, taste, activeness"""


def segment_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """One row: profile rows and distinct favourites, tastes, activeness bands and segments."""
    return seg.segment_cardinality(current_profile(spark, root))


SEGMENT_CARDINALITY_SQL = sql_period_profile() + """
SELECT count(*) AS contracts, count(DISTINCT most_watch) AS most_watch_values,
  count(DISTINCT taste) AS taste_values, count(DISTINCT activeness) AS activeness_values,
  count(DISTINCT (most_watch, taste, activeness)) AS segment_values
FROM profile"""


def usage_tier(spark: SparkSession, root: str, cutoffs: tuple[int, int] | None = None) -> DataFrame:
    """Usage tier of every period-profile contract from its total viewing time.

    Cut-offs default to the exact lower quartiles of the totals; ``cutoffs``
    ``(low, high)`` replaces them.
    """
    return seg.usage_tier(current_profile(spark, root), cutoffs).select(
        "contract", "total_duration", "usage_tier", "low_cut", "high_cut"
    )


def sql_lower_quantile(table: str, column: str, share: float) -> str:
    """SQL for the smallest ``column`` value of ``table`` whose cumulative share of rows reaches ``share``."""
    return f"(SELECT CAST(quantile_disc({column}, {share}) AS BIGINT) FROM {table})"


USAGE_TIER_SQL = sql_period_profile() + f""",
cuts AS (
  SELECT {sql_lower_quantile('profile', 'total', 0.25)} AS low_cut, {sql_lower_quantile('profile', 'total', 0.75)} AS high_cut
)
SELECT contract, total AS total_duration,
  CASE WHEN total <= low_cut THEN 'Low' WHEN total <= high_cut THEN 'Medium' ELSE 'High' END AS usage_tier,
  low_cut, high_cut
FROM profile, cuts"""


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each contract's viewing time per category; NULL shares when the total is not positive."""
    wide = usage.usage_matrix(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    total = seg.total_duration(wide)
    shares = [
        F.when(F.col("total_duration") > 0, F.col(duration_column(k)) / F.col("total_duration")).alias(f"{k}_share")
        for k in CATEGORIES
    ]
    return wide.withColumn("total_duration", total).select("contract", "total_duration", *shares)


CATEGORY_SHARE_SQL = sql_period_profile() + """
SELECT contract, total AS total_duration,
  CASE WHEN total > 0 THEN tv_duration / total END AS tv_share,
  CASE WHEN total > 0 THEN film_duration / total END AS film_share,
  CASE WHEN total > 0 THEN entertainment_duration / total END AS entertainment_share,
  CASE WHEN total > 0 THEN children_duration / total END AS children_share,
  CASE WHEN total > 0 THEN sport_duration / total END AS sport_share
FROM profile"""


def top_contracts_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` contracts with the largest total per category (ties to the smaller contract).

    ``row_number() <= k`` lets Spark cut every partition to its local top
    ``k`` per category before the shuffle, so only ``k`` rows per category
    and partition move.
    """
    totals = usage.category_totals(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    totals = totals.where(F.col("total_duration").isNotNull())
    order = Window.partitionBy("category").orderBy(F.col("total_duration").desc(), F.col("contract").asc())
    ranked = totals.select("category", F.row_number().over(order).alias("rank"), "contract", "total_duration")
    return ranked.where(F.col("rank") <= k).select(
        "category", F.col("rank").cast("bigint").alias("rank"), "contract", "total_duration"
    )


TOP_CONTRACTS_PER_CATEGORY_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """,
totals AS (
  SELECT p.category, r.contract, CAST(sum(r.duration) AS BIGINT) AS total_duration
  FROM records r JOIN period p ON r.app_name = p.app_name
  WHERE r.contract IS NOT NULL GROUP BY p.category, r.contract HAVING count(r.duration) > 0
),
ranked AS (
  SELECT category, row_number() OVER (PARTITION BY category ORDER BY total_duration DESC, contract ASC) AS rank,
    contract, total_duration FROM totals
)
SELECT category, CAST(rank AS BIGINT) AS rank, contract, total_duration FROM ranked WHERE rank <= 10"""


def weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and ISO week (Monday start): category totals, active days and favourite category."""
    preset = load_preset(spark, root, "PERIOD")
    records = load_records(spark, root).where(F.col("contract").isNotNull() & F.col("log_date").isNotNull())
    days = usage.contract_day_usage(records, preset)
    weeks = days.groupBy("contract", week_start_of(F.col("log_date")).alias("week_start")).agg(
        *[F.sum(c).alias(c) for c in DURATION_COLUMNS],
        F.count("log_date").alias("active_days"),
    )
    filled = weeks.select("contract", "week_start", *usage.zero_filled(), "active_days")
    return filled.select(
        "contract",
        "week_start",
        *DURATION_COLUMNS,
        "active_days",
        most_watched(usage.totals_of(filled), preset).alias("most_watch"),
    )


WEEKLY_PROFILE_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """,
weeks AS (
  SELECT r.contract, CAST(date_trunc('week', r.log_date) AS DATE) AS week_start,
    CAST(coalesce(sum(CASE WHEN p.category = 'tv' THEN r.duration END), 0) AS BIGINT) AS tv,
    CAST(coalesce(sum(CASE WHEN p.category = 'film' THEN r.duration END), 0) AS BIGINT) AS film,
    CAST(coalesce(sum(CASE WHEN p.category = 'entertainment' THEN r.duration END), 0) AS BIGINT) AS ent,
    CAST(coalesce(sum(CASE WHEN p.category = 'children' THEN r.duration END), 0) AS BIGINT) AS children,
    CAST(coalesce(sum(CASE WHEN p.category = 'sport' THEN r.duration END), 0) AS BIGINT) AS sport,
    count(DISTINCT r.log_date) AS active_days
  FROM records r LEFT JOIN period p ON r.app_name = p.app_name
  WHERE r.contract IS NOT NULL AND r.log_date IS NOT NULL
  GROUP BY r.contract, date_trunc('week', r.log_date)
)
SELECT contract, week_start, tv AS tv_duration, film AS film_duration, ent AS entertainment_duration,
  children AS children_duration, sport AS sport_duration, active_days, """ + sql_most_watch() + """ AS most_watch
FROM weeks"""


# ---------------------------------------------------------------- daily profile


def daily_profile(
    spark: SparkSession,
    root: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    end_inclusive: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Daily profile per day and contract of ``[start, end)`` under the DAILY preset.

    ``start`` after ``end`` raises ``ValueError``; ``start == end`` gives an
    empty, typed result.  The table is stored partitioned by ``log_date`` in
    ``output``, a fresh folder below the shared checkpoint folder when not
    given, and returned from there.
    """
    records = load_days(spark, root, start, end, end_inclusive)
    daily = prof.daily_profile(records, load_preset(spark, root, "DAILY"))
    return store_table(daily, output or fresh_state_path(spark, "daily_profile"), partition_by=["log_date"])


def daily_profile_from_json(
    spark: SparkSession,
    log_folder: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    end_inclusive: bool = False,
    output: str | None = None,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Daily profile of ``[start, end)`` read from a landing folder of daily JSON files.

    Only the files named after a day of the range are opened (the range test
    runs on ``_metadata.file_name``).  Same rules and outputs as :func:`daily_profile`.
    """
    from viewlog.sources.json_logs import scan_date_range
    from viewlog.taxonomy import preset_from_table

    records = scan_date_range(spark, log_folder, start, end, end_inclusive)
    daily = prof.daily_profile(records, preset_from_table(taxonomy, "DAILY"))
    if output is not None:
        write_table(daily, output, partition_by=["log_date"])
    return daily


def sql_daily_totals(where: str) -> str:
    """SQL CTEs ending in ``daily``: DAILY totals per (log_date, contract) of records matching ``where``."""
    sums = ",\n    ".join(
        f"CAST(coalesce(sum(CASE WHEN d.category = '{k}' THEN r.duration END), 0) AS BIGINT) AS {k}_duration"
        for k in CATEGORIES
    )
    return "WITH " + RECORDS_CTE + "," + preset_cte("DAILY") + f""",
daily_totals AS (
  SELECT r.log_date, r.contract,
    {sums}
  FROM records r LEFT JOIN daily d ON r.app_name = d.app_name
  WHERE {where}
  GROUP BY r.log_date, r.contract
),
daily_tasted AS (
  SELECT *, coalesce(nullif(concat_ws(' - ',
      CASE WHEN tv_duration > 0 THEN 'TV' END, CASE WHEN film_duration > 0 THEN 'Film' END,
      CASE WHEN entertainment_duration > 0 THEN 'EntertainMent' END,
      CASE WHEN children_duration > 0 THEN 'Children' END, CASE WHEN sport_duration > 0 THEN 'Sport' END), ''),
    'Nothing') AS taste
  FROM daily_totals
)"""


DAILY_PROFILE_SQL = sql_daily_totals("r.log_date >= DATE '2024-03-01' AND r.log_date < DATE '2024-03-31'") + """
SELECT log_date, contract, tv_duration, film_duration, entertainment_duration, children_duration, sport_duration,
  taste, CAST(CASE WHEN contract IS NULL THEN 0 ELSE 1 END AS BIGINT) AS total_activeness
FROM daily_tasted"""


def daily_taste_sql(spark: SparkSession, root: str) -> DataFrame:
    """Daily taste per (log_date, contract) group, computed by the session SQL function ``daily_taste``.

    Groups cover all records, NULL dates and NULL contracts as groups of their own.
    """
    name = register_daily_taste(spark)
    totals = usage.daily_category_totals(load_records(spark, root), load_preset(spark, root, "DAILY"))
    return totals.select(
        "log_date",
        "contract",
        F.call_function(name, *[F.col(duration_column(k)) for k in CATEGORIES]).alias("taste"),
    )


DAILY_TASTE_SQL_SQL = sql_daily_totals("TRUE") + """
SELECT log_date, contract, taste FROM daily_tasted"""


def active_days_in_period(spark: SparkSession, root: str, end: dt.date = PERIOD_END, days: int = 30) -> DataFrame:
    """Distinct active days of each contract within ``[end - days, end)``."""
    start = end - dt.timedelta(days=days)
    records = load_records(spark, root).where(
        F.col("contract").isNotNull() & in_range(F.col("log_date"), start, end)
    )
    return records.groupBy("contract").agg(F.count_distinct("log_date").alias("active_days"))


ACTIVE_DAYS_IN_PERIOD_SQL = "WITH " + RECORDS_CTE + """
SELECT contract, count(DISTINCT log_date) AS active_days FROM records
WHERE contract IS NOT NULL AND log_date >= DATE '2024-03-01' AND log_date < DATE '2024-03-31'
GROUP BY contract"""


# ---------------------------------------------------------------- building blocks as queries


def categorize_records(spark: SparkSession, root: str, preset_name: str = "PERIOD") -> DataFrame:
    """Every record with its category key under a preset (NULL when unmapped)."""
    records = load_records(spark, root)
    labelled = categorize(records, load_preset(spark, root, preset_name))
    return labelled.select("record_id", "contract", "app_name", "duration", "log_date", "category")


def categorize_period(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its category key under the period rules."""
    return categorize_records(spark, root, "PERIOD")


def categorize_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its category key under the daily rules."""
    return categorize_records(spark, root, "DAILY")


def sql_categorize(preset: str) -> str:
    """SQL of every record with its category key under ``preset``."""
    alias = preset.lower()
    return "WITH " + RECORDS_CTE + "," + preset_cte(preset) + f"""
SELECT r.record_id, r.contract, r.app_name, r.duration, r.log_date, p.category
FROM records r LEFT JOIN {alias} p ON r.app_name = p.app_name"""


CATEGORIZE_PERIOD_SQL = sql_categorize("PERIOD")
CATEGORIZE_DAILY_SQL = sql_categorize("DAILY")


def contract_activeness(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL contract: distinct file dates over all its records and the activeness band."""
    records = load_records(spark, root).where(F.col("contract").isNotNull())
    days = records.groupBy("contract", "log_date").agg(F.count(F.lit(1)).alias("_n"))
    per_contract = days.groupBy("contract").agg(F.count("log_date").alias("active_days"))
    return per_contract.select("contract", "active_days", prof_activeness(F.col("active_days")).alias("activeness"))


CONTRACT_ACTIVENESS_SQL = "WITH " + RECORDS_CTE + """
SELECT contract, count(DISTINCT log_date) AS active_days,
  CASE WHEN count(DISTINCT log_date) >= 15 THEN 'High Active' ELSE 'Low Active' END AS activeness
FROM records WHERE contract IS NOT NULL GROUP BY contract"""


def category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Long category totals pivoted to one column per category; a category a contract never watched is NULL.

    The category values come from the schema, so the pivot needs no extra
    pass to discover them and always has five columns.
    """
    long = usage.category_totals(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    return usage.pivot_categories(long, fill=False)


CATEGORY_PIVOT_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """,
long AS (
  SELECT r.contract, p.category, CAST(sum(r.duration) AS BIGINT) AS total
  FROM records r JOIN period p ON r.app_name = p.app_name WHERE r.contract IS NOT NULL GROUP BY 1, 2
)
SELECT contract,
  max(CASE WHEN category = 'tv' THEN total END) AS tv_duration,
  max(CASE WHEN category = 'film' THEN total END) AS film_duration,
  max(CASE WHEN category = 'entertainment' THEN total END) AS entertainment_duration,
  max(CASE WHEN category = 'children' THEN total END) AS children_duration,
  max(CASE WHEN category = 'sport' THEN total END) AS sport_duration
FROM long GROUP BY contract"""


def daily_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per day and contract over all records (NULL dates and contracts as groups): zero-filled totals under the daily rules."""
    return usage.daily_category_totals(load_records(spark, root), load_preset(spark, root, "DAILY"))


DAILY_CATEGORY_TOTALS_SQL = sql_daily_totals("TRUE") + """
SELECT log_date, contract, tv_duration, film_duration, entertainment_duration, children_duration, sport_duration
FROM daily_totals"""


def join_activeness(spark: SparkSession, root: str) -> DataFrame:
    """The period profile built as two branches joined on contract: activeness per contract and the usage matrix.

    The inner join drops NULL contracts and contracts without a mapped record,
    so the result equals :func:`period_profile`; this form shuffles both
    branches on contract and exists to check that equality.
    """
    active = contract_activeness(spark, root).select("contract", "activeness")
    wide = usage.usage_matrix(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    joined = active.join(wide, "contract", "inner")
    totals = usage.totals_of(joined)
    return joined.select(
        "contract",
        "activeness",
        "entertainment_duration",
        "film_duration",
        "sport_duration",
        "children_duration",
        "tv_duration",
        most_watched(totals).alias("most_watch"),
        prof_taste(totals).alias("taste"),
    )


JOIN_ACTIVENESS_SQL = PERIOD_PROFILE_SQL
