"""Reports over the viewing log: reach, activity, devices, data quality and landing.

Each job reads the tables of a data folder and returns a DataFrame; the
``*_SQL`` constants state the same results in SQL for cross-checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.functions.dates import log_date_of
from viewlog.functions.labels import activeness, taste
from viewlog.operators import activity, approx, devices, quality
from viewlog.operators.segments import total_duration
from viewlog.operators.usage import distinct_apps as distinct_app_counts
from viewlog.operators.usage import period_usage
from viewlog.plans.common import (
    PERIOD_END,
    PERIOD_START,
    RECORDS_CTE,
    load_days,
    load_preset,
    load_records,
    preset_cte,
    sql_normalised,
)
from viewlog.schema import CATEGORIES
from viewlog.sources.json_logs import check_range
from viewlog.sources.tables import read_table
from viewlog.taxonomy import categorize

# Last day of the reporting period (the period is [PERIOD_START, PERIOD_END)).
PERIOD_LAST = PERIOD_END - dt.timedelta(days=1)

# ---------------------------------------------------------------- scans


def scan_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """Flat viewing records of the whole log, dated by file name; nothing filtered."""
    return load_records(spark, root).select(
        "record_id", "contract", "mac", "duration", "app_name", "file_name", "log_date"
    )


SCAN_LOG_FOLDER_SQL = "WITH " + RECORDS_CTE + """
SELECT record_id, contract, mac, duration, app_name, file_name, log_date FROM records"""


def scan_date_range(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2024, 3, 10),
    end: dt.date = dt.date(2024, 3, 20),
    end_inclusive: bool = False,
) -> DataFrame:
    """Records of the files dated in ``[start, end)`` (``end`` included when ``end_inclusive``).

    ``start`` after ``end`` raises ``ValueError``.  Undated files are left
    out.  For landing folders of JSON files,
    :func:`viewlog.sources.json_logs.scan_date_range` prunes whole files.
    """
    return load_days(spark, root, start, end, end_inclusive).select("record_id", "contract", "mac", "duration", "app_name", "log_date")


SCAN_DATE_RANGE_SQL = "WITH " + RECORDS_CTE + """
SELECT record_id, contract, mac, duration, app_name, log_date FROM records
WHERE log_date >= DATE '2024-03-10' AND log_date < DATE '2024-03-20'"""


def missing_days(spark: SparkSession, root: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Days of ``[start, end)`` without any record from a file named after the day.

    Landed files without records (zero-byte files) do not make a day present.
    """
    check_range(start, end)
    return activity.missing_days(load_records(spark, root), start, end)


MISSING_DAYS_SQL = "WITH " + RECORDS_CTE + """
SELECT CAST(d AS DATE) AS missing_date
FROM range(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT log_date FROM records WHERE log_date IS NOT NULL)"""


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Dated files that landed 24 hours or more after their day ended, with whole hours late."""
    files = read_table(spark, root, "landed_files")
    day = log_date_of(F.col("file_name"))
    seconds = F.unix_seconds(F.col("landed_at")) - (F.unix_date(F.col("log_date")) + F.lit(1)) * F.lit(86400)
    dated = files.select("file_path", day.alias("log_date"), "landed_at").where(F.col("log_date").isNotNull())
    late = dated.withColumn("_late", seconds).where(F.col("_late") >= 86400)
    return late.select(
        "file_path", "log_date", "landed_at", F.floor(F.col("_late") / 3600).cast("bigint").alias("hours_late")
    )


LATE_FILES_SQL = r"""
WITH dated AS (
  SELECT file_path, landed_at,
    CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.json')
         THEN CAST(try_strptime(left(file_name, 8), '%Y%m%d') AS DATE) END AS log_date
  FROM landed_files
), late AS (
  SELECT *, epoch(landed_at) - (CAST(epoch(CAST(log_date AS TIMESTAMP)) AS BIGINT) + 86400) AS secs
  FROM dated WHERE log_date IS NOT NULL
)
SELECT file_path, log_date, landed_at, CAST(floor(secs / 3600) AS BIGINT) AS hours_late
FROM late WHERE secs >= 86400"""


def restated_daily_profiles(spark: SparkSession, root: str, sent_hour: int = 6) -> DataFrame:
    """Daily profiles that differ from what was reported, because files landed after the report.

    The report on a day goes out at ``sent_hour`` UTC on the next day and
    covers the files landed by then.  One row per day and contract that the
    report lacked or whose category totals have changed since, with total and
    taste then (NULL if it was lacking) and now.
    """
    preset = load_preset(spark, root, "DAILY")
    landed = read_table(spark, root, "landed_files").groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    sent_at = F.timestamp_seconds((F.unix_date("log_date") + 1) * 86400 + sent_hour * 3600)
    records = load_records(spark, root).where(F.col("log_date").isNotNull()).join(landed, "file_path", "left")
    labelled = categorize(records.withColumn("sent", F.coalesce(F.col("landed_at") <= sent_at, F.lit(False))), preset)

    def total(category: str, rows) -> Column:
        return F.coalesce(F.sum(F.when(rows & (F.col("category") == category), F.col("duration"))), F.lit(0))

    groups = labelled.groupBy("log_date", "contract").agg(
        F.max("sent").alias("reported"),
        F.struct(*[total(c, F.col("sent")).alias(c) for c in CATEGORIES]).alias("then"),
        F.struct(*[total(c, F.lit(True)).alias(c) for c in CATEGORIES]).alias("now"),
    )
    then, now = ({c: F.col(f"{side}.{c}") for c in CATEGORIES} for side in ("then", "now"))
    return groups.where(~F.col("reported") | (F.col("then") != F.col("now"))).select(
        "log_date",
        "contract",
        F.when(F.col("reported"), sum(then.values(), F.lit(0))).cast("bigint").alias("total_sent"),
        sum(now.values(), F.lit(0)).cast("bigint").alias("total_now"),
        F.when(F.col("reported"), taste(then, preset)).alias("taste_sent"),
        taste(now, preset).alias("taste_now"),
    )


def _sql_restated_side(name: str, where: str) -> str:
    sums = ", ".join(f"coalesce(sum(duration) FILTER (WHERE category = '{c}' AND {where}), 0) AS {c}" for c in CATEGORIES)
    words = zip(CATEGORIES, ("TV", "Film", "EntertainMent", "Children", "Sport"))
    tokens = ", ".join(f"CASE WHEN {c} > 0 THEN '{word}' END" for c, word in words)
    return f"""
{name} AS (
  SELECT *, {' + '.join(CATEGORIES)} AS total, coalesce(nullif(concat_ws(' - ', {tokens}), ''), 'Nothing') AS taste
  FROM (SELECT log_date, contract, count(*) FILTER (WHERE {where}) AS n, {sums} FROM arrived GROUP BY log_date, contract)
)"""


RESTATED_DAILY_PROFILES_SQL = (
    "WITH " + RECORDS_CTE + "," + preset_cte("DAILY") + """,
arrived AS (
  SELECT r.*, d.category, EXISTS (
    SELECT 1 FROM landed_files l WHERE l.file_path = r.file_path
      AND l.landed_at <= (CAST(r.log_date AS TIMESTAMP) + INTERVAL 30 HOUR) AT TIME ZONE 'UTC') AS sent
  FROM records r LEFT JOIN daily d USING (app_name) WHERE r.log_date IS NOT NULL
),""" + _sql_restated_side("before", "sent") + "," + _sql_restated_side("after", "TRUE") + f"""
SELECT a.log_date, a.contract, CAST(CASE WHEN b.n > 0 THEN b.total END AS BIGINT) AS total_sent,
  CAST(a.total AS BIGINT) AS total_now, CASE WHEN b.n > 0 THEN b.taste END AS taste_sent, a.taste AS taste_now
FROM after a JOIN before b ON a.log_date = b.log_date AND a.contract IS NOT DISTINCT FROM b.contract
WHERE b.n = 0 OR ({', '.join(f'a.{c}' for c in CATEGORIES)}) <> ({', '.join(f'b.{c}' for c in CATEGORIES)})"""
)


# ---------------------------------------------------------------- reach and usage per day


def daily_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Per log day: distinct active contracts, records and total viewing time."""
    return activity.daily_reach(load_records(spark, root)).select(
        "log_date", "active_contracts", "records", "total_duration"
    )


DAILY_ACTIVE_CONTRACTS_SQL = "WITH " + RECORDS_CTE + """
SELECT log_date, count(DISTINCT contract) AS active_contracts, count(*) AS records,
  CAST(sum(duration) AS BIGINT) AS total_duration
FROM records WHERE log_date IS NOT NULL GROUP BY log_date"""


def rolling_active_contracts(
    spark: SparkSession, root: str, start: dt.date = PERIOD_START, last: dt.date = PERIOD_LAST, days: int = 7
) -> DataFrame:
    """Per day of ``[start, last]``: contracts active that day and on any of the last ``days`` days."""
    return activity.rolling_reach(load_records(spark, root), start, last, days)


ROLLING_ACTIVE_CONTRACTS_SQL = "WITH " + RECORDS_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d))
SELECT day,
  (SELECT count(DISTINCT contract) FROM records r WHERE r.log_date = days.day) AS active_1d,
  (SELECT count(DISTINCT contract) FROM records r WHERE r.log_date BETWEEN days.day - INTERVAL 6 DAY AND days.day) AS active_7d
FROM days"""


def category_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per day and period category (``unmapped`` for the rest): records, distinct contracts, total viewing time."""
    records = load_records(spark, root).where(F.col("log_date").isNotNull())
    labelled = categorize(records, load_preset(spark, root, "PERIOD"))
    labelled = labelled.withColumn("category", F.coalesce(F.col("category"), F.lit("unmapped")))
    return activity.keyed_usage(labelled, ["log_date", "category"]).select(
        "log_date", "category", "records", "contracts", "total_duration"
    )


CATEGORY_DAILY_USAGE_SQL = "WITH " + RECORDS_CTE + "," + preset_cte("PERIOD") + """
SELECT r.log_date, coalesce(p.category, 'unmapped') AS category, count(*) AS records,
  count(DISTINCT r.contract) AS contracts, CAST(sum(r.duration) AS BIGINT) AS total_duration
FROM records r LEFT JOIN period p ON r.app_name = p.app_name
WHERE r.log_date IS NOT NULL GROUP BY 1, 2"""


def app_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per day and app code as stored (NULL its own value): records, distinct contracts, total viewing time."""
    records = load_records(spark, root).where(F.col("has_source") & F.col("log_date").isNotNull())
    return activity.keyed_usage(records, ["log_date", "app_name"]).select(
        "log_date", "app_name", "records", "contracts", "total_duration"
    )


APP_DAILY_USAGE_SQL = "WITH " + RECORDS_CTE + """
SELECT log_date, app_name, count(*) AS records, count(DISTINCT contract) AS contracts,
  CAST(sum(duration) AS BIGINT) AS total_duration
FROM records WHERE has_source AND log_date IS NOT NULL GROUP BY 1, 2"""


def contract_day_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per contract and day: records, distinct apps, distinct devices (as given) and total viewing time.

    Distinct apps and devices of one contract-day are few, so small per-group
    sets (merged map-side) count them in a single aggregation.
    """
    records = load_records(spark, root).where(F.col("contract").isNotNull() & F.col("log_date").isNotNull())
    return records.groupBy("contract", "log_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("app_name")).cast("bigint").alias("apps"),
        F.size(F.collect_set("mac")).cast("bigint").alias("devices"),
        F.sum("duration").alias("total_duration"),
    )


CONTRACT_DAY_ACTIVITY_SQL = "WITH " + RECORDS_CTE + """
SELECT contract, log_date, count(*) AS records, count(DISTINCT app_name) AS apps, count(DISTINCT mac) AS devices,
  CAST(sum(duration) AS BIGINT) AS total_duration
FROM records WHERE contract IS NOT NULL AND log_date IS NOT NULL GROUP BY 1, 2"""


def activity_streaks(spark: SparkSession, root: str, start: dt.date = PERIOD_START, last: dt.date = PERIOD_LAST) -> DataFrame:
    """Per contract active in ``[start, last]``: active days, longest run of consecutive days, its start, last active day."""
    records = load_records(spark, root).where(
        (F.col("log_date") >= F.lit(start)) & (F.col("log_date") <= F.lit(last))
    )
    return activity.streaks(activity.active_pairs(records))


ACTIVITY_STREAKS_SQL = "WITH " + RECORDS_CTE + """,
pairs AS (
  SELECT DISTINCT contract, log_date FROM records
  WHERE contract IS NOT NULL AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-30'
), islands AS (
  SELECT contract, log_date,
    log_date - CAST(row_number() OVER (PARTITION BY contract ORDER BY log_date) AS INTEGER) AS island
  FROM pairs
), runs AS (
  SELECT contract, island, count(*) AS length, min(log_date) AS start, max(log_date) AS stop FROM islands GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY contract ORDER BY length DESC, start) AS rk,
    sum(length) OVER (PARTITION BY contract) AS days, max(stop) OVER (PARTITION BY contract) AS last_active
  FROM runs
)
SELECT contract, CAST(days AS BIGINT) AS active_days, CAST(length AS BIGINT) AS longest_streak,
  start AS streak_start, last_active
FROM ranked WHERE rk = 1"""


def first_seen_retention(spark: SparkSession, root: str, start: dt.date = PERIOD_START, last: dt.date = PERIOD_LAST) -> DataFrame:
    """Cohorts by first active day in ``[start, last]`` and how many are active again ``k`` days later."""
    records = load_records(spark, root).where(
        (F.col("log_date") >= F.lit(start)) & (F.col("log_date") <= F.lit(last))
    )
    return activity.retention(activity.active_pairs(records), last)


FIRST_SEEN_RETENTION_SQL = "WITH " + RECORDS_CTE + """,
pairs AS (
  SELECT DISTINCT contract, log_date FROM records
  WHERE contract IS NOT NULL AND log_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-30'
), cohort AS (
  SELECT contract, min(log_date) AS cohort_date FROM pairs GROUP BY contract
), sizes AS (
  SELECT cohort_date, count(*) AS cohort_size FROM cohort GROUP BY cohort_date
), grid AS (
  SELECT cohort_date, cohort_size, CAST(k AS INTEGER) AS day_offset
  FROM sizes, range(0, 31) t(k) WHERE cohort_date + CAST(k AS INTEGER) <= DATE '2024-03-30'
), act AS (
  SELECT c.cohort_date, CAST(p.log_date - c.cohort_date AS INTEGER) AS day_offset, count(*) AS active
  FROM pairs p JOIN cohort c USING (contract) GROUP BY 1, 2
)
SELECT g.cohort_date, g.day_offset, CAST(g.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(a.active, 0) AS BIGINT) AS active
FROM grid g LEFT JOIN act a USING (cohort_date, day_offset)"""


def active_days_window(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its contract's number of distinct active days (NULL contracts one group)."""
    records = load_records(spark, root)
    days = (
        records.groupBy("contract", "log_date").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("contract").agg(F.count("log_date").alias("active_days"), F.sum("_n").alias("_rows"))
    )
    out = activity.annotate(records, days, ["contract"])
    return out.select("record_id", "contract", "app_name", "duration", "log_date", "active_days")


ACTIVE_DAYS_WINDOW_SQL = "WITH " + RECORDS_CTE + """
SELECT record_id, contract, app_name, duration, log_date,
  count(DISTINCT log_date) OVER (PARTITION BY contract) AS active_days
FROM records"""


def daily_activeness_window(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the number of records of the same contract on the same day (0 for NULL contracts)."""
    records = load_records(spark, root)
    counts = records.groupBy("log_date", "contract").agg(
        F.count("contract").alias("same_day_records"), F.count(F.lit(1)).alias("_rows")
    )
    out = activity.annotate(records, counts, ["log_date", "contract"])
    return out.select("record_id", "contract", "app_name", "duration", "log_date", "same_day_records")


DAILY_ACTIVENESS_WINDOW_SQL = "WITH " + RECORDS_CTE + """
SELECT record_id, contract, app_name, duration, log_date,
  count(contract) OVER (PARTITION BY log_date, contract) AS same_day_records
FROM records"""


def representative_record(spark: SparkSession, root: str) -> DataFrame:
    """One whole record per contract (and so per activeness label): the first by log_date, app_name, mac, duration, NULLs last."""
    records = load_records(spark, root).where(F.col("contract").isNotNull())
    fields = F.struct("log_date", "app_name", "mac", "duration")
    order = F.struct(
        F.col("log_date").isNull(), F.col("log_date"),
        F.col("app_name").isNull(), F.col("app_name"),
        F.col("mac").isNull(), F.col("mac"),
        F.col("duration").isNull(), F.col("duration"),
    )
    per_day = records.groupBy("contract", "log_date").agg(F.min_by(F.struct(order.alias("o"), fields.alias("r")), order).alias("_b"))
    per_contract = per_day.groupBy("contract").agg(
        F.min_by(F.col("_b.r"), F.col("_b.o")).alias("_r"), F.count("log_date").alias("active_days")
    )
    return per_contract.select(
        "contract", activeness(F.col("active_days")).alias("activeness"),
        "_r.log_date", "_r.app_name", "_r.mac", "_r.duration",
    )


REPRESENTATIVE_RECORD_SQL = "WITH " + RECORDS_CTE + """,
ranked AS (
  SELECT contract, log_date, app_name, mac, duration,
    row_number() OVER (PARTITION BY contract ORDER BY log_date NULLS LAST, app_name NULLS LAST, mac NULLS LAST,
      duration NULLS LAST) AS rk,
    count(DISTINCT log_date) OVER (PARTITION BY contract) AS days
  FROM records WHERE contract IS NOT NULL
)
SELECT contract, CASE WHEN days >= 15 THEN 'High Active' ELSE 'Low Active' END AS activeness,
  log_date, app_name, mac, duration
FROM ranked WHERE rk = 1"""


# ---------------------------------------------------------------- devices and keys


def devices_per_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per contract: distinct normalised devices, records and the most used device."""
    return devices.devices_per_contract(load_records(spark, root))


DEVICES_PER_CONTRACT_SQL = "WITH " + RECORDS_CTE + """,
d AS (SELECT contract, upper(regexp_replace(mac, '[:-]', '', 'g')) AS device FROM records WHERE contract IS NOT NULL),
per AS (SELECT contract, device, count(*) AS n FROM d GROUP BY 1, 2),
top AS (
  SELECT contract, device, row_number() OVER (PARTITION BY contract ORDER BY n DESC, device) AS rk
  FROM per WHERE device IS NOT NULL
)
SELECT p.contract, count(p.device) AS devices, CAST(sum(p.n) AS BIGINT) AS records,
  (SELECT t.device FROM top t WHERE t.contract = p.contract AND t.rk = 1) AS top_device
FROM per p GROUP BY p.contract"""


def shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices reported under two or more (normalised) contracts."""
    return devices.shared_devices(load_records(spark, root))


SHARED_DEVICES_SQL = "WITH " + RECORDS_CTE + f""",
d AS (
  SELECT upper(regexp_replace(mac, '[:-]', '', 'g')) AS device, {sql_normalised('contract')} AS contract FROM records
  WHERE mac IS NOT NULL AND contract IS NOT NULL AND {sql_normalised('contract')} <> ''
)
SELECT device, count(DISTINCT contract) AS contracts, list_sort(list(DISTINCT contract)) AS contract_list,
  count(*) AS records
FROM d GROUP BY device HAVING count(DISTINCT contract) >= 2"""


def contract_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Contract keys that differ only in case or surrounding spaces."""
    return quality.contract_key_variants(load_records(spark, root))


CONTRACT_KEY_VARIANTS_SQL = "WITH " + RECORDS_CTE + f"""
SELECT {sql_normalised('contract')} AS normalised, count(DISTINCT contract) AS variants,
  list_sort(list(DISTINCT contract)) AS raw_values, count(*) AS records
FROM records WHERE contract IS NOT NULL AND {sql_normalised('contract')} <> ''
GROUP BY 1 HAVING count(DISTINCT contract) >= 2"""


# ---------------------------------------------------------------- duplicates


def duplicate_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Record ids delivered more than once, with copies, files, versions and double-counted duration."""
    return quality.duplicate_record_ids(load_records(spark, root))


DUPLICATE_RECORD_IDS_SQL = "WITH " + RECORDS_CTE + """
SELECT record_id, count(*) AS copies, count(DISTINCT file_path) AS files,
  count(DISTINCT (contract, mac, duration, app_name)) AS versions,
  CAST(coalesce(sum(duration) - max(duration), 0) AS BIGINT) AS extra_duration
FROM records WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) >= 2"""


def dedup_view_records(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once view of the log: one record per record id (latest re-indexed version)."""
    return quality.dedup_records(load_records(spark, root))


DEDUP_VIEW_RECORDS_SQL = "WITH " + RECORDS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY log_date DESC NULLS LAST, duration DESC NULLS LAST,
      contract NULLS LAST, mac NULLS LAST, app_name NULLS LAST) AS rk,
    count(*) OVER (PARTITION BY record_id) AS copies
  FROM records WHERE record_id IS NOT NULL
)
SELECT record_id, contract, mac, duration, app_name, log_date, copies FROM ranked WHERE rk = 1"""


# ---------------------------------------------------------------- app codes and file quality


def distinct_apps(spark: SparkSession, root: str) -> DataFrame:
    """Every app code present (NULL included) among records with a payload, with its record count."""
    return distinct_app_counts(load_records(spark, root))


DISTINCT_APPS_SQL = "WITH " + RECORDS_CTE + """
SELECT app_name, count(*) AS records FROM records WHERE has_source GROUP BY app_name"""


def unknown_app_codes(spark: SparkSession, root: str) -> DataFrame:
    """App codes that no preset maps, with records, distinct contracts and total viewing time."""
    known = quality.known_codes(read_table(spark, root, "app_taxonomy"))
    return quality.unknown_app_codes(load_records(spark, root), known).select(
        "app_name", "records", "contracts", "total_duration"
    )


UNKNOWN_APP_CODES_SQL = "WITH " + RECORDS_CTE + """
SELECT app_name, count(*) AS records, count(DISTINCT contract) AS contracts,
  CAST(sum(duration) AS BIGINT) AS total_duration
FROM records
WHERE has_source AND (app_name IS NULL OR app_name NOT IN (SELECT app_name FROM app_taxonomy))
GROUP BY app_name"""


def record_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: records and counts of each data defect."""
    known = quality.known_codes(read_table(spark, root, "app_taxonomy"))
    return quality.file_quality(read_table(spark, root, "view_records"), known)


RECORD_QUALITY_REPORT_SQL = r"""
WITH d AS (
  SELECT file_path, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM view_records) GROUP BY file_path
)
SELECT v.file_path,
  regexp_full_match(regexp_extract(v.file_path, '[^/]*$'), '[0-9]{8}\.json')
    AND try_strptime(left(regexp_extract(v.file_path, '[^/]*$'), 8), '%Y%m%d') IS NOT NULL AS dated,
  count(*) AS records,
  count(*) FILTER (WHERE _source IS NULL) AS broken,
  count(*) FILTER (WHERE _source IS NOT NULL AND (_source.Contract IS NULL OR _source.Contract = '')) AS null_contract,
  count(*) FILTER (WHERE _source IS NOT NULL AND _source.TotalDuration IS NULL) AS null_duration,
  count(*) FILTER (WHERE _source.TotalDuration <= 0) AS nonpositive_duration,
  count(*) FILTER (WHERE _source IS NOT NULL AND (_source.AppName IS NULL
    OR _source.AppName NOT IN (SELECT app_name FROM app_taxonomy))) AS unmapped_app,
  count(*) - any_value(d.distinct_rows) AS duplicate_rows
FROM view_records v JOIN d USING (file_path)
GROUP BY v.file_path"""


# ---------------------------------------------------------------- approximate reports


def approx_daily_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Per log day: estimated distinct active contracts (HyperLogLog++) and exact records."""
    records = load_records(spark, root).where(F.col("log_date").isNotNull())
    return records.groupBy("log_date").agg(
        approx.approx_distinct("contract").alias("approx_contracts"), F.count(F.lit(1)).alias("records")
    )


def approx_category_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per period category: exact records and estimated distinct contracts and devices."""
    labelled = categorize(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    return labelled.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        approx.approx_distinct("contract").alias("approx_contracts"),
        approx.approx_distinct("mac").alias("approx_devices"),
    )


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per period category: exact number of durations and approximate 50th, 90th and 99th percentiles."""
    labelled = categorize(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    values = labelled.where(F.col("category").isNotNull() & F.col("duration").isNotNull())
    q = values.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), approx.approx_quantiles("duration", [0.5, 0.9, 0.99]).alias("_q")
    )
    return q.select("category", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_heavy_viewers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Contracts holding about ``share`` or more of all records with a contract, from one scan with bounded memory.

    See :func:`viewlog.operators.approx.frequent_values`.
    """
    found = approx.frequent_values(load_records(spark, root), "contract", share)
    return found.select("contract", F.col("rows").alias("est_records"), "share")


def approx_usage_tier(spark: SparkSession, root: str) -> DataFrame:
    """Usage tier of every period-profile contract from approximate quartile cut-offs."""
    usage = period_usage(load_records(spark, root), load_preset(spark, root, "PERIOD"))
    totals = usage.select("contract", total_duration(usage).alias("total_duration"))
    return approx.approx_usage_tier(totals).select("contract", "total_duration", "low_cut", "high_cut", "usage_tier")

