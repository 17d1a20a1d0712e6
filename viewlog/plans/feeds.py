"""Jobs over the push feed's raw JSON lines, alone or together with the parsed records.

Raw lines are parsed once each with the declared envelope types (see
:mod:`viewlog.sources.lines`).  Accepted records and quarantined lines are
two filters of the same classified table, so together they hold every line
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.operators import profiles as prof
from viewlog.plans.common import load_preset, load_records, sql_period_totals
from viewlog.plans.common import RECORDS_CTE, preset_cte, sql_activeness, sql_most_watch, sql_taste, sql_normalised
from viewlog.sources.lines import accepted_lines, classify_log_lines, parse_log_lines as parse_lines, quarantined_lines
from viewlog.sources.sinks import store_table, write_table
from viewlog.sources.state import fresh_state_path, materialize
from viewlog.sources.tables import read_table

FLAT_COLUMNS = ("record_id", "contract", "mac", "duration", "app_name", "log_date")


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flat, dated records of every raw line that is a JSON object; wrongly typed fields are NULL."""
    return parse_lines(read_table(spark, root, "log_lines"))


# SQL of one parsed raw line: fields taken only when their JSON type is the declared one.
LINES_CTE = r"""
lines_json AS (
  SELECT file_path, line_no, line, CASE WHEN json_valid(line) THEN line END AS j FROM log_lines
),
lines_parsed AS (
  SELECT file_path, line_no, line,
    coalesce(json_type(j) = 'OBJECT', FALSE) AS is_object,
    json_type(j, '$._source') AS source_type,
    json_type(j, '$._source.TotalDuration') AS duration_type,
    CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END AS record_id,
    CASE WHEN json_type(j, '$._source.Contract') = 'VARCHAR' THEN json_extract_string(j, '$._source.Contract') END AS contract,
    CASE WHEN json_type(j, '$._source.Mac') = 'VARCHAR' THEN json_extract_string(j, '$._source.Mac') END AS mac,
    CASE WHEN json_type(j, '$._source.TotalDuration') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$._source.TotalDuration') AS BIGINT) END AS duration,
    CASE WHEN json_type(j, '$._source.AppName') = 'VARCHAR' THEN json_extract_string(j, '$._source.AppName') END AS app_name,
    CASE WHEN regexp_full_match(regexp_extract(file_path, '[^/]*$'), '[0-9]{8}\.json')
         THEN CAST(try_strptime(left(regexp_extract(file_path, '[^/]*$'), 8), '%Y%m%d') AS DATE) END AS log_date
  FROM lines_json
)"""

PARSE_LOG_LINES_SQL = "WITH " + LINES_CTE + """
SELECT file_path, line_no, record_id, contract, mac, duration, app_name, log_date
FROM lines_parsed WHERE is_object"""


def quarantine_log_lines(spark: SparkSession, root: str, accepted_output: str | None = None, quarantine_output: str | None = None) -> DataFrame:
    """Raw lines that cannot yield a usable record, with the first reason that applies, set aside in a table.

    Reasons in order: ``not_json``, ``no_source``, ``no_contract``,
    ``bad_duration``.  Accepted records and quarantined lines are stored in the
    given places, or in fresh folders below the shared checkpoint folder; every
    line is in one of the two tables.
    """
    classified = materialize(classify_log_lines(read_table(spark, root, "log_lines")), "classified-lines")
    write_table(accepted_lines(classified), accepted_output or fresh_state_path(spark, "accepted_lines"))
    return store_table(quarantined_lines(classified), quarantine_output or fresh_state_path(spark, "quarantined_lines"))


QUARANTINE_LOG_LINES_SQL = "WITH " + LINES_CTE + f""",
reasons AS (
  SELECT file_path, line_no, line,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN source_type IS NULL OR source_type <> 'OBJECT' THEN 'no_source'
         WHEN contract IS NULL OR {sql_normalised('contract')} = '' THEN 'no_contract'
         WHEN duration_type IS NOT NULL AND duration_type NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_duration'
    END AS reason
  FROM lines_parsed
)
SELECT file_path, line_no, reason, line FROM reasons WHERE reason IS NOT NULL"""


def feeds_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as one flat record set: ``feed`` is ``records`` or ``lines``; columns matched by name."""
    records = load_records(spark, root).select(F.lit("records").alias("feed"), "file_path", *FLAT_COLUMNS)
    lines = parse_lines(read_table(spark, root, "log_lines")).select(
        F.lit("lines").alias("feed"), "file_path", *reversed(FLAT_COLUMNS)
    )
    return records.unionByName(lines)


def union_feeds_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed record plus every raw line that is a JSON object, duplicates kept."""
    return feeds_by_name(spark, root)


UNION_FEEDS_BY_NAME_SQL = "WITH " + RECORDS_CTE + "," + LINES_CTE + """
SELECT 'records' AS feed, file_path, record_id, contract, mac, duration, app_name, log_date FROM records
UNION ALL
SELECT 'lines' AS feed, file_path, record_id, contract, mac, duration, app_name, log_date FROM lines_parsed WHERE is_object"""


def period_profile_all_feeds(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Period profile over both landing feeds, parsed records and raw push-feed lines together, stored in ``output``."""
    both = feeds_by_name(spark, root)
    profile = prof.period_profile(both, load_preset(spark, root, "PERIOD"))
    return store_table(profile, output or fresh_state_path(spark, "period_profile_all_feeds"))


PERIOD_PROFILE_ALL_FEEDS_SQL = "WITH " + RECORDS_CTE.replace("records AS", "parsed AS", 1) + "," + LINES_CTE + """,
records AS (
  SELECT contract, duration, app_name, log_date FROM parsed
  UNION ALL
  SELECT contract, duration, app_name, log_date FROM lines_parsed WHERE is_object
),""" + preset_cte("PERIOD") + "," + sql_period_totals() + f"""
SELECT contract, {sql_activeness()} AS activeness,
  ent AS entertainment_duration, film AS film_duration, sport AS sport_duration,
  children AS children_duration, tv AS tv_duration,
  {sql_most_watch()} AS most_watch, {sql_taste()} AS taste
FROM totals"""
