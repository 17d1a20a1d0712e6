"""Declared schemas and column names.

Logs are never read with schema inference: every reader uses ``ENVELOPE`` so
that a malformed line or a new field cannot change the table's shape.
"""

from pyspark.sql import types as T

# Payload of one log record, as exported by the collectors.
SOURCE = T.StructType(
    [
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
        T.StructField("AppName", T.StringType()),
    ]
)

# Search-index style envelope around the payload; one JSON object per line.
ENVELOPE = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_score", T.LongType()),
        T.StructField("_source", SOURCE),
    ]
)

# Envelope plus the path of the file each record came from.
RAW_RECORDS = T.StructType(list(ENVELOPE.fields) + [T.StructField("file_path", T.StringType())])

# Raw text lines of the push feed, one row per physical line of a daily file.
LOG_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Flat viewing record used by every operator.
RECORDS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("has_source", T.BooleanType()),
    ]
)

# Records stored by day: the record's id and payload, where it came from, and its day.
STAGED_LOG = T.StructType([f for f in RECORDS.fields if f.name not in ("file_name", "has_source")])

# Content categories, in the order used for stored totals.
CATEGORIES = ("tv", "film", "entertainment", "children", "sport")


def duration_column(category: str) -> str:
    """Name of the total viewing time column of ``category``."""
    return f"{category}_duration"


DURATION_COLUMNS = tuple(duration_column(c) for c in CATEGORIES)

# Column order of a period profile.
PERIOD_PROFILE_COLUMNS = (
    "contract",
    "activeness",
    "entertainment_duration",
    "film_duration",
    "sport_duration",
    "children_duration",
    "tv_duration",
    "most_watch",
    "taste",
)

DAILY_PROFILE = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("contract", T.StringType()),
        *[T.StructField(duration_column(c), T.LongType()) for c in CATEGORIES],
        T.StructField("taste", T.StringType()),
        T.StructField("total_activeness", T.LongType()),
    ]
)

# Column order of a daily profile.
DAILY_PROFILE_COLUMNS = tuple(DAILY_PROFILE.fieldNames())

# Column order of the stored period profiles.
PROFILE_STORE_COLUMNS = (
    "contract",
    "period_start",
    "period_end",
    "activeness",
    "tv_duration",
    "film_duration",
    "entertainment_duration",
    "children_duration",
    "sport_duration",
    "most_watch",
    "taste",
    "usage_tier",
    "written_at",
)
