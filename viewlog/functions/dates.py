"""Dates derived from file names.

Records carry no timestamp: a record's day is the day its daily file is named
after, ``yyyyMMdd.json``.  Any other name (``export_notes.json``,
``20240231.json``, a ``.json.tmp``) gives a NULL date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last path segment that names a day: eight digits, then ".json", nothing else.
DAILY_FILE_PATTERN = r"^([0-9]{8})\.json$"
DAILY_FILE_DATE_FORMAT = "yyyyMMdd"


def file_name_of(path: Column) -> Column:
    """Last segment of a ``/``-separated path or URI."""
    return F.substring_index(path, "/", -1)


def log_date_of(path: Column) -> Column:
    """Date named by the file at ``path``, or NULL if the name is not a valid ``yyyyMMdd.json``."""
    stem = F.regexp_extract(file_name_of(path), DAILY_FILE_PATTERN, 1)
    return F.try_to_date(stem, DAILY_FILE_DATE_FORMAT)


def week_start_of(day: Column) -> Column:
    """Monday on or before ``day`` (ISO weeks start on Monday)."""
    return F.trunc(day, "week")
