"""``Column`` builders shared by the operators: file dates, profile labels and key clean-up."""

from viewlog.functions.dates import file_name_of, log_date_of, week_start_of
from viewlog.functions.keys import normalise_contract, normalise_device
from viewlog.functions.labels import (
    activeness,
    most_watched,
    peak_duration,
    taste,
    taste_by_presence,
)

__all__ = [
    "activeness",
    "file_name_of",
    "log_date_of",
    "most_watched",
    "normalise_contract",
    "normalise_device",
    "peak_duration",
    "taste",
    "taste_by_presence",
    "week_start_of",
]
