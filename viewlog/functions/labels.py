"""Profile labels computed from the five category totals.

All builders take a mapping ``category key -> Column`` of totals and a
:class:`~viewlog.taxonomy.Preset`; orders and words come from the preset,
never from column positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlog.schema import CATEGORIES
from viewlog.taxonomy import PERIOD, Preset

# Days of activity from which a contract counts as highly active.
HIGH_ACTIVE_DAYS = 15
HIGH_ACTIVE = "High Active"
LOW_ACTIVE = "Low Active"


def peak_duration(totals: dict[str, Column]) -> Column:
    """Largest of the category totals."""
    return F.greatest(*(totals[c] for c in CATEGORIES))


def most_watched(totals: dict[str, Column], preset: Preset = PERIOD) -> Column:
    """Label of the largest total; a tie goes to the first category of ``preset.tie_order``.

    Totals are expected to be non-NULL (zero-filled).  All-zero totals give the
    first category of the tie order.
    """
    peak = peak_duration(totals)
    expr = None
    for key in preset.tie_order:
        test = totals[key] == peak
        label = F.lit(preset.labels[key])
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr


def taste(totals: dict[str, Column], preset: Preset = PERIOD) -> Column:
    """Words of the categories with a total above zero, joined in the preset's taste order.

    Gives ``preset.taste_empty`` when no total is above zero.  NULL totals count as zero.
    """
    parts = [F.when(totals[k] > 0, F.lit(preset.taste_tokens[k])) for k in preset.taste_order]
    joined = F.concat_ws(preset.taste_separator, *parts)
    if preset.taste_empty == "":
        return joined
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(preset.taste_empty))


def taste_by_presence(present: dict[str, Column], preset: Preset = PERIOD) -> Column:
    """As :func:`taste`, but a category counts when its flag column is true."""
    parts = [F.when(present[k], F.lit(preset.taste_tokens[k])) for k in preset.taste_order]
    joined = F.concat_ws(preset.taste_separator, *parts)
    if preset.taste_empty == "":
        return joined
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(preset.taste_empty))


def activeness(active_days: Column, threshold: int = HIGH_ACTIVE_DAYS) -> Column:
    """``High Active`` from ``threshold`` active days up, otherwise ``Low Active``."""
    return F.when(active_days >= threshold, F.lit(HIGH_ACTIVE)).otherwise(F.lit(LOW_ACTIVE))
