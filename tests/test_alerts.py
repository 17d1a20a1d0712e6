"""Quiet-contract alerts against SQL, and over files that land one after the other, with restarts."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from viewlog.sources.tables import read_table
from viewlog.streaming import alerts


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_alerts_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same(alerts.quiet_contract_alerts(spark, root), root, alerts.QUIET_CONTRACT_ALERTS_SQL) > 0


def test_a_week_is_quiet_only_once_it_has_closed():
    now = alerts._closing_ms(17)
    assert alerts.settle([10, 12, 11], 0, now - 1) == ([], [10, 11, 12], 0)
    assert alerts.settle([10], 4, now) == ([(10, 5)], [], 5)
    assert alerts.settle([10, 17], 0, now) == ([], [17], 1)
    assert alerts.settle([10, 18], 0, now) == ([(10, 1)], [18], 1)


def test_restarts_neither_lose_nor_repeat_alerts(spark, small, tmp_path):
    """The log arrives in four parts in the order of landing; the job stops after each."""
    landed = read_table(spark, small, "landed_files")
    landed.write.parquet(f"{tmp_path}/landed_files.parquet")
    raw = read_table(spark, small, "view_records")
    cuts = [dt.datetime(2024, 1, 1), *[dt.datetime(2024, 3, n) for n in (9, 16, 27)], dt.datetime(2025, 1, 1)]
    seen = 0
    for start, end in zip(cuts, cuts[1:]):
        arrived = landed.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end))).select("file_path")
        raw.join(arrived, "file_path", "left_semi").select(*raw.columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/view_records.parquet")
        found = alerts.watch_contracts(alerts.record_stream(spark, str(tmp_path)), landed, f"{tmp_path}/state")
        assert found.count() >= seen
        seen = found.count()
    assert assert_same(alerts.quiet_contract_alerts(spark, str(tmp_path), f"{tmp_path}/state"), small, alerts.QUIET_CONTRACT_ALERTS_SQL) > 0


def test_contracts_are_watched_together():
    """Two contracts made up for the test share a state, and each gets its own alert."""
    stored = []
    state = SimpleNamespace(getOption=None, getCurrentWatermarkMs=lambda: alerts._closing_ms(17), update=stored.append, setTimeoutTimestamp=stored.append)
    seen = pd.DataFrame({"contract": ["A", "B", "B", "B"], "day": [10, 9, 10, 10]})
    (raised,) = alerts._watch((0,), iter([seen]), state)
    assert raised.values.tolist() == [["A", 10, 1], ["B", 10, 2]]
    assert stored == [(["A", "B"], [[], []], [1, 2])]
