"""Alerts for contracts that went quiet, raised while log files keep arriving.

Event time is the time at which files land.  A day closes ``CLOSE_AFTER_DAYS``
days after it ends: from then on its set of active contracts is final.  Each
contract has a small state: its open active days and a count of the earlier
ones.  Contracts are watched in ``GROUPS`` groups, each with a timer for the
moment at which the next quiet week of one of its contracts would have closed.
When the timer fires and the week was quiet, one alert is raised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from viewlog.plans.common import PERIOD_END, RECORDS_CTE
from viewlog.sources.state import fresh_state_path
from viewlog.sources.tables import read_table
from viewlog.streaming.jobs import CLOSE_AFTER_DAYS
from viewlog.streaming.sinks import run_available
from viewlog.streaming.sources import record_stream

QUIET_DAYS = 7
# Files whose landing times differ by less than this may be read in any order.
DISORDER = dt.timedelta(hours=1)
# Groups of contracts that share a state and a timer.  A state that is stored already keeps their number.
GROUPS = 4096
STATE = "contracts array<string>, days array<array<int>>, earlier array<long>"
ALERTS = "contract string, last_active int, active_days long"
_DAY_MS = 86_400_000


def _closing_ms(day: int) -> int:
    """When a day (counted from 1970) closes, in milliseconds."""
    return (day + 1 + CLOSE_AFTER_DAYS) * _DAY_MS


def settle(days: list[int], earlier: int, now_ms: int) -> tuple[list[tuple[int, int]], list[int], int]:
    """Alerts ``(last active day, active days so far)`` due by ``now_ms``, the days still open, and the count of settled ones.

    A day is settled once the week after it has closed, whether quiet or not.
    """
    alerts, days = [], sorted(set(days))
    while days and _closing_ms(days[0] + QUIET_DAYS) <= now_ms:
        day, earlier = days.pop(0), earlier + 1
        if not days or days[0] > day + QUIET_DAYS:
            alerts.append((day, earlier))
    return alerts, days, earlier


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    watched = {contract: (days, earlier) for contract, days, earlier in zip(*(state.getOption or ([], [], [])))}
    for batch in batches:
        for contract, day in batch[["contract", "day"]].dropna().drop_duplicates().itertuples(index=False):
            watched.setdefault(contract, ([], 0))[0].append(int(day))
    if not watched:  # only ticks
        return
    now, raised = state.getCurrentWatermarkMs(), []
    for contract, (days, earlier) in watched.items():
        if days:
            alerts, days, earlier = settle(days, earlier, now)
            watched[contract] = days, earlier
            raised += [(contract, day, count) for day, count in alerts]
    state.update((list(watched), [days for days, _ in watched.values()], [earlier for _, earlier in watched.values()]))
    waiting = [days[0] for days, _ in watched.values() if days]
    if waiting:
        state.setTimeoutTimestamp(_closing_ms(min(waiting) + QUIET_DAYS))
    if raised:
        yield pd.DataFrame(raised, columns=["contract", "last_active", "active_days"])


def _tick(spark: SparkSession, folder: str, moment: dt.datetime) -> None:
    """Tell the stream that all files which landed before ``moment`` are there."""
    tick = spark.createDataFrame([(moment.timestamp(),)], "seconds double").select(F.timestamp_seconds("seconds").alias("landed_at"))
    tick.coalesce(1).write.mode("append").parquet(folder)


def watch_contracts(records: DataFrame, landed: DataFrame, state: str, complete_through: dt.date | None = None) -> DataFrame:
    """Run the alerts over a stream of flat records; return all alerts raised so far.

    ``landed`` gives each file's landing time.  Files have to be read in the
    order in which they landed, or all in one batch, as a first run does.
    ``complete_through`` says that no file of a day up to that one is missing:
    those days close even if no later file has arrived.
    """
    spark = records.sparkSession
    ticks = f"{state}/ticks"
    try:
        spark.read.parquet(ticks)
    except AnalysisException:
        _tick(spark, ticks, dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc))
    activity = records.where("contract is not null and log_date is not null").join(landed.select("file_path", "landed_at"), "file_path")
    activity = activity.select("contract", F.unix_date("log_date").alias("day"), "landed_at")
    clock = spark.readStream.schema("landed_at timestamp").parquet(ticks)
    timed = activity.unionByName(clock, allowMissingColumns=True).withWatermark("landed_at", f"{int(DISORDER.total_seconds())} seconds")
    in_time = timed.where(F.col("day").isNull() | (F.unix_millis("landed_at") < (F.col("day") + 1 + CLOSE_AFTER_DAYS).cast("long") * _DAY_MS))
    group = F.when(F.col("contract").isNotNull(), F.pmod(F.xxhash64("contract"), F.lit(GROUPS)))
    alerts = in_time.withColumn("group", group).groupBy("group").applyInPandasWithState(_watch, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def run() -> None:
        run_available(alerts.writeStream.outputMode("append").format("parquet").option("path", f"{state}/alerts"), f"{state}/checkpoint")

    run()
    if complete_through is not None:
        closed = dt.datetime.combine(complete_through, dt.time(), dt.timezone.utc) + dt.timedelta(days=1 + CLOSE_AFTER_DAYS)
        _tick(spark, ticks, closed + DISORDER + dt.timedelta(seconds=1))  # timers fire after their time, not at it
        run()
    raised = spark.read.schema(ALERTS).parquet(f"{state}/alerts")
    last_active = F.date_from_unix_date("last_active")
    return raised.select("contract", last_active.alias("last_active"), F.date_add(last_active, QUIET_DAYS).alias("quiet_until"), "active_days")


def quiet_contract_alerts(spark: SparkSession, root: str, state: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert per contract and active day that is followed by seven days without viewing, up to the end of March's log.

    Files that landed after their day had closed do not count.  Running it
    again with the same ``state`` goes on where the last run stopped.
    """
    state = (state or fresh_state_path(spark, "quiet_contract_alerts")).rstrip("/")
    last_day = PERIOD_END - dt.timedelta(days=1)
    raised = watch_contracts(record_stream(spark, root, max_files), read_table(spark, root, "landed_files"), state, last_day)
    return raised.where(F.col("quiet_until") <= F.lit(last_day))


QUIET_CONTRACT_ALERTS_SQL = "WITH " + RECORDS_CTE + """,
active AS (
  SELECT DISTINCT r.contract, r.log_date FROM records r JOIN landed_files l USING (file_path)
  WHERE r.contract IS NOT NULL AND l.landed_at < (r.log_date + INTERVAL 4 DAY)::TIMESTAMP AT TIME ZONE 'UTC'
),
gaps AS (
  SELECT contract, log_date AS last_active, (log_date + INTERVAL 7 DAY)::DATE AS quiet_until,
    lead(log_date) OVER w AS next_active, row_number() OVER w AS active_days
  FROM active WINDOW w AS (PARTITION BY contract ORDER BY log_date)
)
SELECT contract, last_active, quiet_until, active_days FROM gaps
WHERE quiet_until <= DATE '2024-03-30' AND (next_active IS NULL OR next_active > quiet_until)"""
