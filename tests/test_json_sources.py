"""Landing folders of daily JSON files: golden profiles worked out by hand, and the file cases.

All contracts, devices and records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest

# contract, days of January 2024, app code, duration (None is JSON null)
GOLDEN_INPUT = [
    ("HIGH15", range(1, 16), "CHANNEL", 10),
    ("LOW14", range(1, 15), "VOD", 10),
    ("LOW14", [1], "VOD", 10),
    ("MIXED", range(1, 15), "APP", 10),
    ("MIXED", [15], "SPORT", 5),
    ("TIEALL", [1], "KPLUS", 7),
    ("TIEALL", [1], "CHILD", 7),
    ("TIEALL", [1], "SPORT", 7),
    ("TIEALL", [1], "FIMS", 7),
    ("TIEALL", [1], "RELAX", 7),
    ("TIECS", [1], "CHILD", 7),
    ("TIECS", [1], "SPORT", 7),
    ("TIESF", [1], "SPORT", 7),
    ("TIESF", [1], "BHD", 7),
    ("TIEFE", [1], "DANET", 7),
    ("TIEFE", [1], "RELAX", 7),
    ("FUN", [1], "RELAX", 8),
    ("FUN", [1], "BHD_RES", 3),
    ("ZERO", [1], "RELAX", 0),
    ("NODUR", [1], "FIMS_RES", None),
    ("NEG", [1], "CHANNEL", -5),
    ("PYONLY", [1], "KPlus", 9),
    ("JVONLY", [1], "DSHD", 9),
    ("NOAPP", [1], None, 9),
    (None, [1], "VOD_RES", 9),
]

# contract, activeness, entertainment, film, sport, children, tv, most_watch, taste
GOLDEN_PERIOD = {
    ("HIGH15", "High Active", 0, 0, 0, 0, 150, "Truyen Hinh", "Truyen Hinh"),
    ("LOW14", "Low Active", 0, 150, 0, 0, 0, "Phim Truyen", "Phim Truyen"),
    ("MIXED", "High Active", 0, 0, 5, 0, 0, "The Thao", "The Thao"),
    ("TIEALL", "Low Active", 7, 7, 7, 7, 7, "Truyen Hinh", "Giai Tri-Phim Truyen-The Thao-Thieu Nhi-Truyen Hinh"),
    ("TIECS", "Low Active", 0, 0, 7, 7, 0, "Thieu Nhi", "The Thao-Thieu Nhi"),
    ("TIESF", "Low Active", 0, 7, 7, 0, 0, "The Thao", "Phim Truyen-The Thao"),
    ("TIEFE", "Low Active", 7, 7, 0, 0, 0, "Phim Truyen", "Giai Tri-Phim Truyen"),
    ("FUN", "Low Active", 8, 3, 0, 0, 0, "Giai Tri", "Giai Tri-Phim Truyen"),
    ("ZERO", "Low Active", 0, 0, 0, 0, 0, "Truyen Hinh", ""),
    ("NODUR", "Low Active", 0, 0, 0, 0, 0, "Truyen Hinh", ""),
    ("NEG", "Low Active", 0, 0, 0, 0, -5, "Thieu Nhi", ""),
    ("PYONLY", "Low Active", 0, 0, 0, 0, 9, "Truyen Hinh", "Truyen Hinh"),
}

# contract, tv, film, entertainment, children, sport, taste, total_activeness (2024-01-01 only)
GOLDEN_DAILY = {
    ("HIGH15", 10, 0, 0, 0, 0, "TV", 1),
    ("LOW14", 0, 20, 0, 0, 0, "Film", 1),
    ("MIXED", 0, 0, 0, 0, 0, "Nothing", 1),
    ("TIEALL", 7, 7, 7, 7, 7, "TV - Film - EntertainMent - Children - Sport", 1),
    ("TIECS", 0, 0, 0, 7, 7, "Children - Sport", 1),
    ("TIESF", 0, 7, 0, 0, 7, "Film - Sport", 1),
    ("TIEFE", 0, 7, 7, 0, 0, "Film - EntertainMent", 1),
    ("FUN", 0, 3, 8, 0, 0, "Film - EntertainMent", 1),
    ("ZERO", 0, 0, 0, 0, 0, "Nothing", 1),
    ("NODUR", 0, 0, 0, 0, 0, "Nothing", 1),
    ("NEG", -5, 0, 0, 0, 0, "Nothing", 1),
    ("PYONLY", 0, 0, 0, 0, 0, "Nothing", 1),
    ("JVONLY", 9, 0, 0, 0, 0, "TV", 1),
    ("NOAPP", 0, 0, 0, 0, 0, "Nothing", 1),
    (None, 0, 9, 0, 0, 0, "Film", 0),
}


def envelope(rid, contract, app, duration, mac="020000000001"):
    return json.dumps(
        {
            "_index": "history",
            "_type": (app or "unknown").lower(),
            "_id": rid,
            "_score": 0,
            "_source": {"Contract": contract, "Mac": mac, "TotalDuration": duration, "AppName": app},
        }
    )


def write_days(folder, lines_by_day):
    os.makedirs(folder, exist_ok=True)
    for name, lines in lines_by_day.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("".join(line + "\n" for line in lines))


@pytest.fixture(scope="module")
def golden_folder(scratch):
    folder = os.path.join(scratch, f"golden-{uuid.uuid4().hex}")
    by_day = {}
    n = 0
    for contract, days, app, duration in GOLDEN_INPUT:
        for d in days:
            n += 1
            by_day.setdefault(f"202401{d:02d}.json", []).append(envelope(f"r{n}", contract, app, duration))
    write_days(folder, by_day)
    return folder


def test_golden_daily_profile_job_writes_partitions(spark, golden_folder, scratch):
    from viewlog.plans.profiles import daily_profile_from_json

    out = os.path.join(scratch, f"daily-{uuid.uuid4().hex}")
    daily_profile_from_json(spark, golden_folder, dt.date(2024, 1, 1), dt.date(2024, 1, 2), output=out)
    stored = spark.read.parquet(out)
    assert {tuple(r) for r in stored.drop("log_date").collect()} == GOLDEN_DAILY
    assert os.path.isdir(os.path.join(out, "log_date=2024-01-01"))


@pytest.fixture(scope="module")
def file_cases(scratch):
    folder = os.path.join(scratch, f"files-{uuid.uuid4().hex}")
    write_days(
        folder,
        {
            "20240101.json": [envelope("a1", "C1", "VOD", 10)],
            "20240102.json": [
                envelope("a2", "C1", "VOD", 20),
                '{"_id":"a3","_source":{"AppName":"SPORT","Region":"R1","Box":{"fw":"1"},"TotalDuration":5,"Contract":"C2","Mac":"M2"}}',
                '{"_id":"a4","_source":{"Contract":"C3","Mac":"M3","TotalDuration":"abc","AppName":"RELAX"}}',
                '{"_id":"a5","_source":{"Contract":"C4"',
                '{"_id":"a6"}',
            ],
            "20240104.json": [envelope("a7", "C1", "VOD", 40)],
            "20240105.json": [envelope("a8", "C1", "VOD", 50)],
            "notes.json": [envelope("a9", "C5", "VOD", 1)],
            "20240231.json": [envelope("a10", "C6", "VOD", 1)],
            "20240106.json": [],
        },
    )
    return folder


def test_streaming_profile_from_landing_json(spark, scratch):
    from viewlog.streaming.jobs import streaming_period_profile_from_json

    folder = os.path.join(scratch, f"stream-json-{uuid.uuid4().hex}")
    state = os.path.join(scratch, f"stream-json-state-{uuid.uuid4().hex}")
    by_day = {}
    n = 0
    for contract, days, app, duration in GOLDEN_INPUT:
        for d in days:
            n += 1
            by_day.setdefault(f"202401{d:02d}.json", []).append(envelope(f"r{n}", contract, app, duration))
    names = sorted(by_day)
    # files land in two waves; the second run resumes from the checkpoint
    write_days(folder, {k: by_day[k] for k in names[:7]})
    streaming_period_profile_from_json(spark, folder, state, max_files=3)
    write_days(folder, {k: by_day[k] for k in names[7:]})
    got = {tuple(r) for r in streaming_period_profile_from_json(spark, folder, state, max_files=3).collect()}
    assert got == GOLDEN_PERIOD
