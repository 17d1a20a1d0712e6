"""Raw-line jobs against their SQL statements, plus hand-made lines with every defect."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from viewlog.plans import feeds as FE
from viewlog.sources.lines import classify_log_lines

CASES = [
    (FE.parse_log_lines, FE.PARSE_LOG_LINES_SQL),
    (FE.quarantine_log_lines, FE.QUARANTINE_LOG_LINES_SQL),
    (FE.union_feeds_by_name, FE.UNION_FEEDS_BY_NAME_SQL),
    (FE.period_profile_all_feeds, FE.PERIOD_PROFILE_ALL_FEEDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


# Made-up lines for the test, one per defect the parser must handle.
LINES = [
    ('{"_id":"a","_source":{"Contract":"C1","Mac":"M1","TotalDuration":600,"AppName":"VOD"}}', None, 600, "C1"),
    ('{"_id":"b","_source":{"Contract":"C1","TotalDuration":"600","AppName":"VOD"}}', "bad_duration", None, "C1"),
    ('{"_id":"c","_source":{"Contract":"C1","TotalDuration":600.0}}', "bad_duration", None, "C1"),
    ('{"_id":"d","_source":{"Contract":123,"TotalDuration":6}}', "no_contract", 6, None),
    ('{"_id":"e","_source":null}', "no_source", None, None),
    ('{"_id":"f"}', "no_source", None, None),
    ('{"_id":"g","_source":{"Contract":"SGM00', "not_json", None, None),
    ("", "not_json", None, None),
    ("#EOF 12", "not_json", None, None),
    ("[1, 2]", "not_json", None, None),
    ('{"_id":"h","_source":{"AppName":"X","Box":{"fw":"1"},"Contract":"C\\u00e9","TotalDuration":null}}', None, None, "Cé"),
    ('{"_id":"i","_source":{"Contract":"\\u00a0 ","TotalDuration":5}}', "no_contract", 5, "  "),
    (' { "_id" : "j", "_source" : { "Contract" : "C2" } }', None, None, "C2"),
    ('{"_id":"k","_source":{"Contract":"C1","Contract":"C3"}}', None, None, "C3"),
]


def test_classify_hand_made_lines(spark):
    rows = [("landing/x/20240301.json", i + 1, line) for i, (line, *_rest) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    got = {r["line_no"]: r for r in classify_log_lines(df).collect()}
    assert len(got) == len(LINES)
    for i, (_line, reason, duration, contract) in enumerate(LINES):
        r = got[i + 1]
        assert r["reason"] == reason, (i, r)
        if reason != "not_json":
            assert r["duration"] == duration and r["contract"] == contract, (i, r)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_accepted_and_quarantined_partition_the_lines(spark, request, folder, scratch):
    import os
    import uuid

    root = request.getfixturevalue(folder)
    accepted_out = os.path.join(scratch, f"accepted-{uuid.uuid4().hex}")
    quarantine_out = os.path.join(scratch, f"quarantine-{uuid.uuid4().hex}")
    FE.quarantine_log_lines(spark, root, accepted_out, quarantine_out)
    accepted = [(r["file_path"], r["line_no"]) for r in spark.read.parquet(accepted_out).collect()]
    rejected = [(r["file_path"], r["line_no"]) for r in spark.read.parquet(quarantine_out).collect()]
    lines = [(r["file_path"], r["line_no"]) for r in spark.read.parquet(f"{root}/log_lines.parquet").collect()]
    assert sorted(accepted + rejected) == sorted(lines)


def test_a_line_is_exactly_one_object(spark):
    """Lines corrupted on purpose: only the first two hold one whole object."""
    good = '{"_source":{"Contract":"C1","TotalDuration":5,"AppName":"VOD"}}'
    lines = [good, f"  {good} ", f"{good} trailing", f"{good}{good}", f"{good},{good}", f"{good}]", f"{good}] }}", good[:-1], ""]
    table = spark.createDataFrame([("landing/c/20240301.json", n, line) for n, line in enumerate(lines)], "file_path string, line_no long, line string")
    reasons = [r["reason"] for r in classify_log_lines(table).orderBy("line_no").collect()]
    assert reasons == [None, None] + ["not_json"] * 7
