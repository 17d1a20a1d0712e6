"""Erasure of cancelled subscribers: the receipt against SQL, and the tables it leaves."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from viewlog.plans import erasure
from viewlog.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd", "medium"])
def test_receipt_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same(erasure.forget_contracts(spark, root), root, erasure.FORGET_CONTRACTS_SQL) > 0


def test_second_run_removes_nothing(spark, small, tmp_path):
    store = str(tmp_path / "store")
    first = erasure.forget_contracts(spark, small, store)
    removed = sum(first.agg(*[F.sum(c) for c in erasure.RECEIPT_COLUMNS.values()]).first())
    second = erasure.forget_contracts(spark, small, store)
    assert removed > 0 and second.count() == first.count()
    assert second.where("records_removed + lines_removed + profiles_removed > 0").isEmpty()


@pytest.fixture
def made_up_tables(spark, tmp_path):
    """Tables made up for the test: one cancelled contract in several spellings, spread over some of the files."""

    def record(n, contract):
        return ("history", "vod", f"id{n}", 0, (contract, "AA", 5, "VOD"), "landing/c/20240301.json")

    schema = (
        "_index string, _type string, _id string, _score bigint, "
        "_source struct<Contract: string, Mac: string, TotalDuration: bigint, AppName: string>, file_path string"
    )
    parts = [[record(1, "GONE1"), record(2, "STAY1"), record(2, "STAY1")], [record(3, "STAY2"), record(4, None)], [record(5, " gone1 ")]]
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/view_records.parquet")
    lines = [
        '{"_source":{"Contract":"gone1"}}',
        '{"_source":{"Contract":"STAY1","Contract":"GONE1"}}',
        '{"_source":{"Contract":"STAY1"}}',
        '{"_source":null}',
        "#EOF 3",
        '{"_source":{"Contract":"STA',
    ]
    rows = [("landing/l/20240301.json", n, line) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_path string, line_no bigint, line string").write.parquet(f"{tmp_path}/log_lines.parquet")
    spark.createDataFrame([("STAY1", "Low")], "contract string, usage_tier string").write.parquet(f"{tmp_path}/profile_store.parquet")
    labels = "contract string, churned int"
    spark.createDataFrame([(" Gone1", 1), ("STAY1", 0), (" ", 1), (None, 1)], labels).write.parquet(f"{tmp_path}/churn_labels.parquet")
    spark.createDataFrame([("ABSENT", 1), ("GONE1", 1)], labels).write.parquet(f"{tmp_path}/churn_labels_march.parquet")
    return str(tmp_path)


def test_only_files_with_a_match_are_rewritten(spark, made_up_tables, tmp_path):
    store = str(tmp_path / "store")
    receipt = erasure.forget_contracts(spark, made_up_tables, store)
    assert {tuple(r) for r in receipt.collect()} == {("GONE1", 2, 2, 0), ("ABSENT", 0, 0, 0)}
    left = erasure.stored_table(spark, store, "view_records")
    assert left.schema == read_table(spark, made_up_tables, "view_records").schema
    assert Counter(r["_id"] for r in left.collect()) == {"id2": 2, "id3": 1, "id4": 1}
    assert sorted(r["line_no"] for r in erasure.stored_table(spark, store, "log_lines").collect()) == [2, 3]
    replaced = {r["file"] for r in erasure.replaced_files(spark, store).where("table = 'view_records'").collect()}
    before = set(read_table(spark, made_up_tables, "view_records").inputFiles())
    assert len(replaced) == 2 and len(before - {f.replace("file:///", "file:/") for f in replaced} - replaced) == 1


def test_nothing_is_published_if_a_match_remains(spark, made_up_tables, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    monkeypatch.setattr(erasure, "without", lambda _table, rows, _keys: rows)
    with pytest.raises(RuntimeError):
        erasure.forget_contracts(spark, made_up_tables, store)
    monkeypatch.undo()
    assert erasure.forget_contracts(spark, made_up_tables, store).where("records_removed = 2").count() == 1
