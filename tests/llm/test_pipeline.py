"""The corpus pipeline over the small, the odd and empty tables."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from viewlog.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pipeline(spark, request, folder):
    root = request.getfixturevalue(folder)
    documents = read_table(spark, root, "documents")
    rows = corpus_pipeline.run(spark, root).collect()
    assert 0.5 * documents.count() < len(rows) <= documents.count()
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in documents.select("doc_id").collect()}
    assert all(r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in rows)


def test_pipeline_without_documents(spark, small, tmp_path):
    read_table(spark, small, "documents").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, small, "benchmark").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
