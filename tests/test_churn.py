"""Churn prediction for a later month: quality, no look at the future, and repeatable scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewlog.plans import churn
from viewlog.plans.common import PERIOD_END, PERIOD_START, load_days, load_preset
from viewlog.operators.profiles import period_profile
from viewlog.sources.tables import read_table

INPUTS = ("view_records", "profile_store", "app_taxonomy", "churn_labels_march")


def test_later_labels_measure_but_change_nothing(spark, medium, tmp_path):
    first = churn.churn_out_of_time(spark, medium, str(tmp_path / "first"))
    metrics = spark.read.parquet(str(tmp_path / "first/metrics")).first()
    assert metrics["cancelled"] >= 50 and metrics["auc"] >= 0.62
    for name in INPUTS:
        read_table(spark, medium, name).write.parquet(f"{tmp_path}/data/{name}.parquet")
    turned = read_table(spark, medium, "churn_labels").withColumn("churned", 1 - F.col("churned"))
    turned.write.parquet(f"{tmp_path}/data/churn_labels.parquet")
    second = churn.churn_out_of_time(spark, f"{tmp_path}/data", str(tmp_path / "second"))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert spark.read.parquet(str(tmp_path / "second/metrics")).first()["auc"] < 0.5


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_march_viewer_is_scored_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    scores = churn.churn_out_of_time(spark, root)
    viewers = period_profile(load_days(spark, root, PERIOD_START, PERIOD_END), load_preset(spark, root, "PERIOD")).select("contract")
    assert scores.where("churn_score between 0 and 1").select("contract").exceptAll(viewers).isEmpty()
    assert viewers.exceptAll(scores.select("contract")).isEmpty()
