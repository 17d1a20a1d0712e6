"""Churn prediction tested on a later month.

The model learns from one month's stored profiles and who cancelled by the end
of the next month.  It is then applied to the next month's viewers, whose
cancellations lie in its future.  Both months are described by the same
features, which a stored profile and one computed from the log can both
supply; each profile is compared with the same contract's profile of the month
before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.functions.labels import HIGH_ACTIVE
from viewlog.operators import ml
from viewlog.operators import profiles as prof
from viewlog.operators.store import period_rows
from viewlog.plans.common import PERIOD_END, PERIOD_START, PREVIOUS_PERIOD_END, load_days, load_preset
from viewlog.schema import DURATION_COLUMNS
from viewlog.sources.state import fresh_state_path, materialize
from viewlog.sources.tables import read_table

SEED = 42
# Period end of the profiles that the training month is compared with.
BEFORE_PREVIOUS_PERIOD_END = dt.date(2024, 1, 31)

FEATURES = [*ml.SHARE_COLUMNS, "log_total", "high_active", "categories", "known_before", "log_total_before", "high_active_before"]


def month_features(profile: DataFrame, before: DataFrame) -> DataFrame:
    """Features of each row of ``profile``, with those of the month ``before`` (zeros if the contract had no profile then)."""

    def described(df: DataFrame) -> DataFrame:
        high = (F.col("activeness") == HIGH_ACTIVE).cast("double").alias("high_active")
        categories = sum(((F.col(c) > 0).cast("double") for c in DURATION_COLUMNS), F.lit(0.0)).alias("categories")
        return ml.category_mix(df).join(df.select("contract", high, categories), "contract").withColumn("log_total", F.log1p("mix_total"))

    earlier = described(before).select(
        "contract",
        F.lit(1.0).alias("known_before"),
        F.col("log_total").alias("log_total_before"),
        F.col("high_active").alias("high_active_before"),
    )
    return described(profile).join(earlier, "contract", "left").na.fill(0.0).select("contract", *FEATURES)


def churn_out_of_time(spark: SparkSession, root: str, model_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Cancellation risk of every March viewer by the end of April, from a model that has seen only February and March.

    The model is saved in ``model_dir`` (a fresh folder below the shared
    checkpoint folder when not given), with a one-row ``metrics`` table: the
    area under the ROC curve on the later month and the number of contracts
    behind it.  The later month's labels serve only for that table.
    """
    model_dir = model_dir or fresh_state_path(spark, "churn_out_of_time")
    store = read_table(spark, root, "profile_store")
    february = materialize(period_rows(store, PREVIOUS_PERIOD_END), "february-profiles")
    labels = read_table(spark, root, "churn_labels_march").select("contract", F.col("churned").cast("double").alias("label"))
    training = month_features(february, period_rows(store, BEFORE_PREVIOUS_PERIOD_END)).join(labels, "contract")
    # The optimiser passes over the training rows many times, each time in the same order.
    training = materialize(training.repartition("contract").sortWithinPartitions("contract"), "churn-training")
    model = ml.fit_churn(training, FEATURES, seed)
    model.write().overwrite().save(f"{model_dir}/model")

    march = prof.period_profile(load_days(spark, root, PERIOD_START, PERIOD_END), load_preset(spark, root, "PERIOD"))
    scores = ml.churn_scores(model, month_features(materialize(march, "march-profiles"), february))
    # Partial sums of the training may arrive in any order; rounding hides the last digits, which that changes.
    scores = materialize(scores.select("contract", F.round("churn_score", 6).alias("churn_score")), "churn-scores")
    later = read_table(spark, root, "churn_labels").select("contract", F.col("churned").cast("double").alias("label"))
    judged = scores.join(later, "contract")
    metrics = judged.agg(F.count("*").alias("contracts"), F.coalesce(F.sum("label"), F.lit(0.0)).cast("long").alias("cancelled"))
    metrics.withColumn("auc", F.lit(float(ml.auc(judged)))).coalesce(1).write.parquet(f"{model_dir}/metrics")
    return scores
