"""Which apps go together: rules for designing packages, and apps to offer to each contract.

Both jobs start from baskets: the distinct apps that a contract has watched.
The catalogue of apps is a fixed configuration table, so there are few
different baskets however many contracts there are; they are counted first,
and only the counts are worked on.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlog.plans.common import load_records
from viewlog.sources.state import fresh_state_path, materialize
from viewlog.sources.tables import read_table

MIN_SUPPORT, MIN_CONFIDENCE = 0.1, 0.5
OFFERS = 3
RECOMMENDER_SEED = 11
# Weight of the penalty on the recommender's coefficients, as a share of the number of contracts.
RIDGE = 0.1


def catalogue(spark: SparkSession, root: str, preset: str = "PERIOD") -> DataFrame:
    """Distinct app codes of ``preset``."""
    return read_table(spark, root, "app_taxonomy").where(F.col("preset") == preset).select("app_name").distinct()


def baskets(spark: SparkSession, root: str) -> DataFrame:
    """``(contract, apps)``: per non-NULL contract, the catalogue's apps it has watched, in ascending binary order."""
    watched = load_records(spark, root).where("contract is not null").select("contract", "app_name")
    # The set of a contract holds each app once, so it is combined on the map side and never larger than the catalogue.
    return watched.join(catalogue(spark, root), "app_name").groupBy("contract").agg(F.array_sort(F.collect_set("app_name")).alias("apps"))


# ---------------------------------------------------------------- rules


def bundle_rules(found: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules with one consequent over ``found`` (a column ``apps``); both limits are inclusive.

    Frequent sets come from FP-growth.  It compares shares as doubles, so it
    runs a little below the limit, and the exact limits are then applied to the
    counts as decimals.
    """
    found = materialize(found.select("apps"), "baskets")
    total = found.count()
    growth = FPGrowth(itemsCol="apps", minSupport=min_support * (1 - 1e-9), minConfidence=0.0)
    sets = growth.fit(found).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("contracts"))
    sets = materialize(sets.where(F.col("contracts") >= F.lit(Decimal(str(min_support)) * total)), "frequent-app-sets")
    rules = sets.where(F.size("items") > 1).select("items", "contracts", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    bases = sets.select(F.col("items").alias("antecedent"), F.col("contracts").alias("_holders"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("contracts").alias("_watchers"))
    confident = F.col("contracts") >= F.lit(Decimal(str(min_confidence))) * F.col("_holders")
    confidence = F.col("contracts") / F.col("_holders")
    return rules.join(bases, "antecedent").where(confident).join(single, "consequent").select(
        F.array_join("antecedent", "-").alias("antecedent"),
        "consequent",
        "contracts",
        confidence.alias("confidence"),
        (confidence / (F.col("_watchers") / F.lit(total))).alias("lift"),
    )


def app_bundle_rules(spark: SparkSession, root: str) -> DataFrame:
    """Apps watched together, as rules "who watches these also watches that", for designing packages.

    A rule is listed if at least a tenth of all baskets hold all its apps and at
    least half of those with its antecedent hold the consequent too.
    """
    return bundle_rules(baskets(spark, root))


# Every subset of every basket, as a bit mask over the catalogue; sets are frequent by exact integer arithmetic.
APP_BUNDLE_RULES_SQL = """
WITH apps AS (
  SELECT app_name, CAST(1 AS BIGINT) << CAST(row_number() OVER (ORDER BY app_name) - 1 AS INTEGER) AS bit
  FROM (SELECT DISTINCT app_name FROM app_taxonomy WHERE preset = 'PERIOD')
),
masks AS (
  SELECT mask, count(*) AS n FROM (
    SELECT contract, sum(bit)::BIGINT AS mask FROM (
      SELECT DISTINCT _source.Contract AS contract, bit FROM view_records JOIN apps ON _source.AppName = app_name
      WHERE _source.Contract IS NOT NULL)
    GROUP BY contract)
  GROUP BY mask
),
total AS (SELECT sum(n)::BIGINT AS n FROM masks),
sets AS (
  SELECT s.items, sum(m.n)::BIGINT AS n
  FROM (SELECT unnest(range(1, (SELECT (sum(bit) + 1)::BIGINT FROM apps))) AS items) s JOIN masks m ON m.mask & s.items = s.items
  GROUP BY s.items HAVING 10 * sum(m.n) >= (SELECT n FROM total)
)
SELECT (SELECT string_agg(app_name, '-' ORDER BY app_name) FROM apps WHERE bit & a.items <> 0) AS antecedent,
  c.app_name AS consequent, s.n AS contracts, s.n / a.n AS confidence, (s.n / a.n) / (o.n / (SELECT n FROM total)) AS lift
FROM sets s JOIN apps c ON s.items & c.bit <> 0 AND s.items <> c.bit
JOIN sets a ON a.items = s.items - c.bit
JOIN sets o ON o.items = c.bit
WHERE 2 * s.n >= a.n"""


# ---------------------------------------------------------------- recommendations


def fit_affinity(found: DataFrame, apps: list[str]) -> np.ndarray:
    """How much each watched app (row) speaks for each other app (column), from ``found`` (a column ``apps``).

    Ridge regression of every app on all others.  It needs only how many
    baskets hold each pair of apps; those counts come from Spark, and the
    matrix solved here is as large as the catalogue squared.
    """
    counted = found.groupBy("apps").agg(F.count("*").alias("n"))
    pairs = counted.select("n", F.explode("apps").alias("one"), "apps").select("n", "one", F.explode("apps").alias("two"))
    place = {app: i for i, app in enumerate(apps)}
    together = np.zeros((len(apps), len(apps)))
    for row in pairs.groupBy("one", "two").agg(F.sum("n").alias("n")).collect():
        together[place[row["one"]], place[row["two"]]] = row["n"]
    penalty = RIDGE * max(found.count(), 1)
    inverse = np.linalg.inv(together + penalty * np.eye(len(apps)))
    weights = -inverse / np.diag(inverse)
    np.fill_diagonal(weights, 0)
    return weights


def affinity_table(spark: SparkSession, weights: np.ndarray, apps: list[str]) -> DataFrame:
    """The fitted weights as ``(watched, app_name, weight)``, one row per pair of apps."""
    rows = [(a, b, float(weights[i, j])) for i, a in enumerate(apps) for j, b in enumerate(apps) if i != j]
    return spark.createDataFrame(rows, "watched string, app_name string, weight double")


def offers(found: DataFrame, affinity: DataFrame, per_basket: int = OFFERS) -> DataFrame:
    """``(apps, rank, app_name, score)`` for every different basket of ``found``: the best apps that are not in it."""
    # Sums of doubles depend on their order, so a basket's weights are added up in the order of its apps.
    terms = found.select("apps").distinct().select("apps", F.explode("apps").alias("watched")).join(affinity, "watched")
    terms = terms.where(~F.array_contains("apps", F.col("app_name"))).groupBy("apps", "app_name")
    scored = terms.agg(F.array_sort(F.collect_list(F.struct("watched", "weight"))).alias("terms")).select(
        "apps", "app_name", F.aggregate("terms", F.lit(0.0), lambda total, term: total + term["weight"]).alias("score")
    )
    best = Window.partitionBy("apps").orderBy(F.desc("score"), "app_name")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_basket)


def _share_hit(hidden: DataFrame, offered: DataFrame) -> float:
    """Share of ``hidden`` (``apps`` left, one ``hidden`` app) whose hidden app is among the offers for what is left."""
    hits = hidden.join(offered.select("apps", F.col("app_name").alias("hidden"), F.lit(1).alias("hit")), ["apps", "hidden"], "left")
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0] or 0.0


def hidden_app_test(found: DataFrame, apps: list[str], seed: int) -> DataFrame:
    """Hit rates on hidden apps, of the recommender and of the most popular apps, as one row.

    One app is hidden in a fifth of the baskets that have two or more, both
    chosen by a seeded hash; both methods learn without the hidden apps.
    """
    dice = F.xxhash64("contract", F.lit(seed))
    chosen = (F.size("apps") > 1) & (F.pmod(dice, F.lit(5)) == 0)
    pick = F.pmod(F.xxhash64("contract", F.lit(seed + 1)), F.size("apps")).cast("int")
    split = found.withColumn("hidden", F.when(chosen, F.get("apps", pick)))
    split = split.withColumn("apps", F.when(chosen, F.array_remove("apps", F.col("hidden"))).otherwise(F.col("apps")))
    split = materialize(split, "hidden-apps")
    hidden, spark = split.where("hidden is not null").select("apps", "hidden"), found.sparkSession
    learned = offers(hidden, affinity_table(spark, fit_affinity(split, apps), apps))
    viewers = {r["app"]: r["count"] for r in split.select(F.explode("apps").alias("app")).groupBy("app").count().collect()}
    # The most popular apps as a recommender: every watched app speaks for another one by the number of its viewers.
    popular = offers(hidden, affinity_table(spark, np.tile([float(viewers.get(a, 0)) for a in apps], (len(apps), 1)), apps))
    rows = [(hidden.count(), _share_hit(hidden, learned), _share_hit(hidden, popular), seed)]
    return spark.createDataFrame(rows, "hidden_apps long, hit_rate double, popular_hit_rate double, seed long")


def recommend_apps(spark: SparkSession, root: str, model_dir: str | None = None, seed: int = RECOMMENDER_SEED) -> DataFrame:
    """For every contract, the three apps it has not watched but most likely would, to choose a package to offer.

    The model (weights per pair of apps) and its test on hidden apps are saved
    as the tables ``affinity`` and ``metrics`` in ``model_dir``, a fresh folder
    below the shared checkpoint folder when not given.
    """
    model_dir = model_dir or fresh_state_path(spark, "recommend_apps")
    found = materialize(baskets(spark, root), "baskets")
    apps = [r["app_name"] for r in catalogue(spark, root).orderBy("app_name").collect()]
    hidden_app_test(found, apps, seed).coalesce(1).write.parquet(f"{model_dir}/metrics")
    affinity_table(spark, fit_affinity(found, apps), apps).coalesce(1).write.parquet(f"{model_dir}/affinity")
    offered = offers(found, spark.read.parquet(f"{model_dir}/affinity"))
    return found.join(offered, "apps").select("contract", "rank", "app_name", "score")
