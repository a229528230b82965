"""Which customers will stop buying, predicted from recency, frequency and monetary value.

Features come from the purchases before a day, labels from those in the 90 days after it.  The model is
a logistic regression with a squared penalty, fitted by MLlib on the training customers' standardised
features.  Everything that a prediction needs is stored as one small table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.money import cents, from_cents
from tidelake.plans.regression import assign_split
from tidelake.plans.retail import load_transactions
from tidelake.session import work_dir
from tidelake.sources.sinks import parquet_sink

log = logging.getLogger(__name__)

AS_OF = dt.date(2024, 3, 10)
HORIZON_DAYS = 90
FEATURES = ("recency", "frequency", "monetary")
#: Weight of the sum of squared coefficients beside the mean log loss.
PENALTY = 0.005
MODEL_SCHEMA = "feature string, mean double, deviation double, weight double"


def churn_table(tx: DataFrame, as_of: dt.date = AS_OF, horizon: int = HORIZON_DAYS) -> DataFrame:
    """``customer``, features and ``churned`` of everyone who bought before ``as_of``; one pass, combined before the shuffle."""
    start, end = (F.lit(f"{day} 00:00:00 UTC").cast("timestamp") for day in (as_of, as_of + dt.timedelta(days=horizon)))
    before = F.col("ts") < start
    return (tx.filter(F.col("ts") < end).groupBy("customer")
            .agg(F.max(F.when(before, F.col("ts"))).alias("latest"), F.count_if(before).alias("frequency"),
                 F.sum(F.when(before, cents("total_revenue"))).alias("spent"), F.bool_and(before).alias("churned"))
            .filter(F.col("latest").isNotNull())
            .select("customer", F.date_diff(F.lit(as_of), F.to_date("latest")).alias("recency"), "frequency",
                    F.coalesce(from_cents(F.col("spent")), F.lit(0.0)).cast("double").alias("monetary"), "churned"))


def fit_churn(train: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The model as a table: each feature's mean, deviation and weight, and the intercept in a row of its own.

    Minimises the mean log loss plus ``penalty`` times the sum of squared weights.  When all training customers
    share one label the intercept alone gives their share, infinite in either direction.
    """
    spark = train.sparkSession
    stats = train.agg(F.avg(F.col("churned").cast("int")).alias("share"), *(F.avg(name).alias(f"mean_{name}") for name in FEATURES),
                      *(F.stddev_samp(name).alias(f"deviation_{name}") for name in FEATURES)).first()
    scales = {name: (stats[f"mean_{name}"], stats[f"deviation_{name}"] or 0.0) for name in FEATURES}
    if stats["share"] in (None, 0.0, 1.0):
        intercept = None if stats["share"] is None else float("inf") if stats["share"] else float("-inf")
        weights = [0.0] * len(FEATURES)
    else:
        points = train.select(F.col("churned").cast("double").alias("label"), *(_standardised(name, *scales[name]).alias(name) for name in FEATURES))
        points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
        # MLlib halves the penalty; standardization=False keeps it on these weights
        model = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-13).fit(points)
        intercept, weights = float(model.intercept), model.coefficients.toArray().tolist()
    rows = [("intercept", None, None, intercept)] + [(name, *scales[name], weight) for name, weight in zip(FEATURES, weights)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def _standardised(name: str, mean: float, deviation: float) -> Column:
    return (F.col(name) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)


def churn_probability(model: DataFrame) -> Column:
    """The probability that a customer with these features buys nothing, by a stored model."""
    intercept, *terms = sorted(model.collect(), key=lambda row: row["feature"] != "intercept")
    score = F.lit(intercept["weight"]).cast("double")
    for term in terms:
        if term["weight"]:
            score = score + F.lit(term["weight"]) * _standardised(term["feature"], term["mean"], term["deviation"])
    return 1 / (1 + F.exp(-score))


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: test customers, the share predicted right, and the share that always naming the larger class would give."""
    right = ((F.col("churn_probability") >= 0.5) == F.col("churned")).cast("int")
    churned = F.avg(F.col("churned").cast("int"))
    return scored.filter(F.col("split") == "test").agg(F.count(F.lit(1)).alias("customers"), F.avg(right).alias("accuracy"),
                                                       F.greatest(churned, 1 - churned).alias("larger_class"))


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's features, label, split and churn probability; the model and its accuracy are stored."""
    folder = work_dir(spark, "churn")
    table = spark.read.parquet(parquet_sink(assign_split(churn_table(load_transactions(spark, tables_dir)), "customer"), f"{folder}/customers"))
    model = spark.read.parquet(parquet_sink(fit_churn(table.filter(F.col("split") == "train")), f"{folder}/model"))
    scored = table.withColumn("churn_probability", churn_probability(model))
    report = spark.read.parquet(parquet_sink(accuracy(scored), f"{folder}/accuracy")).first()
    log.info("Model in %s/model: accuracy %s over %d test customers", folder, report["accuracy"], report["customers"])
    return scored.select("customer", *FEATURES, "churned", "split", "churn_probability")
