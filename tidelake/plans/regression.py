"""A linear price model for used cars: clean, split 70/30, fit, score, evaluate.

The split hashes the row id, so it is the same on every run and on any partitioning.  The fit
is MLlib's distributed normal-equation solver (one pass that aggregates the Gram matrix), with
an intercept and no penalty.  Categorical columns become one indicator per level, the
alphabetically first level left out.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import work_dir
from tidelake.sources.sinks import parquet_sink
from tidelake.sources.tables import typed_extract

log = logging.getLogger(__name__)

LABEL = "price"
SPARSE = "normalized_losses"
NUMERIC = ("engine_size", "horsepower", "curb_weight", "city_mpg", "highway_mpg")
CATEGORICAL = ("make", "fuel_type", "aspiration", "num_doors", "body_style", "drive_wheels")
TRAIN_SHARE = 70


def prepare_training(df: DataFrame, exclude: Sequence[str] = (SPARSE,)) -> DataFrame:
    """Drop the sparse column first, then every row with a null or a ``?`` placeholder."""
    df = df.drop(*exclude)
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    ok = F.lit(True)
    for c in df.columns:
        ok = ok & F.col(c).isNotNull()
    for c in strings:
        ok = ok & (F.col(c) != F.lit("?"))
    return df.filter(ok)


def split_bucket(key: str) -> Column:
    """The first 8 hex digits of MD5 of the key's decimal text, as an unsigned integer, mod 100."""
    h = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(100))


def assign_split(df: DataFrame, key: str = "row_id", train: int = TRAIN_SHARE) -> DataFrame:
    return df.withColumn("split", F.when(split_bucket(key) < train, "train").otherwise("test"))


def car_training_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_training(typed_extract(spark, tables_dir, "car_listings"))


def car_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_split(car_training_prep(spark, tables_dir)).select("row_id", "split")


def _split_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    split = assign_split(car_training_prep(spark, tables_dir))
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def indicator_terms(train: DataFrame, categorical: Sequence[str] = CATEGORICAL) -> list[tuple[str, str]]:
    """``(column, level)`` for every training level except each column's alphabetically first.

    One aggregation collects the distinct levels; their number is the model's width, which the
    normal-equation solver bounds anyway.
    """
    row = train.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categorical]).first()
    return [(c, level) for c in categorical for level in (row[c] or [])[1:]]


def _features(terms: list[tuple[str, str]], numeric: Sequence[str]) -> list[Column]:
    cols = [F.col(c).cast("double").alias(c) for c in numeric]
    cols += [F.when(F.col(c) == level, 1.0).otherwise(0.0).alias(f"{c}={level}") for c, level in terms]
    return cols


def fit_regression(train: DataFrame, numeric: Sequence[str] = NUMERIC,
                   categorical: Sequence[str] = CATEGORICAL) -> tuple[PipelineModel, list[str]]:
    """Fit ordinary least squares; returns the model and the names of its terms in order."""
    terms = indicator_terms(train, categorical)
    names = list(numeric) + [f"{c}={level}" for c, level in terms]
    design = train.select(*_features(terms, numeric), F.col(LABEL).alias("label"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="auto",
                         regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False),
    ])
    return pipeline.fit(design), names


def coefficient_table(spark: SparkSession, model: PipelineModel, names: list[str]) -> DataFrame:
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + list(zip(names, map(float, lr.coefficients.toArray())))
    return spark.createDataFrame(rows, "term string, coefficient double")


def prediction_expr(coefficients: dict[str, float]) -> Column:
    """Intercept plus coefficient times feature; a level unseen in training adds nothing."""
    expr = F.lit(coefficients.get("intercept", 0.0))
    for term, coef in coefficients.items():
        if term == "intercept":
            continue
        if "=" in term:
            c, level = term.split("=", 1)
            expr = expr + F.when(F.col(c) == level, F.lit(coef)).otherwise(F.lit(0.0))
        else:
            expr = expr + F.col(term).cast("double") * F.lit(coef)
    return expr


def score_model(test: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    return test.select("row_id", F.col(LABEL).alias("price"), prediction_expr(coefficients).alias("prediction"))


def evaluate_regression(scored: DataFrame) -> DataFrame:
    """MAE, RMSE, R^2, relative squared and relative absolute error, in two aggregate passes."""
    m = scored.agg(F.avg("price").alias("m")).first()["m"]
    mean = F.lit(m if m is not None else 0.0)
    err = F.col("price") - F.col("prediction")
    one = scored.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.abs(err)).alias("sae"), F.sum(err * err).alias("sse"),
        F.sum((F.col("price") - mean) ** 2).alias("sst"), F.sum(F.abs(F.col("price") - mean)).alias("sat"))
    rse = F.try_divide(F.col("sse"), F.col("sst"))
    return one.select(
        F.try_divide(F.col("sae"), F.col("n")).alias("mae"),
        F.sqrt(F.try_divide(F.col("sse"), F.col("n"))).alias("rmse"),
        (F.lit(1.0) - rse).alias("r2"),
        rse.alias("rse"),
        F.try_divide(F.col("sae"), F.col("sat")).alias("rae"))


def _fit(spark: SparkSession, tables_dir: str):
    train, test = _split_frames(spark, tables_dir)
    model, names = fit_regression(train)
    coefs = coefficient_table(spark, model, names)
    return train, test, model, names, coefs


def car_price_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fit(spark, tables_dir)[4]


def car_price_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test, _, _, coefs = _fit(spark, tables_dir)
    return score_model(test, dict(coefs.collect()))


def car_price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluate_regression(car_price_predictions(spark, tables_dir))


def car_price_regression(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Prepare, split, fit (model stored), score held-out rows (stored) and evaluate."""
    zone = zone or work_dir(spark, "car_price")
    train, test, model, names, coefs = _fit(spark, tables_dir)
    model.write().overwrite().save(f"{zone}/model")
    parquet_sink(coefs, f"{zone}/coefficients")
    scored_path = parquet_sink(score_model(test, dict(coefs.collect())), f"{zone}/scored")
    metrics = evaluate_regression(spark.read.parquet(scored_path))
    n_train, n_test = train.count(), test.count()
    return metrics.select(F.lit(n_train).cast("long").alias("train_rows"),
                          F.lit(n_test).cast("long").alias("test_rows"), "*")


# Reference SQL (DuckDB dialect) over ``car_listings`` for the cleaning and the split.
CAR_TRAINING_PREP_SQL = """
SELECT row_id, make, fuel_type, aspiration, num_doors, body_style, drive_wheels, engine_size, horsepower,
       curb_weight, city_mpg, highway_mpg, price
FROM car_listings
WHERE row_id IS NOT NULL AND make IS NOT NULL AND fuel_type IS NOT NULL AND aspiration IS NOT NULL
  AND num_doors IS NOT NULL AND body_style IS NOT NULL AND drive_wheels IS NOT NULL
  AND engine_size IS NOT NULL AND horsepower IS NOT NULL AND curb_weight IS NOT NULL
  AND city_mpg IS NOT NULL AND highway_mpg IS NOT NULL AND price IS NOT NULL
  AND make <> '?' AND fuel_type <> '?' AND aspiration <> '?' AND num_doors <> '?'
  AND body_style <> '?' AND drive_wheels <> '?'
"""

CAR_TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_id,
       CASE WHEN CAST(('0x' || substr(md5(CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM ({CAR_TRAINING_PREP_SQL})
"""
