"""L2-regularized linear regression on unscaled features with an unpenalized intercept.

MLlib's normal-equation solver minimizes ``1/(2n) sum e^2 + regParam/2 |w|^2`` on a
label scaled by its population deviation; ``regParam = alpha * sd(y) / n`` therefore
yields the minimizer of ``sum e^2 + alpha |w|^2``. The solver makes one distributed
pass for the d x d moments, so only those moments reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_ridge(train: DataFrame, features: list[str], label: str, alpha: float = 1.0) -> LinearRegressionModel:
    """Fit ``label ~ features`` minimizing squared error plus ``alpha * |w|^2``."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = stats["n"], stats["sd"] or 0.0
    reg = alpha * sd / n if n and sd > 0 else 0.0
    rows = VectorAssembler(inputCols=features, outputCol="_x").transform(train)
    lr = LinearRegression(featuresCol="_x", labelCol=label, solver="normal", standardization=False,
                          regParam=reg, elasticNetParam=0.0, fitIntercept=True)
    return lr.fit(rows)


def coefficient_table(model: LinearRegressionModel, features: list[str]) -> DataFrame:
    """One row per term: ``intercept`` and each feature with its coefficient."""
    spark = SparkSession.getActiveSession()
    rows = [("intercept", float(model.intercept))] + [(f, float(w)) for f, w in zip(features, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def prediction(model: LinearRegressionModel, features: list[str]) -> Column:
    """The fitted linear function as a built-in column expression (no vector assembly)."""
    expr = F.lit(float(model.intercept))
    for f, w in zip(features, model.coefficients):
        expr = expr + F.lit(float(w)) * F.col(f)
    return expr
