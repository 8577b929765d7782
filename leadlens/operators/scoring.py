"""How likely a lead is to become a contract, learned from earlier leads."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.expressions import ntz_literal

# What is known when a lead arrives. Its rating and revenue come later.
KNOWN = ["marketing_source", "request", "country", "industry_sector"]
HASHED_VALUES = 1 << 12


def _features() -> list[Column]:
    """The known columns as text, a missing value being one more value."""
    return [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(c) for c in KNOWN]


def lead_scoring(log: DataFrame, cutoff: dt.datetime = dt.datetime(2026, 7, 1), penalty: float = 1e-3) -> DataFrame:
    """One row per lead from ``cutoff`` on: whether it became a contract, and the estimated probability of that.

    A logistic regression learns from the leads before ``cutoff``. Leads with the same known values become one weighted
    row first, so that its passes read a small table; the values are hashed, so that their number has no limit.
    One made-up contract and one made-up lead without stand for what has not been seen, and without earlier leads
    every score is a half. Rows without a time do not count.
    """
    converted = (F.col("converted_to_contract") == 1).alias("converted")
    dated = log.where(F.col("ts").isNotNull()).select("seq", "ts", converted, *_features())
    earlier = dated.where(F.col("ts") < ntz_literal(cutoff))
    groups = earlier.groupBy(F.col("converted").cast("double").alias("label"), *KNOWN).agg(F.count("*").cast("double").alias("weight"))
    unseen = log.sparkSession.createDataFrame([(label, "", "", "", "", 1.0) for label in (0.0, 1.0)], groups.schema)
    hasher = FeatureHasher(inputCols=KNOWN, outputCol="features", numFeatures=HASHED_VALUES)
    regression = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False, maxIter=200, tol=1e-8)
    groups = groups.union(unseen).persist()
    try:
        model = Pipeline(stages=[hasher, regression]).fit(groups)
    finally:
        groups.unpersist()
    scored = model.transform(dated.where(F.col("ts") >= ntz_literal(cutoff)))
    return scored.select("seq", F.coalesce("converted", F.lit(False)).alias("converted"), vector_to_array("probability")[1].alias("score"))
