"""How well yearly pay can be told from what a posting says, judged on jobs the model has not seen.

Jobs are dealt into folds by a hash of their id.  Each fold is estimated by a
model that learnt from the other folds only.  The model is linear in the
logarithm of pay, over hashed words of the title, skill codes, the location, the
experience level and the time of listing.  Its Huber loss keeps the few monthly
or hourly figures among the yearly ones from bending it.  Spark fits the
models side by side, and only coefficients reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import strip_line_breaks
from hirelake.functions.weeks import CALENDAR_START_MS, MS_PER_DAY
from hirelake.session import run_concurrently

FOLDS = 3
HASH_FEATURES = 1 << 14
MS_PER_YEAR = 365.25 * MS_PER_DAY
# Listing times more than this many years after the calendar's start are taken as mistakes.
LATEST_YEAR = 20
# The estimate where there is no other job to learn from.
UNINFORMED_PAY = 50_000.0


def _marked(mark: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.concat(F.lit(mark), v))


def pay_tokens() -> Column:
    """What a record says about a job, as tokens; missing fields have a token of their own or none."""
    words = F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    codes = F.filter(F.coalesce("skill_abrs", F.array().cast("array<string>")), lambda s: s.isNotNull())
    place = F.array(F.coalesce("location", F.lit("")))
    level = F.array(F.coalesce("formatted_experience_level", F.lit("")))
    return F.concat(
        _marked("title ", words),
        _marked("skill ", F.array_distinct(F.transform(codes, strip_line_breaks))),
        _marked("place ", place),
        _marked("level ", level),
    )


def pay_model_backtest(pay_records: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each record with pay above 0 and the pay that a model without that job would expect."""
    years = (F.col("listed_time") - CALENDAR_START_MS) / MS_PER_YEAR
    rows = pay_records.where("yearly_pay > 0").select(
        "job_id",
        "yearly_pay",
        F.log("yearly_pay").alias("label"),
        pay_tokens().alias("tokens"),
        F.coalesce(F.when(years.between(0, LATEST_YEAR), years), F.lit(1.0)).alias("years"),
        F.pmod(F.xxhash64("job_id"), F.lit(folds)).alias("fold"),
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=HASH_FEATURES),
            VectorAssembler(inputCols=["hashed", "years"], outputCol="features"),
            LinearRegression(loss="huber", regParam=0.01, maxIter=30),
        ]
    )

    def estimated(fold: int) -> DataFrame:
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if others.isEmpty():
            return own.withColumn("estimated_pay", F.lit(UNINFORMED_PAY))
        return pipeline.fit(others).transform(own).withColumn("estimated_pay", F.exp("prediction"))

    parts = run_concurrently([lambda fold=fold: estimated(fold) for fold in range(folds)])
    return reduce(DataFrame.unionByName, [p.select("job_id", "yearly_pay", "estimated_pay") for p in parts])
