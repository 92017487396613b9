"""Yearly pay estimates for postings that carry none.

Yearly pay is known for a posting when the source gives a normalised yearly
figure, or when its own or its salary rows' pay can be annualised from the
pay period.  A regularised linear model on the log of yearly pay is trained
on those postings with Spark ML: features are hashed tokens of the title,
the exact location string and the job's skill names.  Training
and scoring are distributed (L-BFGS over tree aggregates); only the model
coefficients reach the driver, and their size is fixed by the hash width.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hours, weeks and months in a working year, to annualise pay by its period.
PERIOD_TO_YEAR = {"YEARLY": 1.0, "MONTHLY": 12.0, "BIWEEKLY": 26.0, "WEEKLY": 52.0, "HOURLY": 2080.0}
HASH_FEATURES = 1 << 18
# Ridge strengths tried on a validation split; strong shrinkage wins when the
# features carry little signal, so estimates fall back towards the mean.
REG_GRID = (0.01, 0.1, 1.0, 10.0)


def _annualise(amount: Column, period: Column) -> Column:
    factor = F.coalesce(*[F.when(period == p, F.lit(f)) for p, f in PERIOD_TO_YEAR.items()])
    return F.when(amount > 0, amount.cast("double") * factor)


def _pay_amount(med: Column, low: Column, high: Column) -> Column:
    """The median when positive, else the midpoint of a positive range."""
    mid = (low.cast("double") + high.cast("double")) / 2
    return F.when(med > 0, med.cast("double")).when((low > 0) & (high > 0), mid)


def yearly_pay(silver_postings: DataFrame, silver_salaries: DataFrame) -> DataFrame:
    """Known yearly pay per job_id, from the posting first and its salary rows second."""
    own = silver_postings.select(
        "job_id",
        F.coalesce(
            F.when(F.col("normalized_salary") > 0, F.col("normalized_salary").cast("double")),
            _annualise(_pay_amount(F.col("med_salary"), F.col("min_salary"), F.col("max_salary")), F.col("pay_period")),
        ).alias("own"),
    ).groupBy("job_id").agg(F.avg("own").alias("own"))
    rows = silver_salaries.select(
        "job_id",
        _annualise(_pay_amount(F.col("med_salary"), F.col("min_salary"), F.col("max_salary")), F.col("pay_period")).alias("pay"),
    ).groupBy("job_id").agg(F.avg("pay").alias("from_rows"))
    return (
        own.join(rows, "job_id", "full")
        .select("job_id", F.coalesce("own", "from_rows").alias("yearly_pay"))
        .where(F.col("yearly_pay").isNotNull())
    )


def _tokens(title: Column, location: Column, skills: Column) -> Column:
    words = F.filter(F.split(F.lower(F.coalesce(title, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    title_tokens = F.transform(words, lambda w: F.concat(F.lit("t:"), w))
    extras = F.array(F.concat(F.lit("l:"), F.coalesce(location, F.lit(""))))
    skill_tokens = F.transform(F.coalesce(skills, F.array().cast("array<string>")), lambda s: F.concat(F.lit("s:"), s))
    return F.concat(title_tokens, extras, skill_tokens)


def posting_features(silver_postings: DataFrame, dim_job_skills: DataFrame) -> DataFrame:
    """One row per distinct (job_id, title, location) with its token list."""
    skills = (
        dim_job_skills.where(F.col("skill_name").isNotNull())
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    )
    postings = silver_postings.select("job_id", "title", "location").distinct()
    return postings.join(skills, "job_id", "left").select(
        "job_id",
        "title",
        "location",
        _tokens(F.col("title"), F.col("location"), F.col("skills")).alias("tokens"),
    )


def fit_pay_model(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit log yearly pay on hashed tokens; `training` has tokens and yearly_pay.

    The ridge strength is chosen by mean absolute error on a held-out fifth
    of the training rows, then the pipeline is refitted on all of them.  The
    labelled rows are persisted for the search, since every optimiser
    iteration of every candidate reads them again; the candidates are fitted
    in parallel.
    """
    data = training.select("tokens", F.log(F.col("yearly_pay")).alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    regression = LinearRegression(
        featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=25, tol=1e-5
    )
    pipeline = Pipeline(
        stages=[HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES), regression]
    )
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(REG_GRID)).build(),
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mae"),
        trainRatio=0.8,
        seed=seed,
        parallelism=len(REG_GRID),
    )
    try:
        return search.fit(data).bestModel
    finally:
        data.unpersist()


def predict_pay(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("estimated_yearly_pay", F.exp("prediction"))


def salary_estimate(
    silver_postings: DataFrame, silver_salaries: DataFrame, dim_job_skills: DataFrame
) -> DataFrame:
    """Estimated yearly pay for every posting (job_id, title, location) without known pay."""
    known = yearly_pay(silver_postings, silver_salaries)
    features = posting_features(silver_postings, dim_job_skills)
    model = fit_pay_model(features.join(known, "job_id"))
    unknown = features.join(known, "job_id", "left_anti")
    return predict_pay(model, unknown).select(
        "job_id", "title", "location", F.round("estimated_yearly_pay", 2).alias("estimated_yearly_pay")
    )
