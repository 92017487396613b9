"""Approximate analyses with stated error, in one bounded-memory pass each.

All three are Spark aggregates with partial (map-side) states that merge:
HyperLogLog for distinct counts, the Greenwald-Khanna style quantile
summary behind percentile_approx, and a frequent-items sketch for heavy
hitters.  State per group is bounded by the accuracy parameter, never by
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The distinct-count sketch has 2^14 registers: it is exact or nearly so for small
# groups, and its standard error of 0.8% keeps large ones far inside the stated 5%.
DISTINCT_LOG_REGISTERS = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Items the frequent-items sketch tracks; its count error is at most about
# 3.5 * N / tracked, far inside 1% of N.
TOP_ITEMS_TRACKED = 4_096


def approx_jobs_by_location(fact_postings: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct job_ids per exact location string."""
    return fact_postings.groupBy("location").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("job_id", DISTINCT_LOG_REGISTERS)), F.lit(0)).cast("double").alias("estimated_jobs"),
    )


def approx_median_salary_by_title(fact_postings: DataFrame, dim_job_salaries: DataFrame) -> DataFrame:
    """Approximate median of med_salary over joined rows, per exact title."""
    joined = fact_postings.select("job_id", "title").join(
        dim_job_salaries.select("job_id", "med_salary").where(F.col("med_salary").isNotNull()), "job_id"
    )
    return (
        joined.groupBy("title")
        .agg(
            F.count("med_salary").alias("pay_rows"),
            F.percentile_approx("med_salary", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_salary"),
        )
        .where(F.col("pay_rows") >= 1)
    )


def approx_top_skills(dim_job_skills: DataFrame, k: int = 20, share: float = 0.04) -> DataFrame:
    """The most demanded skill names from a frequent-items sketch.

    Names are encoded so that NULL (unknown codes) is an item of its own.
    A name is returned when its estimate reaches `share` of all rows: with a
    count error far below 1%, every name above 5% is kept and none below 3%.
    """
    item = F.when(F.col("skill_name").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col("skill_name")))
    sketch = dim_job_skills.select(item.alias("item")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(item, {k}, {TOP_ITEMS_TRACKED})").alias("top"),
    )
    entries = sketch.select("n", F.explode("top").alias("e"))
    return entries.select(
        F.when(F.col("e.item") == "0", F.lit(None).cast("string"))
        .otherwise(F.expr("substring(e.item, 2)"))
        .alias("skill_name"),
        F.col("e.count").cast("bigint").alias("estimated_count"),
        "n",
    ).where(F.col("estimated_count") >= F.lit(share) * F.col("n")).drop("n")
