"""Occupations behind free-text job titles.

Two titles belong to one family if they name the same work.  Case, spacing,
word forms and abbreviations do not matter, nor do the rank of the job
(Senior, Junior, II) or its circumstances (Remote, Night Shift, Contract).
A field behind the role moves before it: `Manager, Marketing` is a `marketing manager`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that only tell the rank of a job when they stand before its name.
RANKS = (
    "senior", "junior", "lead", "chief", "staff", "principal", "associate", "assistant", "head", "deputy",
    "vice", "trainee", "apprentice", "intern", "entry", "mid", "experienced", "level", "of", "the",
)
# Levels behind the name of a job.
LEVELS = ("i", "ii", "iii", "iv", "v", "1", "2", "3", "4", "5", "level", "senior", "junior", "intern", "trainee", "apprentice")
# Where, when and on what terms a job is done.
CIRCUMSTANCES = (
    "remote", "hybrid", "on[- ]?site", "work from home", "wfh", "part[- ]?time", "full[- ]?time", "contract(?:or)?", "temporary",
    "temp", "permanent", "seasonal", "freelance", "(?:night|day|evening|weekend|1st|2nd|3rd|first|second|third) shifts?",
    "nights", "weekends", "bilingual", "urgent(?:ly)?", "hiring", "immediate start", "sign[- ]on bonus",
)
# Short forms and other spellings of words in titles.
SPELLINGS = {
    "sr": "senior", "snr": "senior", "jr": "junior", "jnr": "junior", "asst": "assistant", "assoc": "associate", "mgr": "manager",
    "mngr": "manager", "dir": "director", "eng": "engineer", "engr": "engineer", "dev": "developer", "admin": "administrator",
    "rep": "representative", "coord": "coordinator", "spec": "specialist", "tech": "technician", "mktg": "marketing",
    "acct": "account", "ops": "operations", "hr": "human resources", "qa": "quality assurance", "vp": "vice president",
    "rn": "registered nurse", "co-ordinator": "coordinator", "adviser": "advisor", "programmer": "developer",
}


def title_family(title: Column) -> Column:
    """The occupation that a title names, in lower case; NULL if the title has no letters or digits."""
    plain = F.regexp_replace(F.lower(title), rf"(?U)\b(?:{'|'.join(CIRCUMSTANCES)})\b", " ")
    # Parts are set off by commas, brackets, bars and slashes, or by dashes between spaces.
    parts = F.split(plain, r"(?U)\s*[,;:()\[\]|/]\s*|\s+[-–—]+(?:\s+|$)")
    named = F.filter(parts, lambda part: part.rlike(r"[\p{L}\p{N}]"))
    in_order = F.concat(F.slice(named, 2, F.greatest(F.size(named), F.lit(1))), F.slice(named, 1, 1))
    spelt = F.create_map(*[F.lit(word) for pair in SPELLINGS.items() for word in pair])
    words = F.filter(F.split(F.array_join(in_order, " "), r"[^\p{L}\p{N}&+#-]+"), lambda w: w.rlike(r"[\p{L}\p{N}]"))
    full = F.split(F.array_join(F.transform(words, lambda w: F.coalesce(spelt[w], w)), " "), " ")
    singular = F.transform(full, lambda w: F.regexp_replace(w, r"(?<=(?:er|or|ist|ant|ian|nurse))s$", ""))
    text = F.array_join(singular, " ")
    # A rank or level goes only if the name of a job is left.
    ranked = F.regexp_replace(text, rf"^(?:(?:{'|'.join(RANKS)}) )+(?=\S)", "")
    levelled = F.regexp_replace(ranked, rf"(?<=\S)(?: (?:{'|'.join(LEVELS)}))+$", "")
    return F.nullif(levelled, F.lit(""))


def title_families(fact_postings: DataFrame, dim_job_salaries: DataFrame) -> DataFrame:
    """Every title with its family, and how much the whole family is sought and paid.

    Columns: title, family, jobs (distinct jobs under this title), family_jobs,
    family_titles, and family_salary, the mean over the family's paid jobs of
    each job's mean median salary.  Repeated postings change nothing.
    """
    jobs = fact_postings.select("job_id", "title").distinct()
    pay = dim_job_salaries.groupBy("job_id").agg(F.avg("med_salary").cast("double").alias("pay"))
    titles = (
        jobs.join(pay, "job_id", "left")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("pay").alias("pay"), F.count("pay").alias("paid"))
        .withColumn("family", title_family(F.col("title")))
    )
    families = titles.groupBy("family").agg(
        F.sum("jobs").alias("family_jobs"),
        F.count(F.lit(1)).alias("family_titles"),
        F.try_divide(F.sum("pay"), F.sum("paid")).alias("family_salary"),
    )
    named = families.withColumnRenamed("family", "_family")
    return titles.join(named, F.col("family").eqNullSafe(F.col("_family"))).select(
        "title", "family", "jobs", "family_jobs", "family_titles", "family_salary"
    )
