"""Pay estimated from a posting's other fields, by models that never saw the posting's own job.

Jobs are dealt into folds by a hash of ``job_id``.  Each fold gets a model learnt from the
other folds: the typical pay of each pay unit, and a ridge regression that tells from the
words of the title, the categories and the education level by how much a posting is above
or below it.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingkit.functions.numbers import midpoint
from postingkit.operators.cleaning import drop_duplicate_rows
from postingkit.plans import postings as P
from postingkit.sinks.tables import run_folder, write_table

FOLDS = 5

#: Words, categories and levels that the regression knows, the most frequent ones.
FEATURES = 1000

#: Strength of the ridge, as the number of postings a word needs to count for about half its effect.
RIDGE = 30

#: Pay of more than this many times the typical one teaches no more than that.
HIGHEST_RATIO = 10.0


def _features() -> Column:
    """Words of the title, categories and education level, each marked by its kind."""
    marked = lambda kind, values: F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda x: F.concat(F.lit(kind), x))
    words = F.regexp_extract_all(F.lower("business_title"), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    categories = F.transform(F.split(F.lower("job_category"), ", "), F.trim)
    level = F.concat(F.lit("level:"), P.education_level())
    return F.concat(marked("word:", words), marked("category:", categories), F.array(level))


def _typical_pay(known: DataFrame) -> DataFrame:
    """Median pay by fold and unit over all *other* folds; unit NULL has that over all units."""
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    rows = known.select(F.explode(others).alias("fold"), "salary_frequency", "avg_salary")
    median = F.percentile_approx("avg_salary", 0.5).alias("typical")
    by_unit = rows.where("salary_frequency is not null").groupBy("fold", "salary_frequency").agg(median)
    return by_unit.unionByName(rows.groupBy("fold").agg(median).withColumn("salary_frequency", F.lit(None).cast("string")))


def salary_estimates(raw: DataFrame) -> DataFrame:
    """``avg_salary`` and ``estimated_salary`` of every distinct posting row, in the row's pay unit.

    ``avg_salary`` is NULL for rows that cleaning drops; they get an estimate all the
    same.  Where no other job has usable pay, the estimate is NULL.
    """
    folder = run_folder(raw.sparkSession, "salary_estimates")
    columns = ["salary_frequency", "business_title", "job_category", P.EDUCATION_TEXT]
    rows = drop_duplicate_rows(P.postings_for(raw, columns))
    pay = F.when(P.rejection_reason(rows).isNull(), midpoint(P.SALARY_LOW, P.SALARY_HIGH))
    fold = F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int")
    rows = rows.select(*P.VERSION_KEY, "salary_frequency", pay.alias("avg_salary"), _features().alias("words"), fold.alias("fold"))
    rows = write_table(rows, f"{folder}/rows")

    known = rows.where(F.abs("avg_salary") < float("inf"))
    typical = write_table(_typical_pay(known), f"{folder}/typical")
    counts = {r["fold"]: r["count"] for r in known.groupBy("fold").count().collect()}
    learnt_from = {f: sum(counts.values()) - counts.get(f, 0) for f in range(FOLDS)}
    result = [*P.VERSION_KEY, "avg_salary", "estimated_salary"]
    out = rows.where(~F.col("fold").isin([f for f, n in learnt_from.items() if n]))
    out = out.withColumn("estimated_salary", F.lit(None).cast("double")).select(*result)
    if not any(learnt_from.values()):
        return out
    vectors = CountVectorizer(inputCol="words", outputCol="features", vocabSize=FEATURES, binary=True).fit(rows)
    for number in (f for f, n in learnt_from.items() if n):
        mine = typical.where(F.col("fold") == number)
        unit = mine.where("salary_frequency is not null").select("salary_frequency", F.col("typical").alias("of_unit"))
        overall = mine.where("salary_frequency is null").select("typical").scalar()
        both = vectors.transform(rows.join(unit, "salary_frequency", "left").withColumn("typical", F.coalesce("of_unit", overall)))
        ratio = F.col("avg_salary") / F.when(F.col("typical") != 0, F.abs("typical")).otherwise(1.0)
        ratio = F.greatest(F.lit(-HIGHEST_RATIO), F.least(F.lit(HIGHEST_RATIO), ratio))
        usable = (F.col("fold") != number) & (F.abs("avg_salary") < float("inf"))
        ridge = LinearRegression(labelCol="ratio", regParam=RIDGE / learnt_from[number], standardization=False, solver="normal")
        model = ridge.fit(both.where(usable).select("features", ratio.alias("ratio")))
        # Rounding hides that sums of doubles depend on the order of rows in their last digits.
        estimate = F.round(F.col("prediction") * F.abs("typical"), 2).alias("estimated_salary")
        out = out.unionByName(model.transform(both.where(F.col("fold") == number)).select(*result[:-1], estimate))
    return out
