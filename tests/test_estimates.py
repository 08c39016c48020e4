"""Estimated pay: accuracy on jobs not learnt from, and independence from a job's own pay."""

import math
from statistics import median

from pyspark.sql import functions as F

from postingkit import jobs
from postingkit.plans.estimates import salary_estimates


def test_estimates_are_closer_than_the_typical_pay(spark, odd_dir):
    rows = jobs.salary_estimates(spark, odd_dir).collect()
    assert len(rows) == jobs.drop_duplicates(spark, odd_dir).count()
    assert all(math.isfinite(r["estimated_salary"]) for r in rows)
    enriched = {(r["job_id"], r["posting_type"], r["posting_updated"]): r for r in jobs.enrich_postings(spark, odd_dir).collect()}
    known = [r for r in rows if r["avg_salary"] is not None]
    assert {tuple(r)[:3]: r["avg_salary"] for r in known} == {k: r["avg_salary"] for k, r in enriched.items()}
    unit = lambda r: enriched[tuple(r)[:3]]["salary_frequency"]
    typical = {u: median(r["avg_salary"] for r in known if unit(r) == u) for u in {unit(r) for r in known}}
    error = sum(abs(r["avg_salary"] - r["estimated_salary"]) for r in known)
    assert error <= 0.9 * sum(abs(r["avg_salary"] - typical[unit(r)]) for r in known)


def test_own_pay_and_repeats_do_not_matter(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/postings.parquet")
    job = raw.where("salary_range_to >= salary_range_from").agg(F.min("job_id")).first()[0]
    changed = raw.withColumns({c: F.when(F.col("job_id") == job, 9e9).otherwise(F.col(c)) for c in ("salary_range_from", "salary_range_to")})
    estimate = lambda df: {tuple(r)[:3]: r["estimated_salary"] for r in salary_estimates(df).collect()}
    before, after = estimate(raw), estimate(changed.unionAll(changed))
    own = {k for k in before if k[0] == job}
    assert own and all(abs(before[k] - after[k]) <= 0.011 for k in own)
    assert before.keys() == after.keys() and before != after


def test_without_usable_pay_there_is_no_estimate(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/postings.parquet")
    rows = salary_estimates(raw.withColumn("salary_range_to", F.lit(None).cast("double"))).collect()
    assert rows and all(r["estimated_salary"] is None and r["avg_salary"] is None for r in rows)
    assert salary_estimates(raw.limit(0)).count() == 0
