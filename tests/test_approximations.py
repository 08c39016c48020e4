"""Approximate reports stay within their stated error bounds (checked exactly on sf0.1)."""

import math
import os
from collections import defaultdict

import pytest

from postingkit import jobs
from postingkit.plans import postings as P


@pytest.fixture(scope="module")
def big_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def salaries_by_category(spark, big_dir):
    rows = P.enriched_postings(spark.read.parquet(f"{big_dir}/postings.parquet"), ["job_category"]).select(
        "job_category", "avg_salary").collect()
    groups = defaultdict(list)
    for c, v in rows:
        groups[c].append(v)
    return {c: sorted(vs) for c, vs in groups.items()}


def rank_window(values, target, slack):
    """Values whose 1-based rank (ties in any order) is within ``slack`` of ``target``."""
    lo, hi = max(1, target - slack), min(len(values), target + slack)
    return set(values[lo - 1:hi])


def test_approx_median_within_bound(spark, big_dir, salaries_by_category):
    for r in jobs.salary_distribution(spark, big_dir).collect():
        vals = salaries_by_category[r["job_category"]]
        n = len(vals)
        assert r["median_salary"] in rank_window(vals, math.ceil(n / 2), math.ceil(n / 10000))


def test_approx_deciles_within_bound_and_monotone(spark, big_dir, salaries_by_category):
    by_cat = defaultdict(dict)
    for r in jobs.salary_deciles_approx(spark, big_dir).collect():
        by_cat[r["job_category"]][r["decile"]] = r["value"]
    assert by_cat.keys() == salaries_by_category.keys()
    for cat, deciles in by_cat.items():
        vals = salaries_by_category[cat]
        n = len(vals)
        assert sorted(deciles) == list(range(1, 10))
        assert [deciles[d] for d in range(1, 10)] == sorted(deciles.values())
        for d, v in deciles.items():
            assert v in rank_window(vals, math.ceil(d * n / 10), math.ceil(n / 1000))


def test_exact_median_is_exact(spark, big_dir, salaries_by_category):
    for r in jobs.salary_distribution_exact(spark, big_dir).collect():
        vals = salaries_by_category[r["job_category"]]
        assert r["median_salary"] == vals[math.ceil(len(vals) / 2) - 1]
        assert (r["min_salary"], r["max_salary"]) == (vals[0], vals[-1])


def test_distinct_skills_within_five_percent(spark, big_dir):
    df = P.enriched_postings(spark.read.parquet(f"{big_dir}/postings.parquet"), ["job_category", "preferred_skills"])
    tokens = P.skill_tokens(df, keep=["job_category"]).collect()
    exact, counts = defaultdict(set), defaultdict(int)
    for c, s in tokens:
        exact[c].add(s)
        counts[c] += 1
    got = {r["job_category"]: (r["skills"], r["token_rows"])
           for r in jobs.distinct_skills_per_category_approx(spark, big_dir).collect()}
    assert got.keys() == exact.keys()
    for c, (skills, token_rows) in got.items():
        assert token_rows == counts[c]
        assert abs(skills - len(exact[c])) <= math.ceil(0.05 * len(exact[c]))
