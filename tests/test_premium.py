"""Education premiums against a least-squares fit of all rows, on made-up pay."""

import random

import numpy as np
import pytest

from postingkit import jobs
from postingkit.plans.premium import education_pay_premium

SCHEMA = "job_category string, education_level string, annual double"


def test_premiums_match_a_fit_of_all_rows(spark):
    chance = random.Random(13)
    levels, categories = ["Other", "Masters", "PhD", "Bachelors"], ["a", "b", None, "c", "d"]
    rows = [(c, e, 1e4 * i + 5e3 * j + chance.gauss(0, 900)) for i, c in enumerate(categories) for j, e in enumerate(levels) for _ in range(chance.randint(0, 6))]
    x = np.array([[c == k for k in categories] + [e == k for k in levels[1:]] for c, e, _ in rows], float)
    fitted = np.linalg.lstsq(x, np.array([y for *_, y in rows]), rcond=None)[0][len(categories):]
    apart = [("z", "Vocational", 5.0), ("z", "HighSchool", 7.0), ("a", "PhD", None)]
    got = {r["education_level"]: (r["postings"], r["premium"]) for r in education_pay_premium(spark.createDataFrame(rows + apart, SCHEMA)).collect()}
    for level, amount in zip(levels, [0, *fitted]):
        assert got[level] == (sum(e == level for _, e, _ in rows), pytest.approx(amount, abs=1e-6))
    assert got["Vocational"] == got["HighSchool"] == (1, None) and len(got) == 6


def test_odd_tables(spark, odd_dir):
    rows = jobs.education_pay_premium(spark, odd_dir).collect()
    assert {r["education_level"]: r["premium"] for r in rows}["Other"] == 0 and all(r["premium"] is not None for r in rows)
    assert education_pay_premium(spark.createDataFrame([], SCHEMA)).count() == 0
