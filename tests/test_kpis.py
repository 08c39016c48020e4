"""KPIs on the three base postings, worked out by hand, plus edge cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from postingkit.operators import aggregates as agg
from postingkit.functions.numbers import mean_half_up
from postingkit.plans import postings as P


@pytest.fixture
def enriched(base_postings):
    return P.enriched_postings(base_postings)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_base_kpis(enriched):
    k = P.kpis(enriched)
    assert rows(k["top_categories"]) == [("Engineering", 3, 64000.17), ("Legal", 1, 120000.0), (None, 1, 32000.0)]
    assert rows(k["salary_distribution"]) == [
        ("Legal", 120000.0, 120000.0, 120000.0, 120000.0),
        ("Engineering", 50000.0, 80000.5, 64000.17, 62000.0),
        (None, 32000.0, 32000.0, 32000.0, 32000.0),
    ]
    expected = np.corrcoef([5, 4, 1, 6], [80000.5, 62000, 50000, 120000])[0, 1]
    assert k["education_salary_corr"].first()[0] == pytest.approx(expected)
    assert rows(k["top_posting_per_agency"]) == [("Parks", "Counsel", 120000.0), ("Transit", "Bridge Inspector", 80000.5)]
    assert rows(k["recent_salary_by_agency"]) == [("Parks", 85000.0), ("Transit", 62000.0)]
    assert rows(k["top_skills"]) == [
        ("negotiation", 120000.0), ("autocad", 80000.5), ("welding", 65000.25), ("climbing", 50000.0),
    ]
    assert rows(P.category_chart_series(enriched)) == [("Engineering", 3), ("Legal", 1), (None, 1)]


def test_means_are_rounded_once_and_leave_nothing_out(spark):
    data = [("a", 133907.04499999998), ("b", 32774.895), ("c", 1e21), ("c", 2.0), ("d", 9e19), ("d", 9e19), ("e", None)]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_half_up("v").alias("m")).collect()}
    assert got == {"a": 133907.04, "b": 32774.9, "c": 5e20, "d": 9e19, "e": None}


def test_lower_median(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (4, 1, 3, 2)] + [("b", 5.0)], "k string, v double")
    assert sorted(rows(agg.lower_median_exact(df, "k", "v"))) == [("a", 2.0), ("b", 5.0)]
    assert sorted(rows(agg.group_distribution(df, "k", "v").select("k", "median_salary"))) == [("a", 2.0), ("b", 5.0)]
    exact = agg.group_distribution(df, "k", "v", exact=True).select("k", "median_salary")
    assert sorted(rows(exact)) == [("a", 2.0), ("b", 5.0)]


def test_exact_median_with_repeats_and_null_group(spark):
    vals = [(None, 1.0), (None, 1.0), (None, 9.0), ("x", 3.0), ("x", 3.0), ("x", 3.0), ("x", 7.0), ("x", 8.0)]
    df = spark.createDataFrame(vals, "k string, v double").repartition(3)
    assert sorted(rows(agg.lower_median_exact(df, "k", "v")), key=str) == sorted([(None, 1.0), ("x", 3.0)], key=str)


def test_top_posting_tie_goes_to_smaller_title(spark):
    df = spark.createDataFrame(
        [("A", "Zeta", 10.0), ("A", "Alpha", 10.0), ("A", None, 10.0), ("B", None, 5.0), ("B", "Low", 1.0)],
        "agency string, business_title string, avg_salary double",
    )
    assert rows(P.top_posting_per_agency(df)) == [("A", "Alpha", 10.0), ("B", None, 5.0)]
    top3 = rows(P.top_postings_per_agency(df))
    assert top3 == [("A", 1, "Alpha", 10.0), ("A", 2, "Zeta", 10.0), ("A", 3, None, 10.0),
                    ("B", 1, None, 5.0), ("B", 2, "Low", 1.0)]


def test_recent_cutoff_is_inclusive(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 1), 10.0), ("A", dt.date(2022, 1, 1), 20.0), ("B", dt.date(2021, 12, 31), 99.0)],
        "agency string, posting_date date, avg_salary double",
    )
    assert rows(P.recent_salary_by_agency(df)) == [("A", 15.0)]
    assert rows(P.recent_salary_by_agency(df, as_of="2023-12-31")) == [("B", 99.0), ("A", 15.0)]


def test_empty_input_gives_empty_reports(spark):
    df = spark.createDataFrame([], "agency string, posting_date date, avg_salary double, edu_rank int")
    assert rows(P.recent_salary_by_agency(df)) == []
    assert rows(P.education_salary_corr(df)) == [(None,)]


def test_top_categories_ties_by_name_null_last(spark):
    data = [(c, 1.0) for c in ["b", "a", None, "c"]] + [("z", 1.0), ("z", 1.0)]
    df = spark.createDataFrame(data, "job_category string, avg_salary double")
    assert [r[0] for r in P.top_categories(df, k=4).collect()] == ["z", "a", "b", "c"]


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    one = P.enriched_postings(raw.coalesce(1))
    many = P.enriched_postings(raw.repartition(7))
    for name in ("top_categories", "top_posting_per_agency", "recent_salary_by_agency", "top_skills"):
        a, b = rows(P.kpis(one)[name]), rows(P.kpis(many)[name])
        assert a == b, name
    sa = sorted(rows(P.salary_distribution_exact(one)), key=str)
    sb = sorted(rows(P.salary_distribution_exact(many)), key=str)
    assert sa == sb


def test_midpoint_lies_between_bounds(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    out = P.enriched_postings(raw, ["job_category"])
    bad = out.where((F.col("avg_salary") < F.col("salary_range_from")) | (F.col("avg_salary") > F.col("salary_range_to")))
    assert bad.count() == 0


def test_one_row_per_agency(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    out = P.top_posting_per_agency(P.enriched_postings(raw, ["agency", "business_title"]))
    assert out.count() == out.select("agency").distinct().count()


def test_exact_median_on_large_skewed_groups(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    hot = np.round(rng.lognormal(11, 0.4, 60000), 2)
    cold = np.round(rng.normal(50000, 9000, 501), 2)
    ties = np.array([10.0] * 3000 + [20.0] * 2999)
    data = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [(None, float(v)) for v in ties]
    df = spark.createDataFrame(data, "k string, v double").repartition(8)
    got = {r[0]: r[1] for r in agg.lower_median_exact(df, "k", "v", accuracy=1000, band=4).collect()}

    def lower_median(xs):
        xs = np.sort(xs)
        return float(xs[(len(xs) + 1) // 2 - 1])

    assert got == {"hot": lower_median(hot), "cold": lower_median(cold), None: lower_median(ties)}


def test_exact_median_fallback_when_bracket_misses(spark):
    # A made-up bracket that misses on purpose: the fallback must still find the exact median.
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 12)] + [("b", 5.0), ("b", 7.0)], "k string, v double")
    bracket = spark.createDataFrame([("a", 6, 9.0, 10.0), ("b", 1, 5.0, 7.0)],
                                    "k string, _target long, _lo double, _hi double")
    got = sorted(rows(agg.median_within_bracket(df, bracket, "k", "v")))
    assert got == [("a", 6.0), ("b", 5.0)]


@pytest.mark.parametrize("name", ["salary_distribution_exact", "top_skills_per_category", "agency_salary_summary",
                                  "export_top_categories", "recent_salary_by_agency"])
def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir, name):
    from postingkit import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(rows(getattr(jobs, name)(spark, odd_dir)), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(rows(getattr(jobs, name)(spark, odd_dir)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_missing_tables_folder_fails(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from postingkit import jobs

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.top_categories(spark, str(tmp_path / "nowhere")).collect()
