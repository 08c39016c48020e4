"""Reports give the same answers with ANSI mode on and off."""

import pytest

from postingkit import jobs

NAMES = ["clean_postings", "rejected_postings", "top_categories", "education_salary_corr",
         "education_salary_corr_by_category", "salary_distribution_exact", "recent_salary_by_agency",
         "top_skills", "csv_ingest", "export_top_categories", "agency_salary_summary", "unknown_agencies"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", NAMES)
def test_same_answer_in_both_modes(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = _rows(getattr(jobs, name)(spark, odd_dir))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = _rows(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    if name == "rejected_postings":
        strict, lenient = [r[-1] for r in strict], [r[-1] for r in lenient]
    assert len(strict) == len(lenient)
    assert [str(r) for r in strict] == [str(r) for r in lenient]
