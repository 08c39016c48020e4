"""Every job with a DuckDB version agrees with it on the small and the odd tables."""

import math

import duckdb
import pytest

from postingkit import duckdb_sql as sql
from postingkit import jobs

CHECKS = {
    "drop_duplicates": (jobs.drop_duplicates, sql.DROP_DUPLICATES),
    "parse_dates": (jobs.parse_posting_dates, sql.PARSE_DATES),
    "require_values": (jobs.require_posting_values, sql.REQUIRE_VALUES),
    "valid_salary_range": (jobs.valid_salary_range, sql.VALID_SALARY_RANGE),
    "clean_postings": (jobs.clean_postings, sql.CLEAN_POSTINGS),
    "rejected_postings": (jobs.rejected_postings, sql.REJECTED_POSTINGS),
    "latest_posting_versions": (jobs.latest_posting_versions, sql.LATEST_POSTING_VERSIONS),
    "unknown_agencies": (jobs.unknown_agencies, sql.UNKNOWN_AGENCIES),
    "salary_midpoint": (jobs.salary_midpoint, sql.SALARY_MIDPOINT),
    "education_level": (jobs.education_level, sql.EDUCATION_LEVEL),
    "education_rank": (jobs.education_rank, sql.EDUCATION_RANK),
    "enrich_postings": (jobs.enrich_postings, sql.ENRICH_POSTINGS),
    "location_filter": (jobs.location_filter, sql.LOCATION_FILTER),
    "skill_tokens": (jobs.skill_tokens, sql.SKILL_TOKENS),
    "skill_salary_all": (jobs.skill_salary_all, sql.SKILL_SALARY_ALL),
    "education_mix_by_category": (jobs.education_mix_by_category, sql.EDUCATION_MIX_BY_CATEGORY),
    "salary_by_education": (jobs.salary_by_education, sql.SALARY_BY_EDUCATION),
    "top_categories": (jobs.top_categories, sql.TOP_CATEGORIES),
    "salary_distribution": (jobs.salary_distribution, sql.SALARY_DISTRIBUTION),
    "salary_distribution_exact": (jobs.salary_distribution_exact, sql.SALARY_DISTRIBUTION_EXACT),
    "education_salary_corr": (jobs.education_salary_corr, sql.EDUCATION_SALARY_CORR),
    "top_posting_per_agency": (jobs.top_posting_per_agency, sql.TOP_POSTING_PER_AGENCY),
    "recent_salary_by_agency": (jobs.recent_salary_by_agency, sql.RECENT_SALARY_BY_AGENCY),
    "top_skills": (jobs.top_skills, sql.TOP_SKILLS),
    "category_chart_series": (jobs.category_chart_series, sql.CATEGORY_CHART_SERIES),
    "recent_salary_by_category": (jobs.recent_salary_by_category, sql.RECENT_SALARY_BY_CATEGORY),
    "top_postings_per_agency": (jobs.top_postings_per_agency, sql.TOP_POSTINGS_PER_AGENCY),
    "top_skills_per_category": (jobs.top_skills_per_category, sql.TOP_SKILLS_PER_CATEGORY),
    "education_salary_corr_by_category": (jobs.education_salary_corr_by_category,
                                          sql.EDUCATION_SALARY_CORR_BY_CATEGORY),
    "monthly_postings_by_category": (jobs.monthly_postings_by_category, sql.MONTHLY_POSTINGS_BY_CATEGORY),
    "salary_deciles_approx": (jobs.salary_deciles_approx, sql.SALARY_DECILES_APPROX),
    "agency_salary_summary": (jobs.agency_salary_summary, sql.AGENCY_SALARY_SUMMARY),
    "top_agencies": (jobs.top_agencies, sql.TOP_AGENCIES),
    "recent_salary_by_agency_as_of": (jobs.recent_salary_by_agency_as_of, sql.RECENT_SALARY_BY_AGENCY_AS_OF),
    "agency_category_counts": (jobs.agency_category_counts, sql.AGENCY_CATEGORY_COUNTS),
    "postings_kpi_report": (jobs.postings_kpi_report, sql.ENRICH_POSTINGS),
    "salary_by_category_and_frequency": (jobs.salary_by_category_and_frequency,
                                         sql.SALARY_BY_CATEGORY_AND_FREQUENCY),
    "posting_revisions": (jobs.posting_revisions, sql.POSTING_REVISIONS),
    "late_loads_by_agency": (jobs.late_loads_by_agency, sql.LATE_LOADS_BY_AGENCY),
    "skill_salary_by_frequency": (jobs.skill_salary_by_frequency, sql.SKILL_SALARY_BY_FREQUENCY),
    "annualized_salary_by_category": (jobs.annualized_salary_by_category, sql.ANNUALIZED_SALARY_BY_CATEGORY),
    "skill_pairs": (jobs.skill_pairs, sql.SKILL_PAIRS),
    "open_jobs_by_month": (jobs.open_jobs_by_month, sql.OPEN_JOBS_BY_MONTH),
    "top_categories_by_export": (jobs.top_categories_by_export, sql.TOP_CATEGORIES_BY_EXPORT),
    "days_open_by_category": (jobs.days_open_by_category, sql.DAYS_OPEN_BY_CATEGORY),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "%.6g" % x if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return len(a) == len(b)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("postings", "agencies", "posting_exports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_duckdb(spark, tables, name):
    folder, con = tables
    job, text = CHECKS[name]
    got = sorted(([_norm(v) for v in r] for r in job(spark, folder).collect()), key=_key)
    want = sorted(([_norm(v) for v in r] for r in con.sql(text).fetchall()), key=_key)
    assert _same(got, want), (len(got), len(want))
