"""Postings domain: column names, business rules, cleaning, enrichment and the KPIs.

The chain every report reads is ``clean_postings`` then ``enrich_postings``:

1. drop rows that repeat another row in every column (judged on raw text);
2. parse ``posting_date`` and ``post_until``; unparseable text becomes NULL;
3. require a posting date and both salary bounds (a NaN bound is missing);
4. reject inverted salary ranges (``salary_range_to < salary_range_from``);
5. add ``avg_salary``, ``education_level`` and ``edu_rank``.

Pruning: a raw postings table promises that rows equal on ``VERSION_KEY`` are equal
in every column.  So distinct rows of ``VERSION_KEY`` plus any other columns are in
one-to-one correspondence with distinct full rows, and a report that needs only a
few columns can remove repeats on those columns alone.  ``postings_for`` does that:
at scale it keeps multi-kilobyte descriptions out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingkit.functions.dates import parse_iso_date
from postingkit.functions.numbers import midpoint
from postingkit.functions.text import keyword_label, ordinal
from postingkit.operators import aggregates as agg
from postingkit.operators.cleaning import (
    drop_duplicate_rows,
    first_failure,
    keep_ordered_range,
    parse_dates,
    require_values,
    value_present,
)
from postingkit.operators.text import explode_terms, keep_mentions

# The 25 columns of a posting row, in table order.
POSTING_COLUMNS = (
    "job_id", "agency", "posting_type", "num_positions", "business_title",
    "civil_service_title", "title_code_no", "level", "job_category",
    "full_time_part_time_indicator", "career_level", "salary_range_from",
    "salary_range_to", "salary_frequency", "work_location", "division_work_unit",
    "job_description", "minimum_qual_requirements", "preferred_skills",
    "additional_information", "residency_requirement", "posting_date", "post_until",
    "posting_updated", "process_date",
)

# Stored schema of the raw postings table.
POSTINGS_SCHEMA = (
    "job_id BIGINT, agency STRING, posting_type STRING, num_positions INT, business_title STRING, "
    "civil_service_title STRING, title_code_no STRING, level STRING, job_category STRING, "
    "full_time_part_time_indicator STRING, career_level STRING, salary_range_from DOUBLE, "
    "salary_range_to DOUBLE, salary_frequency STRING, work_location STRING, division_work_unit STRING, "
    "job_description STRING, minimum_qual_requirements STRING, preferred_skills STRING, "
    "additional_information STRING, residency_requirement STRING, posting_date STRING, post_until STRING, "
    "posting_updated TIMESTAMP, process_date TIMESTAMP"
)

# Stored schema of the agency registry.
AGENCIES_SCHEMA = "agency_id BIGINT, agency_name STRING, agency_code STRING, acronym STRING, active BOOLEAN"

# Rows of the raw postings table that agree on these agree in every column.
VERSION_KEY = ("job_id", "posting_type", "posting_updated")

DATE_COLUMNS = ("posting_date", "post_until")
SALARY_LOW = "salary_range_from"
SALARY_HIGH = "salary_range_to"
CLEANING_INPUTS = ("posting_date", SALARY_LOW, SALARY_HIGH)
EDUCATION_TEXT = "minimum_qual_requirements"

# Education keywords, tested in this order as lower-case substrings of the
# minimum qualification text; the first hit names the label.
EDUCATION_RULES = (
    ("phd", "PhD"),
    ("doctorate", "Doctorate"),
    ("master", "Masters"),
    ("graduate", "Graduate"),
    ("bachelor", "Bachelors"),
    ("associate", "Associates"),
    ("vocational", "Vocational"),
    ("high school", "HighSchool"),
)
EDUCATION_DEFAULT = "Other"

# Ordinal rank of each education label; Other (no recognized level) is 0.
EDUCATION_RANKS = {
    "PhD": 6,
    "Doctorate": 6,
    "Masters": 5,
    "Graduate": 5,
    "Bachelors": 4,
    "Associates": 2,
    "Vocational": 1,
    "HighSchool": 1,
}
EDUCATION_RANK_DEFAULT = 0

# Places in the city, searched as whole words in the lower-cased work location.
CITY_PLACES = (
    "manhattan", "nyc", "new york", "bronx", "brooklyn", "queens", "staten island",
    "ny ny", "ny, ny",
)

# Skill lists split at runs of these characters.
SKILL_SEPARATORS = ",;/|"
# Characters deleted from each skill token: curly quotes, en and em dashes, and , . ( ) [ ] :
SKILL_STRIP_CHARS = "‘’“”–—,.()[]:"
# Tokens equal to one of these words are not skills.
SKILL_STOPWORDS = (
    "ability", "and", "demonstrated", "etc", "excellent", "experience", "good",
    "including", "knowledge", "or", "preferred", "required", "responsibilities",
    "skills", "strong", "with", "year", "years",
)

# Months covered by the recent-salary reports.
RECENT_MONTHS = 24
# Size of the top-k reports.
TOP_K = 10

REJECT_REASONS = ("bad_posting_date", "missing_salary_from", "missing_salary_to", "inverted_salary_range")


# --------------------------------------------------------------------------- cleaning


def postings_for(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a raw postings table to ``VERSION_KEY``, the cleaning inputs and ``columns``.

    Valid only for tables where rows equal on ``VERSION_KEY`` are copies (see the
    module notes); repeats are then removed on the projected columns alone.
    """
    wanted = list(dict.fromkeys([*VERSION_KEY, *CLEANING_INPUTS, *columns]))
    return raw.select(*wanted)


def clean_postings_rows(df: DataFrame) -> DataFrame:
    """The row-by-row part of cleaning: parse both dates, require date and bounds,
    reject inverted ranges.  Repeats are left alone."""
    parsed = parse_dates(df, [c for c in DATE_COLUMNS if c in df.columns])
    return keep_ordered_range(require_values(parsed, CLEANING_INPUTS), SALARY_LOW, SALARY_HIGH)


def clean_postings(df: DataFrame) -> DataFrame:
    """Remove repeated rows, parse both dates, require date and bounds, reject inverted ranges.

    Repeats are judged on the raw text before parsing.  A bad ``post_until`` only
    becomes NULL and never drops a row.
    """
    return clean_postings_rows(drop_duplicate_rows(df))


def rejection_reason(df: DataFrame) -> Column:
    """The first cleaning rule a raw (date-as-text) row fails, or NULL when it passes."""
    return first_failure(
        [
            ("bad_posting_date", parse_iso_date("posting_date").isNotNull()),
            ("missing_salary_from", value_present(df, SALARY_LOW)),
            ("missing_salary_to", value_present(df, SALARY_HIGH)),
            ("inverted_salary_range", F.col(SALARY_HIGH) >= F.col(SALARY_LOW)),
        ]
    )


def rejected_postings(df: DataFrame) -> DataFrame:
    """Distinct raw rows that cleaning drops, dates still text, with the first failing rule.

    Together with ``clean_postings`` this accounts for every distinct row once.
    """
    distinct = drop_duplicate_rows(df)
    return distinct.withColumn("reason", rejection_reason(distinct)).where(F.col("reason").isNotNull())


# ------------------------------------------------------------------------- enrichment


def education_level(text: str | Column = EDUCATION_TEXT) -> Column:
    """Highest degree keyword mentioned in the qualification text (see ``EDUCATION_RULES``)."""
    return keyword_label(text, EDUCATION_RULES, EDUCATION_DEFAULT)


def education_rank(label: str | Column = "education_level") -> Column:
    """Ordinal rank of an education label (see ``EDUCATION_RANKS``)."""
    return ordinal(label, EDUCATION_RANKS, EDUCATION_RANK_DEFAULT)


def enrich_postings(df: DataFrame) -> DataFrame:
    """Add ``avg_salary`` (range midpoint, unrounded, pay units as given),
    ``education_level`` and ``edu_rank``.  No row is added or removed.

    The education columns need ``minimum_qual_requirements``; a table pruned
    without it (see ``postings_for``) gets ``avg_salary`` only.
    """
    out = df.withColumn("avg_salary", midpoint(SALARY_LOW, SALARY_HIGH))
    if EDUCATION_TEXT in df.columns:
        out = out.withColumn("education_level", education_level()).withColumn("edu_rank", education_rank())
    return out


def enriched_postings(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean and enrich a raw postings table.

    With ``columns`` the table is first pruned by ``postings_for`` to what the
    caller needs, which keeps the repeat removal's shuffle narrow.
    """
    source = raw if columns is None else postings_for(raw, columns)
    return enrich_postings(clean_postings(source))


# ----------------------------------------------------------------------- text steps


def in_city(df: DataFrame, column: str = "work_location") -> DataFrame:
    """Rows whose work location names a place in the city (see ``CITY_PLACES``)."""
    return keep_mentions(df, column, CITY_PLACES)


def skill_tokens(df: DataFrame, keep: Sequence[str] = ("avg_salary",)) -> DataFrame:
    """One row per cleaned skill token of ``preferred_skills``, carrying ``keep``."""
    return explode_terms(
        df,
        "preferred_skills",
        separators=SKILL_SEPARATORS,
        strip_chars=SKILL_STRIP_CHARS,
        stopwords=SKILL_STOPWORDS,
        out="skill",
        keep=keep,
    )


# ------------------------------------------------------------------------------ KPIs


def top_categories(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` job categories with the most postings and their mean salary (2 places)."""
    return agg.top_groups(enriched, "job_category", "avg_salary", k=k)


def category_chart_series(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """Data of the category bar chart: the top categories and their posting counts."""
    return top_categories(enriched, k).select("job_category", "job_count")


def salary_distribution(enriched: DataFrame) -> DataFrame:
    """Per category: min, max, rounded mean and approximate median of ``avg_salary``."""
    return agg.group_distribution(enriched, "job_category", "avg_salary")


def salary_distribution_exact(enriched: DataFrame) -> DataFrame:
    """Per category: min, max, rounded mean and exact lower median of ``avg_salary``."""
    return agg.group_distribution_exact(enriched, "job_category", "avg_salary")


def recognized_education(enriched: DataFrame) -> DataFrame:
    """Postings naming a recognized education level (rank above 0)."""
    return enriched.where(F.col("edu_rank") > 0)


def education_salary_corr(enriched: DataFrame) -> DataFrame:
    """One row: Pearson correlation of ``edu_rank`` and ``avg_salary`` over ranked postings."""
    return agg.correlation(recognized_education(enriched), "edu_rank", "avg_salary")


def top_posting_per_agency(enriched: DataFrame) -> DataFrame:
    """Each agency's best-paid posting; ties go to the smaller title, NULL title last."""
    best = agg.top_per_group(enriched, "agency", "avg_salary", "business_title", n=1)
    return best.select("agency", "business_title", "avg_salary").orderBy(
        F.col("avg_salary").desc_nulls_last(), F.col("agency").asc_nulls_last()
    )


def top_postings_per_agency(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` best-paid postings per agency, ranked from 1."""
    ranked = agg.top_per_group(enriched, "agency", "avg_salary", "business_title", n=n, rank_name="rank")
    return ranked.select("agency", "rank", "business_title", "avg_salary")


def recent_salary_by(enriched: DataFrame, key: str, as_of: str | None = None) -> DataFrame:
    """Mean salary per ``key`` over the last ``RECENT_MONTHS`` months (2 places).

    The window ends at the latest posting date of the whole table unless
    ``as_of`` fixes it.
    """
    return agg.trailing_mean(enriched, key, "avg_salary", "posting_date", months=RECENT_MONTHS, as_of=as_of)


def recent_salary_by_agency(enriched: DataFrame, as_of: str | None = None) -> DataFrame:
    """Mean salary per agency over the data's last 24 months."""
    return recent_salary_by(enriched, "agency", as_of)


def top_skills(enriched: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-paid skills among postings located in the city."""
    return agg.top_terms(skill_tokens(in_city(enriched)), "skill", "avg_salary", k=k)


def kpis(enriched: DataFrame) -> dict[str, DataFrame]:
    """The six KPI tables of one enriched table, in report order (all lazy)."""
    return {
        "top_categories": top_categories(enriched),
        "salary_distribution": salary_distribution(enriched),
        "education_salary_corr": education_salary_corr(enriched),
        "top_posting_per_agency": top_posting_per_agency(enriched),
        "recent_salary_by_agency": recent_salary_by_agency(enriched),
        "top_skills": top_skills(enriched),
    }


# Columns of the enriched table each report reads (besides the cleaning inputs).
KPI_COLUMNS = (
    "job_category", "agency", "business_title", "minimum_qual_requirements",
    "preferred_skills", "work_location",
)
