"""Ready-to-run reports, one function per report: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the Parquet tables ``postings``,
``posting_exports`` and ``agencies``.  Each function reads only the columns its
report needs: on the postings table, repeats are removed on the report's columns
plus the version key (see ``plans.postings``), which keeps long text out of the
shuffle.  Jobs that must store something (quarantine tables, the current-postings
table, KPI reports) write into a new folder of the session's work folder
(``spark.checkpoint.dir``) and return the stored table.  ``csv_report`` takes the path
of CSV files instead of ``tables_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.functions.numbers import mean_half_up, midpoint
from postingkit.operators import aggregates as agg
from postingkit.operators import search
from postingkit.operators.cleaning import drop_duplicate_rows, keep_ordered_range, parse_dates, require_values
from postingkit.operators.families import term_families
from postingkit.operators.pairs import term_pairs
from postingkit.operators.profile import profile_columns
from postingkit.plans import agencies, estimates
from postingkit.plans import exports as E
from postingkit.plans import history, openings, pay_shifts, pay_units, premium
from postingkit.plans import postings as P
from postingkit.plans import reports as R
from postingkit.plans import sql_kpis as S
from postingkit.sinks.tables import latest_versions, run_folder, upsert_latest, write_quarantine, write_table
from postingkit.sources.tables import read_table

POSTINGS = "postings"
EXPORTS = "posting_exports"
AGENCIES = "agencies"


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POSTINGS, P.POSTINGS_SCHEMA)


def _exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORTS, E.EXPORTS_SCHEMA)


def _enriched(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Clean, enriched postings with just ``columns`` (plus key, dates and bounds)."""
    return P.enriched_postings(_postings(spark, tables_dir), columns)


_KEY = list(P.VERSION_KEY)


# ------------------------------------------------------------------ cleaning steps


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with rows that repeat another row in every column removed."""
    return drop_duplicate_rows(_postings(spark, tables_dir))


def parse_posting_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All postings rows with ``posting_date`` and ``post_until`` parsed to dates."""
    return parse_dates(_postings(spark, tables_dir), P.DATE_COLUMNS)


def require_posting_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings rows (dates parsed) with a posting date and both salary bounds."""
    return require_values(parse_dates(_postings(spark, tables_dir), P.DATE_COLUMNS), P.CLEANING_INPUTS)


def valid_salary_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw postings rows whose salary range is not inverted."""
    return keep_ordered_range(_postings(spark, tables_dir), P.SALARY_LOW, P.SALARY_HIGH)


def clean_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings after the full cleaning chain, all 25 columns, dates typed."""
    return P.clean_postings(_postings(spark, tables_dir))


def rejected_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings rows that cleaning drops, with their reason, stored as a quarantine table."""
    return write_quarantine(P.rejected_postings(_postings(spark, tables_dir)), "rejected_postings")


def latest_posting_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The current version of each (job_id, posting_type), merged into a current-postings table.

    ``table`` is the path of a table that lasts between runs; without it, a new one is started.
    """
    table = table or run_folder(spark, "current_postings")
    return upsert_latest(spark, table, _postings(spark, tables_dir), ["job_id", "posting_type"], "posting_updated")


def unknown_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw agency names matching no registered agency (ignoring case and spacing), with row counts."""
    return agencies.unknown_agencies(_postings(spark, tables_dir), read_table(spark, tables_dir, AGENCIES, P.AGENCIES_SCHEMA))


def agency_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest registered name for every agency name that the registry lacks."""
    registry = read_table(spark, tables_dir, AGENCIES, P.AGENCIES_SCHEMA)
    return agencies.agency_name_suggestions(_postings(spark, tables_dir), registry)


# ----------------------------------------------------------------------- features


def salary_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, salary bounds and ``avg_salary`` of each clean posting."""
    return _enriched(spark, tables_dir).select(*_KEY, P.SALARY_LOW, P.SALARY_HIGH, "avg_salary")


def education_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, qualification text and ``education_level`` of each clean posting."""
    df = P.clean_postings(P.postings_for(_postings(spark, tables_dir), ["minimum_qual_requirements"]))
    return df.select(*_KEY, "minimum_qual_requirements", P.education_level().alias("education_level"))


def education_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, ``education_level`` and ``edu_rank`` of each clean posting."""
    return _enriched(spark, tables_dir, "minimum_qual_requirements").select(*_KEY, "education_level", "edu_rank")


def enrich_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings, all 25 columns, plus ``avg_salary``, ``education_level`` and ``edu_rank``."""
    return P.enriched_postings(_postings(spark, tables_dir))


def location_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and work location of the clean postings located in the city."""
    return P.in_city(_enriched(spark, tables_dir, "work_location")).select(*_KEY, "work_location")


def skill_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per skill token occurrence of every clean posting, with its key and salary."""
    df = _enriched(spark, tables_dir, "preferred_skills")
    return P.skill_tokens(df, keep=[*_KEY, "avg_salary"]).select(*_KEY, "skill", "avg_salary")


def skill_salary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per skill over all clean postings: occurrences, distinct postings and mean salary."""
    tokens = P.skill_tokens(_enriched(spark, tables_dir, "preferred_skills"), keep=[*_KEY, "avg_salary"])
    return agg.term_stats(tokens, "skill", "avg_salary", _KEY)


def education_mix_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting count per category and education label, with the label's share of the category."""
    df = _enriched(spark, tables_dir, "job_category", "minimum_qual_requirements")
    return agg.share_within(df, "job_category", "education_level")


def salary_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per education label: rank, posting count, mean, min and max salary."""
    df = _enriched(spark, tables_dir, "minimum_qual_requirements")
    return df.groupBy("education_level").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("avg_salary").alias("mean_salary"),
        F.min("avg_salary").alias("min_salary"),
        F.max("avg_salary").alias("max_salary"),
    ).select(
        "education_level", P.education_rank("education_level").alias("edu_rank"),
        "job_count", "mean_salary", "min_salary", "max_salary",
    )


# ------------------------------------------------------------------------ reports


def postings_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and enrich postings once (cached), store the six KPIs; returns the enriched table."""
    return R.postings_report(spark, _postings(spark, tables_dir))["enriched"]


def export_kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every CSV export, clean and enrich once (cached), store the six KPIs; returns the enriched table."""
    return R.exports_report(spark, _exports(spark, tables_dir))["enriched"]


def csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read postings from a CSV file of any size, or a folder of files, and store the six KPIs; returns the enriched table."""
    return R.csv_report(spark, path)["enriched"]


def kpi_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six KPIs computed by SQL over the enriched postings, stored once and registered as the view ``jobs``."""
    view = S.register(write_table(_enriched(spark, tables_dir, *P.KPI_COLUMNS), f"{run_folder(spark, 'kpi_bundle')}/enriched"))
    return S.kpi_rows(S.sql_kpis(spark, view))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten job categories with the most clean postings, with their mean salary."""
    return P.top_categories(_enriched(spark, tables_dir, "job_category"))


def category_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar-chart data: the top ten categories and their posting counts."""
    return P.category_chart_series(_enriched(spark, tables_dir, "job_category"))


def salary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: min, max, mean and approximate median salary."""
    return P.salary_distribution(_enriched(spark, tables_dir, "job_category"))


def salary_distribution_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: min, max, mean and exact lower median salary."""
    return P.salary_distribution_exact(_enriched(spark, tables_dir, "job_category"))


def education_salary_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of education rank and salary over postings with a recognized level."""
    return P.education_salary_corr(_enriched(spark, tables_dir, "minimum_qual_requirements"))


def education_salary_corr_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: ranked postings and the correlation of education rank and salary."""
    df = P.recognized_education(_enriched(spark, tables_dir, "job_category", "minimum_qual_requirements"))
    return agg.correlation_by_group(df, "job_category", "edu_rank", "avg_salary")


def top_posting_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's best-paid clean posting."""
    return P.top_posting_per_agency(_enriched(spark, tables_dir, "agency", "business_title"))


def top_postings_per_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three best-paid clean postings per agency, ranked."""
    return P.top_postings_per_agency(_enriched(spark, tables_dir, "agency", "business_title"))


def recent_salary_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per agency over the data's last 24 months."""
    return P.recent_salary_by_agency(_enriched(spark, tables_dir, "agency"))


def recent_salary_by_agency_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2023-06-30") -> DataFrame:
    """Mean salary per agency over the 24 months before ``as_of`` (a fixed report date)."""
    return P.recent_salary_by_agency(_enriched(spark, tables_dir, "agency"), as_of=as_of)


def recent_salary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per job category over the data's last 24 months."""
    return P.recent_salary_by(_enriched(spark, tables_dir, "job_category"), "job_category")


def top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-paid skills among clean postings located in the city."""
    return P.top_skills(_enriched(spark, tables_dir, "work_location", "preferred_skills"))


def top_skills_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the ten best-paid skills among its postings located in the city."""
    df = P.in_city(_enriched(spark, tables_dir, "job_category", "work_location", "preferred_skills"))
    tokens = P.skill_tokens(df, keep=["job_category", "avg_salary"])
    return agg.top_terms_per_group(tokens, "job_category", "skill", "avg_salary")


def monthly_postings_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting count and mean salary per calendar month of posting and category."""
    df = _enriched(spark, tables_dir, "job_category").withColumn("month", F.trunc("posting_date", "month"))
    return agg.group_counts(df, ["month", "job_category"], "avg_salary")


def distinct_skills_per_category_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: estimated distinct skills (HyperLogLog++) and exact token occurrences."""
    df = _enriched(spark, tables_dir, "job_category", "preferred_skills")
    tokens = P.skill_tokens(df, keep=["job_category"])
    return agg.approx_distinct_per_group(tokens, "job_category", "skill", rsd=0.01)


def salary_deciles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary deciles 1..9 of each job category."""
    df = _enriched(spark, tables_dir, "job_category")
    return agg.group_quantiles_approx(df, "job_category", "avg_salary", [d / 10 for d in range(1, 10)])


def top_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten agencies with the most clean postings, with their mean salary."""
    return agg.top_groups(_enriched(spark, tables_dir, "agency"), "agency", "avg_salary")


def agency_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting count and mean salary per agency and job category."""
    return agg.group_counts(_enriched(spark, tables_dir, "agency", "job_category"), ["agency", "job_category"],
                            "avg_salary")


def agency_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per agency: count, mean salary, 24-month mean salary and best-paid title."""
    df = _enriched(spark, tables_dir, "agency", "business_title")
    totals = df.groupBy("agency").agg(
        F.count(F.lit(1)).alias("job_count"), mean_half_up("avg_salary").alias("mean_salary")
    )
    recent = P.recent_salary_by_agency(df).withColumnRenamed("agency", "_ra")
    best = agg.top_per_group(df, "agency", "avg_salary", "business_title", n=1).select(
        F.col("agency").alias("_ba"), F.col("business_title").alias("top_title"),
        F.col("avg_salary").alias("top_salary"),
    )
    joined = totals.join(recent, totals["agency"].eqNullSafe(recent["_ra"]), "left").join(
        best, totals["agency"].eqNullSafe(best["_ba"]), "left"
    )
    return joined.select("agency", "job_count", "mean_salary", "rolling_avg", "top_title", "top_salary")


def salary_by_category_and_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting count and salary per category and pay unit (Annual, Hourly, Daily kept apart)."""
    df = _enriched(spark, tables_dir, "job_category", "salary_frequency")
    return df.groupBy("job_category", "salary_frequency").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("avg_salary").alias("mean_salary"),
        F.min("avg_salary").alias("min_salary"),
        F.max("avg_salary").alias("max_salary"),
    )


def _annualized(enriched: DataFrame, hours_per_year: float, days_per_year: float) -> DataFrame:
    """Add ``annual``, the midpoint of the bounds after converting them; NULL for other pay units."""
    unit = F.col("salary_frequency")
    times = F.when(unit == "Annual", 1.0).when(unit == "Hourly", float(hours_per_year)).when(unit == "Daily", float(days_per_year))
    return enriched.withColumn("annual", midpoint(F.col(P.SALARY_LOW) * times, F.col(P.SALARY_HIGH) * times))


def annualized_salary_by_category(
    spark: SparkSession, tables_dir: str, hours_per_year: float = 2080, days_per_year: float = 260
) -> DataFrame:
    """Annual pay per category, Hourly and Daily bounds converted; other pay units are only counted."""
    df = _annualized(_enriched(spark, tables_dir, "job_category", "salary_frequency"), hours_per_year, days_per_year)
    return df.groupBy("job_category").agg(
        F.count("annual").alias("job_count"),
        F.count_if(F.col("annual").isNull()).alias("unconverted"),
        F.min("annual").alias("min_salary"),
        F.max("annual").alias("max_salary"),
        F.avg("annual").alias("mean_salary"),
    )


def agency_pay_shifts(spark: SparkSession, tables_dir: str, hours_per_year: float = 2080, days_per_year: float = 260) -> DataFrame:
    """Months in which an agency's annual pay level shifts, beyond ordinary ups and downs."""
    df = _enriched(spark, tables_dir, "agency", "salary_frequency")
    return pay_shifts.pay_shifts(_annualized(df, hours_per_year, days_per_year))


def education_pay_premium(spark: SparkSession, tables_dir: str, hours_per_year: float = 2080, days_per_year: float = 260) -> DataFrame:
    """How much more each education level pays than none named, comparing postings within a job category."""
    df = _enriched(spark, tables_dir, "job_category", "salary_frequency", P.EDUCATION_TEXT)
    return premium.education_pay_premium(_annualized(df, hours_per_year, days_per_year))


def wrong_pay_units(spark: SparkSession, tables_dir: str, factor: float = 4.0) -> DataFrame:
    """Postings whose pay is probably stated in the wrong unit, with the likely one."""
    return pay_units.wrong_pay_units(_enriched(spark, tables_dir, "salary_frequency"), factor)


def skill_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills in families that postings ask for together, each named after its smallest skill."""
    tokens = P.skill_tokens(_enriched(spark, tables_dir, "preferred_skills"), keep=_KEY)
    return term_families(tokens, "skill", _KEY, count_name="postings")


def posting_search(
    spark: SparkSession, tables_dir: str,
    queries: Sequence[str] = ("data analyst", "GIS maps", "résumé screening on night shift"),
) -> DataFrame:
    """The ten current postings that match each of ``queries`` best, ranked by relevance."""
    texts = ["business_title", "job_description", "preferred_skills"]
    key = ["job_id", "posting_type"]
    current = latest_versions(_postings(spark, tables_dir).select(*_KEY, *texts), key, "posting_updated")
    index = search.build_index(current, F.concat_ws(" ", *texts), [*key, "business_title"], run_folder(spark, "posting_index"))
    return search.search(index, queries, key).select("query", "rank", *key, "business_title", "score")


def salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pay of every posting estimated from its other fields, learnt from other jobs only."""
    return estimates.salary_estimates(_postings(spark, tables_dir))


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that postings name together: the number of postings with both, and their lift."""
    tokens = P.skill_tokens(_enriched(spark, tables_dir, "preferred_skills"), keep=_KEY)
    return term_pairs(tokens, "skill", _KEY, count_name="postings")


def open_jobs_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs open to applicants per month and agency, with and without a stated end."""
    versions = _postings(spark, tables_dir).select(*_KEY, "agency", *P.DATE_COLUMNS)
    return openings.open_jobs_by_month(latest_versions(versions, ["job_id", "posting_type"], "posting_updated"))


def days_open_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long postings stay open in each job category, allowing for those that are still open."""
    versions = _postings(spark, tables_dir).select(*_KEY, "job_category", *P.DATE_COLUMNS)
    return openings.days_open(latest_versions(versions, ["job_id", "posting_type"], "posting_updated"), "job_category")


def top_categories_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten job categories as they stood when each export was written."""
    return history.top_categories_by_export(_postings(spark, tables_dir), _exports(spark, tables_dir))


def postings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values and the range of every column of the raw postings."""
    return profile_columns(_postings(spark, tables_dir))


def skill_salary_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per skill and pay unit: token occurrences, distinct postings and mean salary over all
    clean postings, so Annual, Hourly and Daily pay are never averaged together."""
    df = _enriched(spark, tables_dir, "preferred_skills", "salary_frequency")
    tokens = P.skill_tokens(df, keep=[*_KEY, "salary_frequency", "avg_salary"])
    per_posting = tokens.groupBy("skill", "salary_frequency", *_KEY).agg(
        F.count(F.lit(1)).alias("_occ"), F.sum("avg_salary").alias("_sum")
    )
    return per_posting.groupBy("skill", "salary_frequency").agg(
        F.sum("_occ").alias("occurrences"),
        F.count(F.lit(1)).alias("postings"),
        (F.sum("_sum") / F.sum("_occ")).alias("mean_salary"),
    )


def posting_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision history per (job_id, posting_type): versions, first and last update, and the
    upper salary bound of the first and the last version (raw rows, no cleaning)."""
    versions = drop_duplicate_rows(_postings(spark, tables_dir).select(*_KEY, P.SALARY_HIGH))
    return versions.groupBy("job_id", "posting_type").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("posting_updated").alias("first_updated"),
        F.max("posting_updated").alias("last_updated"),
        F.min_by(P.SALARY_HIGH, "posting_updated").alias("first_salary_to"),
        F.max_by(P.SALARY_HIGH, "posting_updated").alias("last_salary_to"),
    )


def late_loads_by_agency(spark: SparkSession, tables_dir: str, min_delay_days: int = 30) -> DataFrame:
    """Per agency and load month: distinct posting rows loaded, how many were loaded more than
    ``min_delay_days`` after their update time, and that share (raw rows, no cleaning)."""
    rows = drop_duplicate_rows(_postings(spark, tables_dir).select(*_KEY, "agency", "process_date"))
    delay = F.unix_micros("process_date") - F.unix_micros("posting_updated")
    late = delay > F.lit(int(min_delay_days) * 86_400_000_000)
    # The UTC calendar day of the load, independent of the session time zone.
    load_day = F.date_from_unix_date(F.floor(F.unix_micros("process_date") / F.lit(86_400_000_000)).cast("int"))
    counted = rows.groupBy("agency", F.trunc(load_day, "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows")
    )
    return counted.withColumn("late_share", F.col("late_rows") / F.col("rows"))


# ------------------------------------------------------------------------ exports


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every CSV export, typed, under normalized header names."""
    return E.export_records(_exports(spark, tables_dir))


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export's raw header names with their normalized column names."""
    return E.export_header_names(_exports(spark, tables_dir))


def export_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest job categories and their mean salary, straight from the CSV exports."""
    return P.top_categories(E.export_enriched(_exports(spark, tables_dir), ["job_category"]))


def export_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct export records that cleaning drops, with their reason, stored as a quarantine table."""
    return write_quarantine(E.export_rejected(_exports(spark, tables_dir)), "export_rejected_records")


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all exports into a table of current records, and return what each file brought."""
    exports = _exports(spark, tables_dir)
    records = E.export_postings(exports).dropna(subset=_KEY)
    upsert_latest(spark, run_folder(spark, "current_records"), records, ["job_id", "posting_type"], "posting_updated")
    return E.export_changes(exports)
