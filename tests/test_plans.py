"""Plan shape: no Python in the plan, pruned scans, top-k and per-task group limits."""

from postingkit import jobs
from postingkit.plans import exports as E
from postingkit.plans import postings as P


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def full_plan(df):
    return df._jdf.queryExecution().toString()


def test_reports_run_without_python(spark, small_dir):
    for name in ("top_categories", "top_skills", "salary_distribution_exact", "csv_ingest", "agency_salary_summary"):
        text = full_plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text, name


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(jobs.top_categories(spark, small_dir))
    assert "job_description" not in text
    assert "ReadSchema" not in text or "preferred_skills" not in text


def test_top_k_without_full_sort(spark, small_dir):
    text = plan(jobs.top_categories(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_group_limit_before_shuffle(spark, small_dir):
    df = jobs.top_postings_per_agency(spark, small_dir)
    df.collect()
    text = full_plan(df)
    assert "WindowGroupLimit" in text


def test_building_reports_runs_no_job(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/postings.parquet")
    exports = spark.read.parquet(f"{small_dir}/posting_exports.parquet")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    enriched = P.enriched_postings(raw)
    P.kpis(enriched)
    P.salary_distribution_exact(enriched)
    E.export_enriched(exports)
    assert set(tracker.getJobIdsForGroup()) == before
