import os

from postingkit.__main__ import available_reports, main


def test_every_report_is_listed():
    names = available_reports()
    assert {"top_categories", "csv_ingest", "salary_distribution_exact", "posting_revisions"} <= set(names)
    assert "recent_salary_by_agency_as_of" in names


def test_cli_writes_the_report(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "top")
    assert main(["top_categories", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == 10
