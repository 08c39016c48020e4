"""Stored tables: versioned upserts, quarantine, and reports that cache once and always release."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postingkit.plans import postings as P
from postingkit.plans import reports as R
from postingkit.sinks.tables import read_current, run_folder, upsert_latest, work_dir, write_quarantine

SCHEMA = "job_id long, posting_type string, posting_updated timestamp, salary double"


def ts(day):
    return dt.datetime(2024, 1, day, 12, 0, 0)


def test_upsert_replaces_only_with_later_versions(spark):
    table = run_folder(spark, "current_test")
    first = spark.createDataFrame([(1, "External", ts(5), 10.0), (2, "External", ts(5), 20.0)], SCHEMA)
    upsert_latest(spark, table, first, ["job_id", "posting_type"], "posting_updated")
    # A late-arriving older version of job 1 and a newer version of job 2 (made-up rows).
    second = spark.createDataFrame([(1, "External", ts(1), 99.0), (2, "External", ts(9), 25.0),
                                    (2, "Internal", ts(2), 21.0)], SCHEMA)
    upsert_latest(spark, table, second, ["job_id", "posting_type"], "posting_updated")
    got = sorted(tuple(r) for r in read_current(spark, table).collect())
    assert got == [(1, "External", ts(5), 10.0), (2, "External", ts(9), 25.0), (2, "Internal", ts(2), 21.0)]


def test_upsert_in_parts_equals_one_merge(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    key = ["job_id", "posting_type"]
    at_once = upsert_latest(spark, run_folder(spark, "once"), raw, key, "posting_updated")
    table = run_folder(spark, "parts")
    cut = raw.agg(F.percentile_approx(F.unix_micros("process_date"), 0.5)).first()[0]
    upsert_latest(spark, table, raw.where(F.unix_micros("process_date") <= cut), key, "posting_updated")
    upsert_latest(spark, table, raw.where(F.unix_micros("process_date") > cut), key, "posting_updated")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(read_current(spark, table)) == rows(at_once)
    assert at_once.count() == raw.select(*key).distinct().count()


def test_quarantine_is_stored_with_reasons(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    stored = write_quarantine(P.rejected_postings(raw), "quarantine_test")
    assert stored.count() == P.rejected_postings(raw).count()
    assert {r[0] for r in stored.select("reason").distinct().collect()} <= set(P.REJECT_REASONS)


def test_work_dir_is_the_checkpoint_dir(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_report_releases_cache_even_on_failure(spark, base_postings):
    enriched = P.enriched_postings(base_postings)
    with pytest.raises(RuntimeError):
        with R.cached(enriched) as table:
            assert table.storageLevel.useMemory
            raise RuntimeError("boom")
    assert not enriched.storageLevel.useMemory and not enriched.storageLevel.useDisk


def test_postings_report_returns_enriched_and_six_kpis(spark, small_dir):
    out = R.postings_report(spark, spark.read.parquet(f"{small_dir}/postings.parquet"))
    assert set(out) == {"enriched", "top_categories", "salary_distribution", "education_salary_corr",
                        "top_posting_per_agency", "recent_salary_by_agency", "top_skills"}
    assert len(out["enriched"].columns) == 28
    again = P.kpis(P.enriched_postings(spark.read.parquet(f"{small_dir}/postings.parquet")))
    assert [tuple(r) for r in out["top_categories"].collect()] == [tuple(r) for r in again["top_categories"].collect()]


def test_csv_report_from_files(spark, tmp_path, odd_dir):
    exports = spark.read.parquet(f"{odd_dir}/posting_exports.parquet").collect()
    for r in exports:
        (tmp_path / f"export_{r['export_id']}.csv").write_text(r["content"], encoding="utf-8")
    out = R.csv_report(spark, str(tmp_path))
    from postingkit.plans import exports as E

    want = E.export_enriched(spark.read.parquet(f"{odd_dir}/posting_exports.parquet"))
    cols = ["job_id", "posting_type", "posting_updated", "posting_date", "avg_salary", "education_level"]
    assert sorted(map(tuple, out["enriched"].select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str)


def test_report_context_manager(spark, base_postings):
    enriched = P.enriched_postings(base_postings)
    with R.report(enriched) as r:
        assert [tuple(x) for x in r["top_categories"].collect()] == [
            ("Engineering", 3, 64000.17), ("Legal", 1, 120000.0), (None, 1, 32000.0)]
        assert r["enriched"].storageLevel.useMemory
    assert not enriched.storageLevel.useMemory


def test_upsert_skips_a_half_written_version(spark, tmp_path):
    table = str(tmp_path / "current")
    first = spark.createDataFrame([(1, "External", ts(5), 10.0)], SCHEMA)
    upsert_latest(spark, table, first, ["job_id", "posting_type"], "posting_updated")
    # Simulate a merge that died: a version folder with data but no commit marker.
    (tmp_path / "current" / "v=2").mkdir()
    (tmp_path / "current" / "v=2" / "part-0.parquet").write_bytes(b"not a finished file")
    later = spark.createDataFrame([(1, "External", ts(6), 11.0)], SCHEMA)
    upsert_latest(spark, table, later, ["job_id", "posting_type"], "posting_updated")
    assert [tuple(r) for r in read_current(spark, table).collect()] == [(1, "External", ts(6), 11.0)]
    assert (tmp_path / "current" / "v=3" / "_SUCCESS").exists()
