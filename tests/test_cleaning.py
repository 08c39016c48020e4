"""Cleaning rules and CSV parsing, case by case."""

import datetime as dt

from pyspark.sql import functions as F

from postingkit.operators.cleaning import drop_duplicate_rows, keep_ordered_range, require_values
from postingkit.plans import postings as P
from postingkit.sources.csv_text import parse_csv_text


def test_each_rule_drops_its_own_rows(spark):
    good = ("2020-02-29", "until filled", 10.0, 10.0, "kept")
    bad = [("2020-02-30", None, 1.0, 2.0, "no such day"), (None, None, 1.0, 2.0, "no day"),
           ("2020-01-01", None, None, 2.0, "no lower bound"), ("2020-01-01", None, 1.0, float("nan"), "no upper bound"),
           ("2020-01-01", None, 2.0, 1.0, "inverted")]
    out = P.clean_postings(_rows(spark, [good, *bad, good])).collect()
    assert [tuple(r) for r in out] == [(dt.date(2020, 2, 29), None, 10.0, 10.0, "kept")]


def test_stray_quotes_stay_in_their_record(spark):
    content = 'Job ID,Business Title\n1,5" pipe\n2,6" pipe\n3,"a ""b"",\nc"\n'
    files = spark.createDataFrame([(1, content)], "id long, content string")
    out = parse_csv_text(files, "content", ["job_id", "business_title"], keep=["id"])
    assert sorted((r["job_id"], r["business_title"]) for r in out.collect()) == [
        ("1", '5" pipe'), ("2", '6" pipe'), ("3", 'a "b",\nc')]


def _rows(spark, rows):
    schema = "posting_date string, post_until string, salary_range_from double, salary_range_to double, tag string"
    return spark.createDataFrame(rows, schema)


def test_repeats_judged_on_raw_text(spark):
    df = _rows(spark, [
        ("2020-01-01", None, 1.0, 2.0, "a"),
        ("2020-01-01", None, 1.0, 2.0, "a"),
        ("2020-01-01T10:00:00.000", None, 1.0, 2.0, "a"),
    ])
    out = P.clean_postings(df)
    assert out.count() == 2
    assert {r[0] for r in out.select("posting_date").collect()} == {dt.date(2020, 1, 1)}


def test_bad_dates_and_bounds(spark):
    df = _rows(spark, [
        ("n/a", None, 1.0, 2.0, "bad date"),
        ("2019-02-30", None, 1.0, 2.0, "impossible day"),
        ("07/05/2019", None, 1.0, 2.0, "other layout"),
        ("2020-01-01", "junk", 1.0, 2.0, "bad post_until kept"),
        ("2020-01-01", None, 0.0, 0.0, "zero kept"),
        ("2020-01-01", None, 5.0, 5.0, "equal kept"),
        ("2020-01-01", None, -2.0, -1.0, "negative kept"),
        ("2020-01-01", None, float("nan"), 2.0, "nan low"),
        ("2020-01-01", None, 1.0, float("nan"), "nan high"),
        ("2020-01-01", None, None, 2.0, "null low"),
        ("2020-01-01", None, 3.0, 2.0, "inverted"),
    ])
    kept = {r[0]: r[1] for r in P.clean_postings(df).select("tag", "post_until").collect()}
    assert set(kept) == {"bad post_until kept", "zero kept", "equal kept", "negative kept"}
    assert kept["bad post_until kept"] is None
    reasons = {r[0]: r[1] for r in P.rejected_postings(df).select("tag", "reason").collect()}
    assert reasons == {
        "bad date": "bad_posting_date",
        "impossible day": "bad_posting_date",
        "other layout": "bad_posting_date",
        "nan low": "missing_salary_from",
        "nan high": "missing_salary_to",
        "null low": "missing_salary_from",
        "inverted": "inverted_salary_range",
    }


def test_string_bounds_compare_as_numbers_after_cast(spark):
    df = spark.createDataFrame([("90000", "100000")], "lo string, hi string").select(
        F.col("lo").try_cast("double").alias("lo"), F.col("hi").try_cast("double").alias("hi")
    )
    assert keep_ordered_range(df, "lo", "hi").count() == 1


def test_require_values_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert require_values(df, ["x"]).count() == 1


def test_drop_duplicates_nan_and_null_equal(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (1.0, "a")], "x double, y string")
    assert drop_duplicate_rows(df.repartition(3)).count() == 2


def test_clean_and_rejected_partition_the_distinct_rows(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    distinct = drop_duplicate_rows(raw).count()
    assert P.clean_postings(raw).count() + P.rejected_postings(raw).count() == distinct


def test_pruned_cleaning_keeps_one_row_per_distinct_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/postings.parquet")
    full = P.clean_postings(raw).count()
    pruned = P.clean_postings(P.postings_for(raw, ["job_category"])).count()
    assert full == pruned


def test_snake_case_columns_and_collisions(spark):
    import pytest

    from postingkit.operators.cleaning import snake_case_columns

    df = spark.createDataFrame([(1, 2, 3)], ["Job ID", "Full-Time/Part-Time", "a.b"])
    assert snake_case_columns(df).columns == ["job_id", "full_time_part_time", "a.b"]
    clash = spark.createDataFrame([(1, 2)], ["A B", "a-b"])
    with pytest.raises(ValueError, match="A B.*a-b"):
        snake_case_columns(clash)


def test_read_csv_with_spark_reader(spark, tmp_path):
    from postingkit.sources.csv_files import read_csv

    # A made-up file with a quoted comma, doubled quotes and a line break inside quotes.
    (tmp_path / "p.csv").write_text('Job ID,Business Title,Salary Range From\n1,"Lead, ""Ops""",5\n'
                                    '2,"Two\nLines",6\n', encoding="utf-8")
    df = read_csv(spark, str(tmp_path / "p.csv"), multi_line=True)
    assert df.columns == ["job_id", "business_title", "salary_range_from"]
    assert [tuple(r) for r in df.orderBy("job_id").collect()] == [(1, 'Lead, "Ops"', 5), (2, "Two\nLines", 6)]
