"""The column profile, and date text with month names, on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from postingkit.functions.dates import parse_month_name_date
from postingkit.operators.profile import profile_columns

SCHEMA = "word string, pay double, at timestamp"


def test_profile_counts_values_and_ranges(spark):
    day = dt.datetime(2020, 1, 2, 3, 4, 5)
    rows = [("b", 0.0, day), ("a", -0.0, None), (" \t\n", float("nan"), None), (None, None, None), ("b", 7.5, day), ("a", 7.0, day)]
    out = {r["column_name"]: tuple(r)[1:] for r in profile_columns(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {
        "word": (6, 1, 1, 3, "a", 2, None, None, None, None),
        "pay": (6, 1, 0, 4, None, 2, 0.0, 7.5, None, None),
        "at": (6, 3, 0, 1, None, 3, None, None, day, day),
    }


def test_profile_of_an_empty_table_has_every_column(spark):
    out = profile_columns(spark.createDataFrame([], SCHEMA)).collect()
    assert sorted(tuple(r)[:5] for r in out) == [("at", 0, 0, 0, 0), ("pay", 0, 0, 0, 0), ("word", 0, 0, 0, 0)]


def test_dates_with_month_names(spark):
    texts = [" 05-JUL-2019 ", "29-feb-2020", "29-Feb-2019", "5-JUL-2019", "05-JLY-2019", "until filled", "", None]
    df = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_month_name_date(F.col("t")))
    assert [r[0] for r in df.collect()] == [dt.date(2019, 7, 5), dt.date(2020, 2, 29)] + [None] * 6
