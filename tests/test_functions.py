import datetime as dt

import pytest
from pyspark.sql import functions as F

from postingkit.functions import (
    keyword_label,
    mean_half_up,
    mentions_any,
    midpoint,
    months_before,
    ordinal,
    parse_iso_date,
    parse_utc_timestamp,
    pearson,
    snake_case,
)
from postingkit.plans import postings as P


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-07-05", dt.date(2019, 7, 5)),
        ("2019-07-05T13:45:00.000", dt.date(2019, 7, 5)),
        (" 2019-07-05 ", dt.date(2019, 7, 5)),
        ("2019-7-5", dt.date(2019, 7, 5)),
        ("2019-07-05 junk", dt.date(2019, 7, 5)),
        ("\t2019-07-05\n", dt.date(2019, 7, 5)),
        (None, None),
        ("", None),
        ("n/a", None),
        ("until filled", None),
        ("07/05/2019", None),
        ("05-JUL-2019", None),
        ("2019-02-30", None),
        ("2019-04-31", None),
        ("2019", None),
        ("2019-07", None),
        ("2019-07-05x", None),
        ("12019-07-05", None),
    ],
)
def test_parse_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_iso_date("s")).first()[0] == expected


def test_parse_utc_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2016-08-17T22:53:07.000",), ("junk",), (None,)], "s string")
        got = df.select(F.unix_micros(parse_utc_timestamp("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(dt.datetime(2016, 8, 17, 22, 53, 7, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert [r[0] for r in got] == [expected, None, None]


def test_months_before_takes_month_end(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 1, 31),)], "d date")
    assert [r[0] for r in df.select(months_before("d", 24)).collect()] == [dt.date(2022, 2, 28), dt.date(2022, 1, 31)]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("Job ID", "job_id"),
        ("# Of Positions", "#_of_positions"),
        ("Full-Time/Part-Time indicator", "full_time_part_time_indicator"),
        ("# Of  Posts", "#_of__posts"),
        (" Lead", "_lead"),
        ("a.b", "a.b"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@pytest.mark.parametrize(
    "text, label, rank",
    [
        ("Bachelor or Master", "Masters", 5),
        ("Undergraduate degree", "Graduate", 5),
        ("high school graduate", "Graduate", 5),
        ("Demonstrated mastery of office software", "Masters", 5),
        ("PhD in physics", "PhD", 6),
        ("DOCTORATE in law", "Doctorate", 6),
        ("Associate degree", "Associates", 2),
        ("Vocational training", "Vocational", 1),
        ("High School diploma", "HighSchool", 1),
        ("Ph.D. in physics", "Other", 0),
        ("A baccalaureate degree", "Other", 0),
        ("high-school equivalency", "Other", 0),
        (None, "Other", 0),
    ],
)
def test_education_label_and_rank(spark, text, label, rank):
    df = spark.createDataFrame([(text,)], "minimum_qual_requirements string")
    got = df.select(P.education_level().alias("l")).select("l", P.education_rank("l")).first()
    assert (got[0], got[1]) == (label, rank)


def test_keyword_label_and_ordinal_are_generic(spark):
    df = spark.createDataFrame([("Red apple",), ("green",), (None,)], "t string")
    lab = keyword_label("t", [("apple", "fruit"), ("red", "colour")], "none")
    out = df.select(lab.alias("l")).select("l", ordinal("l", {"fruit": 2, "colour": 1}, 0)).collect()
    assert [tuple(r) for r in out] == [("fruit", 2), ("none", 0), ("none", 0)]


@pytest.mark.parametrize(
    "place, kept",
    [
        ("1 Main St, BROOKLYN", True),
        ("Albany, New York", True),
        ("Queens Village", True),
        ("The Bronx", True),
        ("NY, NY 10007", True),
        ("ny ny", True),
        ("Lower Manhattan", True),
        ("NYC office", True),
        ("Staten Island, NY", True),
        ("Queensbury", False),
        ("Bronxville", False),
        ("Manhattanville", False),
        ("Long Island City", False),
        ("Albany, NY", False),
        ("N.Y., N.Y.", False),
        ("Brooklyné", False),
        (None, False),
    ],
)
def test_city_places(spark, place, kept):
    df = spark.createDataFrame([(place,)], "work_location string")
    assert P.in_city(df).count() == (1 if kept else 0)


def test_mentions_any_whole_words(spark):
    df = spark.createDataFrame([("a cat sat",), ("concatenate",), ("CAT_1",)], "t string")
    assert [r[0] for r in df.where(mentions_any("t", ["cat"])).collect()] == ["a cat sat"]


def test_midpoint_never_overflows(spark):
    df = spark.createDataFrame([(2147483647, 2147483647)], "a int, b int")
    assert df.select(midpoint("a", "b")).first()[0] == 2147483647.0


def test_mean_half_up_uses_shortest_decimal_form(spark):
    df = spark.createDataFrame([(32774.895,), (0.125,), (0.135,)], "x double")
    assert df.agg(mean_half_up("x")).first()[0] == round((32774.895 + 0.125 + 0.135) / 3, 2)
    assert spark.createDataFrame([(32774.895,)], "x double").agg(mean_half_up("x")).first()[0] == 32774.9
    halves = spark.createDataFrame([(1.005,), (1.005,), (1.005,)], "x double").repartition(3)
    assert halves.agg(mean_half_up("x")).first()[0] == 1.01


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], None),
        ([(1, 10.0)], None),
        ([(4, 10.0), (4, 20.0)], None),
        ([(1, 10.0), (2, 10.0)], None),
        ([(1, 10.0), (2, 20.0)], 1.0),
        ([(1, 20.0), (2, 10.0)], -1.0),
    ],
)
def test_pearson_is_null_when_undefined(spark, rows, expected):
    df = spark.createDataFrame(rows, "x int, y double")
    got = df.agg(pearson("x", "y")).first()[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_pearson_matches_numpy(spark):
    import numpy as np

    xs = [1, 2, 4, 4, 5, 6, 6]
    ys = [10.0, 9.0, 30.0, 31.0, 42.5, 50.0, 48.0]
    df = spark.createDataFrame(list(zip(xs, ys)), "x int, y double").repartition(3)
    assert df.agg(pearson("x", "y")).first()[0] == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-12)


def test_midpoint_of_huge_bounds_lies_between_them(spark):
    rows = [(1e308, 1e308), (1e308, 1.2e308), (-1.7e308, -1.7e308), (1.0, 2.0), (None, 1.0)]
    got = [r[0] for r in spark.createDataFrame(rows, "a double, b double").select(midpoint("a", "b")).collect()]
    assert got == [1e308, 1.1e308, -1.7e308, 1.5, None]
