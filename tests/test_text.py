"""Skill tokens: the order of the cleaning steps decides the result."""

import pytest
from pyspark.sql import functions as F

from postingkit.operators.text import explode_terms
from postingkit.plans import postings as P


def tokens(spark, text):
    df = spark.createDataFrame([(text, 1.0)], "preferred_skills string, avg_salary double")
    return sorted(r[0] for r in P.skill_tokens(df).select("skill").collect())


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Node.js/C++; .NET", ["c++", "net", "nodejs"]),
        ("“GIS”", ["gis"]),
        ("strong sql", ["strong sql"]),
        ("– excel", []),
        ("5+ years of sql", []),
        ("R, 3D modeling, etc., Experience", []),
        ("python .", ["python "]),
        ("( sql )", []),
        ("sql\t, python", ["python", "sql\t"]),
        ("excel\nword, sql", ["sql"]),
        ("sql\n", ["sql\n"]),
        ("a|b||cd;;ef", ["cd", "ef"]),
        ("[tableau]: (advanced)", ["tableau advanced"]),
        (None, []),
        ("", []),
    ],
)
def test_skill_tokens(spark, text, expected):
    assert tokens(spark, text) == expected


def test_repeated_skill_counts_per_occurrence(spark):
    df = spark.createDataFrame([("sql, sql", 100.0), ("sql", 400.0)], "preferred_skills string, avg_salary double")
    out = P.top_skills(df.withColumn("work_location", F.lit("NYC")))
    assert [tuple(r) for r in out.collect()] == [("sql", 200.0)]


def test_explode_terms_is_generic(spark):
    df = spark.createDataFrame([("Alpha; beta;x; the",)], "t string")
    out = explode_terms(df, "t", separators=";", strip_chars="", stopwords=["the"], out="w")
    assert sorted(r[0] for r in out.collect()) == ["alpha", "beta"]
