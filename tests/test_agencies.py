"""Nearest names against a comparison of all pairs, on names made up for the test."""

import random

from postingkit.operators.matching import nearest_texts
from postingkit.plans.agencies import agency_name_suggestions
from postingkit.plans.postings import AGENCIES_SCHEMA


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_texts_equal_a_search_of_all_pairs(spark):
    chance = random.Random(4)
    text = lambda longest: "".join(chance.choices("aabcdé \U0001f600", k=chance.randint(0, longest)))
    for longest, size in ((12, 40), (5, 6), (30, 25)):
        names = {text(longest) for _ in range(size)} - {""}
        queries = {text(longest) for _ in range(120)} | {"", "zzzz", "z" * 25}
        registry = spark.createDataFrame([(x, x.upper()) for x in names] + [(None, "none")], "text string, name string")
        got = nearest_texts(spark.createDataFrame([(q,) for q in [*queries, None, "", ""]], "text string"), registry, "name").collect()
        want = {(q, *min((_edits(q, n), n.upper()) for n in names)) for q in queries}
        assert {(r["text"], r["edits"], r["name"]) for r in got} == want and len(got) == len(want)


def test_suggestions(spark):
    names = [(1, "Parks  Office"), (2, "Park Officer"), (3, "Transit")]
    registry = spark.createDataFrame([(i, n, "x", "x", i != 3) for i, n in names], AGENCIES_SCHEMA)
    rows = ["parks office", "Parks Offic", "PARKS  Offic", "Parks Offic", "trnsit ", None, ""]
    schema = "job_id long, posting_type string, posting_updated int, agency string"
    postings = spark.createDataFrame([(i, "External", 1, a) for i, a in enumerate(rows)] + [(1, "External", 1, "Parks Offic")], schema)
    got = {r["agency"]: tuple(r)[1:] for r in agency_name_suggestions(postings, registry).collect()}
    assert got == {
        "Parks Offic": (2, "Parks  Office", 1), "PARKS  Offic": (1, "Parks  Office", 1), "trnsit ": (1, "Transit", 1),
        None: (1, None, None), "": (1, "Transit", 7),
    }
    assert {r["edits"] for r in agency_name_suggestions(postings, registry.limit(0)).collect()} == {None}
