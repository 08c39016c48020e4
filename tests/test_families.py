"""Families of terms on documents made up for the test."""

import random

from postingkit.operators.families import term_families


def test_planted_groups_are_found_again(spark):
    chance = random.Random(9)
    groups = [[f"{g}{i}" for i in range(15)] for g in "abcd"]
    rows = [(n, x) for n in range(600) for x in chance.choices(groups[n % 4], k=chance.randint(1, 5))]
    rows += [(n, chance.choice(g)) for n in range(600, 615) for g in groups] + [(700, "alone"), (701, "x"), (701, "y"), (701, "y")]
    df = spark.createDataFrame(rows, "doc long, term string")
    got = {r["term"]: (r["documents"], r["family"]) for r in term_families(df, "term", ["doc"]).collect()}
    assert {t: f for t, (_, f) in got.items()} == {t: g[0] for g in groups for t in g} | {"alone": "alone", "x": "x", "y": "x"}
    assert all(n == len({d for d, x in rows if x == t}) for t, (n, _) in got.items())
    again = {r["term"]: (r["documents"], r["family"]) for r in term_families(df.repartition(7), "term", ["doc"]).collect()}
    assert again == got
    assert term_families(df.limit(0), "term", ["doc"]).count() == 0
