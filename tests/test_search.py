"""Search results against scoring every document in plain Python."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from postingkit import jobs
from postingkit.operators import search as operators
from postingkit.operators.search import build_index, search


def _ranked(texts, query, k):
    words = lambda text: "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    counts = {key: Counter(words(text)) for key, text in texts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    scores = {}
    for term in set(words(query)):
        holding = [key for key, c in counts.items() if term in c]
        weight = math.log(1 + (len(counts) - len(holding) + 0.5) / (len(holding) + 0.5))
        for key in holding:
            f, length = counts[key][term], counts[key].total()
            scores[key] = scores.get(key, 0) + weight * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
    return sorted((-round(s, 6), key) for key, s in scores.items())[:k]


def test_best_documents_are_those_of_a_full_scan(spark, tmp_path):
    chance = random.Random(6)
    words = ["Data", "data,", "analyst", "GIS", "map", "résumé", "R2-D2", "night", "---", "ÉTÉ", "été"]
    texts = {i: " ".join(chance.choices(words, k=chance.randint(0, 12))) for i in range(300)} | {300: None, 301: ""}
    df = spark.createDataFrame([*texts.items()], "id long, text string")
    index = build_index(df, F.col("text"), ["id"], str(tmp_path / "index"))
    queries = ["data Analyst data", "d2 été", "nowhere", "", "--", "gis MAP night résumé"]
    rows = search(index, [*queries, queries[0]], ["id"], k=7).collect()
    for query in queries:
        got = [(-r["score"], r["id"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["query"] == query]
        assert got == _ranked(texts, query, 7)


def test_posting_search(spark, odd_dir):
    rows = jobs.posting_search(spark, odd_dir).collect()
    current = jobs.latest_posting_versions(spark, odd_dir).collect()
    texts = {(r["job_id"], r["posting_type"]): " ".join(r[c] or "" for c in ("business_title", "job_description", "preferred_skills")) for r in current}
    for query in ("data analyst", "GIS maps", "résumé screening on night shift"):
        mine = sorted((r for r in rows if r["query"] == query), key=lambda r: r["rank"])
        assert [(-r["score"], (r["job_id"], r["posting_type"])) for r in mine] == _ranked(texts, query, 10)


def test_more_words_are_sorted_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(operators, "TASK_WORDS", 100)
    df = spark.range(100).select("id", F.concat_ws(" ", F.lit("b a b B"), "id", "id").alias("text"))
    index = build_index(df, F.col("text"), ["id"], str(tmp_path / "index"))
    assert len(index.entries.inputFiles()) > 4
    times = {r["term"]: (r["documents"], r["times"]) for r in index.entries.groupBy("term").agg(
        F.count("*").alias("documents"), F.sum("times").alias("times")).collect()}
    assert times == {"a": (100, 100), "b": (100, 300)} | {str(i): (1, 2) for i in range(100)}
