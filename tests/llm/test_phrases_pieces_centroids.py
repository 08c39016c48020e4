"""Phrases, SentencePiece tokens and clusters against plain versions, on small and odd rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from postingkit.llm import centroids, collocations, piece_bpe

LONG = "long text " * 20_000


def _phrases(rows, min_count, top):
    """Every rule in turn, over all phrases of all texts."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            around = [x for x in candidates if len(x) > len(p) and any(x[i : i + len(p)] == p for i in range(len(x)))]
            if all(100 * counts[x] < 80 * a for x in around):
                cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_phrases_follow_the_rules(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 150)
    monkeypatch.setattr(collocations, "BATCH_ROWS", 7)
    chance = random.Random(5)
    words = ["new", "York", "city", "É", "é", "is", "is", "big one", "Big,", "so\n", "a.b", "\t", "end!"]
    rows = [(chance.choice(["en", "en", "de", None, "und"]), " ".join(chance.choices(words, k=chance.randint(0, 40)))) for _ in range(150)]
    rows += [("en", "rare old phrase of new York city")] * 9 + [("en", None), (None, None), ("fr", ""), ("xx", LONG), ("xx", "a a a a a a a a")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"SCORE": F.lit("x"), "word": F.lit(1)})
    got = collocations.collocations(docs.repartition(3), min_count=6, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _phrases(rows, 6, 40)
    assert len(expected) > 60 and sorted(map(tuple, got.collect())) == expected
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_pieces_are_those_of_the_library_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    chance = random.Random(3)
    letters = "ab  ▁\n\t\x00éüthe ing123,.<>/sUN中\U0001f600́"
    texts = [None, "", " ", "ab" * 5000, "ing" * 700, "x" + " " * 77 + "the", LONG, "repeated", "repeated"]
    texts += ["".join(chance.choices(letters, k=chance.randint(0, 30))) for _ in range(3000)]
    docs = spark.createDataFrame([(x, "y", 1) for x in texts], "text string, DECODED string, token_ids int").repartition(3)
    out = piece_bpe.decode_documents(piece_bpe.encode_documents(docs))
    assert out.columns == ["text", "token_ids", "decoded"]
    rows = out.collect()
    assert Counter(r["text"] for r in rows) == Counter(texts)
    for row in rows:
        assert row["token_ids"] == library.encode(row["text"] or "", add_eos=True), row["text"]
        assert row["decoded"] == library.decode(row["token_ids"]) == (row["text"] or "").replace("▁", " ")
    assert piece_bpe.encode_documents(docs.limit(0)).count() == 0


def _clusters(rows, k, rounds):
    """Distances to all centroids, in Python's integers of any size."""
    kept = [(i, [math.floor(8 * x) for x in v]) for i, v in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda v, centers: min((far(v, c), n) for n, c in enumerate(centers))
    centers = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, r[0], r[1]))[:k]]
    for _ in range(rounds):
        of = [near(v, centers)[1] for _, v in kept]
        groups = [[v for (_, v), c in zip(kept, of) if c == n] for n in range(k)]
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    final = [(i, *near(v, centers)) for i, v in kept]
    each = Counter()
    for _, d, c in final:
        each[c] += d
    return sorted(((i, c, d, each[c], sum(each.values()), centers[c]) for i, d, c in final), key=str)


def test_clusters_match_a_search_of_all_centroids(spark):
    chance = random.Random(2)
    rows = [(i, [float(chance.randint(-9, 9)) / 4 for _ in range(3)]) for i in range(300)]
    rows += [(7, [0.0, 0.0, 0.0])] * 40 + [(None, [1.0, 1.0, 1.0]), (0, rows[0][1]), (1, None), (2, []), (3, [1.0, None, 1.0])]
    rows += [(4, [1.0, math.nan, 1.0]), (5, [math.inf, 1.0, 1.0]), (6, [1.0])]
    table = spark.createDataFrame(rows, "key int, v array<double>").withColumn("Cluster", F.lit("x")).repartition(3)
    run = lambda df: centroids.cluster_vectors(df, "v", F.col("key"), clusters=5, rounds=4, dimensions=3, scale=8)
    got = run(table).select("key", "cluster", "distance", "cluster_inertia", "inertia", "centroid").collect()
    assert sorted(map(tuple, got), key=str) == _clusters(rows, 5, 4)
    assert run(table.limit(0)).count() == 0 and run(table.where("key = 1")).count() == 1
    assert run(table.where("key is null")).first()["distance"] == 0


def test_equally_near_centroids_go_to_the_smaller_number():
    points, centers = np.array([[0, 0], [3, 0], [-5, 0]]), np.array([[-2, 0], [2, 0], [0, 2], [2, 0]])
    assert centroids.nearest(points, centers).tolist() == [0, 1, 0]
