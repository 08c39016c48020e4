"""Each operator against a plain version of itself, on small and odd rows made up for the tests."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postingkit.llm import attention_lm as lm
from postingkit.llm import (
    byte_bpe, components, decontamination, personal_data, preference, prefix_counts, quality_rules, scoring, sharding,
    simhash, toxicity,
)

LONG = "word " * 20_000
TEXTS = [None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "The CAT sat\n\non  the mat ", "é" * 700,
         "we'll\x1c go\xa0now 12345 --- \U0001f600", "ab" * 3000, LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with repeated rows and keys and with columns named as results are."""
    rows = [(i if i != 3 else None, x, "x", None) for i, x in enumerate(TEXTS)] + [(4, TEXTS[4], "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, SCORE string, shard int").repartition(3)


def test_tokens_are_those_of_the_library_and_decode_to_the_text(docs):
    vocabulary = byte_bpe.vocabulary(byte_bpe.rank_file())
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    out = byte_bpe.decode_documents(byte_bpe.encode_documents(docs)).collect()
    assert len(out) == len(TEXTS) + 1
    for row in out:
        text = row["text"] or ""
        want = b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert bytes(row["token_ids"]) == want and bytes(row["decoded"]) == text.encode()


def test_every_prefix_has_its_exact_count(spark):
    texts = [x[:60] for x in TEXTS if x] + ["a <|endoftext|> b", "we've  they're\n\n\nhere's"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(x,) for x in texts] + [(None,)], "text string")
    within = prefix_counts.characters_within("prefix_tokens", 3).alias("within")
    for row in prefix_counts.count_prefixes(df).select("*", within).collect():
        prefixes = [(row["text"] or "")[:i] for i in range(1, len(row["text"] or "") + 1)]
        want = [len(e.ids) for e in library.encode_batch(prefixes, add_special_tokens=False)]
        assert row["prefix_tokens"] == want
        assert row["within"] == max([i + 1 for i, n in enumerate(want) if n <= 3], default=0)


def test_shards_are_equal_and_hold_every_row_once(spark):
    df = spark.range(101).select(F.lit(7).alias("key"), F.col("id").alias("row"), F.lit(10).alias("size"), F.lit("x").alias("slot"))
    out = sharding.shuffle_into_shards(df, "size", shards=4, bucket_bytes=200).collect()
    assert sorted(r["row"] for r in out) == list(range(101))
    slots = [sorted(r["slot"] for r in out if r["shard"] == s) for s in range(4)]
    assert all(x == list(range(len(x))) for x in slots) and {len(x) for x in slots} == {25, 26}
    assert [r["row"] for r in sorted(out, key=lambda r: (r["shard"], r["slot"]))] != list(range(101))
    assert sharding.shuffle_into_shards(df.limit(0), "size").count() == 0


def test_whole_documents_are_shuffled(spark, tmp_path, monkeypatch):
    texts = {i: x for i, x in enumerate(TEXTS)}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(sharding, "run_folder", lambda spark, name: f"{tmp_path}/{name}")
    out = sharding.document_shards(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in out} == {
        i: (len((x or "").encode()) + 1, zlib.crc32((x or "").encode())) for i, x in texts.items()
    }
    written = spark.read.parquet(f"{tmp_path}/shuffled").select("row.*").collect()
    assert {r["doc_id"]: r["text"] for r in written} == texts


def _simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    for row in simhash.fingerprints(docs).collect():
        assert row["fingerprint"] % 2**64 == _simhash(row["text"] or "")


def test_groups_follow_chains_of_links(spark):
    base = 0x0123456789ABCDEF
    chain = [base, base ^ 0b111, base ^ 0b111111, base ^ (1 << 63 | 1 << 40 | 1 << 20), base ^ (0b1111 << 30), 0, 0]
    rows = [(10 - i, x - 2**64 if x >= 2**63 else x) for i, x in enumerate(chain)]
    df = spark.createDataFrame([*rows, (None, base)], "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(df).collect()}
    assert got == {10: 7, 9: 7, 8: 7, 7: 7, 6: 6, 5: 4, 4: 4, None: 7}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays(docs):
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    assert len({_simhash(r["text"] or "") for r in kept.collect()}) == kept.count() < docs.count()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    out = components.connected_components(links.unionByName(spark.createDataFrame([(90, 80), (5, 5)], "a long, b long")))
    assert {r["node"]: r["component"] for r in out.collect()} == {i: 1 for i in range(1, 61)} | {80: 80, 90: 80}


def test_items_are_found_in_long_texts(spark):
    item = " ".join(f"w{i}" for i in range(30))
    texts = {1: f"{LONG} {item} {LONG}", 2: item.upper(), 3: " ".join(item.split()[:25]), 4: " ".join(item.split()[:20]), 5: None, 6: ""}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert sorted(round(r["containment"], 3) for r in found) == [round(21 / 26, 3), 1.0, 1.0]
    assert sorted(r["doc_id"] for r in decontamination.without_items(docs, items).collect()) == [4, 5, 6]
    assert decontamination.without_items(docs, items.limit(0)).count() == 7


def test_short_items_are_found_inside_longer_texts(spark):
    texts = {1: "one two three four five six seven", 2: "three two one five six four", 3: "two three", 4: "six"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Two three"), (2, "seven"), (3, "two three four five six")], "item_id long, text string")
    found = decontamination.contained_items(docs, items).join(docs, F.col("digest") == decontamination.text_digest("text"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (1, 2), (1, 3), (3, 1)]


def test_personal_data(spark):
    # Made-up addresses, numbers and a card that only passes the check digit.
    text = "mail ann@x.example.org or +1 (555) 010-7788, 10.0.0.300 10.0.0.30, 4111 1111 1111 1111, call 555-234-7890"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, LONG)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.mark_personal_data(docs).collect()}
    spans = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in rows[1]["certain_spans"].split(","))]
    assert spans == [("email", "ann@x.example.org"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-7788")]
    assert set(rows[1]["certain_spans"].split(",")) <= set(rows[1]["spans"].split(","))
    assert all(rows[i]["spans"] == "" for i in (2, 3, 4))
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1].startswith("mail <email> or <phone>, 10.0.0.300 <ip>, <card>") and masked[2] is None and masked[4] == LONG


def test_toxic_texts_are_told_apart(spark):
    toxic = [{"w%d" % (i % 9), "grubbish"} for i in range(40)]
    model = toxicity.fit(toxic, [{"w%d" % (i % 9)} for i in range(360)] + toxic, 0.1)
    scores = model.score(["w1 w2", "you grubbish w3", "", LONG])
    assert (scores >= 0.5).tolist() == [False, True, False, False]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert 0 < toxicity.train(empty, labels).score([""])[0] < 0.5


def test_quality_rules(docs):
    out = quality_rules.apply_rules(docs, measures=["n_words", "n_repeat_words"], fraction=1.0).collect()
    assert not any(r["kept"] for r in out)
    clean = " ".join(f"word{i}" for i in range(40))
    assert quality_rules.Measures(clean + " " + clean).n_repeat_words == 80
    assert quality_rules.Measures("a b c d e a b c d e").n_repeat_words == 10
    assert not any(r.rejects(quality_rules.Measures(clean)) for r in quality_rules.RULES)


def test_preference_pairs(spark):
    schema = "pair_id long, turn int, role string, text string"
    # Made-up chat turns.
    shared = [(1, 0, "user", "Hi"), (1, 1, "assistant", None)]
    chosen = spark.createDataFrame([*shared, shared[0], (1, 2, "assistant", "Yes"), (2, 0, "user", "Same"), (None, 0, "user", "x")], schema)
    rejected = spark.createDataFrame([*shared, (1, 2, "user", "No"), (2, 0, "user", "Same")], schema)
    (row,) = preference.preference_pairs(chosen, rejected).collect()
    assert row["prompt"] == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert [tuple(s) for s in row["chosen"]] == [("<|im_start|>assistant\n", False), ("Yes<|im_end|>\n", True)]
    assert [s["trained"] for s in row["rejected"]] == [False, False]


def test_scores_of_odd_texts(docs):
    out = scoring.score_texts(docs, F.lit(True)).collect()
    assert len(out) == len(TEXTS) + 1 and all(r["score"] < 0 and r["base_score"] < 0 for r in out)
    assert {r["train_tokens"] for r in out} == {sum(len(scoring.words(x or "")) + 1 for x in [*TEXTS, TEXTS[4]])}


def test_scores_use_the_counts_of_rare_words(spark, monkeypatch):
    rows = [(i, " ".join(f"w{j}" for j in range(12) for _ in range(j % 4 + 1)) + f" only{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = lambda: sorted(scoring.score_texts(docs, F.col("doc_id") < 4).collect())
    expected = score()
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 3)
    for a, b in zip(score(), expected, strict=True):
        assert tuple(a) == pytest.approx(tuple(b), rel=1e-6)


def test_copies_and_empty_texts_do_not_crowd_the_fitted_ones(spark):
    copies = F.when(F.col("id") % 3 == 0, "same").when(F.col("id") % 3 == 1, F.col("id").cast("string"))
    picked = scoring._some_texts(spark.range(3000).select(copies.alias("text")), "text", 300)
    assert len(picked) == 300
    assert 60 < picked.count("same") < 140 and 60 < picked.count("") < 140


def test_neighbours_of_tokens_without_a_class_of_their_own():
    random = np.random.RandomState(1)
    lengths, rank = np.array([40, 1, 0, 3, 60]), lm.own_classes(np.arange(300))
    tokens = random.randint(0, 300, lengths.sum())
    near, expected = np.zeros((300, lm.OWN_CLASS), np.int32), np.zeros((300, lm.OWN_CLASS), np.int32)
    for text in np.split(tokens, np.cumsum(lengths)[:-1]):
        for i, j in itertools.product(range(len(text)), repeat=2):
            if 0 < abs(i - j) <= 4 and rank[text[i]] == lm.OWN_CLASS != rank[text[j]]:
                expected[text[i], rank[text[j]]] += 2
    for _ in range(2):
        lm.add_neighbours(near, tokens, lengths, rank)
    assert (near == expected).all()


def test_steps_follow_the_slope_of_the_loss(monkeypatch):
    random, lengths = np.random.RandomState(5), np.array([70, 1, 33, 64])
    monkeypatch.setattr(lm, "PIECE", 50)
    rows, place = lm.blocks(random.randint(0, lm.CLASSES, lengths.sum()), np.cumsum(lengths) - lengths, lengths, lm.CLASSES)
    targets = random.randint(0, lm.CLASSES, rows.shape)
    sizes = [p.shape for p in vars(lm.train(rows, targets, lm.count_pairs(rows, targets), steps=0)).values()]
    values, way = ([random.randn(*s) * 0.3 for s in sizes] for _ in range(2))
    at = np.flatnonzero(rows[:, 0] != lm.CLASSES)
    slopes = lm.AttentionLM(*values).step(np.concatenate([rows[at - 1], rows[at]], axis=1), targets[at])
    loss = lambda h: -lm.AttentionLM(*[v + h * w for v, w in zip(values, way)]).log_probabilities(rows, targets).ravel()[place].mean(dtype=float)
    for i in range(len(values)):
        way = [random.randn(*s) * (i == j) for j, s in enumerate(sizes)]
        assert (loss(1e-3) - loss(-1e-3)) / 2e-3 == pytest.approx(sum((g * w).sum() for g, w in zip(slopes, way)), rel=0.01, abs=1e-4)


def test_every_training_text_counts_in_the_attention_model(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FIT_TEXTS", 1)
    monkeypatch.setattr(scoring, "ATTENTION_SHARE", 0.999)
    kinds = ["left right ", "up down ", "red blue ", "north south "]
    docs = spark.createDataFrame([(i, kinds[i % 4] * (20 + i // 4)) for i in range(400)], "doc_id long, text string").repartition(3)
    out = scoring.score_texts(docs, F.col("doc_id") >= 4).where("doc_id < 4").collect()
    assert len(out) == 4 and all(r["score"] > 0.5 * r["base_score"] for r in out), out


def test_digests(spark, small_dir):
    row = byte_bpe.token_digests(spark, small_dir).first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(F.col("doc_id") == row["doc_id"]).first()["text"]
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_masking_keeps_columns_with_odd_names(spark):
    # The address and the names are made up for the test.
    docs = spark.createDataFrame([("mail a@b.com", 1, 2), (None, 3, 4)], "text string, `a.b` int, value int")
    out = personal_data.mask_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=lambda r: r[1]) == [("mail <email>", 1, 2), (None, 3, 4)]


def test_small_shares_of_many_keys_are_met(spark):
    keys = spark.range(4_000_000).withColumnRenamed("id", "key")
    picked = lambda share: keys.where(toxicity._share("key", share)).count()
    assert picked(1) == 4_000_000 and abs(picked(0.001) - 4000) < 400 and 0 < picked(2.5e-6) < 30
    # The share of 9,000 among 50 billion rows still picks the smallest hashes.
    smallest = F.xxhash64(F.lit("fit"), F.col("key")).bitwiseAND(F.lit(2**63 - 1))
    assert int(9000 / 50e9 * 2**63) > keys.agg(F.min(smallest)).first()[0] / 10


def test_labels_outside_training_change_no_score(spark):
    # Made-up texts; every third one is labelled as toxic.
    docs = spark.createDataFrame([(i, f"word{i % 7} " + ("grubbish" if i % 3 == 0 else "fine")) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    learnt = F.col("doc_id") % 5 != 0
    changed = labels.withColumn("toxic", F.when(learnt, F.col("toxic")).otherwise(1 - F.col("toxic")))
    scores = [toxicity.score(docs, toxicity.train(docs.where(learnt), x.where(learnt))).select("doc_id", "score").collect() for x in (labels, changed)]
    assert sorted(scores[0]) == sorted(scores[1]) and len({round(r["score"], 3) for r in scores[0]}) > 1


def test_long_runs_of_zeros_in_addresses():
    text = "0" * 5000 + ".1.1.1 and " + "0" * 5000 + "256.1.1.1 and 0.0.00.0"
    assert [x for x in personal_data.certain_spans(text) if x[0] == "ip"] == [("ip", 0, 5006), ("ip", len(text) - 8, len(text))]


def test_documents_with_clashing_columns_lose_their_items(spark):
    docs = spark.createDataFrame([("one two three four five six", 1, 2, 3), (None, 4, 5, 6)], "text string, found int, digest int, row int")
    items = spark.createDataFrame([(1, "two three four five six")], "item_id long, text string")
    out = decontamination.without_items(docs, items)
    assert out.columns == docs.columns and [tuple(r) for r in out.collect()] == [(None, 4, 5, 6)]
