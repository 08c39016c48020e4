"""Log-probabilities of whole texts: a word-frequency baseline and a self-attention model beside it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm import attention_lm as lm
from postingkit.llm.byte_bpe import rank_file, vocabulary
from postingkit.llm.rows import SLICE_CHARS, kept_columns, map_texts, quoted, slices
from postingkit.sinks.tables import run_folder, write_table
from postingkit.sources.tables import read_table

#: Every task looks up so many frequent words by itself; rarer words are joined with the table of counts.
FREQUENT_WORDS = 150_000

#: Training of the attention model begins with so many texts at most, before it goes over all of them.
FIT_TEXTS = 600

#: Tokens that a task trains on at least, if there are so many.
TASK_TOKENS = 1_000_000

#: Parameters of the tasks' models are summed as whole multiples of this, so that their order doesn't matter.
PRECISION = 2.0**-24

#: Weight of the attention model for each word; word frequencies have the rest.
ATTENTION_SHARE = 0.5

#: Added to each count of a word.
SMOOTHING = 0.1


def words(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def _spaced(text: str) -> str:
    return b"".join([b" " + w for w in words(text)]).decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts."""

    def run(texts: list[str]) -> list:
        counts = Counter(w for x in texts for w in words(x))
        return [[[{"word": w, "n": n} for w, n in counts.items()]] + [[]] * (len(texts) - 1)]

    found = map_texts(docs, text, run, "found array<struct<word: binary, n: long>>", keep=[])
    return found.select(F.inline("found")).groupBy("word").agg(F.sum("n").alias("n"))


def _token_counts(counts: DataFrame, ranks, size: int) -> np.ndarray:
    """Occurrences of every token id in the corpus, from the counts of its words."""
    spelled = counts.select(F.concat(F.lit(" "), F.col("word").cast("string"), F.lit(" "), F.col("n").cast("string")).alias("t"))

    def run(lines: list[str]) -> list:
        pairs = [x[1:].rsplit(" ", 1) for x in lines]
        ids, lengths = vocabulary(ranks.value).encode([" " + w for w, _ in pairs])
        times = np.repeat(np.array([int(n) for _, n in pairs], np.float64), lengths)
        total = np.bincount(ids, times, size)
        rows = [{"id": i, "n": int(total[i])} for i in np.flatnonzero(total).tolist()]
        return [[rows] + [[]] * (len(lines) - 1)]

    found = map_texts(spelled, "t", run, "found array<struct<id: int, n: long>>", keep=[])
    rows = found.select(F.inline("found")).groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # at most the vocabulary
    out = np.zeros(size)
    out[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return out


def _sums(tokens: DataFrame, work: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all partitions of the whole numbers that ``work`` makes from a partition's token ids and text lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                values = batch.column(0).to_pylist()
                lengths = [len(x) for x in values]
                for a, b in slices(lengths, SLICE_CHARS):
                    yield np.frombuffer(b"".join(values[a:b]), "<u4").astype(np.int64), np.array(lengths[a:b]) // 4

        found = work(texts())
        at = np.flatnonzero(found)
        for i in range(0, len(at), 100_000):
            some = at[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(found[some], pa.int64())], names=["i", "n"])

    summed = tokens.select("token_ids").mapInArrow(run, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[summed["i"].to_numpy()] = summed["n"].to_numpy()
    return out


def _fit(tokens: DataFrame, corpus: np.ndarray, end: int, sample: tuple[np.ndarray, np.ndarray]) -> tuple[lm.AttentionLM, np.ndarray]:
    """The attention model and the class of every token, learnt from all texts of ``tokens``.

    Training begins with the texts in ``sample``.  From there each task trains a copy
    of the model on all texts of its partition, and the copies' mean, weighted by
    their numbers of windows, is the result.
    """
    rank = lm.own_classes(corpus)

    def neighbours(texts: Iterator) -> np.ndarray:
        near = np.zeros((len(rank), lm.OWN_CLASS), np.int32)
        for ids, lengths in texts:
            lm.add_neighbours(near, np.insert(ids, np.cumsum(lengths), end), lengths + 1, rank)
        return near.reshape(-1)

    near = _sums(tokens, neighbours, len(rank) * lm.OWN_CLASS).reshape(-1, lm.OWN_CLASS)
    classes = lm.token_classes(corpus, near)
    del near

    def pairs(texts: Iterator) -> np.ndarray:
        found = np.zeros((lm.CLASSES + 1, lm.CLASSES), np.int64)
        for ids, lengths in texts:
            found += lm.count_pairs(*_windows(ids, lengths, classes, end)[:2])
        return found.reshape(-1)

    counts = _sums(tokens, pairs, (lm.CLASSES + 1) * lm.CLASSES).reshape(-1, lm.CLASSES)
    first = lm.train(*_windows(*sample, classes, end)[:2], counts)
    start = lm.flat(first)

    def training(texts: Iterator) -> np.ndarray:
        model, windows = lm.from_flat(start.copy(), first), 0
        adam = lm.Adam(model)
        for ids, lengths in texts:
            windows += lm.train_on(adam, *_windows(ids, lengths, classes, end)[:2])
        moved = np.rint((lm.flat(model) - start).astype(np.float64) / PRECISION).astype(np.int64)
        return np.append(moved * windows, windows)

    tasks = max(1, int(corpus.sum() // TASK_TOKENS))
    total = _sums(tokens.coalesce(tasks), training, len(start) + 1)
    return lm.from_flat(start + total[:-1] * PRECISION / max(1, total[-1]), first), classes


def _some_texts(docs: DataFrame, text: str, most: int) -> list[str]:
    """At most ``most`` texts, of rows picked by a hash of their place, so that copies count as often as others."""
    placed = docs.select(F.col(quoted(text)).alias("t"), F.xxhash64(F.monotonically_increasing_id()).alias("order"))
    return [r["t"] or "" for r in placed.orderBy("order").limit(most).collect()]


def score_texts(docs: DataFrame, training: Column, text: str = "text", rank_path: str | None = None) -> DataFrame:
    """Add the log10-probability of each whole text under the two models, learnt where ``training`` is true.

    Every text ends with an end token, which counts as a token too; NULL counts as
    an empty text.  ``base_score`` adds up smoothed word frequencies.  For ``score``, the
    attention model gives every word the product of its subwords' probabilities, and
    the mean of that and of the word's frequency counts.  Also added: ``n_tokens``,
    ``n_known`` (tokens that occur in training) and ``train_tokens``.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "scoring")
    learnt = docs.where(training)
    counts = write_table(word_counts(learnt, text), f"{folder}/words")
    texts = learnt.count()
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = n + texts, v + (texts > 0)
    bottom = float(np.log10(SMOOTHING) - np.log10(n + SMOOTHING * (v + 1)))
    value = lambda c: np.log10(c + SMOOTHING) - np.log10(n + SMOOTHING * (v + 1))
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    scores = {bytes(r["word"]): float(value(r["n"])) for r in frequent}

    ranks = spark.sparkContext.broadcast(rank_file(rank_path))
    end = max(vocabulary(ranks.value).ids.values()) + 1
    corpus = _token_counts(counts, ranks, end + 1) + 0.1
    corpus[end] += texts
    sample = _some_texts(learnt, text, FIT_TEXTS)
    ids, lengths = vocabulary(ranks.value).encode([_spaced(x) for x in sample] or [""])

    def spell(texts: list[str]) -> list:
        ids, lengths = vocabulary(ranks.value).encode([_spaced(x) for x in texts])
        data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(lengths)
        return [[data[b - 4 * n : b] for b, n in zip(ends.tolist(), lengths.tolist())]]

    kept = kept_columns(docs, ["n_tokens", "n_known", "train_tokens", "base_score", "score"])
    row = F.struct(*[F.col(quoted(c)) for c in kept if c != text] or [F.lit(0)])
    placed = docs.select(
        row.alias("row"), F.monotonically_increasing_id().alias("place"),
        F.coalesce(training, F.lit(False)).alias("learnt"), F.col(quoted(text)).alias("t"),
    )
    spelled = write_table(map_texts(placed, "t", spell, "token_ids binary", keep=["row", "place", "learnt"]), f"{folder}/tokens")
    model, classes = _fit(spelled.where("learnt"), corpus, end, (ids, lengths))
    within = np.log(corpus) - np.log(np.bincount(classes, corpus))[classes]
    begins = np.array([*(vocabulary(ranks.value).text[vocabulary(ranks.value).starts] == 32), True])
    shared = spark.sparkContext.broadcast((scores, model, classes, within.astype(np.float32), begins))

    def run(texts: list[bytes]) -> list:
        known, model, classes, within, begins = shared.value
        end_score = float(value(texts_total)) if texts_total else bottom
        ids, lengths = np.frombuffer(b"".join(texts), "<u4").astype(np.int64), np.array([len(x) // 4 for x in texts])
        listed = [vocabulary(ranks.value).decode(x).split() for x in np.split(ids, np.cumsum(lengths)[:-1])]
        base, n_known, rare, alone = [], [], [], []
        for ws in listed:
            found = [known[w] for w in ws if w in known]
            base.append(sum(found) + end_score)
            alone += [known.get(w, np.nan) for w in ws]
            alone.append(end_score)
            n_known.append(len(found) + (texts_total > 0))
            rare.append([w for w in ws if w not in known])
        rows, targets, place = _windows(ids, lengths, classes, end)
        each = model.log_probabilities(rows, targets).ravel()[place].astype(np.float64)
        tokens = np.insert(ids, np.cumsum(lengths), end)
        by_word = np.add.reduceat(each + within[tokens], np.flatnonzero(begins[tokens]))
        frequency = np.array(alone) * np.log(10) + np.log(1 - ATTENTION_SHARE)
        later = np.isnan(frequency)  # rare words are mixed once their counts are joined
        mixed = np.where(later, 0, np.logaddexp(by_word + np.log(ATTENTION_SHARE), np.where(later, 0, frequency)) / np.log(10))
        ends = np.cumsum([len(ws) + 1 for ws in listed])
        total = np.diff(np.concatenate([[0], np.cumsum(mixed)])[np.concatenate([[0], ends])])
        attention = np.split(by_word[later], np.cumsum([len(ws) for ws in rare])[:-1])
        return [[len(ws) + 1 for ws in listed], n_known, base, total, rare, attention]

    texts_total = texts
    outputs = "n_tokens long, n_known long, base_score double, score double, rare array<binary>, attention array<double>"
    first = map_texts(spelled, "token_ids", run, outputs, keep=["row", "place"])
    first = write_table(first, f"{folder}/first")
    rare = first.select("place", F.inline(F.arrays_zip("rare", "attention")).alias("word", "attention"))
    looked_up = rare.join(counts, "word", "left")
    logs = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING) - float(np.log10(n + SMOOTHING * (v + 1)))
    mixed = F.log10(ATTENTION_SHARE * F.exp("attention") + (1 - ATTENTION_SHARE) * F.pow(F.lit(10.0), logs))
    more = looked_up.groupBy("place").agg(F.sum(logs).alias("more"), F.count("n").alias("also"), F.sum(mixed).alias("mixed"))
    done = first.drop("rare", "attention").join(more, "place", "left")
    names = [quoted(c) for c in kept if c != text]
    return done.select(
        *[f"row.{c}" for c in names],
        "n_tokens",
        (F.col("n_known") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("mixed", F.lit(0.0))).alias("score"),
    )


def _windows(ids: np.ndarray, lengths: np.ndarray, classes: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """Blocks of classes to read and to predict for texts that begin after, and close with, an end token."""
    ends = np.cumsum(lengths)
    inputs, goals = np.insert(ids, ends - lengths, end), np.insert(ids, ends, end)
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    rows, place = lm.blocks(classes[inputs], starts, lengths + 1, lm.CLASSES)
    targets = np.zeros(rows.size, np.int64)
    targets[place] = classes[goals]
    return rows, targets.reshape(rows.shape), place


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both log-probabilities of every document, learnt from all but a held-out tenth."""
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)), F.lit(-1))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold == 0).alias("held_out"))
    columns = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(docs, ~F.col("held_out")).select(*columns)
