"""Phrases whose words occur together more often than apart, mined length by length.

Texts become a relation of occurrences, sorted by piece of text and position.  Two
frequent phrases at adjacent positions overlap in all but one word each, so a merge join
of the relation with itself gives the phrases of one more word.  These are counted, and
only occurrences of the frequent ones stay for the next length.

The relation is stored in blocks of many texts, each a row with the numbers of its phrases
by position.  A block counts its own phrases first, so a phrase costs one row for
each block and not one for each occurrence, however often it is used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingkit.llm.rows import quoted
from postingkit.sinks.tables import remove_table, run_folder, write_table
from postingkit.sources.tables import read_table

#: Language of texts that have none.
UNDETERMINED = "und"

#: A task writes a block when it holds this many words, or one longer text.
BLOCK_WORDS = 2_000_000

#: A phrase is named after a place that has it: its block's number, and in the last bits its number in the block.
SLOT_BITS = 29
#: Last bits of a block's number that count the blocks of one task.
TASK_BITS = 12

#: Rows that a task hands over at once.
BATCH_ROWS = 100_000

#: Stands for a border between pieces of text; this byte never occurs in UTF-8.
BORDER = b"\xff"
_TO_BORDERS = bytes(BORDER[0] if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256))


def tokens(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case, and a border for each of ``.,;:!?`` and each line break."""
    return text.encode().lower().translate(_TO_BORDERS).replace(BORDER, b" \xff ").split()


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then all second ones, and so on, compressed, behind their count."""
    planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.Scalar) -> np.ndarray:
    data = data.as_buffer()
    planes = pa.decompress(data[8:], 4 * int.from_bytes(data[:8].to_pybytes(), "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _block(numbers: dict[str, dict[bytes, int]], parts: list[np.ndarray]) -> pa.RecordBatch:
    at = np.concatenate(parts)
    counts = np.bincount(at[at >= 0])
    langs, texts = [""] * len(counts), [b""] * len(counts)
    for lang, words in numbers.items():
        for word, i in words.items():
            if i >= 0:
                langs[i], texts[i] = lang, word
    columns = [[_packed(at)], [langs], [texts], [counts]]
    types = pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64())  # words are valid UTF-8
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names=["at", "lang", "word", "n"])


def occurrences(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Blocks of texts: ``at`` has a word's number for each position, -1 at borders; ``lang``, ``word`` and count ``n`` list the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, parts, size = {}, [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not size:
                    new = count()
                if name not in numbers:
                    numbers[name] = defaultdict(new.__next__, {BORDER: -1})
                found = [*tokens(value), BORDER]
                parts.append(np.fromiter(map(numbers[name].__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= BLOCK_WORDS:
                    yield _block(numbers, parts)
                    numbers, parts, size = {}, [], 0
        if size:
            yield _block(numbers, parts)

    source = docs.select(
        F.coalesce(F.col(quoted(lang)), F.lit(UNDETERMINED)), F.coalesce(F.col(quoted(text)), F.lit(""))
    ).toDF("lang", "text")
    found = source.mapInArrow(run, "at binary, lang array<string>, word array<string>, n array<long>")
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    too_many = F.raise_error(F.lit("A task has too many blocks: use smaller partitions")).cast("long")
    block = F.spark_partition_id().cast("long") * 2**TASK_BITS + F.when(in_task < 2**TASK_BITS, in_task).otherwise(too_many)
    return found.withColumn("block", block)


def _pairs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions with a phrase at the next one too, and both phrases' numbers in one."""
    place = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
    return place, at[place].astype(np.int64) << 32 | at[place + 1]


def longer_phrases(relation: DataFrame) -> DataFrame:
    """Each block's phrases of one more word, as the two phrases in them: ``place``, ``left``, ``right`` and count ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch["block"].to_pylist()):
                ids = batch["ids"][i].values.to_numpy()
                pairs, n = np.unique(_pairs(_unpacked(batch["at"][i]))[1], return_counts=True)
                for a in range(0, len(pairs), BATCH_ROWS):
                    some = pairs[a : a + BATCH_ROWS]
                    place = (block << SLOT_BITS) + np.arange(a, a + len(some))
                    columns = place, ids[some >> 32], ids[some & 0xFFFFFFFF], n[a : a + BATCH_ROWS]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["place", "left", "right", "n"])

    return relation.select("block", "at", "ids").mapInArrow(run, "place long, left long, right long, n long")


def keep_frequent(relation: DataFrame, frequent: DataFrame, longer: bool) -> DataFrame:
    """The relation of the ``frequent`` phrases, which are the relation's own or ``longer`` by one word.

    ``at`` has a phrase's number for each position where one starts, -1 elsewhere, and
    ``ids`` the names that these numbers stand for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at, kept = _unpacked(batch["at"][i]), batch["kept"][i].values
                place = np.flatnonzero(at >= 0)
                slots, size = at[place], int(at.max(initial=-1)) + 1
                if longer:
                    place, pairs = _pairs(at)
                    distinct, slots = np.unique(pairs, return_inverse=True)
                    size = len(distinct)
                # In order of their names, phrases of all blocks come alike, which compresses well.
                ids = kept.field("id").to_numpy()
                order = np.argsort(ids)
                numbers = np.full(size, -1, np.int32)
                numbers[kept.field("slot").to_numpy()[order]] = np.arange(len(kept))
                new = np.full(len(at), -1, np.int32)
                new[place] = numbers[slots]
                columns = [batch["block"].slice(i, 1), pa.array([_packed(new)]), pa.array([ids[order]])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "at", "ids"])

    slot = F.col("place").bitwiseAND(F.lit(2**SLOT_BITS - 1)).cast("int").alias("slot")
    kept = frequent.groupBy(F.shiftright("place", SLOT_BITS).alias("block")).agg(F.collect_list(F.struct(slot, "id")).alias("kept"))
    return relation.select("block", "at").join(kept, "block").mapInArrow(run, "block long, at binary, ids array<long>")


def frequent_phrases(docs: DataFrame, text: str, lang: str, min_count: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``min_count`` times or more in a language.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``size`` and count ``a`` of
    each, and the number of words ``n`` of each ``lang``.
    """
    folder = run_folder(docs.sparkSession, "phrases")
    relation = write_table(occurrences(docs, text, lang), f"{folder}/occurrences_0")
    words = relation.select("block", F.posexplode(F.arrays_zip("lang", "word", "n")).alias("slot", "group"))
    groups = words.select((F.col("block") * 2**SLOT_BITS + F.col("slot")).alias("place"), "group.*")
    totals = write_table(groups.groupBy("lang").agg(F.sum("n").alias("n")), f"{folder}/totals")
    phrases: list[DataFrame] = []
    for size in range(1, longest + 1):
        key = ["lang", "word"] if size == 1 else ["left", "right"]
        same = Window.partitionBy(*key)
        counted = groups.select("*", F.sum("n").over(same).alias("a"), F.min("place").over(same).alias("id"))
        counted = counted.where(F.col("a") >= min_count)
        once = [F.when(F.col("place") == F.col("id"), F.col(c)).alias(c) for c in (*key, "a")]  # all other places need only the name
        frequent = write_table(counted.select("place", "id", *once), f"{folder}/frequent_{size}")
        found = frequent.where("place = id")
        if size == 1:
            named = found.select("id", "lang", F.col("word").alias("phrase"), "a")
        else:
            left = phrases[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("first"))
            right = phrases[-1].select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("last"))
            named = found.join(left, "left").join(right, "right").select("id", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "a")
        phrases.append(write_table(named.withColumn("size", F.lit(size)), f"{folder}/phrases_{size}"))
        if size < longest:
            relation = write_table(keep_frequent(relation, frequent, longer=size > 1), f"{folder}/occurrences_{size}")
            for done in (f"occurrences_{size - 1}", f"frequent_{size}"):  # written above, and not read again
                remove_table(docs.sparkSession, f"{folder}/{done}")
            groups = longer_phrases(relation)
    united = phrases[0]
    for more in phrases[1:]:
        united = united.unionByName(more)
    return united.drop("id"), totals


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", *, min_count: int = 30, longest: int = 4, top: int = 2000,
    covered_percent: int = 80,
) -> DataFrame:
    """The best ``top`` phrases of two to ``longest`` words in each language, by ``rank`` from 1.

    A phrase that occurs ``a`` times is cut in two where the parts, which occur ``l``
    and ``r`` times, speak least for it; its ``score`` is ``2000000 * a / (l + r)``,
    rounded down.  Phrases are left out if a longer one around them has at least
    ``covered_percent`` of their occurrences.  ``n`` is the language's number of words.

    A NULL language counts as ``und``, and NULL and empty texts hold no words.  Repeated
    rows count each time.  Ties go to the more frequent phrase, then to the smaller
    text.  Other columns are ignored; without frequent phrases the result is empty.
    """
    found, totals = frequent_phrases(docs, text, lang, min_count, longest)
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = found.where("size > 1").select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")
    })
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.where("size > 2").select("lang", "a", "size", F.split("phrase", " ").alias("words"))
    inner = inner.select("lang", "a", "size", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("part"))
    inner = inner.select("lang", "a", "part", "words", F.explode(F.expr("sequence(1, size - part + 1)")).alias("start"))
    inner = inner.select("lang", "a", F.array_join(F.slice("words", F.col("start"), F.col("part")), " ").alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = F.coalesce(_exact("around") * 100 < _exact("a") * covered_percent, F.lit(True))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.join(around, ["lang", "phrase"], "left").where(own).select("lang", "phrase", "a", "cut.*")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
