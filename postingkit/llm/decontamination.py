"""Benchmark items inside documents: MinHash search by containment, then an exact check.

An item counts as contained if a document holds at least 80 % of its distinct
five-word shingles.  Comparing whole signatures fails for a short item in a long
document, so only items get a sketch: their smallest shingle hashes.  A document
that contains an item misses few of its shingles, so a sketch one longer than that
always has a shingle in common with it.  Items are partitioned by size, since that
length depends on it.  Documents that hit a sketch are compared with all shingles.

All texts are worked on as distinct texts, known by their digest, so groups of
copies cost no more than one text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.rows import quoted
from postingkit.sinks.tables import run_folder, write_table
from postingkit.sources.tables import read_table


def text_digest(text: str) -> Column:
    """The digest by which texts are told apart; NULL counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(quoted(text)), F.lit(""))))


def _words(text: str) -> Column:
    """Runs of characters other than ASCII white space, in lower case."""
    return F.filter(F.split(F.lower(F.col(quoted(text))), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")


def shingle_hashes(texts: DataFrame, text: str, words: int = 5) -> DataFrame:
    """Replace column ``text`` by ``hashes``, those of its shingles, in order and with repeats.

    Words are runs of characters other than ASCII white space, in lower case.  A text
    with fewer words than a shingle is one shingle; one without any word has none.
    """
    others = [quoted(c) for c in texts.columns if c != text]
    # explode(array(x)) keeps x as it is: merged into later expressions, it would be worked out for every word
    kept = lambda x, name: F.explode(F.array(x)).alias(name)
    hashed = texts.select(*others, kept(F.transform(_words(text), lambda w: F.xxhash64(w)), "word_hashes"))
    window = lambda h, i: F.xxhash64(h, *[F.get("word_hashes", i + k) for k in range(1, words)])
    length = F.greatest(F.size("word_hashes") - words + 1, F.lit(1))
    return hashed.select(*others, kept(F.slice(F.transform("word_hashes", window), 1, length), "hashes"))


def item_sketches(shingles: DataFrame, containment: float) -> DataFrame:
    """The hashes of each item's sketch, with the fewest shingles that a text containing it has.

    ``shingles`` has each item's distinct ``hashes``.  Items of one size class, whose
    bounds are powers of two, have sketches of one length: one more than the
    shingles that a text may miss of the largest item in the class.
    """
    n = F.size("hashes")
    upper = F.pow(F.lit(2), F.ceil(F.log2(n.cast("double"))))
    length = F.least(n, (F.floor(upper * (1 - containment) + 1e-9) + 1).cast("int"))
    least = F.ceil(F.floor(upper / 2 + 1) * containment - 1e-9).cast("int")
    least = F.when(n == 1, 1).otherwise(least)
    sized = shingles.where(n > 0).select(F.slice(F.array_sort("hashes"), 1, length).alias("sketch"), least.alias("least"))
    return sized.select(F.explode("sketch").alias("hash"), "least").groupBy("hash").agg(F.min("least").alias("least"))


def contained_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
    words: int = 5, containment: float = 0.8,
) -> DataFrame:
    """``digest`` of each distinct text, ``item_id`` and ``containment`` for every item that the text contains.

    The search finds every such pair.  An item with fewer than ``words`` words is
    searched with shingles of its own length, so it is found inside longer texts too.  Items without words are contained in no text;
    NULL texts count as empty.  Items with one key are taken apart by their text.
    Spark broadcasts sketches and shingles of the items if they are small enough,
    and shuffles otherwise.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "decontamination")
    own = items.select(F.col(quoted(item_key)).alias("item_id"), F.col(quoted(item_text)).alias("t")).distinct()
    length = F.least(F.size(_words("t")), F.lit(words))
    lengths = [r[0] for r in own.select(length).distinct().collect() if (r[0] or 0) > 0] or [words]
    found = [_contained(docs, own.where(length == n), text, n, containment, f"{folder}/{n}") for n in sorted(lengths)]
    found = reduce(DataFrame.unionByName, found)
    return found.groupBy("digest", "item_id").agg(F.max("containment").alias("containment")) if len(lengths) > 1 else found


def _contained(docs: DataFrame, own: DataFrame, text: str, words: int, containment: float, folder: str) -> DataFrame:
    """The result of :func:`contained_items` for items ``own``, with their text in ``t``, by shingles of one length."""
    own = shingle_hashes(own, "t", words).withColumn("hashes", F.array_distinct("hashes")).where("size(hashes) > 0")
    own = write_table(own, f"{folder}/items")
    sketches = write_table(item_sketches(own, containment), f"{folder}/sketches")

    texts = docs.select(text_digest(text).alias("digest"), F.col(quoted(text)).alias("t"))
    searched = shingle_hashes(texts, "t", words)
    searched = searched.select("digest", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    hits = searched.join(sketches, "hash").where("n >= least").select("digest").distinct()
    hits = write_table(hits, f"{folder}/hits")

    found = texts.join(hits, "digest", "left_semi").groupBy("digest").agg(F.first("t").alias("t"))
    found = shingle_hashes(found, "t", words).select("digest", F.explode(F.array_distinct("hashes")).alias("hash"))
    wanted = own.select("item_id", F.size("hashes").alias("size"), F.xxhash64("hashes").alias("which"), F.explode("hashes").alias("hash"))
    shared = found.join(wanted, "hash").groupBy("digest", "item_id", "which", "size").agg(F.count("*").alias("shared"))
    share = shared.select("digest", "item_id", (F.col("shared") / F.col("size")).alias("containment"))
    share = share.where(F.col("containment") >= containment - 1e-9)
    return write_table(share.groupBy("digest", "item_id").agg(F.max("containment").alias("containment")), f"{folder}/found")


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text contains an item; options as for :func:`contained_items`."""
    found = contained_items(docs, items, text, **options).select("digest").distinct()
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), text_digest(text).alias("digest"))
    return rows.join(found, "digest", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with each benchmark item that it contains, and the share of the item's shingles found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contained_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", text_digest("text").alias("digest")).join(found, "digest").drop("digest")
