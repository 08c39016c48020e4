"""Full-text search: an inverted index as Parquet tables, and BM25 ranking over it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingkit.sinks.tables import write_table

#: How much a document gains from repeating a term, and how much its length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

#: Words of the documents for each task that sorts entries, so that larger tables take more tasks, not larger ones.
TASK_WORDS = 2_000_000


def terms(text: str | Column) -> Column:
    """Maximal runs of letters and digits in a text, in lower case; none for NULL."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def _counted(ordered: str) -> Column:
    """Each distinct ``term`` of the sorted array ``ordered`` with the ``times`` that it occurs."""
    at = lambda i: F.get(ordered, i)
    begins = F.array_compact(F.transform(ordered, lambda t, i: F.when(~t.eqNullSafe(at(i - 1)), i)))
    ends = F.array_compact(F.transform(ordered, lambda t, i: F.when(~t.eqNullSafe(at(i + 1)), i + 1)))
    return F.zip_with(begins, ends, lambda a, b: F.struct(at(a).alias("term"), (b - a).cast("long").alias("times")))


@dataclass(frozen=True)
class TextIndex:
    """``documents`` has the columns kept of each document and its number of terms; ``entries`` a row per term and document."""

    documents: DataFrame
    entries: DataFrame


def build_index(documents: DataFrame, text: Column, keep: Sequence[str], folder: str) -> TextIndex:
    """Index ``text`` of every document under ``folder``; a document is known by its place in the stored table.

    Entries are stored in order of their term, so that a search reads only the row groups of its
    terms.  The order goes on within a term, so a term of all documents fills many files.
    """
    listed = documents.select(*keep, F.sort_array(terms(text)).alias("terms")).withColumn("document", F.monotonically_increasing_id())
    listed = write_table(listed, f"{folder}/terms")
    stored = listed.select(*keep, "document", F.size("terms").alias("length"))
    entries = listed.select("document", F.size("terms").alias("length"), F.inline(_counted("terms")))
    tasks = 1 + (stored.agg(F.sum("length")).first()[0] or 0) // TASK_WORDS
    ordered = entries.repartitionByRange(tasks, "term", "document").sortWithinPartitions("term", "document")
    return TextIndex(stored, write_table(ordered, f"{folder}/entries"))


def search(index: TextIndex, queries: Sequence[str], order: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` documents that match each of ``queries`` best, by ``rank`` from 1, with their BM25 ``score``.

    The order of words, their case and repetition don't matter.  Ranks go by the score to 6 places, ties by
    the columns ``order``.  Documents without any term of a query never appear.
    """
    spark = index.entries.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(terms("query"))).alias("term"))
    words = sorted({r["term"] for r in asked.select("term").collect()})
    found = index.entries.where(F.col("term").isin(words))
    totals = index.documents.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"))).scalar()
    rarity = found.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    rarity = rarity.select("term", F.log(1 + (totals["n"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5)).alias("weight"))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / totals["mean"])
    gain = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + norm)
    hits = found.join(F.broadcast(asked.join(rarity, "term")), "term")  # as many rows as the queries have words
    scored = hits.groupBy("query", "document").agg(F.round(F.sum(gain), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), *order)
    named = scored.join(index.documents, "document").withColumn("rank", F.row_number().over(best))
    return named.where(F.col("rank") <= k).drop("document", "length")
