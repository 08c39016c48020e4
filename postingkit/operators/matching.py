"""Nearest texts by edit distance, found through an index of letter pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingkit.sinks.tables import run_folder, write_table

#: Stands before the first and behind the last letter.
_EDGE = "\x00"


def _letter_pairs(text: Column) -> Column:
    """Every pair of adjacent letters with its number among equal ones, edges included."""
    padded = F.concat(F.lit(_EDGE), text, F.lit(_EDGE))
    pairs = F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2)))
    nth = lambda x, i: F.size(F.filter(F.slice(pairs, F.lit(1), i + 1), lambda y: y == x))
    return F.transform(pairs, lambda x, i: F.struct(x.alias("pair"), nth(x, i).alias("nth")))


def nearest_texts(queries: DataFrame, registry: DataFrame, name: str) -> DataFrame:
    """For each distinct ``text`` of ``queries``, the registry row whose ``text`` takes the fewest edits to reach.

    An edit inserts, deletes or replaces one character.  The result has ``text``,
    ``name`` of that row (the smallest of equally near ones) and ``edits``, and is what comparing all pairs
    would give:

    1. The row with the most letter pairs in common gives a first distance, which the nearest can't exceed.
    2. An edit changes two letter pairs at most, so common pairs tell the least
       possible distance.  Only rows that may be as near as the first are compared.
    3. Rows without a common pair can only be as near if both texts are short for that
       distance; they are looked up by their length.

    NULL texts and an empty registry give no rows.
    """
    folder = run_folder(queries.sparkSession, "nearest_texts")
    wanted = queries.where("text is not null").distinct().withColumn("size", F.length("text"))
    known = registry.where("text is not null").select(F.col("text").alias("other"), name, F.length("text").alias("other_size"))
    of = lambda df, text: df.select("*", F.explode(_letter_pairs(F.col(text))).alias("key"))
    shared = of(wanted, "text").join(of(known, "other"), "key").groupBy("text", "size", "other", "other_size", name)
    shared = write_table(shared.agg(F.count(F.lit(1)).alias("common")), f"{folder}/shared")

    by_common = Window.partitionBy("text").orderBy(F.desc("common"), F.abs(F.col("size") - F.col("other_size")), "other")
    first = shared.withColumn("place", F.row_number().over(by_common)).where("place = 1")
    first = first.select("text", F.levenshtein("text", "other").alias("bound"))
    shortest = F.coalesce(known.agg(F.min("other_size")).scalar(), F.lit(0))
    bounds = wanted.join(first, "text", "left").withColumn("bound", F.coalesce("bound", F.greatest("size", shortest)))
    bounds = write_table(bounds, f"{folder}/bounds")

    least = F.ceil((F.greatest("size", "other_size") + 1 - F.col("common")) / 2)
    close = shared.join(bounds.select("text", "bound"), "text").where(least <= F.col("bound")).select("text", "other", name)
    # Without a common pair, the longer text has at most twice as many letters as there are edits.
    lengths = F.sequence(F.greatest(F.lit(0), F.col("size") - F.col("bound")), F.least(F.col("size") + F.col("bound"), 2 * F.col("bound") - 1))
    apart = bounds.where((F.col("size") < 2 * F.col("bound"))).select("text", F.explode(lengths).alias("other_size"))
    apart = apart.join(known, "other_size").select("text", "other", name)
    edits = close.unionByName(apart).select("text", name, F.levenshtein("text", "other").alias("edits"))
    best = edits.groupBy("text").agg(F.min(F.struct("edits", name)).alias("best"))
    return best.select("text", "best.*")
