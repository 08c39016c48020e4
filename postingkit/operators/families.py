"""Families of terms that documents use together, by label propagation on their links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingkit.operators.pairs import term_pairs
from postingkit.sinks.tables import run_folder, write_table

#: Labels settle long before this on all but contrived links; the last labels count then.
MOST_ROUNDS = 30


def term_families(tokens: DataFrame, term: str, doc_key: Sequence[str], *, count_name: str = "documents") -> DataFrame:
    """Each term with the number of documents that use it and its ``family``, named after the smallest term in it.

    Two terms are linked by as many documents as use both beyond what independent terms
    would share.  Every term starts as a family of its own.  In each round it joins the family to which its
    links are the strongest in total; its own one has as much as its strongest link, and ties go to the
    smaller name.  Terms that no chain of documents connects never share a family.
    """
    folder = run_folder(tokens.sparkSession, "term_families")
    uses = tokens.select(term, *doc_key).distinct().groupBy(term).agg(F.count(F.lit(1)).alias(count_name))
    uses = write_table(uses, f"{folder}/uses")
    a, b = f"{term}_a", f"{term}_b"
    excess = F.col("both") * (1 - 1 / F.col("lift"))
    pairs = term_pairs(tokens, term, doc_key, count_name="both").where("lift > 1").select(a, b, excess.alias("weight"))
    links = pairs.toDF("one", "other", "weight").unionByName(pairs.toDF("other", "one", "weight"))
    own = links.groupBy("one").agg(F.max("weight").alias("weight")).select("one", F.col("one").alias("other"), "weight")
    links = write_table(links.unionByName(own), f"{folder}/links")

    labels = write_table(uses.select(F.col(term).alias("other"), F.col(term).alias("label")), f"{folder}/labels_0")
    for number in range(1, MOST_ROUNDS + 1):
        # Sums are rounded, so that the order in which they are added up decides no tie.
        pull = links.join(labels, "other").groupBy("one", "label").agg(F.round(F.sum("weight"), 6).alias("pull"))
        best = pull.groupBy("one").agg(F.min(F.struct(-F.col("pull"), "label")).alias("best"))
        moved = labels.join(best.select(F.col("one").alias("other"), F.col("best.label").alias("new")), "other", "left")
        moved = moved.select("other", F.coalesce("new", "label").alias("label"), (F.col("new") != F.col("label")).alias("moved"))
        labels = write_table(moved, f"{folder}/labels_{number}")
        if not labels.where("moved").limit(1).count():
            break
        labels = labels.drop("moved")
    names = labels.groupBy("label").agg(F.min("other").alias("family"))
    families = labels.select(F.col("other").alias(term), "label").join(names, "label")
    return uses.join(families, term).select(term, count_name, "family")
