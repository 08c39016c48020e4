"""Terms that occur together in a document, with their lift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingkit.sinks.tables import run_folder, write_table


def term_pairs(tokens: DataFrame, term: str, doc_key: Sequence[str], *, count_name: str = "documents") -> DataFrame:
    """Every unordered pair of different terms of one document: documents with both, and ``lift``.

    ``lift`` is how many times more often the two meet than independent terms would.
    A term counts once per document.  The terms of each document are stored first,
    since the pairs, the terms' own counts and the number of documents all need them.
    A document's terms meet in one row; its pairs are streamed out of it one term at a time.
    """
    a, b = f"{term}_a", f"{term}_b"
    sets = tokens.groupBy(*doc_key).agg(F.sort_array(F.collect_set(term)).alias("terms")).select("terms")
    sets = write_table(sets, run_folder(tokens.sparkSession, "term_pairs"))
    alone = sets.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("terms", F.posexplode("terms").alias("at", a)).where(F.col("at") + 1 < F.size("terms"))
    pairs = firsts.select(a, F.explode(F.slice("terms", F.col("at") + 2, F.size("terms"))).alias(b))
    counts = pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_name))
    own = lambda name: alone.select(F.col("term").alias(name), F.col("n").cast("double").alias(f"n_{name}"))
    total = sets.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col(count_name) * total / (F.col(f"n_{a}") * F.col(f"n_{b}"))
    return counts.join(own(a), a).join(own(b), b).select(a, b, count_name, lift.alias("lift"))
