"""Near-duplicate groups of documents by 64-bit SimHash fingerprints.

Fingerprints are compared through the bit counts of their 32 two-bit segments.
The Manhattan distance of two such vectors never exceeds the number of bits in
which the fingerprints differ, so it is a lower bound that a range join can use:
of two fingerprints at most three bits apart, one half of the vectors is at most
one apart.  Each half is a cell of a grid; a fingerprint looks in its own cell and
in those one step up.  What is found there is then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.components import connected_components
from postingkit.llm.rows import kept_columns, map_texts, quoted
from postingkit.sinks.tables import run_folder, write_table
from postingkit.sources.tables import read_table

#: For each byte value, its bits from the highest to the lowest.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

#: Segments in half a fingerprint.
_SEGMENTS = 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lower-cased; words are runs of characters other than ASCII white space.
    A text with fewer words than a shingle is one shingle; without any word it is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, join = xxhash.xxh64_digest, b" ".join
    parts = zip(*[words[i : i + n] for i in range(shingle)]) if len(words) > shingle else [words]
    hashes = np.frombuffer(b"".join([digest(join(p), 42) for p in parts]), np.uint8).reshape(-1, 8)
    seen = np.bincount((hashes + 256 * np.arange(8)).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(2 * (seen @ _BITS).ravel() > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long, its 64 bits); NULL counts as an empty text."""
    return map_texts(docs, text, lambda texts: [[fingerprint(x, shingle) for x in texts]], "fingerprint long", keep)


def _cells(fingerprint: str) -> Column:
    """Both halves' bit counts, two bits for each segment, with the number of the half above them."""
    value = F.col(fingerprint)
    halves = F.shiftrightunsigned(value, 32), value.bitwiseAND(0xFFFFFFFF)
    counts = [h - F.shiftrightunsigned(h, 1).bitwiseAND(0x55555555) for h in halves]
    return F.array(counts[0], counts[1] + (1 << 32))


def _steps_up(cell: Column) -> Column:
    """``cell`` and the cells in which one segment holds a bit more."""
    steps = [F.when(F.shiftrightunsigned(cell, 2 * k).bitwiseAND(3) < 2, cell + (1 << 2 * k)) for k in range(_SEGMENTS)]
    return F.array_compact(F.array(cell, *steps))


def links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits, each once."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: the grid reaches no further")
    cells = distinct.select(F.col("fingerprint").alias("b"), F.explode(_cells("fingerprint")).alias("cell"))
    probes = cells.select(F.col("b").alias("a"), F.explode(_steps_up(F.col("cell"))).alias("cell"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    found = probes.join(cells, "cell").where(close)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(fingerprinted: DataFrame, key: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """Add ``component_id``: the smallest ``key`` that a chain of links leads to.

    ``fingerprinted`` has the column ``fingerprint``; rows are linked if theirs differ
    in at most ``max_bits`` bits.  Copies share a fingerprint and are compared once,
    however many there are.  NULL keys take part in links but name no group.  The
    input is read twice, so it should be a stored table.
    """
    spark = fingerprinted.sparkSession
    folder = run_folder(spark, "near_duplicates")
    firsts = fingerprinted.groupBy("fingerprint").agg(F.min(F.col(quoted(key))).alias("first"))
    firsts = write_table(firsts, f"{folder}/fingerprints")
    linked = connected_components(links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = write_table(linked.join(firsts, "fingerprint"), f"{folder}/linked")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    joined = linked.join(smallest, "component").select("fingerprint", "smallest")
    groups = firsts.join(joined, "fingerprint", "left")
    groups = groups.select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    groups = write_table(groups, f"{folder}/groups")
    kept = kept_columns(fingerprinted, ["component_id"])
    return fingerprinted.select(*map(quoted, kept)).join(groups, "fingerprint").select(*map(quoted, kept), "component_id")


def first_of_groups(docs: DataFrame, text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the first in the order of the table's files."""
    folder = run_folder(docs.sparkSession, "first_of_groups")
    packed = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.col(quoted(text)).alias("text"))
    packed = packed.withColumn("place", F.monotonically_increasing_id())
    rows = write_table(fingerprints(packed, "text", shingle, keep=["row", "place"]), f"{folder}/rows")
    groups = near_duplicates(rows.select("place", "fingerprint"), "place", max_bits)
    stay = groups.where("place = component_id").select("place")
    return rows.join(stay, "place", "left_semi").select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest doc_id in its group of near-duplicates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = write_table(fingerprints(docs, keep=["doc_id"]), run_folder(spark, "fingerprints"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(prints).select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
