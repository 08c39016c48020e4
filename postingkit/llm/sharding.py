"""A uniform random order for a table larger than any machine's memory, dealt into equal shards.

Two passes: rows are scattered by a seeded hash into buckets, and then each bucket
is sorted by a second hash and written.  The sort spills to disk, so neither a
bucket nor its texts have to fit into memory.  Every order of the rows is as likely
as any other, up to the hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingkit.llm.rows import kept_columns, quoted
from postingkit.sinks.tables import run_folder, write_table
from postingkit.sources.tables import read_table

#: Bytes of records in a bucket, which one task sorts.
BUCKET_BYTES = 128 * 2**20


def shuffle_into_shards(
    records: DataFrame, size: str, shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``records`` in random order and return them with ``shard`` and ``slot``.

    Numbers of rows in the ``shards`` differ by one at most; ``slot`` counts from 0
    without gaps in each.  Column ``size`` has the bytes of each record, which set
    the number of buckets.  Rows are scattered by their place in the input, not by
    value, so repeated rows and keys don't crowd a bucket.  Input columns named
    ``shard`` or ``slot`` are replaced; a table without rows stays empty.  The same
    files, seed and settings give the same order.
    """
    spark = records.sparkSession
    total = records.agg(F.coalesce(F.sum(F.col(quoted(size))), F.lit(0))).first()[0]
    buckets = int(total // bucket_bytes) + 1
    row = F.struct(*[F.col(quoted(c)) for c in kept_columns(records, ["shard", "slot"])])
    placed = records.select(row.alias("row"), F.monotonically_increasing_id().alias("place"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("place")), F.lit(buckets)).cast("int")
    scattered = placed.withColumn("bucket", bucket).repartitionById(buckets, F.col("bucket"))
    mixed = scattered.sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit("order"), F.col("place")), "place")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))  # counts from 0 in each partition
    shuffled = mixed.select(F.spark_partition_id().alias("bucket"), position.alias("position"), "row")
    written = write_table(shuffled, run_folder(spark, "shuffled"))

    counts = written.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # a row for each bucket
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank, n = F.col("offset") + F.col("position"), written.count()
    ranked = written.join(F.broadcast(offsets), "bucket").select("row", rank.alias("rank"))
    ranked = ranked.withColumn("shard", F.expr(f"cast(rank * {shards} div {max(n, 1)} as int)"))
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return ranked.select("row.*", "shard", (F.col("rank") - first).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards with equal numbers of rows; whole documents are shuffled."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", size)
    return shuffle_into_shards(docs, "size").select(
        "doc_id", size, F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
