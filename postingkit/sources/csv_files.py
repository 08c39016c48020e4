"""CSV files of any size, each read by as many tasks as it has blocks.

Spark cuts a large file into blocks, and a line break may end a record or lie inside
a quoted field, which no task can tell from its own block alone.  But each line has an
answer for both cases: whether it leaves a reader *inside* quotes or *outside* if it
found them so.  Such answers combine:

1. a first pass over the lines of each block gives the block's own two answers;
2. a running combination over the blocks of each file, one row for each, tells how
   every block really begins;
3. a second pass joins lines into records in the task that reads their block.

Lines pass through a task in the order of the file, so it holds no more than a batch of
them and the record that is open.  Only records that reach over the end of a block
are brought together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postingkit.operators.cleaning import snake_case_columns
from postingkit.sources.csv_text import (
    column_positions, csv_split, header_collision_error, normalized_header, pick_fields,
)

#: Text that starts between two fields and ends outside quotes.
_CLOSED = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|,)*+\z'
_OUTSIDE_TO_OUTSIDE = r"\A" + _CLOSED
_INSIDE_TO_OUTSIDE = r'\A(?:[^"]++|"")*+"' + _CLOSED


def _combined(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Turn each row's answers into those of all rows up to it.

    ``from_outside`` and ``from_inside`` say whether a reader is inside quotes behind the
    row.  Where they agree, nothing before the row matters; otherwise the row keeps
    the state or turns it round, and turns are counted.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turned = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int")).over(so_far) % 2 == 1
    settled = F.when(F.col("from_outside") == F.col("from_inside"), F.col("from_outside") != F.col("_turned"))
    both = rows.withColumn("_turned", turned).withColumn("_settled", F.last(settled, ignorenulls=True).over(so_far))
    return both.withColumns({
        "from_outside": F.coalesce("_settled", F.lit(False)) != F.col("_turned"),
        "from_inside": F.coalesce("_settled", F.lit(True)) != F.col("_turned"),
    }).drop("_turned", "_settled")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files with their block and both answers; a CR before the line break stays."""
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.col("value").contains('"')
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value",
        (quotes & ~F.col("value").rlike(_OUTSIDE_TO_OUTSIDE)).alias("from_outside"),
        (~(quotes & F.col("value").rlike(_INSIDE_TO_OUTSIDE))).alias("from_inside"),
    )


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Batches cut where another block begins, and whether each piece begins one."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        file = batch["file"].dictionary_encode()
        places = np.stack([file.indices.to_numpy(), batch["block"].to_numpy()])
        cuts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            block = batch["file"][start].as_py(), batch["block"][start].as_py()
            yield block != last, batch.slice(start, end - start)
            last = block


def _inside_after(lines: pa.RecordBatch, before: bool) -> np.ndarray:
    """Whether a reader is inside quotes behind each line, if it was so ``before`` them.

    Where a line's answers agree, nothing before it matters; otherwise it keeps the state or
    turns it round, and turns are counted.
    """
    outside, inside = (lines[c].to_numpy(zero_copy_only=False) for c in ("from_outside", "from_inside"))
    turns = np.cumsum(outside & ~inside)
    settled = np.maximum.accumulate(np.where(outside == inside, np.arange(len(outside)), -1))
    state, since = np.where(settled < 0, before, outside[settled]), np.where(settled < 0, 0, turns[settled])
    return state ^ ((turns - since) % 2 == 1)


def _filled(texts: pa.Array) -> np.ndarray:
    """Places of the texts that aren't blank lines."""
    return np.flatnonzero(~pc.is_in(texts, pa.array(["", "\r"], texts.type)).to_numpy(zero_copy_only=False))


def _block_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: both answers, and its first line that isn't blank."""
    row = None
    for begins, lines in _by_block(batches):
        if begins:
            if row:
                yield pa.RecordBatch.from_pylist([row], _ANSWERS)
            row = {"file": lines["file"][0].as_py(), "block": lines["block"][0].as_py(), "from_outside": False, "from_inside": True}
        if "first" not in row and len(at := _filled(lines["value"])):
            row |= {"first": lines["value"][at[0]].as_py(), "first_is_open": lines["from_outside"][at[0]].as_py()}
        row |= {c: bool(_inside_after(lines, row[c])[-1]) for c in ("from_outside", "from_inside")}
    if row:
        yield pa.RecordBatch.from_pylist([row], _ANSWERS)


_ANSWERS = pa.schema([
    ("file", pa.string()), ("block", pa.int64()), ("from_outside", pa.bool_()), ("from_inside", pa.bool_()),
    ("first", pa.string()), ("first_is_open", pa.bool_()),
])


def _block_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each block but the header, in order.

    ``starts`` is false for the rest of a record from an earlier block, ``ends`` for one that goes on in the next.
    """
    held, before, header = None, False, False

    def joined(lines: pa.RecordBatch, inside: np.ndarray) -> pa.RecordBatch:
        nonlocal header
        bounds = np.unique([0, *np.flatnonzero(~inside[:-1]), len(lines)])
        starts = pa.array(bounds[:-1])
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines["value"]), "\n")
        columns = [lines[c].take(starts) for c in ("file", "block", "positions")]
        columns += [texts, pa.array(~inside[bounds[:-1]]), pa.array(~inside[bounds[1:]])]
        out = pa.RecordBatch.from_arrays(columns, names=["file", "block", "positions", "record", "starts", "ends"])
        if header and len(at := _filled(texts)):
            header, out = False, out.slice(at[0] + 1)  # only blank lines come before it
        return out

    for begins, lines in _by_block(batches):
        if begins:
            if held:
                yield joined(held, np.append(before, _inside_after(held, before)))
            held, before, header = None, lines["begins_inside"][0].as_py(), lines["block"][0].as_py() == 0
        if held:
            lines = pa.concat_batches([held, lines])
        inside = np.append(before, _inside_after(lines, before))
        # The last record may go on in the next batch.
        last = max([0, *np.flatnonzero(~inside[:-1])[-1:]])
        if last:
            yield joined(lines.slice(0, last), inside[: last + 1])
        held, before = lines.slice(last), bool(inside[last])
    if held:
        yield joined(held, np.append(before, _inside_after(held, before)))


def _with_positions(blocks: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None) -> DataFrame:
    """Blocks with the ``positions`` of the wanted columns, from their file's first line that isn't blank; none without it."""
    broken = F.raise_error(F.concat(F.lit("A quoted name in the CSV header doesn't end on its line, in "), F.col("file")))
    header = F.when(F.col("first_is_open"), broken).otherwise(csv_split(F.regexp_replace("first", r"\r\z", "")))
    named = blocks.where(F.col("first").isNotNull()).withColumn("header", F.transform(header, lambda c: F.coalesce(c, F.lit(""))))
    named = named.withColumn("names", normalized_header(F.col("header"), renames))
    names = F.coalesce(header_collision_error(F.col("header"), F.col("names"), F.col("file")), F.col("names"))
    return named.withColumn("positions", column_positions(names, columns, F.col("file")))


def csv_file_records(
    spark: SparkSession, path: str, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Each data record under ``path`` as text: ``file``, ``record`` and the ``positions`` of ``columns`` in it."""
    lines = _lines(spark, path)
    # Only a file's first block can hold its header.
    answers = lines.withColumn("value", F.when(F.col("block") == 0, F.col("value"))).mapInArrow(
        _block_answers, "file string, block long, from_outside boolean, from_inside boolean, first string, first_is_open boolean"
    )
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = _combined(answers, ["file"], "block").withColumns({
        "begins_inside": F.lag("from_outside", 1, False).over(in_file),
        "first": F.first("first").over(in_file), "first_is_open": F.first("first_is_open").over(in_file),
    })
    blocks = _with_positions(blocks, columns, renames).select("file", "block", "begins_inside", "positions")
    # A broadcast leaves the lines in order.
    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).mapInArrow(
        _block_records, "file string, block long, positions array<int>, record string, starts boolean, ends boolean"
    )
    whole = F.col("starts") & F.col("ends")
    # What the ends of blocks cut: a piece without a start goes on where the last one with a start left off.
    order = Window.partitionBy("file").orderBy("block", "starts")
    parts = pieces.where(~whole).withColumns({"owner": F.sum(F.col("starts").cast("long")).over(order), "part": F.row_number().over(order)})
    ordered = F.array_sort(F.collect_list(F.struct("part", "record")))
    mended = parts.groupBy("file", "owner").agg(
        F.array_join(F.transform(ordered, lambda x: x["record"]), "\n").alias("record"), F.first("positions").alias("positions")
    )
    shared = ["file", "record", "positions"]
    records = pieces.where(whole).select(*shared).unionByName(mended.select(*shared))
    text = F.regexp_replace("record", r"\r\z", "")
    return records.where(text != "").select("file", text.alias("record"), "positions")


def read_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str], *, renames: Mapping[str, str] | None = None, width: int | None = None
) -> DataFrame:
    """Read CSV files under ``path`` (a file, folder or glob), each with its own header.

    Output: the file's location as ``source_file``, then ``columns`` as strings, found by
    normalized header name as in :func:`~postingkit.sources.csv_text.parse_csv_text`.
    Line breaks inside quoted fields stay as they are, except in a header, which must fit on
    its line.  A missing path fails with Spark's ``PATH_NOT_FOUND``, a missing column
    with a message naming it and the file.  A file without any text has no records.
    """
    records = csv_file_records(spark, path, columns, renames)
    picked = pick_fields(F.col("record"), F.col("positions"), columns, width or len(columns))
    return records.select(F.col("file").alias("source_file"), F.inline(F.array(picked)))


def read_csv(
    spark: SparkSession, path: str, *, schema: str | StructType | None = None, multi_line: bool = False,
) -> DataFrame:
    """Spark's CSV reader with a header row and normalized column names.

    Types are inferred unless ``schema`` is given (inference costs an extra pass
    over the files).  A doubled quote inside a quoted field is read as one quote.
    ``multi_line`` allows line breaks inside quoted fields; it is off by default
    because it stops a file from being split across tasks, as :func:`read_csv_files`
    can.  Use that function too when files may differ in header order or case.  A
    missing path fails with Spark's ``PATH_NOT_FOUND``.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return snake_case_columns(reader.csv(path))
