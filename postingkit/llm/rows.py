"""Run a function over the texts of a table in Arrow batches, next to the columns to keep."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructType

#: A function sees at most this many characters at once, or one longer text.
SLICE_CHARS = 2_000_000


def quoted(name: str) -> str:
    """``name`` as one column name, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def kept_columns(df: DataFrame, new: Sequence[str], keep: Sequence[str] | None = None) -> list[str]:
    """Columns of ``df`` that stay beside ``new`` ones; a column that clashes with a new one gives way."""
    taken = {n.lower() for n in new}
    return [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]


def slices(lengths: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of items whose ``lengths`` add up to ``limit`` at most, or of one longer item."""
    start, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)


def map_texts(
    df: DataFrame,
    text: str,
    function: Callable[[list], Sequence],
    outputs: str,
    keep: Sequence[str] | None = None,
    slice_chars: int = SLICE_CHARS,
) -> DataFrame:
    """Add the columns that ``function`` computes from column ``text``, of strings or binary.

    ``function`` takes a list of texts (NULL as an empty one) and returns one
    sequence of values per field of ``outputs``, a DDL string.  ``keep`` names the
    input columns to carry along, all by default; one that has the name of an
    output, in any case, is replaced by it.  Rows never leave their partition, so
    a lost task is simply run again.
    """
    new = StructType.fromDDL(outputs)
    kept = kept_columns(df, new.names, keep)
    source = df.select(*[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(kept)], F.col(quoted(text)).alias("t"))
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    names = [f.name for f in schema]
    empty = b"" if isinstance(df.schema[text].dataType, BinaryType) else ""
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or empty for x in batch.column(len(kept)).to_pylist()]
            for a, b in slices([len(x) for x in texts], slice_chars):
                columns = [pa.array(x, type=t) for x, t in zip(function(texts[a:b]), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns[:-1], *columns], names=names)

    return source.mapInArrow(run, schema)
