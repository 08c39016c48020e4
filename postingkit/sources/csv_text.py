"""CSV parsing on Spark, one row per CSV file's text.

A CSV file is split into records and fields without leaving the JVM:

- a record is a run of characters other than LF, where a double-quoted section may
  also hold LF, CR and commas (a doubled quote inside is simply two adjacent
  quoted sections); a CR before the LF is dropped, and blank lines hold no record;
- each record's fields come from Spark's own CSV parser (``from_csv``), with the
  quote character doubled as its escape, and an empty field as NULL.

The first record is the header.  A leading byte-order mark is not part of it.
Header names are normalized with ``snake_case`` and mapped by name, so the
column order and header case of a file do not matter.  Two names of one header
that normalize alike make the job fail, naming both.

Here each file is one row, so files are spread over tasks like any rows.  Files of
any size, which one row can't hold, are read by ``sources.csv_files``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingkit.functions.text import snake_case_column

# One CSV record: fields and commas. A field that starts with a quote runs to the closing one; others end at a comma or LF.
RECORD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\n][^,\n]*+|,)++'
BYTE_ORDER_MARK = "\ufeff"


def csv_records(content: str | Column) -> Column:
    """Array of the records of a CSV text, header first; blank lines are skipped."""
    text = F.col(content) if isinstance(content, str) else content
    text = F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    no_cr = F.transform(records, lambda r: F.regexp_replace(r, "\r$", ""))
    return F.filter(no_cr, lambda r: F.length(r) > 0)


def csv_struct(record: str | Column, width: int) -> Column:
    """The first ``width`` fields of one CSV record as a struct ``f0 .. f{width-1}``.

    Empty fields are NULL.  Read its fields from one evaluation (a column of its
    own, or a lambda variable), so each record is parsed once.
    """
    rec = F.col(record) if isinstance(record, str) else record
    schema = ", ".join(f"f{i} string" for i in range(width))
    return F.from_csv(rec, schema, {"escape": '"', "mode": "PERMISSIVE"})


# One field after a comma: a double-quoted section (doubled quotes inside) or a run of non-commas.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_split(record: str | Column) -> Column:
    """All fields of one CSV record as an array (any length); empty fields are NULL.

    A comma is put in front so that every field match starts with one and no
    match is empty.  Used for records whose width is not known upfront: headers, and
    those of files wider than expected.
    """
    rec = F.col(record) if isinstance(record, str) else record
    raw = F.regexp_extract_all(F.concat(F.lit(","), rec), F.lit(FIELD_PATTERN), 1)

    def clean(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        text = F.when(quoted, F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f)
        return F.when(F.length(text) > 0, text)

    return F.transform(raw, clean)


def normalized_header(header: Column, renames: Mapping[str, str] | None = None) -> Column:
    """Normalized column names of a header array, with ``renames`` applied afterwards."""
    names = F.transform(header, snake_case_column)
    if renames:
        mapping = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
        names = F.transform(names, lambda n: F.coalesce(F.try_element_at(mapping, n), n))
    return names


def header_collision_error(header: Column, names: Column, source: Column) -> Column:
    """NULL, or a runtime error naming two raw header names that normalize alike."""
    later_dupes = F.filter(
        F.sequence(F.lit(1), F.size(names)),
        lambda i: F.array_position(names, F.try_element_at(names, i)) < i,
    )
    i = F.try_element_at(later_dupes, F.lit(1))
    first = F.try_element_at(header, F.array_position(names, F.try_element_at(names, i)).cast("int"))
    message = F.concat(
        F.lit("CSV header names '"), first, F.lit("' and '"), F.try_element_at(header, i),
        F.lit("' both normalize to '"), F.try_element_at(names, i), F.lit("' in "), source.cast("string"),
    )
    return F.when(F.size(later_dupes) > 0, F.raise_error(message))


def _headers(files: DataFrame, content_col: str, keep: Sequence[str], *,
             renames: Mapping[str, str] | None, source: Column) -> DataFrame:
    """Files with their records, raw header array and checked, normalized names.

    Each step is its own projection so that the file's text is split once and its
    header parsed once.
    """
    split = files.select(*keep, source.alias("_source"), csv_records(content_col).alias("_records"))
    header = F.transform(csv_split(F.try_element_at("_records", F.lit(1))), lambda name: F.coalesce(name, F.lit("")))
    raw = split.select("*", header.alias("_header"))
    named = raw.select("*", normalized_header(F.col("_header"), renames).alias("_names"))
    error = header_collision_error(F.col("_header"), F.col("_names"), F.col("_source"))
    return named.select(*keep, "_source", "_records", "_header", F.coalesce(error, F.col("_names")).alias("_names"))


def header_names(files: DataFrame, id_col: str, content_col: str, *,
                 renames: Mapping[str, str] | None = None) -> DataFrame:
    """One row per file and header position: ``(id, position, raw_name, column_name)``.

    Fails when two names of one header normalize alike.
    """
    checked = _headers(files, content_col, [id_col], source=F.col(id_col), renames=renames)
    exploded = checked.select(
        id_col, F.posexplode(F.arrays_zip(F.col("_header").alias("raw_name"), F.col("_names").alias("column_name")))
    )
    return exploded.select(
        id_col,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.raw_name").alias("raw_name"),
        F.col("col.column_name").alias("column_name"),
    )


def column_positions(names: Column, columns: Sequence[str], source: Column) -> Column:
    """Positions of ``columns`` among a header's normalized names, from 1; one that is missing fails the job."""
    found = F.transform(F.array(*map(F.lit, columns)), lambda c: F.array_position(names, c).cast("int"))
    missing = F.array_join(F.filter(F.array(*map(F.lit, columns)), lambda c: ~F.array_contains(names, c)), "', '")
    message = F.concat(F.lit("CSV column '"), missing, F.lit("' is missing in "), source.cast("string"))
    return F.when(F.array_contains(found, 0), F.raise_error(message)).otherwise(found)


def pick_fields(record: Column, positions: Column, columns: Sequence[str], width: int) -> Column:
    """``columns`` of a CSV record as a struct of strings, each at its place in ``positions``.

    Spark's parser takes a fixed number of fields, ``width``; records with a wanted
    column beyond it are split by a pattern instead.  Use the struct inside a
    generator: later filters then read plain columns and don't parse the record again.
    """

    def ordered(fields: Column) -> Column:
        return F.struct(*[F.try_element_at(fields, F.element_at(positions, i + 1)).alias(c) for i, c in enumerate(columns)])

    parsed = F.transform(F.array(csv_struct(record, width)), lambda st: F.array(*[st[f"f{i}"] for i in range(width)]))
    fields = F.when(F.array_max(positions) <= width, parsed).otherwise(F.array(csv_split(record)))
    return F.element_at(F.transform(fields, ordered), 1)


def parse_csv_text(
    files: DataFrame,
    content_col: str,
    columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
    width: int | None = None,
    source_col: str | None = None,
) -> DataFrame:
    """One row per data record of each CSV text in ``content_col``.

    Output: the ``keep`` columns of the file's row, then ``columns`` as strings,
    found by normalized header name.  A column that a file's header lacks fails the
    job with a message naming the column and the file; fields that a record lacks
    are NULL.  ``width`` is the usual number of fields (default ``len(columns)``);
    wider files work too, but more slowly.  Repeated records stay.  ``source_col``
    names the file in errors (default: first of ``keep``).
    """
    width = width or len(columns)
    source = F.col(source_col or (keep[0] if keep else content_col))
    checked = _headers(files, content_col, keep, source=source, renames=renames).where(F.size("_records") > 0)
    positions = column_positions(F.col("_names"), columns, F.col("_source"))
    with_pos = checked.select(*keep, "_records", positions.alias("_pos"))
    # The fields of all records come out of one generator: its outputs are plain columns,
    # so later filters (cleaning) can't be pushed into the parse and repeat it.
    data = F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0)))
    return with_pos.select(*keep, F.inline(F.transform(data, lambda r: pick_fields(r, F.col("_pos"), columns, width))))
