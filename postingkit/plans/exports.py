"""CSV exports of postings: parsing, typing, cleaning and the export reports.

An export table holds one row per delivered CSV file (``export_id``, ``file_name``,
``exported_at``, ``content``).  Every file has a header naming the 25 posting
fields; its records carry the same meanings and dirt as the postings table.
Typed records are then cleaned and enriched exactly like postings, except that
repeats are judged on the 25 typed values (there is no version-key promise for
exports).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingkit.functions.hashing import row_digest
from postingkit.functions.dates import parse_utc_timestamp
from postingkit.operators.cleaning import drop_duplicate_rows
from postingkit.plans import postings as P
from postingkit.sources.csv_text import header_names, parse_csv_text

# Stored schema of the export table: one row per delivered CSV file.
EXPORTS_SCHEMA = "export_id BIGINT, file_name STRING, exported_at TIMESTAMP, content STRING"

# Header fields whose normalized name differs from the table column.
EXPORT_RENAMES = {"#_of_positions": "num_positions"}
EXPORT_WIDTH = len(P.POSTING_COLUMNS)

_TYPES = {
    "job_id": "bigint",
    "num_positions": "int",
    "salary_range_from": "double",
    "salary_range_to": "double",
}
# Spark's cast alone would also take "100d", "0x1p3" and "Infinity" for numbers.
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"
_TIMESTAMPS = ("posting_updated", "process_date")


def export_header_names(exports: DataFrame) -> DataFrame:
    """Every export's raw header names and their normalized column names, by position."""
    return header_names(exports, "export_id", "content")


def type_posting_fields(records: DataFrame) -> DataFrame:
    """Cast text fields to the postings table's types; values that do not parse become NULL.

    ``NaN`` salary text gives NaN; timestamps are read as UTC instants.  All other
    fields stay text exactly.
    """
    typed = {c: F.when(F.trim(c).rlike(_NUMBER), F.col(c).try_cast(t)) for c, t in _TYPES.items()}
    typed.update({c: parse_utc_timestamp(c) for c in _TIMESTAMPS})
    return records.withColumns(typed)


def export_records(exports: DataFrame, keep: Sequence[str] = ("export_id",)) -> DataFrame:
    """One typed row per CSV record of every export: ``keep`` of its file and the 25 posting columns.

    Repeated records stay.
    """
    text = parse_csv_text(
        exports, "content", P.POSTING_COLUMNS, keep=keep, renames=EXPORT_RENAMES, width=EXPORT_WIDTH
    )
    return type_posting_fields(text)


def export_postings(exports: DataFrame) -> DataFrame:
    """The 25 typed posting columns of every export record, repeats included."""
    return export_records(exports).select(*P.POSTING_COLUMNS)


def export_enriched(exports: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct typed export records that survive cleaning, enriched like postings.

    With ``columns``, only those (plus the cleaning inputs) are kept, and repeats
    are found through a digest of all 25 typed values (see ``row_digest``), so the
    repeat-removal shuffle carries the digest and the few columns, not whole records.
    """
    records = export_postings(exports)
    if columns is None:
        return P.enrich_postings(P.clean_postings(records))
    wanted = list(dict.fromkeys([*P.CLEANING_INPUTS, *columns]))
    keyed = records.select(row_digest(records, P.POSTING_COLUMNS).alias("_record"), *wanted)
    return P.enrich_postings(P.clean_postings(keyed)).drop("_record")


def export_rejected(exports: DataFrame) -> DataFrame:
    """Distinct typed export records that cleaning drops, with the first failing rule."""
    return P.rejected_postings(export_postings(exports))


def export_distinct(exports: DataFrame) -> DataFrame:
    """Distinct typed export records (the input of cleaning)."""
    return drop_duplicate_rows(export_postings(exports))


def export_changes(exports: DataFrame) -> DataFrame:
    """What each export brought: one row for each posting version in it, with its ``change``.

    ``held_updated`` is the latest update time of the posting in earlier files, by ``exported_at`` and then
    ``export_id``.  A version is ``new`` without one, else ``revised``, ``repeated`` or ``outdated`` as it is later, equal or
    earlier.  Versions in one file are all compared with earlier files only.  Records without a key are left out.
    """
    records = export_records(exports, ["export_id", "exported_at"]).dropna(subset=list(P.VERSION_KEY))
    posting, file = ["job_id", "posting_type"], ["exported_at", "export_id"]
    # The versions of one posting in one file are few, so they share a row while files are compared.
    brought = records.groupBy(*posting, *file).agg(F.collect_set("posting_updated").alias("versions"))
    earlier = Window.partitionBy(*posting).orderBy(*file).rowsBetween(Window.unboundedPreceding, -1)
    held = F.max(F.array_max("versions")).over(earlier)
    rows = brought.withColumn("held_updated", held).select("*", F.explode("versions").alias("posting_updated"))
    updated, known = F.col("posting_updated"), F.col("held_updated")
    change = F.when(known.isNull(), "new").when(updated > known, "revised").when(updated == known, "repeated").otherwise("outdated")
    return rows.select("export_id", *P.VERSION_KEY, change.alias("change"), "held_updated")
