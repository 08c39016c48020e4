"""Row cleaning: duplicate removal, date parsing, required values and range checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingkit.functions.dates import parse_iso_date
from postingkit.functions.text import snake_case


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`snake_case`, by position.

    Raises ``ValueError`` naming both columns when two names normalize alike.
    Names holding a dot are fine: columns are renamed by position, never parsed.
    """
    seen: dict[str, str] = {}
    new_names = []
    for name in df.columns:
        norm = snake_case(name)
        if norm in seen:
            raise ValueError(f"columns '{seen[norm]}' and '{name}' both normalize to '{norm}'")
        seen[norm] = name
        new_names.append(norm)
    return df.toDF(*new_names)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep each distinct row once, comparing every column.

    NULL equals NULL and NaN equals NaN.  Spark plans this as a hash aggregate on
    all columns with a map-side partial step, so local repeats vanish before the
    shuffle and no single key can be hot.
    """
    return df.distinct()


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each text column in ``columns`` by its date; bad text becomes NULL."""
    return df.withColumns({c: parse_iso_date(c) for c in columns})


def value_present(df: DataFrame, c: str) -> Column:
    """True when column ``c`` of ``df`` holds a value: non-NULL, and not NaN if floating."""
    dtype = df.schema[c].dataType.typeName()
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every column in ``columns`` holds a value (a NaN is no value)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & value_present(df, c)
    return df.where(cond)


def keep_ordered_range(df: DataFrame, low: str, high: str) -> DataFrame:
    """Keep rows with ``high >= low``; rows where either bound is NULL or NaN are dropped.

    Equal, zero and negative bounds pass.
    """
    return df.where(value_present(df, low) & value_present(df, high) & (F.col(high) >= F.col(low)))


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check that fails, or NULL when all pass.

    ``checks`` is an ordered list of ``(reason, passes)``; a NULL ``passes`` counts
    as a failure.
    """
    expr = None
    for reason, passes in checks:
        failed = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")
