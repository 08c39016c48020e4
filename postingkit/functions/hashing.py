"""Content digests of rows, for exact repeat detection without carrying whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of the typed values of ``columns`` as 32 bytes, independent of session settings.

    Values are serialized as JSON with fixed options (NULL fields omitted, which
    is unambiguous since every row has the same fields; timestamps in UTC to the
    microsecond; doubles in their shortest exact form, -0.0 written as 0.0 and
    NaN as NaN, matching how Spark compares them when grouping).  Two rows get
    the same digest exactly when they are equal, up to SHA-256 collisions.
    """
    parts = []
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        parts.append(col.alias(c))
    body = F.to_json(
        F.struct(*parts),
        {"ignoreNullFields": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    return F.unhex(F.sha2(body, 256))
