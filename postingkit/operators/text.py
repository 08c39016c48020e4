"""Text operators: place filtering and term extraction from delimited lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingkit.functions.text import mentions_any

# Characters Java's regex engine treats as line terminators.
LINE_BREAKS = "\n\r\u0085\u2028\u2029"


def keep_mentions(df: DataFrame, column: str, phrases: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` names one of ``phrases`` as a whole word, ignoring case.

    NULL text is dropped.  A plain filter: it fuses into the scan's code-generated
    stage and runs before any shuffle.
    """
    return df.where(mentions_any(column, phrases))


def _char_class(chars: str) -> str:
    return "[" + "".join(re.escape(ch) for ch in chars) + "]"


def explode_terms(
    df: DataFrame,
    column: str,
    *,
    separators: str,
    strip_chars: str,
    stopwords: Sequence[str],
    out: str = "term",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per cleaned term of a delimited text list.

    Steps, in this order (the order decides the result):

    1. lower-case and split at every run of ``separators``; NULL text gives no rows;
    2. trim spaces (only the space character) at both ends;
    3. delete every character of ``strip_chars`` -- with no second trim;
    4. keep terms of two or more characters
    5. that start with an ASCII letter and hold no line break before their last
       character;
    6. drop terms equal to a stopword.

    ``keep`` lists the input columns carried onto each term row.
    """
    split_re = _char_class(separators) + "+"
    shape = rf"(?s)^[a-zA-Z][^{LINE_BREAKS}]*.\z"
    term = F.col(out)
    trimmed = F.trim(term)
    cleaned = F.regexp_replace(trimmed, _char_class(strip_chars), "") if strip_chars else trimmed
    return (
        df.select(*keep, F.explode(F.split(F.lower(F.col(column)), split_re)).alias(out))
        .withColumn(out, cleaned)
        .where((F.length(term) >= 2) & term.rlike(shape) & ~term.isin(list(stopwords)))
    )
