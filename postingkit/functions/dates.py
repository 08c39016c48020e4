"""Date and timestamp parsing that never raises, in ANSI mode or not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day, optionally followed by 'T' or a space and
# anything else (a time of day, usually).  Spark's own cast is more lenient: it also
# takes '2019' or '2019-07', so the text is checked against this first.
_ISO_DATE_TEXT = r"(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[T ].*)?$"
_EDGE_SPACE = r"^\s+|\s+$"
_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: str | Column) -> Column:
    """Parse ``yyyy-m-d`` text, with an optional ``T``/space suffix, into a date.

    White space at both ends is ignored.  Anything else -- NULL, empty text, other
    layouts such as ``07/05/2019`` or impossible days such as ``2019-02-30`` --
    gives NULL rather than an error.
    """
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_ISO_DATE_TEXT), trimmed.try_cast("date"))


def parse_month_name_date(text: str | Column) -> Column:
    """Parse ``dd-MON-yyyy`` text with an English month abbreviation in any case; other text gives NULL."""
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    month = F.array_position(F.array(*map(F.lit, _MONTHS)), F.lower(F.substring(trimmed, 4, 3)))
    day = F.concat_ws("-", F.substring(trimmed, 8, 4), month.cast("string"), F.substring(trimmed, 1, 2))
    return F.when(trimmed.rlike("^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}$"), day.try_cast("date"))


def parse_utc_timestamp(text: str | Column) -> Column:
    """Parse ``yyyy-mm-ddTHH:MM:SS[.fff]`` text as a UTC instant; other text gives NULL.

    The result does not depend on the session time zone.
    """
    trimmed = F.regexp_replace(_col(text), _EDGE_SPACE, "")
    ok = trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$")
    return F.when(ok, F.concat(F.regexp_replace(trimmed, " ", "T"), F.lit("Z")).try_cast("timestamp"))


def months_before(day: str | Column, months: int | Column) -> Column:
    """The date ``months`` calendar months before ``day``.

    When that day does not exist in the target month the month's last day is used,
    so 2024-02-29 minus 24 months is 2022-02-28.
    """
    n = months if isinstance(months, Column) else F.lit(int(months))
    return F.add_months(_col(day), -n)
