"""Text expressions: name normalization, keyword labels and whole-word place search."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(name: str) -> str:
    """Lower-case a header name and turn each space, '/' and '-' into one '_'.

    Runs are not collapsed and ends are not trimmed; other characters stay, so
    '# Of Positions' gives '#_of_positions'.
    """
    return name.lower().replace(" ", "_").replace("/", "_").replace("-", "_")


def snake_case_column(name: str | Column) -> Column:
    """Column form of :func:`snake_case`, for header names held as data."""
    return F.translate(F.lower(_col(name)), " /-", "___")


def collapse_spaces(text: str | Column) -> Column:
    """Trim white space at both ends and collapse inner runs to a single space."""
    return F.regexp_replace(F.regexp_replace(_col(text), r"^\s+|\s+$", ""), r"\s+", " ")


def keyword_label(text: str | Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label text by the first rule whose keyword occurs in it, case-insensitively.

    ``rules`` is an ordered list of ``(substring, label)``; matching is a plain
    substring test on the lower-cased text, and NULL text gets ``default``.
    The text is lower-cased once and shared by every test.
    """
    lowered = F.lower(_col(text))
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def ordinal(label: str | Column, ranks: Mapping[str, int], default: int) -> Column:
    """Map a label to its integer rank; labels not in ``ranks`` (and NULL) get ``default``."""
    if not ranks:
        return F.lit(default)
    mapping = F.create_map(*[x for k, v in ranks.items() for x in (F.lit(k), F.lit(int(v)))])
    return F.coalesce(F.try_element_at(mapping, _col(label)), F.lit(default)).cast("int")


# A word character for whole-word search: any letter or digit, or the underscore.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def whole_word_pattern(phrases: Iterable[str]) -> str:
    """Regex matching any phrase as a whole word, i.e. not next to a letter, digit or '_'."""
    alternatives = "|".join(re.escape(p) for p in sorted(set(phrases), key=lambda s: (-len(s), s)))
    return rf"(?<!{_WORD_CHAR})(?:{alternatives})(?!{_WORD_CHAR})"


def mentions_any(text: str | Column, phrases: Iterable[str]) -> Column:
    """True when the lower-cased text contains one of ``phrases`` as a whole word.

    The search is unanchored.  NULL text gives NULL, which a filter drops.
    """
    return F.lower(_col(text)).rlike(whole_word_pattern(p.lower() for p in phrases))
