"""Quality rules as a short-circuit cascade, ordered by what each rule rejects for its cost.

A rule judges one measure of a text.  Measures differ in cost by a factor of a
hundred, and a text needs no further rule once one rejects it.  So the rules are
first timed on a sample, and then applied in the order of their rejections per
second.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.rows import map_texts, quoted
from postingkit.sources.tables import read_table

_SYMBOLS = re.compile(r"[#*$%&|<>]+")

#: Words in the windows that count as repeated text.
WINDOW = 5


class Measures:
    """Measures of one text, each worked out when it is first asked for.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(len, _SYMBOLS.findall(self.text)))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(" \t\v\f\r")]
        return len(lines) - len(set(lines))

    @cached_property
    def n_lines(self) -> int:
        return self.text.count("\n") + 1

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of five words that occur twice or more in the text."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        ids: dict[bytes, int] = {}
        word = np.fromiter((ids.setdefault(w, len(ids)) for w in self.words), np.int64, self.n_words)
        window = word[:n]
        for k in range(1, WINDOW):  # a window's number is that of its first part, paired with its next word
            window = np.unique(window * len(ids) + word[k : k + n], return_inverse=True)[1]
        repeated = np.flatnonzero(np.bincount(window)[window] > 1)
        change = np.zeros(self.n_words + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + WINDOW, -1)
        return int((np.cumsum(change) > 0).sum())

    @cached_property
    def n_stutters(self) -> int:
        """Words that equal the word before them."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def capital_share(self) -> float:
        """Upper-case letters among the letters that have a case."""
        upper, lower = sum(map(str.isupper, self.text)), sum(map(str.islower, self.text))
        return upper / max(1, upper + lower)


@dataclass(frozen=True)
class Rule:
    """A named test that is true for a text to reject."""

    name: str
    rejects: Callable[[Measures], bool]


def _few_words(m: Measures) -> bool:
    return m.n_words < 10


def _repeated_text(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 20 * m.n_words


def _symbol_noise(m: Measures) -> bool:
    return 10 * m.n_symbols > m.n_words


def _repeated_lines(m: Measures) -> bool:
    return m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * m.n_lines


def _stuttering(m: Measures) -> bool:
    return 5 * m.n_stutters > m.n_words


def _odd_word_length(m: Measures) -> bool:
    return not 2 * m.n_words <= m.word_chars <= 20 * m.n_words


def _shouting(m: Measures) -> bool:
    return m.capital_share > 0.5


RULES = (
    Rule("few_words", _few_words),
    Rule("repeated_text", _repeated_text),
    Rule("symbol_noise", _symbol_noise),
    Rule("repeated_lines", _repeated_lines),
    Rule("stuttering", _stuttering),
    Rule("odd_word_length", _odd_word_length),
    Rule("shouting", _shouting),
)


def rule_costs(docs: DataFrame, text: str, rules: Sequence[Rule], fraction: float, seed: int) -> DataFrame:
    """Seconds and rejections of every rule over a random ``fraction`` of the rows, with the rows seen."""
    sample = docs.select(F.col(quoted(text)).alias("t")).sample(fraction, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected, seen = [0.0] * len(rules), [0] * len(rules), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen += 1
                for i, rule in enumerate(rules):
                    measures = Measures(value or "")
                    began = time.perf_counter()
                    rejected[i] += bool(rule.rejects(measures))
                    seconds[i] += time.perf_counter() - began
        columns = [[r.name for r in rules], seconds, rejected, [seen] * len(rules)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["rule", "seconds", "rejected", "seen"])

    parts = sample.mapInArrow(run, "rule string, seconds double, rejected long, seen long")
    return parts.groupBy("rule").agg(*[F.sum(c).alias(c) for c in ("seconds", "rejected", "seen")])


def order_rules(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, fraction: float = 0.01, seed: int = 7
) -> list[Rule]:
    """``rules``, those first that reject most texts for each second of their time on the sample.

    Every rule counts as having rejected one text more than it did, so that among
    rules that reject nothing the cheap ones come first; without any sampled row
    the order stays as given.
    """
    found = {r["rule"]: (r["rejected"] + 1) / max(r["seconds"], 1e-9) for r in rule_costs(docs, text, rules, fraction, seed).collect() if r["seen"]}
    return sorted(rules, key=lambda r: -found.get(r.name, 0))


def apply_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    keep: Sequence[str] | None = None,
    fraction: float = 0.01,
) -> DataFrame:
    """Add ``kept`` (boolean): no rule rejects the text.

    ``measures`` names integer measures to return as well; these are worked out
    for every text, all others only where the cascade gets to them.  NULL counts
    as an empty text, which has too few words; repeated rows get the same verdict.
    """
    ordered = order_rules(docs, text, rules, fraction)

    def run(texts: list[str]) -> list:
        kept, columns = [], [[] for _ in measures]
        for value in texts:
            m = Measures(value)
            kept.append(not any(rule.rejects(m) for rule in ordered))
            for name, column in zip(measures, columns):
                column.append(getattr(m, name))
        return [*columns, kept]

    outputs = ", ".join([f"{m} long" for m in measures] + ["kept boolean"])
    return map_texts(docs, text, run, outputs, keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = apply_rules(docs, measures=measures, keep=["doc_id"])
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")
