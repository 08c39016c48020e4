"""Personal data in texts: weak labelers vote, their reliability is estimated, and a classifier decides.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers for certain.  Looser patterns propose more spans.  On every proposed span
three labelers vote for or against, or abstain: the form, a gazetteer (domain
endings, issuer and area codes) and the words before it.  Nobody labels the spans:
expectation-maximisation over the votes of the whole corpus estimates how often
each labeler is right, and with that the odds of every pattern of votes.  These
train a logistic classifier over votes and shape, which settles the loose spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.rows import map_texts, quoted
from postingkit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]++(\.[0-9]++){0,3}+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}+)+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_WORDS_BEFORE = 40

#: Domain endings, card issuers' first digits and words that speak for a kind.
_ENDINGS = frozenset("com org net edu gov mil int info biz io co de fr es uk eu us ca ch at it nl be pt mx ar".split())
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38")
_FOR = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|write|courriel|correo|kontakt)\b"),
    "ip": re.compile(r"(?i)\b(ip|host|server|address|adresse|login)\b"),
    "card": re.compile(r"(?i)\b(card|visa|mastercard|amex|carte|karte|tarjeta|paid)\b"),
    "phone": re.compile(r"(?i)\b(phone|tel|call|fax|mobile|cell|telefon|téléphone|teléfono)\b"),
}
_AGAINST = re.compile(r"(?i)\b(version|release|isbn|order|invoice|tracking|section|id)\b")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all strict matches, by kind and start; each scan takes linear time."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1, start):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            found.append(("email", start, domain.end()))
            last = domain.end()
        else:
            last = max(last, at + 1)
        at = text.find("@", last)
    for m in _DIGITS.finditer(text):
        parts = m[0].split(".")
        if len(parts) == 4 and all(len(p := x.lstrip("0")) <= 3 and int(p or "0") <= 255 for x in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    return found + [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _loose_spans(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    covered = bytearray(len(text))
    for _, a, b in taken:
        covered[a:b] = b"\1" * (b - a)
    patterns = [("phone", _LOCAL_PHONE), ("card", _CARD)]
    if "at)" in text or "at]" in text:
        patterns.insert(0, ("email", _SPELLED_EMAIL))
    for kind, pattern in patterns:
        for m in pattern.finditer(text):
            if kind == "card" and not 13 <= len(_digits(m[0])) <= 19:
                continue
            if covered.find(1, *m.span()) < 0:
                covered[m.start() : m.end()] = b"\1" * len(m[0])
                yield kind, m.start(), m.end()


def votes(text: str, kind: str, start: int, end: int, certain: bool) -> tuple[int, int, int, int]:
    """Votes (1 for, -1 against, 0 none) of form, gazetteer and context on a span, and whether it has separators."""
    span, before = text[start:end], text[max(0, start - _WORDS_BEFORE) : start]
    digits = _digits(span)
    form = 1 if certain else -1 if kind == "card" else 0
    if kind == "email":
        known = re.split(r"[.\]) ]+", span)[-1].lower() in _ENDINGS
    elif kind == "card":
        known = bool(_ISSUERS.match(digits))
    elif kind == "phone":
        known = len(digits) < 10 or (digits[-10] >= "2" and digits[-7] >= "2")
    else:
        known = digits[0] != "0"
    context = 1 if _FOR[kind].search(before) else -1 if _AGAINST.search(before) else 0
    return form, 1 if known else -1, context, int(any(c in span for c in " -()"))


@dataclass(frozen=True)
class SpanModel:
    """For each kind, the weights of a span's votes and shape, and the bias."""

    weights: dict[str, tuple[float, ...]]

    def accepts(self, kind: str, pattern: Sequence[int]) -> bool:
        w = self.weights.get(kind)
        return w is not None and sum(a * b for a, b in zip(w, (*pattern, 1))) > 0


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and the probability of each pattern of votes being true.

    Each labeler starts at 0.8, with the weight of ten votes, and the two outcomes
    at even odds, so few votes change little.
    """
    right, prior = np.full(patterns.shape[1], 0.8), 0.5
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + patterns @ np.log(right / (1 - right))
        true = 1 / (1 + np.exp(-odds))
        agree = np.where(patterns > 0, true[:, None], 1 - true[:, None]) * (patterns != 0) * counts[:, None]
        right = np.clip((agree.sum(0) + 8) / (((patterns != 0) * counts[:, None]).sum(0) + 10), 0.55, 0.99)
        prior = float(np.clip(((true * counts).sum() + 5) / (counts.sum() + 10), 0.01, 0.99))
    return right, true


def fit_span_model(tallies: Sequence[tuple[str, tuple[int, ...], int]]) -> SpanModel:
    """Train the classifier on ``(kind, votes and shape, count)``; a kind without any span accepts none."""
    weights = {}
    for kind in KINDS:
        own = [(p, n) for k, p, n in tallies if k == kind]
        if not own:
            continue
        shapes, counts = np.array([p for p, _ in own], float), np.array([n for _, n in own], float)
        _, true = estimate_reliability(shapes[:, :3], counts)
        x, w, share = np.c_[shapes, np.ones(len(own))], np.zeros(5), counts / counts.sum()
        for _ in range(500):
            p = 1 / (1 + np.exp(-x @ w))
            w -= 0.5 * (x.T @ (share * (p - true)) + 1e-3 * w)
        weights[kind] = tuple(w.tolist())
    return SpanModel(weights)


def _suspicious(text: str) -> bool:
    return "@" in text or "(at)" in text or "[at]" in text or _DIGITS.search(text) is not None


def _tally(texts: list[str]) -> list:
    """One list of patterns with their counts for all texts at once, at the first of them."""
    seen: Counter = Counter()
    for text in filter(_suspicious, texts):
        certain = certain_spans(text)
        for spans, sure in ((certain, True), (_loose_spans(text, certain), False)):
            seen.update((kind, *votes(text, kind, a, b, sure)) for kind, a, b in spans)
    rows = [{"kind": k, "votes": v, "n": n} for (k, *v), n in seen.items()]
    return [[rows] + [[]] * (len(texts) - 1)]


def train_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Estimate the labelers on all of ``docs``; only counts of the few possible patterns are gathered."""
    tallies = map_texts(docs, text, _tally, "found array<struct<kind: string, votes: array<int>, n: long>>", keep=[])
    total = tallies.select(F.inline("found")).groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()
    return fit_span_model(sorted((r["kind"], tuple(r["votes"]), r["n"]) for r in total))


def find_spans(text: str, model: SpanModel) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Certain spans, and these with the loose ones that the model accepts, by kind and start."""
    if not _suspicious(text):
        return [], []
    certain = certain_spans(text)
    more = [s for s in _loose_spans(text, certain) if model.accepts(s[0], votes(text, *s, certain=False))]
    return certain, sorted(certain + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def mark_personal_data(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``certain_spans`` and ``spans``, each a comma-joined list of ``kind:start:end`` in code points.

    NULL and empty texts have none.  Repeated rows get the same spans.
    """
    model = train_span_model(docs, text)

    def run(texts: list[str]) -> list:
        found = [find_spans(x, model) for x in texts]
        return [[_written(c) for c, _ in found], [_written(s) for _, s in found]]

    return map_texts(docs, text, run, "certain_spans string, spans string", keep)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; NULL stays NULL."""
    model = train_span_model(docs, text)

    def mask(value: str) -> str:
        out, last = [], 0
        for kind, start, end in sorted(find_spans(value, model)[1], key=lambda s: (s[1], -s[2])):
            if end > last:
                out += [value[last:start], f"<{kind}>"] if start >= last else []
                last = end
        return "".join([*out, value[last:]])

    flagged = docs.select(F.struct(*map(quoted, docs.columns)).alias("row"), F.col(quoted(text)).alias("value"))
    masked = map_texts(flagged, "value", lambda texts: [[mask(x) for x in texts]], "masked string")
    row = {c: F.col(f"row.{quoted(c)}") for c in docs.columns}
    columns = [F.when(v.isNotNull(), F.col("masked")).alias(c) if c == text else v for c, v in row.items()]
    return masked.select(*columns)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: certain spans counted by kind and digested, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_personal_data(docs, keep=["doc_id"])
    count = lambda kind: F.regexp_count("certain_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return marked.select("doc_id", *map(count, KINDS), F.sha2("certain_spans", 256).alias("base_sha256"), "spans")
