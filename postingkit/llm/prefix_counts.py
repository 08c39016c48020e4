"""Exact token counts of every prefix of a text, so that length questions need no second encoding.

The tokens of a prefix end in exactly one token ``t`` for which the tokens of the
text before ``t``, followed by ``t``, are stable under merging; that is so if the
last token before it and ``t`` don't merge when they are encoded together.  So the
count at a prefix is one more than the count at the shorter prefix before ``t``: a
dynamic programme over the prefixes of each word.  Counts of words add up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.byte_bpe import MOST_UNITS, NONE, ByteBPE, PairTable, _words, ragged_take, units
from postingkit.llm.rows import map_texts
from postingkit.sources.tables import read_table

#: White space that a following word shortens by its last character.
_SPACE_RUN = regex.compile(r"\s{2,}(?=\S)")

#: A task forgets which pairs of tokens stay apart beyond this number of pairs.
MOST_PAIRS = 1_500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary's JSON file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _running(
    flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, per_group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join slices of running counts into groups whose counts run on, and give the size of each group."""
    totals = np.where(lengths > 0, np.append(flat, 0)[starts + lengths - 1], 0)
    ends = np.cumsum(per_group)
    sums = np.concatenate([[0], np.cumsum(totals)])
    before = sums[:-1] - np.repeat(sums[ends - per_group], per_group)
    counts = ragged_take(flat, starts, lengths) + np.repeat(before, lengths)
    return counts.astype(np.int32), np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])])


class PrefixCounter:
    """Token counts of all prefixes of texts under the vocabulary in a tokenizer's JSON file."""

    def __init__(self, content: bytes):
        spec, letters = json.loads(content), byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        tokens = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in self.specials}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.bpe = ByteBPE(tokens, {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in merges})
        self._grow_trie(tokens)
        self.apart = PairTable(MOST_PAIRS)
        self._forget()

    def _grow_trie(self, tokens: dict[bytes, int]) -> None:
        nodes = {b"": 0}
        for token in tokens:
            for end in range(1, len(token) + 1):
                nodes.setdefault(token[:end], len(nodes))
        self.trie = PairTable(len(nodes))
        steps = np.array([(nodes[p[:-1]], p[-1], n) for p, n in nodes.items() if p], np.int64)
        self.trie.add(*steps.T)
        self.token_at = np.fromiter((tokens.get(p, -1) for p in nodes), np.int32, len(nodes))

    def _forget(self) -> None:
        self.known: dict = {}
        self.flat = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` are what their joined text is encoded as."""
        out = self.apart.find(a, b)
        unknown = out == NONE
        if unknown.any():
            key = np.unique(a[unknown].astype(np.int64) << 32 | b[unknown])
            left, right = key >> 32, key & 0xFFFFFFFF
            both = self.bpe.decode(np.stack([left, right], 1).ravel())
            ends = np.cumsum(self.bpe.lengths[left] + self.bpe.lengths[right]).tolist()
            ids, starts, counts = self.bpe.encode_words([both[i:j] for i, j in zip([0, *ends], ends)])
            same = (counts == 2) & (ids[starts] == left)
            if self.apart.size + len(key) > MOST_PAIRS:
                self.apart = PairTable(max(MOST_PAIRS, len(key)))
                self.apart.add(left, right, same.astype(np.int32))
                return self._stay_apart(a, b)
            self.apart.add(left, right, same.astype(np.int32))
            out = self.apart.find(a, b)
        return out == 1

    def word_counts(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token counts after each character of words: counts, and each word's start and number of characters.

        Words of one byte length are the rows of a matrix.  From each position on,
        all tokens that may follow there are looked up in a trie, and those that stay
        apart from the token before it settle the counts at their ends.
        """
        raws = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raws), np.int64, len(raws))
        starts, lengths = np.zeros(len(raws), np.int64), np.fromiter(map(len, words), np.int64, len(words))
        parts, size = [np.empty(0, np.int32)], 0
        for n in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == n)
            text = np.frombuffer(b"".join([raws[r] for r in rows.tolist()]), np.uint8).reshape(-1, n)
            last, counts = np.zeros((len(rows), n + 1), np.int32), np.zeros((len(rows), n + 1), np.int32)
            for start in range(n):
                row, node, found = np.arange(len(rows)), np.zeros(len(rows), np.int32), []
                for end in range(start + 1, n + 1):
                    node = self.trie.find(node, text[row, end - 1])
                    on = node != NONE
                    row, node = row[on], node[on]
                    if not len(row):
                        break
                    is_token = self.token_at[node] >= 0
                    found.append((row[is_token], self.token_at[node[is_token]], np.full(is_token.sum(), end)))
                r, token, end = (np.concatenate(x) for x in zip(*found))
                if start:
                    fits = self._stay_apart(last[r, start], token)
                    r, token, end = r[fits], token[fits], end[fits]
                last[r, end], counts[r, end] = token, counts[r, start] + 1
            if n == 3:  # only the whole contraction is one word
                for w in (b"'re", b"'ve", b"'ll"):
                    counts[(text == np.frombuffer(w, np.uint8)).all(axis=1), 2] = 2
            ends = np.ones(text.shape, bool)
            ends[:, :-1] = text[:, 1:] & 0xC0 != 0x80
            parts.append(counts[:, 1:][ends])
            starts[rows] = size + np.cumsum(lengths[rows]) - lengths[rows]
            size += len(parts[-1])
        return np.concatenate(parts), starts, lengths

    def _learn(self, new: list) -> None:
        words = [_words(u, self.bpe.split) for u in new]
        runs = [i for i, ws in enumerate(words) if len(ws) > 1 and _SPACE_RUN.search("".join(ws))]
        distinct = dict.fromkeys(chain.from_iterable(words))
        flat, starts, lengths = self.word_counts(list(distinct))
        distinct.update(zip(distinct, range(len(distinct))))
        per_unit = np.fromiter(map(len, words), np.int64, len(words))
        index = np.fromiter(map(distinct.__getitem__, chain.from_iterable(words)), np.int64, int(per_unit.sum()))
        counts, sizes = _running(flat, starts[index], lengths[index], per_unit)
        ends = np.cumsum(sizes)
        for i in runs:
            text, at = "".join(words[i]), int(ends[i] - sizes[i])
            for run in _SPACE_RUN.finditer(text):
                before = counts[at + run.start() - 1] if run.start() else 0
                one, first, n = self.word_counts([run[0]])
                counts[at + run.end() - 1] = before + one[first[0] + n[0] - 1]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, ends + len(self.flat)])
        self.flat = np.concatenate([self.flat, counts])

    def count(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Counts after every character of all texts, one after another, and where each text ends."""
        pieces = [units(x) for x in texts]
        for p in pieces:
            p[0] = (p[0],)
        seen = set().union(*pieces)
        if len(self.known) + len(seen) > MOST_UNITS:
            self._forget()
        if new := [u for u in seen if u not in self.known]:
            self._learn(new)
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64, sum(map(len, pieces)))
        starts = self.starts[index]
        per_text = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, sizes = _running(self.flat, starts, self.starts[index + 1] - starts, per_text)
        return counts, np.cumsum(sizes)

    def count_special(self, text: str) -> np.ndarray:
        """As :meth:`count`, for a text that holds special strings, each a token of its own."""
        parts = re.split("(" + "|".join(map(re.escape, self.specials)) + ")", text)
        out, base = [], 0
        for i in range(0, len(parts), 2):
            special = parts[i + 1] if i + 1 < len(parts) else ""
            counts = self.count([parts[i] + special[:-1]])[0]
            out.append(counts + base)
            base += int(counts[len(parts[i]) - 1]) if parts[i] else 0
            if special:
                base += 1
                out.append(np.array([base]))
        return np.concatenate(out).astype(np.int32)


@lru_cache(maxsize=2)
def counter(content: bytes) -> PrefixCounter:
    return PrefixCounter(content)


def count_prefixes(
    docs: DataFrame, text: str = "text", tokenizer_path: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``prefix_tokens`` (array<int>): element ``i`` is the exact token count of the first ``i + 1`` characters.

    The counts are those of the byte-level BPE tokenizer in the JSON file at
    ``tokenizer_path`` (by default the English one in ``TOKENIZER_DIR``), a special
    string in a text being one token.  NULL and empty texts get an empty array.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(texts: list[str]) -> list:
        own = counter(shared.value)
        special = {i: own.count_special(x) for i, x in enumerate(texts) if any(s in x for s in own.specials)}
        flat, ends = own.count(["" if i in special else x for i, x in enumerate(texts)])
        return [[special.get(i, part) for i, part in enumerate(np.split(flat, ends[:-1]))]]

    return map_texts(docs, text, run, "prefix_tokens array<int>", keep)


def tokens_within(prefix_tokens: str, characters: int | Column) -> Column:
    """Tokens in the first ``characters`` characters; the whole text's if it is shorter."""
    size = F.size(prefix_tokens)
    return F.coalesce(F.get(prefix_tokens, F.least(F.lit(characters), size) - 1), F.lit(0)).cast("long")


def characters_within(prefix_tokens: str, tokens: int) -> Column:
    """Length of the longest prefix that has at most ``tokens`` tokens."""
    fitting = F.transform(prefix_tokens, lambda n, i: F.when(n <= tokens, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fitting), F.lit(0)).cast("long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    tokens = F.coalesce(F.get("prefix_tokens", F.size("prefix_tokens") - 1), F.lit(0)).cast("long")
    counted = count_prefixes(docs, keep=["doc_id", "n_bytes"]).select("doc_id", "n_bytes", tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
