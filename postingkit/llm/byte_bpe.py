"""Byte-level BPE over whole documents: many words are merged at once in numpy matrices.

A text is cut at its single spaces into units; a unit always gets the same
tokens, so each task encodes a unit once and then only looks it up.  New units
are split into words by the vocabulary's pattern.  Words of one byte length form
a matrix with a row each; in every round each row merges its leftmost pair of
lowest rank, found in a hash table of pairs, and the matrix is compacted by one
column.  Rows without a pair left are finished and drop out.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.rows import map_texts
from postingkit.sources.tables import read_table

#: How texts are cut into words before merging, as the published rank files expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank of a pair that doesn't merge.
NONE = np.int32(2**31 - 1)

#: Words of more bytes are merged one by one with a heap, since a matrix takes a round for each merge.
LONGEST_ROW = 400

#: A task forgets its encoded units beyond this number, which bounds its memory.
MOST_UNITS = 400_000

_OTHER_SPACE = re.compile(r"[^\S \n]")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def units(text: str) -> list[str]:
    """Pieces of ``text`` between single spaces; all but the first stand for a space and the piece.

    No match of the split pattern reaches over such a space, so units can be
    encoded apart.  A space next to other white space never cuts.
    """
    wide = "  " in text or " \n" in text or "\n " in text or _OTHER_SPACE.search(text)
    return _LONE_SPACE.split(text) if wide else text.split(" ")


def _words(unit: str | tuple[str], split) -> list[str]:
    """Matches of the split pattern in a unit; letters with marks behind them need no pattern."""
    if type(unit) is tuple:
        return split(unit[0])
    letters = unit.rstrip(",.")
    if not letters.isalpha():
        return split(" " + unit)
    return [" " + letters, unit[len(letters) :]] if len(letters) < len(unit) else [" " + unit]


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class PairTable:
    """Hash table with open addressing from pairs of numbers below 2**31 to a number."""

    def __init__(self, capacity: int):
        self.bits = max(4, int(3 * capacity).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        self.size = 0

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, a: np.ndarray, b: np.ndarray, values: np.ndarray) -> None:
        """Store distinct new pairs; there must be room for them."""
        left = a.astype(np.int64) << 32 | b
        slot = self._slot(left)
        self.size += len(left)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = left[free]
            placed = self.keys[slot] == left
            self.values[slot[placed]] = values[placed]
            left, values, slot = left[~placed], values[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number stored for each pair, or ``NONE``."""
        key = a.astype(np.int64) << 32 | b
        slot = self._slot(key)
        at = self.keys[slot]
        out = np.where(at == key, self.values[slot], NONE)
        open_ = np.flatnonzero((at != key) & (at != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            at = self.keys[slot[open_]]
            hit = at == key[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return out


class ByteBPE:
    """A vocabulary of byte strings, where a token's id is also its merge rank.

    ``pairs`` gives the merged id of each pair of ids that may merge; by default
    these are all pairs that spell a token.
    """

    def __init__(self, tokens: dict[bytes, int], pairs: dict[tuple[int, int], int] | None = None):
        self.ids = tokens
        listed, pairs = pairs is not None, pairs or {}
        for token, rank in () if listed else tokens.items():
            for cut in range(1, len(token)):
                a, b = tokens.get(token[:cut]), tokens.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a, b] = rank
        self.pairs, self.table = pairs, PairTable(len(pairs))
        both = np.array(list(pairs), np.int64).reshape(-1, 2)
        self.table.add(both[:, 0], both[:, 1], np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.byte_ids = np.array([tokens[bytes([x])] for x in range(256)], np.int32)
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts, self.lengths = np.zeros(max(tokens.values()) + 1, np.int64), np.zeros(max(tokens.values()) + 1, np.int64)
        order = np.fromiter(tokens.values(), np.int64, len(tokens))
        self.starts[order], self.lengths[order] = np.cumsum(lengths) - lengths, lengths
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict = {}
        self.flat = np.empty(0, np.int32)
        self.unit_starts = self.unit_lengths = np.empty(0, np.int64)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of words, each a match of the split pattern: ids, and each word's start and number of ids."""
        whole = np.fromiter((self.ids.get(w, -1) for w in words), np.int32, len(words))
        starts, counts = np.arange(len(words)), np.ones(len(words), np.int64)
        parts, size = [whole], len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(sizes[whole < 0]).tolist():
            rows = np.flatnonzero((sizes == length) & (whole < 0))
            if length > LONGEST_ROW:
                found = [(rows[i : i + 1], self._merge_long(words[r])[None]) for i, r in enumerate(rows.tolist())]
            else:
                raw = np.frombuffer(b"".join([words[r] for r in rows.tolist()]), np.uint8)
                found = self._merge_rows(self.byte_ids[raw].reshape(len(rows), length), rows)
            for some, ids in found:
                starts[some] = size + np.arange(len(some)) * ids.shape[1]
                counts[some] = ids.shape[1]
                parts.append(ids.ravel())
                size += ids.size
        return np.concatenate(parts), starts, counts

    def _merge_rows(self, ids: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a matrix of words of one length; yields rows as they are done, with their ids."""
        ranks = self.table.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            if not ranks.shape[1]:
                yield rows, ids
                return
            each = np.arange(len(ids))
            at = ranks.argmin(axis=1)
            best = ranks[each, at]
            done = best == NONE
            if done.any():
                yield rows[done], ids[done]
                more = ~done
                ids, ranks, rows, at, best, each = ids[more], ranks[more], rows[more], at[more], best[more], each[: more.sum()]
            ids[each, at] = best
            stay = np.ones(ids.shape, bool)
            stay[each, at + 1] = False
            ids = ids[stay].reshape(len(each), ids.shape[1] - 1)
            ranks = ranks[stay[:, 1:]].reshape(len(each), ranks.shape[1] - 1)
            for shift in (0, -1):  # the pairs that begin with the new token and that end with it
                r = np.flatnonzero((at + shift >= 0) & (at + shift < ranks.shape[1]))
                c = at[r] + shift
                ranks[r, c] = self.table.find(ids[r, c], ids[r, c + 1])

    def _merge_long(self, word: bytes) -> np.ndarray:
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 1) for i in range(n - 1) if (r := self.pairs.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, j = heapq.heappop(heap)
            if ids[i] is None or after[i] != j or j >= n or self.pairs.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.pairs.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (r, a, b))
        return np.array([x for x in ids if x is not None], np.int32)

    def _learn(self, new: list) -> None:
        """Encode units not seen before; a first unit of a text comes as a one-tuple."""
        words = [_words(u, self.split) for u in new]
        distinct = dict.fromkeys(chain.from_iterable(words))
        flat, starts, counts = self.encode_words([w.encode() for w in distinct])
        distinct.update(zip(distinct, range(len(distinct))))
        per_unit = np.fromiter(map(len, words), np.int64, len(words))
        index = np.fromiter(map(distinct.__getitem__, chain.from_iterable(words)), np.int64, int(per_unit.sum()))
        tokens = ragged_take(flat, starts[index], counts[index])
        sums = np.concatenate([[0], np.cumsum(counts[index])])
        ends = np.cumsum(per_unit)
        first = sums[ends - per_unit]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.unit_starts = np.concatenate([self.unit_starts, first + len(self.flat)])
        self.unit_lengths = np.concatenate([self.unit_lengths, sums[ends] - first])
        self.flat = np.concatenate([self.flat, tokens])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of tokens of each."""
        pieces = [units(x) for x in texts]
        for p in pieces:
            p[0] = (p[0],)
        seen = set().union(*pieces)
        if len(self.known) + len(seen) > MOST_UNITS:
            self._forget()
        if new := [u for u in seen if u not in self.known]:
            self._learn(new)
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64, sum(map(len, pieces)))
        lengths = self.unit_lengths[index]
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        sums = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])]
        return ragged_take(self.flat, self.unit_starts[index], lengths), np.diff(sums)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return ragged_take(self.text, self.starts[ids], self.lengths[ids]).tobytes()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> ByteBPE:
    """The vocabulary in a rank file's content: a Base64 token and its rank on each line."""
    return ByteBPE({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})


def rank_file(path: str | None = None) -> bytes:
    """Content of the rank file at ``path``, by default the multilingual one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_documents(
    docs: DataFrame, text: str = "text", rank_path: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``token_ids``, the tokens of each whole text as little-endian unsigned 32-bit integers.

    NULL and empty texts get no tokens (an empty value); repeated rows each get
    theirs.  The driver reads the rank file, so executors need no copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file(rank_path))

    def run(texts: list[str]) -> list:
        ids, counts = vocabulary(shared.value).encode(texts)
        data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(counts)
        return [[data[b - 4 * n : b] for b, n in zip(ends.tolist(), counts.tolist())]]

    return map_texts(docs, text, run, "token_ids binary", keep)


def decode_documents(
    docs: DataFrame, token_ids: str = "token_ids", rank_path: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens written by :func:`encode_documents` stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file(rank_path))

    def run(values: list[bytes]) -> list:
        decode = vocabulary(shared.value).decode
        return [[decode(np.frombuffer(x, "<u4")) for x in values]]

    return map_texts(docs, token_ids, run, "decoded binary", keep)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_documents(encode_documents(docs, keep=["doc_id"])).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
