"""SentencePiece BPE by backtracking, token for token what the library gives.

Merging pairs of pieces by their scores has one result, and a row of pieces is that
result exactly if merging any two neighbours again gives the same two.  So a text
is encoded from left to right: an Aho-Corasick automaton names the longest piece
that starts at each place, shorter ones follow, and the first that goes with its
left neighbour is taken.  Where none does, the last piece is given up, and the place
is marked in a bitfield so that no other way leads there again.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from operator import add

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from postingkit.llm.byte_bpe import ragged_take
from postingkit.llm.rows import map_texts
from postingkit.sources.tables import read_table

#: Stands for a space inside pieces.
SPACE = "▁"

#: A task forgets its encoded words, parts of words and compared neighbours beyond these numbers, which bounds its memory.
MOST_UNITS, MOST_PAIRS = 250_000, 250_000

#: Longer words are encoded each time they occur, since they rarely come back.
LONGEST_KEPT = 100

#: Score of a pair that doesn't merge.
NEVER = float("-inf")

_UNIT = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


class PieceBPE:
    """The pieces of a SentencePiece model of type BPE with byte fallback and without text normalization."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds, norm = proto.SentencePiece.Type, proto.normalizer_spec
        self.bytes, self.ids, self.scores = [0] * 256, {}, {}
        texts = []
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[3:-1], 16)
                self.bytes[value] = i
                texts.append(bytes([value]))
            elif piece.type == kinds.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = i, piece.score
                texts.append(piece.piece.replace(SPACE, " ").encode())
            elif piece.type in (kinds.CONTROL, kinds.UNKNOWN):
                texts.append(proto.trainer_spec.unk_surface.encode() if piece.type == kinds.UNKNOWN else b"")
            else:
                raise ValueError(f"piece {piece.piece!r} is of a type that isn't supported")
        plain = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or norm.precompiled_charsmap or not plain:
            raise ValueError("only BPE models that leave texts as they are, but for a first space, are supported")
        self.letters = {p for p in self.ids if len(p) == 1}
        if any(set(p) - self.letters or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("pieces must consist of one-letter pieces, with spaces at their start only")
        self.flat = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([*map(len, texts)], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.end = proto.trainer_spec.eos_id
        self.shorter: dict[str, str | None] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        # Backwards, a match that ends at a place is a piece that starts there.
        self.backwards, self.forwards = ahocorasick.Automaton(), ahocorasick.Automaton()
        own = {p for p in self.ids if self.merge(p) == [p]}
        for piece in own:
            self.backwards.add_word(piece[::-1], piece)
            self.forwards.add_word(piece, piece)
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in own), None)
        self.backwards.make_automaton()
        self.forwards.make_automaton()
        self.neighbours = {p[i : i + 2] for p in own for i in range(len(p) - 1)}

    def merge(self, text: str) -> list[str]:
        """Merge the letters of a short text: always the pair that makes the best piece, the leftmost of equal ones."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NEVER) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > NEVER:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def go_together(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their letters are merged again."""
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) >= MOST_PAIRS:
                self.fits.clear()
            found = self.fits[left, right] = self.merge(left + right) == [left, right]
        return found

    def _encode_letters(self, text: str) -> list[str]:
        """Pieces of a text that has only known letters."""
        parts = [piece for _, piece in self.forwards.iter_long(text)]
        together = self.fits.get
        for i in range(1, len(parts)):
            pair = parts[i - 1], parts[i]
            fit = together(pair)
            if not (self.go_together(*pair) if fit is None else fit):
                break
        else:  # the longest pieces go together, so that no step back is needed
            return parts
        piece, parts = self.shorter[parts[i]], parts[:i]
        at, n = sum(map(len, parts)), len(text)
        longest: list[str] = [""] * n
        for end, match in self.backwards.iter(text[::-1]):
            if not longest[n - 1 - end]:  # the longest one comes first
                longest[n - 1 - end] = match
        failed = bytearray(n // 8 + 1)
        while True:
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (not parts or self.go_together(parts[-1], piece)):
                    break
                piece = self.shorter[piece]
            if piece is not None:
                parts.append(piece)
                if end == n:
                    return parts
                at, piece = end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = parts.pop()
                at, piece = at - len(last), self.shorter[last]

    def _runs(self, unit: str) -> Iterator[str]:
        """Cut a text between letters that are neighbours in no piece, since nothing merges there."""
        start = 0
        for i, pair in enumerate(map(add, unit, unit[1:]), 1):
            if pair not in self.neighbours:
                yield unit[start:i]
                start = i
        yield unit[start:]

    def encode_unit(self, unit: str) -> bytes:
        """Token ids, as 32-bit integers, of a text without spaces behind other letters; letters without a piece become bytes."""
        found = []
        for run in self._runs(unit):
            ids = self.known.get(run)
            if ids is None:
                known = run in self.letters or len(run) > 1
                numbers = [self.ids[p] for p in self._encode_letters(run)] if known else [self.bytes[b] for b in run.encode()]
                ids = np.array(numbers, np.int32).tobytes()
                self._keep(run, ids)
            found.append(ids)
        return b"".join(found)

    def _keep(self, text: str, ids: bytes) -> None:
        if len(text) <= LONGEST_KEPT:
            if len(self.known) >= MOST_UNITS:
                self.known.clear()
            self.known[text] = ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, with the end id."""
        if not text:
            return np.array([self.end], np.int32)
        text = text.replace(" ", SPACE)
        # No piece reaches from a letter over a space, so words are encoded apart.
        plain = SPACE * 2 not in text and not text.startswith(SPACE)
        words = text.split(SPACE) if plain else _UNIT.findall(SPACE + text)
        known = self.after_space
        if len(known) >= MOST_UNITS:
            known.clear()
        once = {}  # long words rarely come back
        for rest in set(words).difference(known):
            (known if len(rest) <= LONGEST_KEPT else once)[rest] = self.encode_unit(SPACE + rest)
        found = map(known.__getitem__, words) if not once else [once[w] if w in once else known[w] for w in words]
        return np.frombuffer(b"".join([*found, self.end.to_bytes(4, sys.byteorder)]), np.int32)

    def decode(self, ids: str) -> str:
        """The text that :meth:`encode` got, but for U+2581, which comes back as a space; ``ids`` are joined by spaces."""
        numbers = np.fromstring(ids, np.int64, sep=" ")
        return ragged_take(self.flat, self.starts[numbers], self.lengths[numbers]).tobytes().decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceBPE:
    """The pieces in a model file's content."""
    return PieceBPE(model)


def model_file(path: str | None = None) -> bytes:
    """Content of the model file at ``path``, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def id_text() -> Column:
    """The numbers in ``token_ids``, joined by spaces."""
    return F.array_join(F.col("token_ids").cast("array<string>"), " ")


def encode_documents(
    docs: DataFrame, text: str = "text", model_path: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``token_ids``, the tokens of each whole text and an end id.

    NULL and empty texts have the end id alone; repeated rows each get their tokens.
    A column of that name gives way; a table without rows stays empty.  The driver
    reads the model file, so executors need no copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model_file(model_path))
    return map_texts(docs, text, lambda texts: [[*map(vocabulary(shared.value).encode, texts)]], "token_ids array<int>", keep)


def decode_documents(docs: DataFrame, model_path: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; without any it is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model_file(model_path))
    # As text, ids take a fraction of the memory that lists of Python's integers need.
    joined = docs.withColumn("decoded", id_text())
    kept = docs.columns if keep is None else keep
    return map_texts(joined, "decoded", lambda rows: [[*map(vocabulary(shared.value).decode, rows)]], "decoded string", kept)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_documents(encode_documents(docs, keep=["doc_id"])).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(id_text(), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
