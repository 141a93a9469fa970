"""Byte-level BPE encoding and decoding of whole texts, exactly as the tokenizer file defines it.

A byte-level tokenizer first splits a text into short pieces and applies its
merges inside each. Most pieces recur, so their ids are kept. What is left is
long text that the tokenizer does not split, such as a megabyte of letters
without a space. It is encoded by tree concatenation: halves are halved again
and encoded in parallel, then neighbours are joined by encoding a window around
the join anew and growing it until its first and last tokens are those of the
two sides. A BPE encoding is right if each pair of neighbouring tokens is, and
every pair of the result stands in one of the three encodings, so the join is
exact.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import accumulate, filterfalse

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chargegrid.llm.slices import with_columns

# The split pattern of byte-level tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space; the first ten are ASCII.
SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
AFTER_WORD = re.compile(r"(?<=\S) ")
PLAIN = re.compile("[\x00-ɏ]*")  # letters and digits here are settled in every Unicode version
KEPT = 100_000  # words a worker remembers


class ByteBpe:
    """One tokenizer file. Ids are packed as little-endian 32-bit integers while texts are put together."""

    def __init__(self, path: str, special: bool = True, leaf: int = 4096):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)  # no splitting: the whole input is one piece
        self.leaf = leaf
        # Bytes that print keep their character; the others follow from 256 in order.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        byte_of = {ord(c): b for b, c in self.letters.items()}
        self.bytes_of: dict[int, bytes] = {i: bytes(byte_of[ord(c)] for c in t)
                                           for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
                                           if all(ord(c) in byte_of for c in t)}
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added = set(added.values())
        self.bytes_of |= {i: t.encode() for t, i in added.items()}
        self.special = {t: np.int32(i).tobytes() for t, i in added.items()} if special else {}
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size_of = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, token in self.bytes_of.items():
            self.size_of[i] = len(token)
        self.words: dict[str, bytes] = {}  # ids of words that follow a space
        self.short = self._ranked()

    def _ranked(self) -> tiktoken.Encoding | None:
        """A faster encoder for short text, if merges are applied in the order of their ids, as it assumes."""
        model = json.loads(self.tokenizer.to_str())["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = [model["vocab"][a + b] for a, b in pairs]
        ranks = {self.bytes_of[i]: i for i in model["vocab"].values() if i not in self.added}
        if ids != sorted(set(ids)) or len(ranks) != len(ids) + 256 or max(ranks[bytes([b])] for b in range(256)) > min(ids, default=256):
            return None
        return tiktoken.Encoding("short", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.merges.encode_batch(pieces, add_special_tokens=False)]

    def _unsplit(self, letters: str) -> bytes:
        """Tree concatenation of one piece, given as one letter a byte."""
        if len(letters) <= self.leaf:
            return np.array(self.merges.encode(letters, add_special_tokens=False).ids, np.int32).tobytes()
        sides = self._ids([letters[i:i + self.leaf] for i in range(0, len(letters), self.leaf)])
        while len(sides) > 1:
            joined = self._join(list(zip(sides[::2], sides[1::2], strict=False)))
            sides = joined + sides[len(joined) * 2:]
        return np.array(sides[0], np.int32).tobytes()

    def _join(self, pairs: list[tuple[list[int], list[int]]]) -> list[list[int]]:
        """Encodings of neighbours as one; all windows of a round are encoded together."""
        out: list[list[int]] = [[] for _ in pairs]
        todo, reach = list(range(len(pairs))), 4
        while todo:
            windows = ["".join(self.letters[b] for t in (*pairs[i][0][-reach:], *pairs[i][1][:reach]) for b in self.bytes_of[t]) for i in todo]
            again = []
            for i, ids in zip(todo, self._ids(windows), strict=True):
                left, right = pairs[i]
                if (reach >= len(left) or ids[0] == left[-reach]) and (reach >= len(right) or ids[-1] == right[reach - 1]):
                    out[i] = left[:-reach] + ids + right[reach:]
                else:
                    again.append(i)
            todo, reach = again, reach * 2
        return out

    def _split(self, text: str) -> bytes:
        if self.short and len(text) <= self.leaf and PLAIN.fullmatch(text):
            return np.array(self.short.encode_ordinary(text), np.int32).tobytes()
        return b"".join(self._unsplit(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _text(self, text: str) -> bytes:
        # The tokenizer always splits between a word and a space, so these parts are independent.
        apart = any(c + " " in text for c in (SPACES[:10] if text.isascii() else SPACES))
        first, *words = AFTER_WORD.split(text) if apart else text.split(" ")
        if new := set(filterfalse(self.words.__contains__, words)):
            if len(self.words) + len(new) > KEPT:
                self.words.clear()
                new = set(words)
            self._learn(new)
        return self._split(first) + b"".join(map(self.words.__getitem__, words))

    def _learn(self, new: set[str]) -> None:
        """Encode words after a space, the ordinary ones in one go."""
        plain = [w for w in new if len(w) < self.leaf and w and not w[-1].isspace() and PLAIN.fullmatch(w)] if self.short else []
        self.words |= {w: self._split(" " + w) for w in new.difference(plain)}
        if plain:
            ids = np.array(self.short.encode_ordinary(" " + " ".join(plain)), np.int32)
            ends = np.cumsum([len(w) + 1 if w.isascii() else len(w.encode()) + 1 for w in plain])
            cuts = (4 * (np.searchsorted(np.cumsum(self.size_of[ids]), ends) + 1)).tolist()
            packed = ids.tobytes()
            self.words |= {w: packed[a:b] for w, a, b in zip(plain, [0, *cuts], cuts, strict=False)}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if self.parts is None or not any(t in text for t in self.special):
            return np.frombuffer(self._text(text), np.int32)
        return np.frombuffer(b"".join(self.special.get(p) or self._text(p) for p in self.parts.split(text) if p), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(4)
def codec(path: str, special: bool = True) -> ByteBpe:
    """The tokenizer of a file, loaded once in each worker."""
    return ByteBpe(path, special)


def round_trip(docs: DataFrame, path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of each whole ``text``, and the text that they decode to.

    ``path`` is a byte-level tokenizer file that every executor can read. A null
    text counts as empty. Strings of special tokens in a text become those
    tokens. All rows and columns stay.
    """
    def work(rows: pa.RecordBatch) -> list[pa.Array]:
        own = codec(path)
        found = [own.encode(t.as_py() or "") for t in rows.column("text")]
        ends = pa.array([0, *accumulate(map(len, found))], pa.int32())
        return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *found]))),
                pa.array([own.decode(x.tolist()) for x in found], pa.string())]

    return with_columns(docs, work, f"`{ids}` array<int>, `{decoded}` string")
