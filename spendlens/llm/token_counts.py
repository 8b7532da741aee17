"""Count byte-level BPE tokens with numpy, merging all pre-tokens of a block at once.

Texts are cut into pre-tokens (a contraction, or letters, digits or other signs with the space
before them, or white space). Each distinct pre-token of a block becomes one row of a ragged array
of byte symbols. In every round each row merges its own lowest-ranked pair, wherever the pair
stands in the row; rows without a ranked pair are done. The symbols that are left are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_CHARS = 1 << 20
_SPACE, _LETTER, _DIGIT, _SIGN, _UNSEEN = range(5)
_NO_RANK = np.iinfo(np.int64).max
_APOSTROPHE = ord("'")
# Endings that form a pre-token with the apostrophe before them.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_SAFE_CUT = re.compile(r"\S(?= )")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 signs stand for themselves."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class BytePairCounter:
    """Merge ranks, symbols and character classes of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added, split, model = spec["added_tokens"], spec["pre_tokenizer"], spec["model"]
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added)
        if (spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]
                or model["type"] != "BPE" or model.get("ignore_merges") or not plain):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, contents))) if contents else None
        vocabulary = model["vocab"]
        self.size = len(vocabulary) + len(added)
        self.bytes = np.array([vocabulary[letter] for letter in byte_letters()], np.int64)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.classes = np.full(0x110000, _UNSEEN, np.uint8)

    def classify(self, points: np.ndarray) -> np.ndarray:
        """Class of each code point. The tokenizer is asked once for each new one, as Unicode versions differ."""
        found = self.classes[points]
        for point in np.unique(points[found == _UNSEEN]).tolist():
            joins = (kind for kind, sign in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!"))
                     if len(self.splitter.pre_tokenize_str(sign + chr(point))) == 1)
            self.classes[point] = next(joins, _SPACE)
        return self.classes[points]

    def pre_token_starts(self, points: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Whether a pre-token starts at each code point; ``cuts`` are the starts of the texts."""
        kinds = self.classify(points)
        n = len(points)
        first = np.zeros(n + 1, bool)
        first[cuts] = first[n] = True
        change = first[:n].copy()
        change[1:] |= kinds[1:] != kinds[:-1]
        glued = np.zeros(n, bool)  # the sign after a plain space of the same text
        glued[1:] = ~first[1:n] & (points[:-1] == 32) & (kinds[1:] != _SPACE)
        starts = change & ~glued
        last_space = np.zeros(n, bool)  # it parts from the white space before it
        last_space[:-1] = (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~first[1:n]
        starts |= last_space
        quotes = np.flatnonzero(starts & (points == _APOSTROPHE))
        for ending in _ENDINGS:
            at = quotes[quotes + len(ending) < n]
            for k, letter in enumerate(ending, 1):
                at = at[(points[at + k] == ord(letter)) & ~first[at + k]]
            starts[at + 1] = False
            after = at + len(ending) + 1
            starts[after[after < n]] = True
        return starts

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)

    def merge(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Number of tokens of each non-empty byte sequence ``data[bounds[i]:bounds[i + 1]]``."""
        counts = np.diff(bounds)
        row = np.repeat(np.arange(len(counts)), counts)
        symbols = self.bytes[data]
        ranks = np.full(len(symbols), _NO_RANK)
        ranks[:-1] = np.where(row[1:] == row[:-1], self.rank(symbols[:-1], symbols[1:]), _NO_RANK)
        while len(symbols):
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            sizes = np.diff(np.append(starts, len(row)))
            lowest = np.minimum.reduceat(ranks, starts)
            counts[row[starts]] = sizes
            active = np.repeat(lowest < _NO_RANK, sizes)
            hit = (ranks == np.repeat(lowest, sizes))[active]
            symbols, ranks, row = symbols[active], ranks[active], row[active]
            at = np.flatnonzero(hit)
            # In a run of one symbol the pairs overlap: take every second one from the left.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, ranks, row = symbols[keep], ranks[keep], row[keep]
            new = place[at]
            for pair in (new, new[new > 0] - 1):
                right = np.minimum(pair + 1, len(symbols) - 1)
                joined = (right > pair) & (row[right] == row[pair])
                ranks[pair] = np.where(joined, self.rank(symbols[pair], symbols[right]), _NO_RANK)
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; an added token inside a text counts as one."""
        totals = np.zeros(len(texts), np.int64)
        for pieces, owners in self._blocks(texts, totals):
            sizes = np.array([len(piece) for piece in pieces])
            joined = "".join(pieces)
            points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
            cuts = np.cumsum(sizes) - sizes
            starts = np.flatnonzero(self.pre_token_starts(points, cuts))
            ends = np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000))
            offsets = np.append(0, ends[np.append(starts[1:], len(points)) - 1])
            tokens = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())]
            ).dictionary_encode()
            _, bounds, data = tokens.dictionary.buffers()
            bounds = np.frombuffer(bounds, np.int64)[:len(tokens.dictionary) + 1]
            sizes = self.merge(np.frombuffer(data, np.uint8)[:bounds[-1]], bounds)[tokens.indices.to_numpy()]
            np.add.at(totals, owners, np.add.reduceat(sizes, np.searchsorted(starts, cuts)))
        return totals

    def _blocks(self, texts: list[str], totals: np.ndarray) -> Iterator[tuple[list[str], list[int]]]:
        """Non-empty pieces of texts and the text each is from, about BLOCK_CHARS together.

        Counts added tokens in ``totals``. Long texts are cut before a space, where a pre-token starts.
        """
        pieces, owners, size = [], [], 0
        for i, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            totals[i] += len(parts) - 1
            for part in parts:
                at = 0
                while at < len(part):
                    cut = _SAFE_CUT.search(part, at + BLOCK_CHARS)
                    end = cut.end() if cut else len(part)
                    pieces.append(part[at:end])
                    owners.append(i)
                    size += end - at
                    at = end
                    if size >= BLOCK_CHARS:
                        yield pieces, owners
                        pieces, owners, size = [], [], 0
        if pieces:
            yield pieces, owners


@lru_cache(maxsize=4)
def counter_of(path: str) -> BytePairCounter:
    """The counter of a file, read once for each Python worker."""
    return BytePairCounter(path)


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of a text, without begin, end or padding tokens; 0 for null and empty texts.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library that every executor can read.
    """
    @F.arrow_udf("bigint")
    def counted(text: pa.Array) -> pa.Array:
        return pa.array(counter_of(tokenizer_path).count(text.fill_null("").to_pylist()))

    return counted(text)
