"""Words and word n-grams of Arrow text batches as 64-bit hashes, computed with numpy.

Words are runs of anything but ASCII white space. Work goes over the UTF-8 bytes of a whole
batch at once, cut into blocks of a few megabytes so that memory stays bounded; a single
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[_SPACES] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words of one sequence of word hashes."""
    grams = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        grams += hashes[k:k + len(grams)] * _GRAM_CODES[k]
    return mix(grams)


@dataclass
class Block:
    """Consecutive texts of a batch: ``first`` is the batch row of the first text.

    ``data`` holds their bytes, ``cuts`` the byte offset of each text and the end. Words are
    ``starts``/``ends`` in bytes; text i has words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    cuts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.cuts) - 1

    def hashes(self, fold_case: bool = True, prefix: int | None = None) -> np.ndarray:
        """One hash per word; ``prefix`` hashes only that many leading bytes of each word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        codes = _FOLDED_CODES if fold_case else _BYTE_CODES
        if prefix is not None:
            total = np.zeros(len(self.starts), np.uint64)
            lengths = self.ends - self.starts
            for k in range(prefix):
                at = np.minimum(self.starts + k, len(self.data) - 1)
                total += np.where(k < lengths, codes[self.data[at]] * _PLACE_CODES[k], np.uint64(0))
            return mix(total + np.uint64(prefix))
        lo = self.starts[0]
        spans = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(len(self.data) - lo, dtype=np.int64) - np.repeat(self.starts - lo, spans)
        values = codes[self.data[lo:]] * _PLACE_CODES[place & 0xFFFF]
        return mix(np.add.reduceat(values, self.starts - lo))

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words within a text, and the word each run begins at."""
        grams = word_grams(hashes, n)
        left = np.repeat(self.bounds[1:], np.diff(self.bounds))[:len(grams)] - np.arange(len(grams))
        at = np.flatnonzero(left >= n)
        return grams[at], at


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of about ``block_bytes``; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        end = min(end, len(texts))
        part = data[offsets[row]:offsets[end]]
        cuts = offsets[row:end + 1] - offsets[row]
        gap = _SPACES[part]
        begins = ~gap
        begins[1:] &= gap[:-1]
        inner = cuts[:-1][cuts[:-1] < len(part)]
        begins[inner] = ~gap[inner]
        stops = ~gap
        stops[:-1] &= gap[1:]
        last = cuts[1:][cuts[1:] > 0] - 1
        stops[last] = ~gap[last]
        starts = np.flatnonzero(begins)
        yield Block(row, part, cuts, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, cuts))
        row = end


def sort_each(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort ``values[bounds[i]:bounds[i + 1]]`` in place for each i."""
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[lo:hi].sort()


def shingle_sets(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted ``n``-word shingles of each text, and where each text's set begins.

    A text with fewer than ``n`` words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes = block.hashes()
    grams, at = block.grams(hashes, n)
    text_of = np.searchsorted(block.bounds, at, side="right") - 1
    counts = np.diff(block.bounds)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        rows = []
        for i in short:
            words = hashes[block.bounds[i]:block.bounds[i + 1]]
            rows.append((words * _GRAM_CODES[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words)))
        grams = np.concatenate([grams, mix(np.array(rows, np.uint64))])
        text_of = np.concatenate([text_of, short])
        order = np.argsort(text_of, kind="stable")
        grams, text_of = grams[order], text_of[order]
    sort_each(grams, np.searchsorted(text_of, np.arange(len(block) + 1)))
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text_of[1:] != text_of[:-1])
    grams, text_of = grams[new], text_of[new]
    return grams, np.searchsorted(text_of, np.arange(len(block) + 1))


def chunks_of(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Bytes of ``values[bounds[i]:bounds[i + 1]]`` for each i, as an Arrow binary array."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
