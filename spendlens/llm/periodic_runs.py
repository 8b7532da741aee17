"""Find every stretch of a text that repeats a phrase back to back, by multi-scale minimizers.

A run is a stretch of words in which words ``period`` apart are equal, at least two periods long and
as long as possible; its period is the smallest one. Periods below SHORT are found by comparing the
words with themselves at each lag. Longer ones are searched scale by scale, periods from q to 2q - 1
at a time: a window of q words lies at least twice in such a run, one period apart, so its smallest
gram is equal in both places. Pairs of equal minimizers at such a distance are seeds, extended both
ways to the whole run.

Grams that are themselves periodic would make too many minimizers. They are left out, since they lie
in shorter-period runs that are known by then. What they could hide is a phrase that lies wholly in
such a run and repeats in the next run of that period; those seeds come from touching runs directly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import blocks, mix

SHORT = 16  # periods from here on are searched by minimizers
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NOTHING = np.uint64(2**64 - 1)


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts (2, 0, 3): owners (0, 0, 2, 2, 2) and places (0, 1, 0, 1, 2)."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _window_extremes(values: np.ndarray, width: int, extreme: np.ufunc, filler: np.uint64) -> np.ndarray:
    """Minimum or maximum of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, filler)
    padded[:n] = values
    table = padded.reshape(-1, width)
    ahead = extreme.accumulate(table, axis=1).ravel()
    behind = extreme.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(behind[:n - width + 1], ahead[width - 1:n])


@dataclass
class Runs:
    """Runs by word positions, ``end`` exclusive."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    @staticmethod
    def joined(parts: list[Runs]) -> Runs:
        """All runs of the parts once each, with the smallest period, by start."""
        start, end, period = (np.concatenate([getattr(p, name) for p in parts]) for name in ("start", "end", "period"))
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        return Runs(start[new], end[new], period[new])

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(self.start[chosen], self.end[chosen], self.period[chosen])


class _Sequences:
    """Word sequences, longest first, each followed by a word of its own that matches nothing.

    ``grams[t]`` has a hash of the 2**t words from each position on, as far as the sequences that
    have so many words reach.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.ends = np.cumsum(sizes + 1)
        self.sizes = sizes
        self.grams = [words]
        while len(sizes) and 2 << len(self.grams) - 1 <= sizes[0]:
            step = 1 << len(self.grams) - 1
            last = self.grams[-1][:self.reach(2 * step)]
            self.grams.append(mix(last[:-step] * _MULTIPLIER + last[step:]))

    def reach(self, least: int) -> int:
        """Where the sequences of at least ``least`` words end."""
        count = int(np.searchsorted(-self.sizes, -least, side="right"))
        return int(self.ends[count - 1]) if count else 0

    def equal_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a and from b (a < b) on are equal."""
        ahead = np.zeros(len(a), np.int64)
        for t in reversed(range(len(self.grams))):
            grams = self.grams[t]
            inside = b + ahead < len(grams)
            at = np.where(inside, ahead, -a)
            ahead += np.where(inside & (grams[a + at] == grams[np.where(inside, b + at, 0)]), 1 << t, 0)
        return ahead

    def equal_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a and before b (a < b) are equal."""
        behind = np.zeros(len(a), np.int64)
        for t in reversed(range(len(self.grams))):
            grams = self.grams[t]
            x, y = a - behind - (1 << t), b - behind - (1 << t)
            inside = (x >= 0) & (y < len(grams))
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            behind += np.where(inside & (grams[x] == grams[y]), 1 << t, 0)
        return behind

    def extended(self, a: np.ndarray, b: np.ndarray) -> Runs:
        """The runs in which the words at a and b are one period apart."""
        runs = Runs(a - self.equal_behind(a, b), b + self.equal_ahead(a, b), b - a)
        return runs.where(runs.end - runs.start >= 2 * runs.period)

    def at_lag(self, lag: int) -> Runs:
        """Runs of one period, by comparing all words with those ``lag`` before them."""
        words = self.grams[0][:self.reach(2 * lag)]
        same = np.zeros(max(0, len(words) - lag) + 2, np.int8)
        same[1:-1] = words[:-lag] == words[lag:] if len(words) > lag else 0
        steps = np.diff(same)
        start, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) + lag
        return Runs(start, end, np.full(len(start), lag)).where(end - start >= 2 * lag)

    def minimizer_seeds(self, least: int, known: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of equal minimizers from ``least`` to 2 * ``least`` - 1 words apart."""
        width = least // 2
        grams = self.grams[width.bit_length() - 1][:max(0, self.reach(2 * least) - width + 1)].copy()
        covered = known.where((known.period <= width // 2) & (known.end - known.start >= width)
                              & (known.start < len(grams)))
        steps = np.zeros(len(grams) + 1, np.int64)
        np.add.at(steps, covered.start, 1)
        np.add.at(steps, np.minimum(covered.end - width + 1, len(grams)), -1)
        grams[np.cumsum(steps[:-1]) > 0] = _NOTHING
        if len(grams) <= width:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lowest = _window_extremes(grams, width + 1, np.minimum, _NOTHING)
        edge = np.zeros(width, np.uint64)
        chosen = _window_extremes(np.concatenate([edge, lowest, edge]), width + 1, np.maximum, np.uint64(0)) == grams
        at = np.flatnonzero(chosen & (grams != _NOTHING))
        at = at[np.argsort(grams[at], kind="stable")]
        near, far, step = [], [], 1
        while True:  # equal grams without a short period are far apart, so few steps are needed
            a, b = at[:-step], at[step:]
            close = (grams[a] == grams[b]) & (b - a < 2 * least)
            if not close.any():
                break
            seed = close & (b - a >= least)
            near.append(a[seed])
            far.append(b[seed])
            step += 1
        return np.concatenate([at[:0], *near]), np.concatenate([at[:0], *far])

    def touching_seeds(self, least: int, known: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in touching runs of one short period, ``least`` to 2 * ``least`` - 1 words apart."""
        runs = known.where((known.period <= least // 4) & (known.end - known.start >= least))
        order = np.lexsort((runs.start, runs.period))
        runs = runs.where(order)
        at = np.flatnonzero((runs.period[1:] == runs.period[:-1]) & (runs.start[1:] <= runs.end[:-1]))
        first, second = runs.where(at), runs.where(at + 1)
        # Where in its first period does the first run have the words that the second begins with?
        pair, shift = _expand(first.period)
        a, b = first.start[pair] + shift, second.start[pair]
        fits = a < b
        pair, a, b = pair[fits], a[fits], b[fits]
        fits = self.equal_ahead(a, b) >= first.period[pair]
        pair, a, b = pair[fits], a[fits], b[fits]
        # All distances that keep the words aligned.
        period = first.period[pair]
        lowest = least + (b - a - least) % period
        highest = np.minimum(2 * least - 1, b - first.start[pair])
        owner, step = _expand(np.maximum(0, (highest - lowest) // period + 1))
        distance = lowest[owner] + step * period[owner]
        return b[owner] - distance, b[owner]

    def runs(self) -> Runs:
        found = Runs.joined([self.at_lag(lag) for lag in range(1, SHORT)])
        least = SHORT
        while len(self.sizes) and 2 * least <= self.sizes[0]:
            seeds = zip(self.minimizer_seeds(least, found), self.touching_seeds(least, found))
            found = Runs.joined([found, self.extended(*map(np.concatenate, seeds))])
            least *= 2
        return found


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, Runs]:
    """Runs of at least ``min_words`` words in each sequence ``words[bounds[i]:bounds[i + 1]]``.

    ``words`` are hashes. Returns the sequence of each run and the runs, by sequence, start and
    period, with positions within the sequence.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    owner, place = _expand(sizes[order])
    padded = mix(np.arange(len(words) + len(sizes), dtype=np.uint64) + np.uint64(1 << 40))
    starts = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    padded[starts[owner] + place] = words[bounds[order][owner] + place]
    runs = _Sequences(padded, sizes[order]).runs()
    runs = runs.where(runs.end - runs.start >= min_words)
    row = np.searchsorted(starts, runs.start, side="right") - 1
    runs = Runs(runs.start - starts[row], runs.end - starts[row], runs.period)
    by_text = np.lexsort((runs.period, runs.start, order[row]))
    return order[row][by_text], runs.where(by_text)


def periodic_runs(text: Column | str, min_words: int = 12) -> Column:
    """A struct of ``runs`` (start, length and period in words, by start, then period) and ``collapsed``.

    Words are runs of anything but ASCII white space, compared as written. ``collapsed`` is the text
    with each run cut to its first period, words joined by one space. Null and empty texts have no runs and
    an empty ``collapsed``.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def found(text: pa.Array) -> pa.Array:
        run_lists, texts = [], []
        for block in blocks(text):
            owner, runs = find_runs(block.hashes(fold_case=False), block.bounds, min_words)
            entries = pa.StructArray.from_arrays(
                [pa.array(runs.start), pa.array(runs.end - runs.start), pa.array(runs.period)], fields=list(run_type))
            cuts = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
            run_lists.append(pa.ListArray.from_arrays(pa.array(cuts), entries))
            steps = np.zeros(len(block.starts) + 1, np.int64)
            np.add.at(steps, block.bounds[owner] + runs.start + runs.period, 1)
            np.add.at(steps, block.bounds[owner] + runs.end, -1)
            kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
            # Each kept word with one space after it, but for the last of a text.
            last = np.zeros(len(kept), bool)
            ends = np.searchsorted(kept, block.bounds)
            last[ends[1:][np.diff(ends) > 0] - 1] = True
            sizes = block.ends[kept] - block.starts[kept] + ~last
            word, place = _expand(sizes)
            data = block.data[np.minimum(block.starts[kept][word] + place, len(block.data) - 1)]
            data[np.cumsum(sizes)[~last] - 1] = 32
            offsets = np.concatenate([[0], np.cumsum(sizes)])[ends]
            texts.append(pa.LargeStringArray.from_buffers(
                len(block), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()))
        runs = pa.concat_arrays(run_lists) if run_lists else pa.array([], pa.list_(run_type))
        return pa.StructArray.from_arrays([runs, pa.concat_arrays(texts) if texts else pa.array([], pa.string())],
                                          names=["runs", "collapsed"])

    return found(text)
