"""Passages that documents share, also with changed words, by collinear chaining.

Each document is sampled for word k-mers (of every WINDOW consecutive ones the smallest hash), so
that any run of WINDOW + SEED_WORDS - 1 common words has a common seed. Seeds that documents share
are matched with the first document that has them; matches in the same order in both documents form
chains, which lose score for the gaps between them. A Fenwick tree over the places in the source
finds the best chain to extend. The words between a chain's seeds are aligned by their number.
The first document with a seed may have only a part of the passage, so chains that adjoin in the later
document count as one passage, whatever their sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import saved
from .repeats import Entries, repeated_keys
from .words import blocks, mix

SEED_WORDS = 6
WINDOW = 10
GAP_COST = 0.02  # for each word that a step moves on in either text; a seed gains 1
PART_SEEDS = 2_000_000  # seeds that one task looks through for repeats
_KEY = np.uint64((1 << 63) - 1)


def seeds(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the k-mers that are the smallest of some window of WINDOW k-mers of their text.

    A text with fewer k-mers than that has the smallest of all it has.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    width = min(WINDOW, len(hashes))
    least = np.lib.stride_tricks.sliding_window_view(hashes, width).argmin(1) + np.arange(len(hashes) - width + 1)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text_of[:len(least)] == text_of[width - 1:]
    short = [lo + int(np.argmin(hashes[lo:hi])) for lo, hi in zip(bounds[:-1], bounds[1:]) if 0 < hi - lo < width]
    return np.unique(np.concatenate([least[whole], np.array(short, np.int64)]))


def _copies(keys: np.ndarray, rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys for matching, and the seed that each stands for, in order of the seeds' texts.

    Every copy of a seed in a text has the same key, so that it meets the first copy in others; later copies have
    a second key by their number, so that passages with repeats inside also meet in order. Where a seed recurs
    within WINDOW words, as in runs of one word, its copies are numbered from the start of the run.
    """
    order = np.lexsort((places, keys, rows))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    start = new.copy()
    start[1:] |= np.diff(places[order]) > WINDOW
    at = np.arange(len(keys))
    step, number = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint64)
    step[order] = at - np.maximum.accumulate(np.where(start, at, 0))
    number[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    plain = np.where(step > 0, mix(keys + step), keys)
    again = np.flatnonzero(number > step)
    seed = np.concatenate([at, again])
    found = np.concatenate([plain, mix(mix(keys[again]) + number[again])])
    order = np.argsort(seed, kind="stable")
    return found[order], seed[order]


def chains(matches: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Cut matches (place, source place) into chains that rise in both, best first; each match in one at most."""
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(rank) + 1)
    score, before = [], []
    for i, (x, y) in enumerate(matches):
        best, k = (float("-inf"), -1), rank[y] - 1
        while k:
            best = max(best, tree[k])
            k &= k - 1
        gain = best[0] - GAP_COST * (x + y)
        score.append(1 + max(0.0, gain))
        before.append(best[1] if gain > 0 else -1)
        entry, k = (score[i] + GAP_COST * (x + y), i), rank[y]
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
    used = [False] * len(matches)
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            yield chain[::-1]


def aligned_share(chain: list[tuple[int, int]]) -> float:
    """Share of a chain's words that lie in seeds, or between seeds equally far apart in both texts."""
    matched = SEED_WORDS
    for (x0, y0), (x1, y1) in zip(chain[:-1], chain[1:]):
        matched += x1 - x0 if x1 - x0 == y1 - y0 and x1 - x0 <= 2 * WINDOW else min(SEED_WORDS, x1 - x0, y1 - y0)
    return matched / (max(chain[-1][0] - chain[0][0], chain[-1][1] - chain[0][1]) + SEED_WORDS)


def even_runs(chain: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Cut a chain where its seeds are far apart, or not equally far in both texts."""
    first = 0
    for i in range(1, len(chain) + 1):
        if i == len(chain) or not chain[i][0] - chain[i - 1][0] == chain[i][1] - chain[i - 1][1] <= 2 * WINDOW:
            yield chain[first:i]
            first = i


def passages(matches: dict[int, list[tuple[int, int]]], reach: int,
             min_share: float) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Chains (source, matches) of one document that span ``reach`` words, alone or with those that adjoin them."""
    whole, parts = [], []
    for source, own in matches.items():
        for chain in chains(own):
            (x0, y0), (x1, y1) = chain[0], chain[-1]
            if min(x1 - x0, y1 - y0) + SEED_WORDS >= reach and aligned_share(chain) >= min_share:
                whole.append((source, chain))
            else:
                parts.extend((source, run) for run in even_runs(chain))
    yield from whole
    covered = {x for _, chain in whole for x, _ in chain}
    pieces = [(chain[0][0], chain[-1][0], None) for _, chain in whole]
    for source, run in sorted(parts, key=lambda p: (-len(p[1]), p[1][0], p[0])):
        places = {x for x, _ in run}
        if not places <= covered:
            covered |= places
            pieces.append((run[0][0], run[-1][0], (source, run)))
    pieces.sort(key=lambda p: p[:2])
    first, end = 0, -1
    for i in range(len(pieces) + 1):
        if i == len(pieces) or (i > first and pieces[i][0] - end > 2 * WINDOW):
            if i > first and end - pieces[first][0] + SEED_WORDS >= reach:
                yield from (part for _, _, part in pieces[first:i] if part)
            first, end = i, -1
        if i < len(pieces):
            end = max(end, pieces[i][1])


def shared_passages(docs: DataFrame, min_words: int = 50, min_share: float = 0.6) -> DataFrame:
    """Passages of about ``min_words`` words or more that an earlier document has as well.

    Returns (doc_id, source_id, start_word, end_word, source_start, source_end, share): places count words
    between white space, ends exclusive, from the first to the last common seed. A passage can extend up to
    WINDOW - 1 words beyond either, so those between seeds may be that much shorter than ``min_words``.
    ``source_id`` is the smallest doc_id with the seeds; a passage whose seeds have several such sources is
    returned in parts, which can be shorter than ``min_words``. Null texts and rows without an id have no passages;
    rows with equal ids are one document.
    """
    def sample(batch: pa.RecordBatch) -> Iterator[Entries]:
        ids = batch.column("doc_id").to_numpy()
        for block in blocks(batch.column("text"), 8 << 20):
            grams, at = block.grams(block.hashes(), SEED_WORDS)
            text_of = np.searchsorted(block.bounds, at, side="right") - 1
            found = seeds(grams, np.searchsorted(text_of, np.arange(len(block) + 1)))
            rows = text_of[found]
            places = at[found] - block.bounds[rows]
            keys, seed = _copies(grams[found], rows, places)
            yield ids[block.first:block.first + len(block)], rows[seed], keys & _KEY, places[seed].astype(np.uint32)

    known = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = known.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    found = saved(repeated_keys(known, sample, 1 + int(words * 2 / WINDOW / PART_SEEDS)))
    first = found.groupBy("key").agg(F.min(F.struct("id", "place")).alias("source"), F.max("id").alias("last")).filter(
        "last > source.id").select("key", "source")
    matches = found.join(first, "key").filter("id > source.id").groupBy("id").agg(F.collect_list(
        F.struct("place", F.col("source.id").alias("source_id"), F.col("source.place").alias("source"))).alias("matches"))
    reach = max(1, min_words - 2 * (WINDOW - 1))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "source_id", "start_word", "end_word", "source_start", "source_end", "share"]
        for batch in batches:
            rows = []
            for doc, found in zip(*(batch.column(i).to_pylist() for i in range(2))):
                matches: dict[int, list[tuple[int, int]]] = {}
                for m in found:
                    matches.setdefault(m["source_id"], []).append((m["place"], m["source"]))
                for source, own in passages(matches, reach, min_share):
                    (x0, y0), (x1, y1) = own[0], own[-1]
                    rows.append((doc, source, x0, x1 + SEED_WORDS, y0, y1 + SEED_WORDS, aligned_share(own)))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.float64())], names)

    return matches.filter(F.size("matches") > 1).mapInArrow(
        chain, "doc_id long, source_id long, start_word long, end_word long, source_start long, source_end long, "
               "share double")
