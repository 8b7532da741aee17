"""Text quality: a generalised additive model with pairwise interactions over text statistics.

Boosted shallow trees visit the features in turn and add their steps to one lookup table per
feature; then the pairs of features that explain most of what is left get a table each. A text
is scored by adding up the table entries of its bins, so every score can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import Block, blocks

FEATURES = ("words", "word_length", "upper", "digits", "stops", "marks", "exclamations", "symbols", "lines",
            "non_ascii", "distinct_words", "repeats", "distinct_triples", "symbol_words")
_CLASSES = 12
_CLASS = np.full(256, 10, np.int64)
_CLASS[[32, 9, 11, 12, 13]] = 0
_CLASS[10] = 1
_CLASS[65:91] = 2
_CLASS[97:123] = 3
_CLASS[48:58] = 4
_CLASS[192:] = 5
_CLASS[128:192] = 6
_CLASS[ord(".")] = 7
_CLASS[[ord(c) for c in ",;:?'\"-()"]] = 8
_CLASS[ord("!")] = 9
_CLASS[ord("|")] = 11


def _distinct(hashes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct hashes of each text (44 bits of each hash are compared)."""
    keys = np.sort((text_of.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=texts)


def text_statistics(block: Block) -> np.ndarray:
    """One row of FEATURES per text. A text without words has zeros only."""
    n = len(block)
    place = np.repeat(np.arange(n) * _CLASSES, np.diff(block.cuts))
    count = np.bincount(place + _CLASS[block.data], minlength=n * _CLASSES).reshape(n, _CLASSES).astype(float)
    words = np.diff(block.bounds).astype(float)
    text_of = np.repeat(np.arange(n), np.diff(block.bounds))
    hashes = block.hashes(fold_case=False)
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    triples, at = block.grams(hashes, 3)
    ends = _CLASS[block.data[block.ends - 1]] if len(hashes) else np.zeros(0, np.int64)
    per_word = np.maximum(words, 1)
    shown = np.maximum(count[:, 2:].sum(1) - count[:, 6], 1)
    letters = np.maximum(count[:, 2] + count[:, 3] + count[:, 5], 1)
    symbol_words = np.bincount(text_of, weights=ends >= 9, minlength=n)
    return np.column_stack([
        np.log1p(words), shown / per_word * (words > 0), count[:, 2] / letters, count[:, 4] / shown,
        count[:, 7] / per_word, count[:, 8] / per_word, count[:, 9] / per_word,
        (count[:, 10] + count[:, 11]) / shown, count[:, 1] / per_word, count[:, 5] / letters,
        _distinct(hashes, text_of, n) / per_word, np.bincount(text_of, weights=same, minlength=n) / per_word,
        _distinct(triples, text_of[at], n) / np.maximum(np.bincount(text_of[at], minlength=n), 1),
        symbol_words / per_word])


def _step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton step with a small ridge."""
    return g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Steps of a tree with up to three leaves over ordered bins with gradient sums g, h."""
    cuts, out = [0, len(g)], np.zeros(len(g))
    for _ in range(2):
        best = (1e-9, None)
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            if hi - lo < 2:
                continue
            gl, hl = np.cumsum(g[lo:hi])[:-1], np.cumsum(h[lo:hi])[:-1]
            gt, ht = g[lo:hi].sum(), h[lo:hi].sum()
            gains = _gain(gl, hl) + _gain(gt - gl, ht - hl) - _gain(gt, ht)
            k = int(np.argmax(gains))
            best = max(best, (float(gains[k]), lo + k + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        out[lo:hi] = _step(g[lo:hi].sum(), h[lo:hi].sum())
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Steps of a tree that cuts the first axis once and each side once along the second axis."""
    top_g, top_h = np.cumsum(g, 0), np.cumsum(h, 0)
    best, out = 0.0, np.zeros_like(g)
    for i in range(len(g)):
        sides = [(top_g[i], top_h[i], slice(0, i + 1))]
        if i + 1 < len(g):
            sides.append((top_g[-1] - top_g[i], top_h[-1] - top_h[i], slice(i + 1, None)))
        total, step = 0.0, np.zeros_like(g)
        for sg, sh, rows in sides:
            gl, hl = np.cumsum(sg), np.cumsum(sh)
            gains = _gain(gl, hl) + _gain(gl[-1] - gl, hl[-1] - hl)
            j = int(np.argmax(gains))
            total += gains[j]
            step[rows, :j + 1] = _step(gl[j], hl[j])
            step[rows, j + 1:] = _step(gl[-1] - gl[j], hl[-1] - hl[j])
        if total > best:
            best, out = total, step
    return out


@dataclass
class AdditiveModel:
    """Lookup tables: ``tables[j]`` over the bins of feature j, ``pair_tables`` over two features' bins."""

    intercept: float = 0.0
    edges: list = field(default_factory=list)
    tables: list = field(default_factory=list)
    pairs: list = field(default_factory=list)
    pair_tables: list = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, n_pairs: int = 6,
                 rate: float = 0.15, n_bins: int = 32) -> AdditiveModel:
    """Boost one table per feature in turn, then tables for the ``n_pairs`` strongest pairs.

    With one label only, or no rows, every text gets that label's base rate (0.5 without rows).
    """
    model = AdditiveModel()
    base = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = float(np.log(base / (1 - base)))
    for j in range(x.shape[1]):
        model.edges.append(np.unique(np.quantile(x[:, j], np.linspace(0, 1, n_bins + 1)[1:-1]))
                           if len(x) else np.zeros(0))
        model.tables.append(np.zeros(len(model.edges[-1]) + 1))
    if not 0 < y.sum() < len(y):
        return model
    b, total = model.bins(x), np.full(len(y), model.intercept)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[:, j], g, len(table)), np.bincount(b[:, j], h, len(table)))
            table += step
            total += step[b[:, j]]

    def grid(i, j, g):
        width = len(model.tables[j])
        return np.bincount(b[:, i] * width + b[:, j], g, len(model.tables[i]) * width).reshape(-1, width)

    g, h = slopes()
    strength = {(i, j): _gain(grid(i, j, g), grid(i, j, h) + 4).sum() for i, j in combinations(range(x.shape[1]), 2)}
    model.pairs = sorted(strength, key=strength.get, reverse=True)[:n_pairs]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(pair_rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            g, h = slopes()
            step = rate * _pair_tree(grid(i, j, g), grid(i, j, h))
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Text and label of up to ``max_rows`` labelled documents that are not held out.

    Rows are drawn by a hash of the id, so the sample does not depend on file layout. Null ids,
    texts and labels are left out; of repeated ids the highest label counts.
    """
    ids = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
           .groupBy("doc_id").agg(F.max(label).alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter("text IS NOT NULL")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> AdditiveModel:
    """Fit on up to ``max_rows`` labelled documents; only their statistics reach the driver."""
    @F.arrow_udf("array<double>")
    def statistics(text: pa.Array) -> pa.Array:
        rows = np.vstack([np.zeros((0, len(FEATURES))), *(text_statistics(b) for b in blocks(text))])
        return pa.array(list(rows), pa.list_(pa.float64()))

    rows = (labelled_sample(docs, labels, "quality", max_rows)
            .select("doc_id", statistics("text").alias("x"), "label").toPandas().sort_values("doc_id"))
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive(x, rows["label"].to_numpy(float))


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Score from 0 to 1 of a text column, higher for better texts. Null texts count as empty."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [model.score(text_statistics(b)) for b in blocks(text)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text)
