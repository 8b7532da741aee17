"""Toxic spans by a linear-chain conditional random field over words.

Each word is tagged toxic or not from its own form and its leading characters, and from the
tags beside it. Forward-backward marginals give the offending spans, and their largest value
and sum give a document's score. Tokens are labelled for training from document labels: a
word is toxic where a toxic document has it and its form occurs in hardly any clean document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import labelled_sample
from .words import Block, blocks

PREFIXES = (5, 6, 7, 9)  # leading bytes of a word that count as a feature, besides the whole word
TABLE_BITS = 21
CHAIN = 64  # words of a chain; a longer text is several chains, each word in exactly one
CONTEXT = 32  # words on either side of a chain that count when its words are tagged


def word_features(block: Block) -> np.ndarray:
    """Places in the weight table of each word's features, one row per word."""
    hashes = [block.hashes()] + [block.hashes(prefix=k) for k in PREFIXES]
    return np.column_stack([(h >> np.uint64(64 - TABLE_BITS)).astype(np.int32) for h in hashes])


def chains(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the chains that texts with these word bounds are cut into."""
    n = -(-np.diff(bounds) // CHAIN)
    which = np.repeat(np.arange(len(n)), n)
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first = bounds[which] + step * CHAIN
    return first, np.minimum(CHAIN, bounds[which + 1] - first)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of tag 1 at each step, and the expected number of tag changes by kind.

    ``scores`` (chains, steps) holds the log odds of tag 1 from a word's features alone, and
    ``moves[i, j]`` the score of tag j after tag i.
    """
    a, odds = np.exp(moves), np.exp(np.clip(scores, -30, 30))
    n, steps = scores.shape
    ahead = np.empty((steps, n))  # share of tag 1 in the forward pass
    for t in range(steps):
        if t == 0:
            one, zero = odds[:, 0], np.ones(n)
        else:
            r = ahead[t - 1]
            one, zero = ((1 - r) * a[0, 1] + r * a[1, 1]) * odds[:, t], (1 - r) * a[0, 0] + r * a[1, 0]
        ahead[t] = one / (one + zero)
    tags, changes = np.empty((n, steps)), np.zeros((2, 2))
    back = np.full(n, 0.5)  # share of tag 1 in the backward pass
    for t in range(steps - 1, -1, -1):
        r = ahead[t]
        if t < steps - 1:
            inner = t + 1 < lengths
            one, zero = odds[:, t + 1] * back, 1 - back
            b1, b0 = a[1, 0] * zero + a[1, 1] * one, a[0, 0] * zero + a[0, 1] * one
            joint = np.array([[(1 - r) * a[0, 0] * zero, (1 - r) * a[0, 1] * one],
                              [r * a[1, 0] * zero, r * a[1, 1] * one]])
            changes += np.where(inner, joint / joint.sum((0, 1)), 0).sum(2)
            back = np.where(inner, b1 / (b1 + b0), 0.5)
        tags[:, t] = r * back / (r * back + (1 - r) * (1 - back))
    return tags, changes


@dataclass
class SpanTagger:
    """Feature weights, tag-change scores, and the weights that turn marginals into a score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def tag(self, block: Block) -> np.ndarray:
        """Chance that each word of the block is toxic."""
        scores = self.weights[word_features(block)].sum(1) + self.bias
        first, lengths = chains(block.bounds)
        if not len(first):
            return np.zeros(0)
        text_of = np.searchsorted(block.bounds, first, side="right") - 1
        begin = np.maximum(first - CONTEXT, block.bounds[text_of])
        end = np.minimum(first + lengths + CONTEXT, block.bounds[text_of + 1])
        at = begin[:, None] + np.arange(CHAIN + 2 * CONTEXT)
        tags, _ = marginals(scores[np.minimum(at, len(scores) - 1)], end - begin, self.moves)
        return tags[(at >= first[:, None]) & (at < (first + lengths)[:, None])]

    def score(self, tags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Score of each text from its words' chances."""
        return 1 / (1 + np.exp(-np.clip(_document_inputs(tags, bounds) @ self.document, -30, 30)))


def _document_inputs(tags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n = len(bounds) - 1
    text_of = np.repeat(np.arange(n), np.diff(bounds))
    top = np.zeros(n)
    np.maximum.at(top, text_of, tags)
    return np.column_stack([np.ones(n), top, np.log1p(np.bincount(text_of, tags, n))])


def _label_words(places: np.ndarray, text_of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words that mark toxic documents: a feature of theirs occurs in four or more of them, and at
    least four times as often in those as in clean ones."""
    size, n = 1 << TABLE_BITS, len(toxic)
    bad, clean = np.zeros(size), np.zeros(size)
    for column in places.T:  # one kind of feature at a time, which needs less memory
        seen = np.unique(column.astype(np.int64) * n + text_of)
        place, text = seen // n, seen % n
        bad += np.bincount(place, toxic[text], size)
        clean += np.bincount(place, 1 - toxic[text], size)
    marks = (bad >= 4) & (bad >= 4 * clean)
    return marks[places].any(1) & (toxic[text_of] > 0)


def fit_tagger(texts: pa.Array, toxic: np.ndarray, epochs: int = 40, rate: float = 0.5) -> SpanTagger:
    """Train on texts with document labels. Without both labels every text gets the base rate."""
    base = (toxic.sum() + 0.5) / (len(toxic) + 1)
    tagger = SpanTagger(np.zeros(1 << TABLE_BITS, np.float32), -6.0, np.zeros((2, 2)),
                        np.array([np.log(base / (1 - base)), 0.0, 0.0]))
    if not 0 < toxic.sum() < len(toxic):
        return tagger
    parts = list(blocks(texts))
    places = np.vstack([word_features(b) for b in parts])
    sizes = np.concatenate([np.diff(b.bounds) for b in parts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    labels = _label_words(places, text_of, toxic).astype(float)

    first, lengths = chains(bounds)
    at = np.minimum(first[:, None] + np.arange(CHAIN), len(places) - 1)
    inside = np.arange(CHAIN) < lengths[:, None]
    marked = np.where(inside, labels[at], 0)
    use = marked.any(1) | (np.arange(len(first)) % 8 == 0)  # every chain with a mark, one in eight without
    at, inside, marked, lengths = at[use], inside[use], marked[use], lengths[use]
    words, wanted = places[at[inside]], marked[inside]
    pairs = inside[:, 1:]
    change = np.array([[(((marked[:, :-1] == i) & (marked[:, 1:] == j)) & pairs).sum() for j in (0, 1)]
                       for i in (0, 1)], float)
    used, words = np.unique(words, return_inverse=True)
    words = words.reshape(-1, places.shape[1])
    weights, squares, move_squares = np.zeros(len(used)), np.full(len(used), 1e-3), np.full((2, 2), 1e-3)
    scores = np.zeros(marked.shape)
    for _ in range(epochs):
        scores[inside] = weights[words].sum(1) + tagger.bias
        tags, expected = marginals(scores, lengths, tagger.moves)
        miss = wanted - tags[inside]
        slope = np.bincount(words.ravel(), np.repeat(miss, words.shape[1]), len(used)) - 0.02 * weights
        squares += slope ** 2
        weights += rate * slope / np.sqrt(squares)
        slope = change - expected - 0.1 * tagger.moves
        move_squares += slope ** 2
        tagger.moves = tagger.moves + 0.1 * slope / np.sqrt(move_squares)
    tagger.weights[used] = weights

    tags = np.concatenate([tagger.tag(b) for b in parts])
    x = _document_inputs(tags, bounds)
    for _ in range(60):  # Newton steps, none longer than 1, of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ tagger.document, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        step = np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * tagger.document)
        tagger.document = tagger.document + step / max(1.0, np.abs(step).max())
    return tagger


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> SpanTagger:
    """Train on up to ``max_rows`` labelled documents that are not held out."""
    rows = labelled_sample(docs, labels, "toxic", max_rows).select("doc_id", "text", "label").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    return fit_tagger(texts, rows.column("label").to_numpy().astype(float))


def toxicity(text: Column | str, tagger: SpanTagger, threshold: float = 0.5) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``: runs of words whose chance reaches ``threshold``.

    Spans are (start, end) in characters, end exclusive. Null and empty texts score like a text
    without any toxic word and have no spans.
    """
    kind = pa.struct([("score", pa.float64()),
                      ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf("struct<score: double, spans: array<struct<start: bigint, end: bigint>>>")
    def tagged(text: pa.Array) -> pa.Array:
        scores, spans = [np.zeros(0)], []
        for block in blocks(text):
            tags = tagger.tag(block)
            scores.append(tagger.score(tags, block.bounds))
            found: list[list] = [[] for _ in range(len(block))]
            hits = np.flatnonzero(tags >= threshold)
            if len(hits):
                text_of = np.searchsorted(block.bounds, hits, side="right") - 1
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                last = None
                for word, i in zip(hits, text_of):
                    zero = chars[block.cuts[i]]
                    end = int(chars[block.ends[word]] - zero)
                    if last == (word - 1, i):
                        found[i][-1]["end"] = end
                    else:
                        found[i].append({"start": int(chars[block.starts[word]] - zero), "end": end})
                    last = (word, i)
            spans.extend(found)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores)), pa.array(spans, kind.field("spans").type)], fields=list(kind))

    return tagged(text)
