"""Find copies of benchmark items in a corpus, also edited ones.

Rare word n-grams of the items serve as seeds: in every stretch of an item the n-gram that the
corpus' word frequencies make least likely by chance. Where a document has a seed, the passage
around it is aligned with the item (Smith-Waterman over words), which tolerates changed,
missing and added words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks, word_grams

SEED_WORDS = 3
STRETCH = 4  # of this many consecutive n-grams of an item, the rarest is a seed
BLOCK_WORDS = 2_000_000  # words of the items that one pass over the corpus looks for


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score (match 1, other steps -1) and where it ends in ``passage``."""
    j = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1, -1)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - 1), 0)
        row = np.maximum.accumulate(row + j) - j
        k = int(np.argmax(row))
        if row[k] > best:
            best, end = int(row[k]), k
    return best, end


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and word hashes of the items, up to BLOCK_WORDS words at a time."""
    ids, words, size = [], [], 0
    for row in items.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct().orderBy(
            "item_id", "text").toLocalIterator():
        for block in blocks(pa.array([row.text])):
            ids.append(row.item_id)
            words.append(block.hashes())
            size += len(words[-1])
        if size >= BLOCK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the corpus has each word of a sorted vocabulary of hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes = block.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary), np.int64)
    counts[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return counts


def _seeds(words: list[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Seeds by hash: (item, word offset) of each; every item with SEED_WORDS words or more has some."""
    found = defaultdict(list)
    rarity = np.log1p(counts)
    for item, hashes in enumerate(words):
        if len(hashes) < SEED_WORDS:
            continue
        likely = rarity[np.searchsorted(vocabulary, hashes)]
        chance = np.convolve(likely, np.ones(SEED_WORDS), "valid")
        picks = {lo + int(np.argmin(chance[lo:lo + STRETCH])) for lo in range(max(1, len(chance) - STRETCH + 1))}
        grams = word_grams(hashes, SEED_WORDS)
        for at in sorted(picks):
            found[int(grams[at])].append((item, at))
    return found


def contaminated(docs: DataFrame, items: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Passages of documents that align with a benchmark item.

    Returns (doc_id, item_id, share, start_word, end_word): the best alignment of each document
    and item whose score reaches ``min_share`` of the item's words. Null texts and items of fewer
    than three words match nothing; repeated documents are each reported.
    """
    schema = "doc_id long, item_id long, share double, start_word long, end_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for ids, words in _item_blocks(items):
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *words]))
        seeds = _seeds(words, vocabulary, _word_counts(docs, vocabulary))
        result = result.unionByName(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _aligner(ids, words, seeds, min_share), schema))
    return result


def _aligner(ids: list[int], words: list[np.ndarray], seeds: dict[int, list[tuple[int, int]]], min_share: float):
    keys = np.array(sorted(seeds), np.uint64)
    maybe = np.zeros(1 << 20, bool)
    maybe[(keys >> np.uint64(44)).astype(np.int64)] = True

    def best_passage(item: np.ndarray, text: np.ndarray, offsets: list[int]) -> tuple[float, int, int] | None:
        """Align around each group of seed hits that put the item at about the same place."""
        best, size, slack = None, len(item), len(item) // 4 + 2
        offsets = sorted(offsets)
        while offsets:
            lo = offsets[0]
            near = [x for x in offsets if x - lo <= slack]
            offsets = offsets[len(near):]
            start, stop = max(0, lo - slack), min(len(text), near[-1] + size + slack)
            score, end = local_alignment(item, text[start:stop])
            if score >= min_share * size and (best is None or score > best[0]):
                _, back = local_alignment(item[::-1], text[start:start + end][::-1])
                best = (score, start + end - back, start + end)
        return best and (best[0] / size, best[1], best[2])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column("text")):
                hashes = block.hashes()
                grams, at = block.grams(hashes, SEED_WORDS)
                hits = np.flatnonzero(maybe[(grams >> np.uint64(44)).astype(np.int64)])
                hits = hits[np.isin(grams[hits], keys)]
                text_of = np.searchsorted(block.bounds, at[hits], side="right") - 1
                places = defaultdict(list)
                for gram, word, text in zip(grams[hits].tolist(), at[hits].tolist(), text_of.tolist()):
                    for item, offset in seeds[gram]:
                        places[text, item].append(word - int(block.bounds[text]) - offset)
                for (text, item), offsets in places.items():
                    own = hashes[block.bounds[text]:block.bounds[text + 1]]
                    if found := best_passage(words[item], own, offsets):
                        rows.append((batch.column("doc_id")[block.first + text].as_py(), ids[item], *found))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "share", "start_word", "end_word"])

    return align
