"""Pack tokenised documents into fixed-length training sequences by concatenate and cut.

All documents form one long token stream. A first pass tokenises each document once and keeps
its tokens with their place within the partition; prefix sums over the partitions' totals turn
that into places in the whole stream. Cutting the stream every ``window`` tokens then needs no
shuffle: each document knows which windows it crosses and gives one piece per window.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .links import saved
from .token_counts import byte_letters

WORD_CACHE = 400_000
_LOWER = "a-zß-öø-ÿ"
# Words without apostrophes, which may start an ending, and without "<", which may start an added token.
_PLAIN = re.compile(f"[!-&(-;=-~À-ÖØ-Þ{_LOWER}]*")
_PARTS = re.compile(f"[{_LOWER}]+|[0-9]|[^{_LOWER}0-9]+")


class _PartTokens(dict):
    """Token bytes by part of a plain word: a run of letters, one digit or a run of other signs."""

    def __init__(self, tokenizer: Tokenizer, width: int):
        self.model, self.width = tokenizer.model, width
        letters = byte_letters()
        self.letters = {point: "".join(letters[b] for b in chr(point).encode()) for point in range(33, 256)}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        tokens = self.model.tokenize(part if part.isascii() else part.translate(self.letters))
        self[part] = found = b"".join([token.id.to_bytes(self.width, "little") for token in tokens])
        return found


class _WordTokens(dict):
    """Token bytes by word; forgets all words once it holds WORD_CACHE of them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.parts = _PartTokens(self.tokenizer, self.dtype.itemsize)
        sample = "Plain12Words,(Été)#7!"
        if self[sample] != self.whole(sample) or self.whole(f"{sample} \n{sample}") != 2 * self[sample]:
            raise ValueError(f"{path} does not encode words one by one")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORD_CACHE:
            self.clear()
        if _PLAIN.fullmatch(word):
            found = b"".join([self.parts[part] for part in _PARTS.findall(word.lower())])
        else:
            found = self.whole(word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def _words_of(path: str) -> _WordTokens:
    """The words of a tokenizer file, kept for all tasks of a Python worker."""
    return _WordTokens(path)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokens of each document with ``end_id`` after them, and their place in the partition.

    The tokenizer must lower-case its input, drop white space and part letters, single digits and other signs, so
    that words can be encoded one by one and their parts once for all words; others raise ValueError. Returns
    (part, place, doc_id, size, width, ids): ``width`` bytes a token, little-endian.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, place = _words_of(tokenizer_path), TaskContext.get().partitionId(), 0
        end, width = np.array([end_id], words.dtype).tobytes(), words.dtype.itemsize
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [words.encode(text.as_py() or "") + end for text in rows.column("text")]
                size = np.array([len(x) // width for x in ids], np.int64)
                ends = place + np.cumsum(size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - size), rows.column("doc_id"),
                     pa.array(size), pa.array(np.full(len(ids), width, np.int32)), pa.array(ids, pa.binary())],
                    ["part", "place", "doc_id", "size", "width", "ids"])
                place = int(ends[-1])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "part int, place long, doc_id long, size long, width int, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents that fill sequences of ``window`` tokens; only the last one is short.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    doc_tokens (with the end token), sequence_id, offset (within the sequence) and ids
    (little-endian unsigned 32-bit). Null and empty texts give the end token alone; rows with
    null or repeated ids are packed like any other. An empty table gives no rows.
    """
    tokens = saved(tokenized(docs, tokenizer_path, end_id))
    totals = tokens.groupBy("part").agg(F.sum("size").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # One row per partition of the token table.
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("base") + F.col("place")).alias("at"), "width", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                rows, pieces = [], []
                for doc, at, width, ids in zip(*(part.column(i).to_pylist() for i in range(4))):
                    ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                    bounds = [0, *range(window - at % window, len(ids), window), len(ids)]
                    for lo, hi in zip(bounds[:-1], bounds[1:]):
                        rows.append((doc, lo, hi - lo, len(ids), (at + lo) // window, (at + lo) % window))
                        pieces.append(ids[lo:hi].tobytes())
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], [*names, "ids"])

    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                  "offset long, ids binary")
