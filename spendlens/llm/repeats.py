"""Find the keys that occur more than once among very many, mostly unique, hash keys.

Keys travel as packed arrays, one per partition of the key space, instead of as rows. Within a
block of texts each key is sent once, however often the block has it, so that a key that a
large share of all documents has does not gather them in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

AGAIN = np.uint64(1 << 63)  # set in a packed key that its block has more than once
_PACKED = pa.schema([("part", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("keys", pa.binary()),
                     ("places", pa.binary())])
Entries = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _packed(part: int, ids: np.ndarray, rows: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple:
    """Entries in order of their row, with each row's id once."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(np.append(first, len(rows))).astype(np.uint32)
    return part, ids[rows[first]].tobytes(), sizes.tobytes(), keys.tobytes(), places.tobytes()


def repeated_keys(df: DataFrame, entries: Callable[[pa.RecordBatch], Iterator[Entries]], parts: int) -> DataFrame:
    """Entries (key, id, place) whose key occurs in more than one entry.

    ``entries`` turns a batch of ``df`` into arrays: an id per text (int64); then, in order of the texts,
    the text (int64) of each entry, its key (uint64 below 2**63) and its place (uint32, or an empty array
    where places don't matter; they are then 0). ``parts`` is the number of partitions of the key space,
    each of which one task reads whole.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks = TaskContext.get().partitionId(), 0
        for batch in batches:
            for ids, rows, keys, places in entries(batch):
                order = np.argsort(keys, kind="stable")
                new = np.ones(len(keys), bool)
                new[1:] = keys[order[1:]] != keys[order[:-1]]
                first = np.zeros(len(keys), bool)
                first[order[new]] = True
                many = np.diff(np.append(np.flatnonzero(new), len(keys))) > 1
                marked = keys.copy()
                marked[order[new][many]] |= AGAIN
                packed = []
                part = np.where(first, keys % np.uint64(parts), np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 2))
                for p in range(parts + 1):
                    if cuts[p] < cuts[p + 1]:
                        own = order[cuts[p]:cuts[p + 1]]
                        # Entries after the first are known to repeat: a group of their own, which passes through.
                        packed.append(_packed(p if p < parts else -1 - (task << 32 | blocks), ids, rows[own],
                                              marked[own], places[own] if len(places) else places))
                blocks += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*packed), _PACKED)] if packed else
                    [pa.array([], f.type) for f in _PACKED], schema=_PACKED)

    def repeats(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        ids, keys = np.repeat(column("ids", "<i8"), column("sizes", "<u4")), column("keys", "<u8")
        places = column("places", "<u4") if len(keys) and any(table.column("places").to_pylist()) else np.zeros(
            len(keys), np.uint32)
        plain = keys & ~AGAIN
        if table.column("part")[0].as_py() >= 0:
            order = np.argsort(plain, kind="stable")
            same = plain[order[1:]] == plain[order[:-1]]
            many = keys[order] >= AGAIN
            many[1:] |= same
            many[:-1] |= same
            order = order[many]
            plain, ids, places = plain[order], ids[order], places[order]
        return pa.table({"key": plain.view(np.int64), "id": ids, "place": places.astype(np.int64)})

    return df.mapInArrow(pack, "part long, ids binary, sizes binary, keys binary, places binary").groupBy(
        "part").applyInArrow(repeats, "key long, id long, place long")
