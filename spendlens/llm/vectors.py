"""Near-duplicate vectors by lattice hashing.

Random projections take each unit vector to eight dimensions, where it falls into a cell of the
E8 lattice. Vectors that share a cell, or a neighbouring cell, in any of several tables are
compared by cosine. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .links import components, saved
from .words import mix

TABLES = 12
SCALE = 0.875  # vectors 0.2 apart are then about half a cell apart in a table, for any number of dimensions


def nearest_cells(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: integers or halves, with an even sum."""
    def even_integers(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off, odd = x - near, np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even_integers(x), even_integers(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cell_keys(vectors: np.ndarray) -> np.ndarray:
    """Two keys per table for each unit vector: its own cell and the one across its nearest wall."""
    random = np.random.default_rng(vectors.shape[1])
    codes = random.integers(1, 2**62, 9, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = []
    for table in range(TABLES):
        axes = np.linalg.qr(random.normal(size=(max(8, vectors.shape[1]), 8)))[0][:vectors.shape[1]]
        x = vectors @ axes * SCALE * vectors.shape[1] ** 0.5 + random.uniform(0, 1, 8)
        own = nearest_cells(x)
        away = x - own
        beyond = own + away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
        for cell in (own, nearest_cells(beyond)):
            places = (cell * 2).astype(np.int64).view(np.uint64)
            keys.append(mix((places * codes[:8]).sum(1, dtype=np.uint64) + codes[8] * np.uint64(table + 1)))
    return np.column_stack(keys).view(np.int64)


@F.arrow_udf(DoubleType())
def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """Cosine of two float vectors in double precision."""
    def rows(x: pa.Array) -> np.ndarray:
        return x.flatten().to_numpy(zero_copy_only=False).astype(np.float64)

    starts = np.concatenate([[0], np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False))])[:-1].astype(np.int64)
    x, y = rows(a), rows(b)
    dot, xx, yy = (np.add.reduceat(v, starts) if len(v) else v for v in (x * y, x * x, y * y))
    return pa.array(dot / np.sqrt(xx) / np.sqrt(yy))


def _cells(distinct: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                found = cell_keys(x / np.linalg.norm(x, axis=1, keepdims=True))
                ids = rows.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, found.shape[1])), pa.array(found.ravel())],
                                                 ["id", "cell"])

    return distinct.select("id", "embedding").mapInArrow(keys, "id long, cell long").distinct()


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``min_cosine``.

    Returns one row per input row: vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable, its own if none) and kept (whether that is its own). Rows with a
    null label, or a vector that is null, empty, zero or has null or non-finite parts, link with
    nothing. Rows with equal ids count as rows of their own.
    """
    part = F.col("embedding")
    usable = F.coalesce(F.col("label").isNotNull() & F.forall(part, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))) & F.exists(part, lambda x: x != 0), F.lit(False))
    rows = saved(vectors.select("vec_id", "embedding", "label", F.when(
        usable, F.xxhash64("label", "embedding")).alias("id")))
    distinct = saved(rows.filter("id IS NOT NULL").groupBy("id").agg(
        F.count("*").alias("rows"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))
    cells = saved(_cells(distinct).join(distinct.select("id", "label"), "id"))
    pairs = cells.withColumnRenamed("id", "a").join(cells.withColumnRenamed("id", "b"), ["cell", "label"]).filter(
        "a < b").select("a", "b").distinct()
    left = distinct.select(F.col("id").alias("a"), F.col("rows").alias("rows_a"), F.col("embedding").alias("x"))
    right = distinct.select(F.col("id").alias("b"), F.col("rows").alias("rows_b"), F.col("embedding").alias("y"))
    links = saved(pairs.join(left, "a").join(right, "b").filter(F.size("x") == F.size("y")).filter(
        _cosine("x", "y") >= min_cosine).select("a", "b", "rows_a", "rows_b"))

    others = links.select(F.col("a").alias("id"), F.col("rows_b").alias("n")).unionByName(
        links.select(F.col("b").alias("id"), F.col("rows_a").alias("n"))).groupBy("id").agg(F.sum("n").alias("n"))
    groups = distinct.join(components(links.select("a", "b")), "id", "left").join(others, "id", "left").select(
        "id", "vec_id", F.coalesce("component", "id").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("rows") - 1).alias("n_links"))
    smallest = groups.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    groups = groups.join(smallest, "component").select("id", "n_links", "component_id")
    return rows.join(groups, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
