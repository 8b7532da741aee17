"""Near-duplicate documents: an exact Jaccard join of word n-gram sets by vertical partitioning.

All n-grams have one global order, rare ones first. Two sets that are similar enough must share
some of their first n-grams in that order, so only those propose pairs. The order is then cut into
fragments; each fragment counts the n-grams that a pair has in common there, and the sum over the
fragments decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .links import linked_groups, saved
from .repeats import Entries, repeated_keys
from .words import blocks, chunks_of, mix, shingle_sets, sort_each

SKETCH_BITS = (16, 26)  # least and most buckets of the n-gram counts, as powers of two
FRAGMENTS = 4
SPARE = 16  # one in so many n-grams is sent beyond what finds all pairs; unrelated sets then stand out
PART_KEYS = 2_000_000  # keys that one task looks through for repeats
FILTER_BITS = 26


def _set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set: equal sets have equal names. Empty sets get 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    sizes = np.diff(bounds)
    names = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
    return np.where(sizes > 0, names, np.uint64(0)).view(np.int64)


def _describe(docs: DataFrame, n: int, bits: int) -> DataFrame:
    """Per document its set's name and size; and in rows of their own, n-gram counts by hash bucket.

    A partition counts up to 255 for each of the 2**bits buckets.
    """
    pieces, size = 16, 1 << bits

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "set_id", "n", "piece", "counts"]
        sketch = np.zeros(size, np.uint8)
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block, n)
                bucket, times = np.unique(shingles >> np.uint64(64 - bits), return_counts=True)
                bucket = bucket.astype(np.int64)
                sketch[bucket] = np.minimum(sketch[bucket] + times, 255)
                rows = len(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, rows), pa.array(_set_ids(shingles, bounds)),
                     pa.array(np.diff(bounds)), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(pieces, pa.int64()), pa.nulls(pieces, pa.int64()), pa.nulls(pieces, pa.int64()),
             pa.array(range(pieces), pa.int32()), pa.array([x.tobytes() for x in np.split(sketch, pieces)])], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, set_id long, n long, piece int, counts binary")


def _rarity(described: DataFrame) -> np.ndarray:
    """Class of each hash bucket: 0 for buckets of ordinary load, one more for each doubling."""
    def add(table: pa.Table) -> pa.Table:
        total = 0
        for counts in table.column("counts").to_pylist():
            total = total + np.frombuffer(counts, np.uint8).astype(np.int64)
        rarity = np.log2(np.maximum(total / max(total.mean(), 1), 1)).astype(np.uint8)
        return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([rarity.tobytes()], pa.binary())})

    rows = sorted(described.filter("piece IS NOT NULL").select("piece", "counts").groupBy("piece").applyInArrow(
        add, "piece int, counts binary").collect())
    return np.concatenate([np.frombuffer(r.counts, np.uint8) for r in rows] or [np.zeros(1, np.uint8)])


def ordered_shingles(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Places of shingles in the global order: by rarity class, then by hash."""
    bits = len(rarity).bit_length() - 1
    group = rarity[(shingles >> np.uint64(64 - max(bits, 1))).astype(np.int64) if bits else 0].astype(np.uint64)
    return (group << np.uint64(58)) | (mix(shingles) >> np.uint64(6))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose ``n``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space with A-Z in lower case. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links, its own if none).
    A text of fewer than ``n`` words is one shingle; null, empty and blank texts have none and link
    with nothing. Repeated rows each return one row.
    """
    bits = min(max((16 * docs.count()).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])
    described = saved(_describe(docs, n, bits))
    sets = described.filter("piece IS NULL").select("doc_id", "set_id", "n")
    rarity = _rarity(described)
    total = sets.agg(F.sum("n")).first()[0] or 0
    share = 100 - percent

    def first_shingles(batch: pa.RecordBatch) -> Iterator[Entries]:
        for block in blocks(batch.column("text"), 8 << 20):
            shingles, bounds = shingle_sets(block, n)
            sizes, ids = np.diff(bounds), _set_ids(shingles, bounds)
            places = ordered_shingles(shingles, rarity)
            sort_each(places, bounds)
            new = np.zeros(len(sizes), bool)
            new[np.unique(ids, return_index=True)[1]] = True  # equal sets need one entry
            taken = np.where(new, np.minimum(sizes, sizes * share // 100 + 1 + sizes // SPARE), 0)
            use = np.arange(len(places)) - np.repeat(bounds[:-1], sizes) < np.repeat(taken, sizes)
            yield ids, np.repeat(np.arange(len(ids)), taken), places[use], np.zeros(0, np.uint32)

    members = saved(repeated_keys(docs.select("text"), first_shingles, 1 + total * share // 100 // PART_KEYS).select(
        "key", "id").distinct())
    # The smaller of two similar sets has at least this many of its first shingles in common with the other.
    needed = F.greatest(F.lit(1), F.floor(F.floor(F.col("n") * percent / 100) / SPARE))
    wanted = saved(members.groupBy("id").count().join(sets.select(F.col("set_id").alias("id"), "n").distinct(), "id").filter(
        F.col("count") >= needed).select("id", "n"))
    fragments = saved(_fragments(docs, n, _bitmap(wanted)))

    def similar(pairs: DataFrame) -> DataFrame:
        likely = pairs.join(wanted.toDF("a", "n_a"), "a").join(wanted.toDF("b", "n_b"), "b").filter(
            (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (F.col("shared").isNull() | (F.col("shared") >= F.floor(F.least("n_a", "n_b") / SPARE))))
        return _similar(likely, fragments, percent)

    groups = linked_groups(members, similar)

    labelled = sets.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "set_id")))
    smallest = labelled.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _bitmap(ids: DataFrame) -> np.ndarray:
    """Which of 2**FILTER_BITS places the ids fall on: a filter of fixed size that lets some others pass."""
    place = F.shiftrightunsigned("id", 64 - FILTER_BITS) + 1  # the bitmap functions count from 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        found[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def _fragments(docs: DataFrame, n: int, wanted: np.ndarray) -> DataFrame:
    """Shingle sets whose id passes the filter, cut into FRAGMENTS ranges of hashes: (id, fragment, shingles).

    32 bits of each hash tell the shingles of a fragment apart.
    """
    bits = (FRAGMENTS - 1).bit_length()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, bounds = shingle_sets(block, n)
                ids, sizes = _set_ids(shingles, bounds), np.diff(bounds)
                place = ids.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                byte, bit = (place >> np.uint64(3)).astype(np.int64), (place & np.uint64(7)).astype(np.uint8)
                use = (sizes > 0) & (wanted[byte] >> bit & 1 > 0)
                ids, places = ids[use], mix(shingles[np.repeat(use, sizes)])
                sizes = sizes[use]
                sort_each(places, np.concatenate([[0], np.cumsum(sizes)]))
                piece = np.repeat(np.arange(len(sizes)), sizes) * FRAGMENTS + (places >> np.uint64(64 - bits)).astype(int)
                cuts = np.concatenate([[0], np.cumsum(np.bincount(piece, minlength=len(sizes) * FRAGMENTS))])
                values = (places >> np.uint64(32 - bits)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, FRAGMENTS)),
                     pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sizes))),
                     chunks_of(values, cuts).cast(pa.binary())], ["id", "fragment", "shingles"])

    return docs.select("text").mapInArrow(cut, "id long, fragment int, shingles binary").dropDuplicates(
        ["id", "fragment"])


@F.arrow_udf(LongType())
def _common(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of values that two sets of 32-bit values share."""
    def count(x: bytes, y: bytes) -> int:
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)]))
        return int((both[1:] == both[:-1]).sum())

    return pa.array([count(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int64())


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets of n_a and n_b whose common n-grams, summed over the fragments, suffice."""
    left = fragments.select(F.col("id").alias("a"), "fragment", F.col("shingles").alias("x"))
    right = fragments.select(F.col("id").alias("b"), "fragment", F.col("shingles").alias("y"))
    pairs = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    sums = pairs.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", _common("x", "y").alias("n")).groupBy("a", "b", "n_a", "n_b").agg(F.sum("n").alias("n"))
    return sums.filter(F.col("n") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("n")) * percent).select("a", "b")
