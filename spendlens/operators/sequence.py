"""Number rows within a key in order, without putting a whole key in one task.

A range-partitioned sort spreads even a very large key over several tasks. Each
(key, task) chunk is counted, the chunks of a key are ordered by task (a small table
of keys x tasks), and a row's number is its chunk's offset plus its position inside
the chunk. The sorted rows are checkpointed so the ids used by both steps agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def number_within_key(df: DataFrame, key: str, order: Sequence[Column], out_col: str = "row_number",
                      count_col: str | None = None, hot_rows: int | None = None) -> DataFrame:
    """``df`` plus ``out_col`` (1-based position within ``key`` under ``order``) and,
    optionally, ``count_col`` (rows of the key).

    With ``hot_rows`` set, keys up to that many rows are numbered by an ordinary window
    and only larger keys take the distributed sort.
    """
    if hot_rows is not None:
        sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        hot = [r[0] for r in sizes.filter(F.col("_rows") > hot_rows).select(key).collect()]
        is_hot = F.col(key).isin(*hot) if hot else F.lit(False)
        w = Window.partitionBy(key).orderBy(*order)
        normal = df.filter(~is_hot | F.col(key).isNull()).withColumn(out_col, F.row_number().over(w).cast("int"))
        if count_col:
            normal = normal.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(key)))
        if not hot:
            return normal
        return normal.unionByName(number_within_key(df.filter(is_hot), key, order, out_col, count_col))
    shared_dir(df.sparkSession)
    ranged = (df.orderBy(F.col(key).asc_nulls_last(), *order)
                .withColumn("_task", F.spark_partition_id())
                .withColumn("_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    chunks = ranged.groupBy(key, "_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(F.col(key).alias("_chunk_key"), F.col("_task").alias("_chunk_task"), "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    same = F.col(key).eqNullSafe(F.col("_chunk_key")) & (F.col("_task") == F.col("_chunk_task"))
    numbered = ranged.join(chunks, same).drop("_chunk_key", "_chunk_task").withColumn(
        out_col, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int"))
    if count_col:
        numbered = numbered.withColumn(count_col, F.col("_total"))
    return numbered.drop("_task", "_id", "_first", "_offset", "_total")


def previous_within_key(df: DataFrame, key: str, order: Sequence[Column], value_col: str, out_col: str,
                        hot_rows: int = 1_000_000) -> DataFrame:
    """``df`` plus ``out_col``: ``value_col`` of the previous row of the same key under
    ``order`` (NULL on a key's first row).

    Keys with at most ``hot_rows`` rows use an ordinary window. Larger keys, found by a
    partial-aggregated count, are numbered by :func:`number_within_key` and joined to
    their predecessor on (key, number), so no key's rows are ever ordered in one task.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = [r[0] for r in sizes.filter(F.col("_rows") > hot_rows).select(key).collect()]
    w = Window.partitionBy(key).orderBy(*order)
    if not hot:
        return df.withColumn(out_col, F.lag(value_col).over(w))
    is_hot = F.col(key).isin(*hot)
    normal = df.filter(~is_hot | F.col(key).isNull()).withColumn(out_col, F.lag(value_col).over(w))
    numbered = number_within_key(df.filter(is_hot), key, order, "_seq")
    prior = numbered.select(F.col(key).alias("_p_key"), (F.col("_seq") + 1).alias("_p_seq"),
                            F.col(value_col).alias(out_col))
    joined = numbered.join(prior, (F.col(key) == F.col("_p_key")) & (F.col("_seq") == F.col("_p_seq")), "left")
    return normal.unionByName(joined.drop("_seq", "_p_key", "_p_seq"))


def running_within_key(df: DataFrame, key: str, order: Sequence[Column], counts: dict[str, Column],
                       number_col: str, first_col: str, first_of: str, hot_rows: int = 1_000_000) -> DataFrame:
    """``df`` plus, per row under ``order`` within ``key``: its position ``number_col``,
    ``first_col`` (the key's first ``first_of`` value), and for each name in ``counts``
    how many earlier rows of the key satisfy that condition.

    Ordinary keys use windows. Keys above ``hot_rows`` rows are range-sorted over many
    tasks; per (key, task) chunk totals give each chunk's offsets, and windows run only
    inside a chunk, which is at most one task's share of the key.
    """
    names = list(counts)
    flags = {n: F.coalesce(c, F.lit(False)).cast("long") for n, c in counts.items()}
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = [r[0] for r in sizes.filter(F.col("_rows") > hot_rows).select(key).collect()]
    w = Window.partitionBy(key).orderBy(*order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)

    def usual(part: DataFrame) -> DataFrame:
        out = part.withColumn(number_col, F.row_number().over(w)).withColumn(first_col, F.first(first_of).over(w))
        for n in names:
            out = out.withColumn(n, F.coalesce(F.sum(flags[n]).over(earlier), F.lit(0)))
        return out

    if not hot:
        return usual(df)
    is_hot = F.col(key).isin(*hot)
    normal = usual(df.filter(~is_hot | F.col(key).isNull()))
    shared_dir(df.sparkSession)
    ranged = (df.filter(is_hot).orderBy(F.col(key).asc_nulls_last(), *order)
                .withColumn("_task", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
                .select("*", *[flags[n].alias(f"_f_{n}") for n in names])
                .checkpoint(eager=True))
    chunks = ranged.groupBy(key, "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"),
        F.min_by(F.col(first_of), F.col("_id")).alias("_chunk_first"),
        *[F.sum(f"_f_{n}").alias(f"_s_{n}") for n in names])
    by_task = Window.partitionBy(key).orderBy("_task")
    before = by_task.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        F.col(key).alias("_c_key"), F.col("_task").alias("_c_task"), "_first_id",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.first("_chunk_first").over(by_task.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias(first_col),
        *[F.coalesce(F.sum(f"_s_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names])
    inside = Window.partitionBy(key, "_task").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    joined = ranged.join(F.broadcast(chunks), (F.col(key) == F.col("_c_key")) & (F.col("_task") == F.col("_c_task")))
    out = joined.withColumn(number_col, (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("int"))
    for n in names:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.coalesce(F.sum(f"_f_{n}").over(inside), F.lit(0)))
    helper = ["_task", "_id", "_c_key", "_c_task", "_first_id", "_offset"] + \
        [f"_f_{n}" for n in names] + [f"_o_{n}" for n in names]
    return normal.unionByName(out.drop(*helper))
