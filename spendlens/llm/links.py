"""Connected components, and groups of linked rows found through shared keys."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

PIVOT_ROUNDS = 3
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting = threading.Lock()


def saved(df: DataFrame) -> DataFrame:
    """The same rows, kept in the session's shared checkpoint folder; survives lost executors.

    Once they are written, Spark removes the files of the shuffles that made them, which would else stay until the
    driver happens to collect its garbage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    with _setting:  # it counts for DataFrames made meanwhile
        before = spark.conf.get(SHUFFLE_CLEANUP, "false")
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            once = df.select("*")
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return once.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (a, b): the smallest node reachable from it.

    Alternates large-star and small-star steps, which take a number of rounds that grows with
    the logarithm of a component's diameter. A node's minimum is aggregated before it is
    joined back, so a node with very many links does not gather them in one task.
    Returns (id, component); self links give single nodes; an empty table gives no rows.
    """
    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone = stars.filter("a = b").select("a")
    stars = stars.filter("a > b")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))).filter("a > b").distinct()
        stars = saved(small)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    ends = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component"))
    return ends.unionByName(roots).unionByName(
        alone.select(F.col("a").alias("id"), F.col("a").alias("component"))).groupBy("id").agg(
        F.min("component").alias("component"))


def linked_groups(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                  alike: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Components of rows that ``verify`` links, among the rows that share a key.

    ``members`` has distinct (key, id) rows, and is read several times; two ids with a common key are a
    candidate pair. ``verify`` takes pairs (a, b, shared), with the number of keys they share (null if not
    all were counted), and returns the (a, b) that are linked. Within a group of copies most pairs need no check: in PIVOT_ROUNDS rounds
    each id is checked against one other member of the key group it shares most keys with, which joins up
    true groups with one check per row and round. Only pairs that still lie in different components are
    then checked one by one, with all their keys, so every link between components is found. Returns
    (id, component) for ids with at least one link.

    If ``members`` has further columns, ``alike`` can tell from those of two rows with a common key whether they
    count as a candidate pair. It takes what stands before the columns' names for the one and for the other row.
    """
    more = [c for c in members.columns if c not in ("key", "id")] if alike else []
    some_keys = saved(members.filter(F.pmod(F.xxhash64("key"), F.lit(8)) == 0))  # enough to find group fellows
    known = members.sparkSession.createDataFrame([], "id long, component long")
    links = members.sparkSession.createDataFrame([], "a long, b long")
    for number in range(PIVOT_ROUNDS):
        labelled = some_keys.join(known, "id", "left").select("key", "id", F.coalesce("component", "id").alias("c"), *more)
        pivots = labelled.groupBy("key").agg(
            F.min_by(F.struct("id", "c", *more), F.xxhash64("id", F.lit(number))).alias("pivot"), F.min("c").alias("lo"),
            F.max("c").alias("hi")).filter("lo < hi").select("key", "pivot")
        tries = labelled.join(pivots, "key").filter("c != pivot.c")
        tries = (tries.filter(alike("", "pivot.")) if alike else tries).groupBy("id", F.col("pivot.id").alias("a")).count()
        tries = tries.groupBy("id").agg(F.max_by(F.struct("a", "count"), F.struct("count", "a")).alias("best"))
        found = verify(tries.select(F.least("best.a", "id").alias("a"), F.greatest("best.a", "id").alias("b"),
                                    F.lit(None).cast("long").alias("shared")).distinct())
        links = saved(links.unionByName(found))
        known = saved(components(links))

    labelled = members.join(known, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"), *more)
    open_keys = labelled.groupBy("key").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("key")
    rest = saved(labelled.join(open_keys, "key"))
    left = rest.select("key", F.col("id").alias("a"), F.col("component").alias("ca"), *(F.col(c).alias(f"a_{c}") for c in more))
    right = rest.select("key", F.col("id").alias("b"), F.col("component").alias("cb"), *(F.col(c).alias(f"b_{c}") for c in more))
    pairs = left.join(right, "key").filter("a < b AND ca != cb")
    pairs = (pairs.filter(alike("a_", "b_")) if alike else pairs).groupBy("a", "b").agg(F.count("*").alias("shared"))
    return components(links.unionByName(verify(pairs)))
