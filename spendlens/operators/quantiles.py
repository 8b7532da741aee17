"""Exact order statistics per group without sorting a whole group in one task.

Each group's values are first cut into about ``buckets`` ranges by approximate
quantiles (a mergeable sketch per group). Counting rows per (group, range) is a partial
aggregation; running counts over the ranges of a group locate the range holding the
k-th value and its rank inside that range. Only that range's rows, about n / buckets
of a group, are then sorted. The answer is exact whatever the sketch's error: the
cut points only decide how the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .joins import bounded_broadcast


def _range_of(value: Column, cuts: Column) -> Column:
    """Index of the range a value falls in: the number of cut points below it."""
    return F.size(F.filter(cuts, lambda c: c < value))


def kth_values(values: DataFrame, group_col: str, value_col: str, ranks: DataFrame,
               buckets: int = 256) -> DataFrame:
    """The k-th smallest value (1-based) per group for each requested rank.

    ``ranks`` has columns ``group_col`` and ``k``; the result adds ``kth_value``.
    """
    cuts = values.groupBy(group_col).agg(
        F.percentile_approx(F.col(value_col), [i / buckets for i in range(1, buckets)], buckets * 10)
        .alias("_cuts"))
    shared_dir(values.sparkSession)
    cuts = bounded_broadcast(cuts.checkpoint(eager=True))
    ranged = values.join(cuts, group_col).withColumn("_range", _range_of(F.col(value_col), F.col("_cuts")))
    counts = ranged.groupBy(group_col, "_range").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    spans = counts.select(group_col, "_range", (F.sum("_n").over(running) - F.col("_n")).alias("_before"),
                          F.sum("_n").over(running).alias("_through"))
    wanted = ranks.join(spans, group_col).filter((F.col("k") > F.col("_before")) & (F.col("k") <= F.col("_through")))
    wanted = wanted.select(group_col, "_range", "k", (F.col("k") - F.col("_before")).alias("_inner"))
    rows = ranged.join(wanted.select(group_col, "_range").distinct(), [group_col, "_range"], "left_semi")
    inner = Window.partitionBy(group_col, "_range").orderBy(value_col)
    numbered = rows.select(group_col, "_range", value_col, F.row_number().over(inner).alias("_inner"))
    return wanted.join(numbered, [group_col, "_range", "_inner"]).select(
        group_col, "k", F.col(value_col).alias("kth_value"))


def exact_medians(values: DataFrame, group_col: str, value_col: str, buckets: int = 256) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    sizes = values.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    ranks = sizes.select(group_col, F.floor((F.col("_n") + 1) / 2).alias("k")).unionByName(
        sizes.select(group_col, (F.floor(F.col("_n") / 2) + 1).alias("k")))
    kth = kth_values(values, group_col, value_col, ranks.distinct(), buckets)
    return kth.groupBy(group_col).agg(((F.min("kth_value") + F.max("kth_value")) / 2).alias("median"))
