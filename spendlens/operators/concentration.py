"""Market concentration of trailing supplier spend: HHI, top shares, supplier count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def concentration(per_supplier: DataFrame, group_cols: Sequence[str], supplier_col: str,
                  amount_col: str, extra_aggs: Sequence[Column] = (), top_k: int = 4,
                  prefix: str = "") -> DataFrame:
    """Concentration per group from one row per (group, supplier) with trailing dollars.

    Output per group: ``t12m_obligation`` (signed sum), ``t12m_supplier_count``
    (suppliers above 0), ``hhi`` (10000 x sum of squared shares, half up),
    ``top4_share`` and ``top_supplier_share``. Shares use dollars clipped at 0 after
    the trailing sum; with no positive supplier the three are NULL. Sums are exact
    decimals and the ratio is taken once, so results do not depend on row order.
    """
    clipped = per_supplier.withColumn("_p", F.greatest(F.col(amount_col), F.lit(0)).cast("decimal(28,2)"))
    agg = clipped.groupBy(*group_cols).agg(
        F.sum(amount_col).cast("decimal(38,2)").alias(f"{prefix}t12m_obligation"),
        F.count_if(F.col(amount_col) > 0).cast("bigint").alias(f"{prefix}t12m_supplier_count"),
        F.sum("_p").alias("_sum_p"),
        F.sum(F.col("_p") * F.col("_p")).alias("_sum_p2"),
        F.max("_p").alias("_max_p"),
        *extra_aggs,
    )
    # The rank limit applies before the shuffle, so no task sorts all suppliers of a group.
    by_dollars = Window.partitionBy(*group_cols).orderBy(F.col("_p").desc(), F.col(supplier_col).asc_nulls_last())
    top = clipped.select(*group_cols, supplier_col, "_p").withColumn("_rank", F.row_number().over(by_dollars)).filter(
        F.col("_rank") <= top_k).groupBy(*[F.col(c).alias(f"_top_{c}") for c in group_cols]).agg(F.sum("_p").alias("_top_p"))
    same_group = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_top_{c}")) for c in group_cols])
    agg = agg.join(top, same_group, "left").drop(*[f"_top_{c}" for c in group_cols])
    positive = F.col("_sum_p") > 0
    hhi = F.round(F.lit(10000) * F.col("_sum_p2") / (F.col("_sum_p") * F.col("_sum_p")), 0)
    return (agg.withColumn(f"{prefix}hhi", F.when(positive, hhi).cast("int"))
               .withColumn(f"{prefix}top4_share", F.when(positive, F.col("_top_p").cast("double") / F.col("_sum_p").cast("double")))
               .withColumn(f"{prefix}top_supplier_share", F.when(positive, F.col("_max_p").cast("double") / F.col("_sum_p").cast("double")))
               .drop("_sum_p", "_sum_p2", "_max_p", "_top_p"))
