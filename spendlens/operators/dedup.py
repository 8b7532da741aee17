"""Latest copy per key among revised and repeated copies of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas

KEY = "contract_transaction_unique_key"


def copy_order(df: DataFrame) -> list[Column]:
    """Newest first: parsed last-modified time (NULL last), then load time, then file name.

    Copies that tie on all three are ordered by the archive columns that downstream
    jobs read, in archive order (greatest first), so exact repeats collapse to one row
    and the choice never depends on partitioning or input order.
    """
    rest = [c for c in schemas.COPY_TIE_BREAK_COLUMNS if c in df.columns]
    return [
        F.col("last_modified_date").try_cast("timestamp").desc_nulls_last(),
        F.col(schemas.LOADED_AT).desc_nulls_last(),
        F.col(schemas.SOURCE_FILE).desc_nulls_last(),
    ] + [F.col(c).desc_nulls_last() for c in rest]


def oldest_copy_first(df: DataFrame) -> list[Column]:
    """The exact reverse of :func:`copy_order`: oldest first, NULL times before all others."""
    rest = [c for c in schemas.COPY_TIE_BREAK_COLUMNS if c in df.columns]
    return [
        F.col("last_modified_date").try_cast("timestamp").asc_nulls_first(),
        F.col(schemas.LOADED_AT).asc_nulls_first(),
        F.col(schemas.SOURCE_FILE).asc_nulls_first(),
    ] + [F.col(c).asc_nulls_first() for c in rest]


def latest_copy(df: DataFrame, key: str = KEY, order: Sequence[Column] | None = None) -> DataFrame:
    """One row per ``key``: the first row by ``order`` (default :func:`copy_order`).

    Planned as a window with a group limit, so each task keeps only its best copy per
    key before the shuffle on the key.
    """
    w = Window.partitionBy(key).orderBy(*(order or copy_order(df)))
    return (df.withColumn("_copy_rank", F.row_number().over(w))
              .filter(F.col("_copy_rank") == 1)
              .drop("_copy_rank"))
