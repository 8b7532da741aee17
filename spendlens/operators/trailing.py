"""Trailing-month windows over the months observed in the data.

A band join of each month to rows up to ``months - 1`` earlier is written as a
fixed ``explode`` of month offsets followed by a semi join to the observed month
list, so it stays a hash join instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .joins import calendar_broadcast


def expand_trailing(df: DataFrame, month_col: str, months_present: DataFrame,
                    months: int = config.TRAILING_MONTHS, out_col: str = "month_start",
                    offset_col: str = "_offset") -> DataFrame:
    """Copy each row to every observed month it falls in the trailing window of.

    ``months_present`` holds one column of distinct first-of-month dates. The result
    keeps the input columns plus ``out_col`` (the window's month) and ``offset_col``
    (0 for the window's own month).
    """
    present = calendar_broadcast(months_present.select(F.col(months_present.columns[0]).alias(out_col)))
    expanded = (df.withColumn(offset_col, F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
                  .withColumn(out_col, F.add_months(F.col(month_col), F.col(offset_col))))
    return expanded.join(present, out_col, "left_semi")
