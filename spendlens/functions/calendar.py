"""Calendar helpers; the fiscal year starts on 1 October."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def fiscal_year(d: Column) -> Column:
    return F.year(F.add_months(d, 3))


def fiscal_quarter(d: Column) -> Column:
    return F.quarter(F.add_months(d, 3))
