"""Data checks. Each returns the violating rows; no rows is a pass.

``test_result`` turns a check into one (test_name, failures) row so a suite of
checks becomes a small DataFrame computed by the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).count()
              .filter(F.col("count") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationship(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-NULL key is missing from the dimension."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return fact.filter(F.col(key).isNotNull()).join(keys, key, "left_anti")


def test_result(name: str, failing: DataFrame) -> DataFrame:
    """One row: the test name and its number of failing rows."""
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("test_name"), "failures")


def test_suite(spark: SparkSession, results: Iterable[DataFrame]) -> DataFrame:
    """Union of :func:`test_result` rows."""
    out = None
    for r in results:
        out = r if out is None else out.unionByName(r)
    if out is None:
        return spark.createDataFrame([], "test_name string, failures bigint")
    return out


def count_tests(df: DataFrame, tests: dict[str, "F.Column"]) -> DataFrame:
    """Evaluate several row-level tests in one scan.

    ``tests`` maps a test name to a boolean column that is true on a failing row;
    the result has one (test_name, failures) row per test.
    """
    counts = df.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in tests.items()])
    return counts.unpivot([], list(tests), "test_name", "failures")
