"""Producer price index files: two columns (date, value), '.' for a missing month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .published import VersionedTable


class PriceFileError(ValueError):
    """A price file does not have exactly two columns."""


def scan_price_file(spark: SparkSession, path: str, series_id: str) -> DataFrame:
    """One series file as (series_id, observation_date, value) text rows.

    The file must have exactly two columns; they are taken by position.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if len(df.columns) != 2:
        raise PriceFileError(f"{path}: expected 2 columns, found {len(df.columns)}")
    date_col, value_col = df.columns
    return df.select(F.lit(series_id).alias("series_id"),
                     F.col(date_col).alias("observation_date"), F.col(value_col).alias("value"))


def stack_series(frames: list[DataFrame]) -> DataFrame:
    """Concatenate series frames by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def parse_observations(observations: DataFrame) -> DataFrame:
    """Delivered text as dates and numbers with six decimals; values that are no number ('.') are dropped."""
    return observations.select(
        "series_id", F.to_date("observation_date").alias("observation_date"),
        F.col("value").try_cast("decimal(18,6)").alias("index_value")).filter("index_value IS NOT NULL").distinct()


def price_history(spark: SparkSession, root: str) -> VersionedTable:
    """The stored price history. Past values get revised, so each delivery replaces all of it."""
    return VersionedTable(spark, root, schemas.PRICE_HISTORY_SCHEMA)


def price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every observation of two histories with both values: added, removed, revised or unchanged."""
    old, new = F.col("previous_value"), F.col("index_value")
    change = (F.when(old.isNull(), "added").when(new.isNull(), "removed").when(old == new, "unchanged")
              .otherwise("revised"))
    return before.withColumnRenamed("index_value", "previous_value").join(
        after, ["series_id", "observation_date"], "full").select(
        "series_id", "observation_date", "previous_value", "index_value", change.alias("change"))
