"""Readers for the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas

INPUT_TABLES = (
    "contract_actions", "ownership_rules", "category_names",
    "price_series", "price_series_map", "price_observations",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_contract_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw contract actions as text, selected by name in archive order."""
    df = read_table(spark, data_dir, "contract_actions")
    return df.select(*[F.col(c) for c in schemas.RAW_COLUMNS])


def read_ownership_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "ownership_rules")
    return df.select(
        F.col("reported_parent_name").cast("string"),
        F.col("valid_from").cast("date"),
        F.col("valid_to").cast("date"),
        F.col("supplier_name").cast("string"),
        F.col("reason").cast("string"),
    )


def read_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_names").select("psc_group", "category_name")


def read_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_series").select("series_id", "series_name")


def read_price_series_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_series_map").select("psc_group", "series_id", "basis")


def read_price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_observations").select(
        F.col("series_id").cast("string"),
        F.col("observation_date").cast("string"),
        F.col("value").cast("string"),
    )


@dataclass
class SourceTables:
    """The six input tables of one data folder."""

    actions: DataFrame
    ownership: DataFrame
    category_names: DataFrame
    price_series: DataFrame
    price_map: DataFrame
    price_observations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SourceTables":
        return cls(
            actions=read_contract_actions(spark, data_dir),
            ownership=read_ownership_rules(spark, data_dir),
            category_names=read_category_names(spark, data_dir),
            price_series=read_price_series(spark, data_dir),
            price_map=read_price_series_map(spark, data_dir),
            price_observations=read_price_observations(spark, data_dir),
        )
