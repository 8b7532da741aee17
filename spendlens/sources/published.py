"""Stored tables that change in one step.

New rows are written to a folder of their own, which no reader knows yet. One small file with log
entries that name the folder then makes them visible. A load that fails before that changes nothing
that readers see. A table has one writer at a time, and any number of readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..session import is_stored


def new_folder(root: str) -> str:
    """Name of a folder under ``root`` that no other write uses."""
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def publish(entries: DataFrame, log_path: str) -> None:
    """Append log entries as one file, so that readers see all of them or none."""
    entries.coalesce(1).write.mode("append").parquet(log_path)


def published(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """All log entries so far; none before the first :func:`publish`."""
    if not is_stored(spark, log_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path)


class VersionedTable:
    """A table that is replaced as a whole; earlier versions stay readable."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        return published(self.spark, f"{self.root}/versions", schemas.VERSION_LOG_SCHEMA).agg(
            F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def replace(self, rows: DataFrame) -> int:
        """Store ``rows`` as the new version and return its number."""
        folder, version = new_folder(f"{self.root}/rows"), self.version() + 1
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(folder)
        publish(self.spark.createDataFrame([(version, folder)], schemas.VERSION_LOG_SCHEMA), f"{self.root}/versions")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of the current version or of an earlier one; no rows before the first."""
        wanted = self.version() if version is None else version
        found = published(self.spark, f"{self.root}/versions", schemas.VERSION_LOG_SCHEMA).filter(F.col("version") == wanted).first()
        if found is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(found.folder)
