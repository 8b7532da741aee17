"""Lookup tables delivered as headered CSV: ownership rules, group names, price maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from .raw_store import require_columns

LOOKUP_SCHEMAS = {
    "ownership_rules": schemas.OWNERSHIP_SCHEMA,
    "category_names": schemas.CATEGORY_NAMES_SCHEMA,
    "price_series": schemas.PRICE_SERIES_SCHEMA,
    "price_series_map": schemas.PRICE_MAP_SCHEMA,
}


def load_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV lookup: columns are matched by header name (in any order),
    read as text and cast to ``schema``; quoted fields may hold commas. No type is
    inferred, and a missing column fails the read."""
    text = (spark.read.option("header", True).option("inferSchema", False).option("quote", '"')
            .option("escape", '"').option("multiLine", True).csv(path))
    require_columns(text.columns, path, schema.fieldNames())
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
