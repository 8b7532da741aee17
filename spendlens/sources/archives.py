"""Scan zipped CSV archives into raw text rows on the executors.

Zip members cannot be split, so each archive is one unit of work: the driver only
lists archive paths; a task opens its archives, checks each CSV member's header by
name and streams the member in bounded chunks. Empty fields become NULL, every other
value (including 'NA') stays text.
"""

from __future__ import annotations

import glob
import os
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from .raw_store import require_columns

CHUNK_ROWS = 100_000


def archive_paths(paths: Sequence[str]) -> list[str]:
    """Expand folders to their ``*.zip`` files; keep file paths as given."""
    out: list[str] = []
    for p in paths:
        if os.path.isdir(p):
            out.extend(sorted(glob.glob(os.path.join(p, "*.zip"))))
        else:
            out.append(p)
    return out


def _read_member(archive: zipfile.ZipFile, member: str, source: str, columns: Sequence[str],
                 loaded_at: datetime) -> Iterator[pd.DataFrame]:
    with archive.open(member) as fh:
        reader = pd.read_csv(fh, dtype=str, keep_default_na=False, na_values=[],
                             chunksize=CHUNK_ROWS, encoding="utf-8")
        first = True
        for chunk in reader:
            if first:
                require_columns(chunk.columns, f"{source}:{member}", columns)
                first = False
            out = chunk[list(columns)].where(chunk[list(columns)] != "", None)
            out[schemas.SOURCE_FILE] = source
            out[schemas.LOADED_AT] = pd.Timestamp(loaded_at)
            yield out


def _scan_partition(batches: Iterator[pd.DataFrame], columns: Sequence[str],
                    loaded_at: datetime) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            source = os.path.basename(path)
            with zipfile.ZipFile(path) as archive:
                for member in archive.namelist():
                    if member.lower().endswith(".csv"):
                        yield from _read_member(archive, member, source, columns, loaded_at)


def scan_archives(spark: SparkSession, paths: Sequence[str],
                  columns: Sequence[str] = schemas.ARCHIVE_COLUMNS,
                  loaded_at: datetime | None = None) -> DataFrame:
    """Every ``.csv`` member (any case) of each archive as text, keeping ``columns``
    plus ``_source_file`` (the archive's name) and ``_loaded_at``.

    A member whose header lacks a column fails the scan, naming the file and columns.
    """
    files = archive_paths(paths)
    stamp = loaded_at or datetime.now(timezone.utc)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns] + [
        T.StructField(schemas.SOURCE_FILE, T.StringType(), True),
        T.StructField(schemas.LOADED_AT, T.TimestampType(), True)])
    listing = spark.createDataFrame([(f,) for f in files], "path string")
    listing = listing.repartition(max(1, len(files)))
    cols = tuple(columns)
    return listing.mapInPandas(lambda it: _scan_partition(it, cols, stamp), schema)
