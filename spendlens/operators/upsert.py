"""Keyed merge of record copies into a stored table that keeps the best copy per key.

A merge appends the best incoming copies in a folder of their own and then publishes it, so its cost
depends on the batch, not on the table, and a stop at any point loses nothing. Readers take the best
copy per key over all published folders. As "best" is a maximum under a total order, a repeated merge
changes nothing and the order of merges doesn't matter. After COMPACT_AFTER merges the table is
written anew as one folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..sources.published import new_folder, publish, published
from .dedup import latest_copy

COMPACT_AFTER = 64


class KeyedTable:
    """A table of one best row per key under ``path``. It has one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str,
                 order: Callable[[DataFrame], Sequence[Column]]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/merges"
        self.schema = schema
        self.key = key
        self.order = order

    def log(self) -> DataFrame:
        """One row per merge and source: the merge's number, the source's name (NULL if none was given), the
        folder, and whether the folder holds the whole table."""
        return published(self.spark, self.log_path, schemas.MERGE_LOG_SCHEMA)

    def _current(self) -> list:
        """Log rows from the last whole folder on; their number is bounded by compaction."""
        log = self.log()
        start = log.filter("whole").agg(F.coalesce(F.max("merge_number"), F.lit(0))).first()[0]
        return log.filter(F.col("merge_number") >= start).select("merge_number", "folder").distinct().collect()

    def read(self) -> DataFrame:
        """The best copy per key; no rows before the first merge."""
        folders = [r.folder for r in self._current()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return latest_copy(rows, self.key, self.order(rows))

    def merge(self, incoming: DataFrame, sources: Sequence[str] = ()) -> None:
        """Merge ``incoming`` rows (same columns as the table) by key, and log the names of their ``sources``."""
        rows = incoming.select(*self.schema.fieldNames())
        self._publish(latest_copy(rows, self.key, self.order(rows)), sources or [None], whole=False)
        if len(self._current()) > COMPACT_AFTER:
            self.compact()

    def compact(self) -> None:
        """Write the best copies as one folder, which readers then use instead of the earlier ones."""
        self._publish(self.read(), [None], whole=True)

    def merged_sources(self) -> set[str]:
        """Names of all sources merged so far."""
        return {r[0] for r in self.log().select("source").filter("source IS NOT NULL").distinct().collect()}

    def _publish(self, rows: DataFrame, sources: Sequence[str | None], whole: bool) -> None:
        folder = new_folder(f"{self.path}/rows")
        number = self.log().agg(F.coalesce(F.max("merge_number"), F.lit(0))).first()[0] + 1
        rows.write.mode("errorifexists").parquet(folder)
        publish(self.spark.createDataFrame([(number, source, folder, whole) for source in sources],
                                           schemas.MERGE_LOG_SCHEMA), self.log_path)
