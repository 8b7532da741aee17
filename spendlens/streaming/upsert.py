"""Incremental staging: merge newly loaded archive files into the staged table by key
instead of rebuilding staging from every file.

Files are applied in load order (ties by name), in groups. Each group's merge also records
its files, in one step, so a stopped run resumes after the last merged group and re-applying a
merged file changes nothing. The staged table is the typed, owner-attributed view of the latest copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans.staging import in_scope_actions, type_transactions
from ..operators.intervals import apply_ownership
from .ingest import latest_copy_table


class StageUpserter:
    """Merges archive files into the latest-copy table kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.copies = latest_copy_table(spark, f"{root.rstrip('/')}/latest")

    def merged_files(self) -> set[str]:
        return self.copies.merged_sources()

    def merge_files(self, actions: DataFrame, files: Sequence[str]) -> None:
        """Merge the rows of ``files`` (one group) and record them as merged."""
        self.copies.merge(in_scope_actions(actions.filter(F.col(schemas.SOURCE_FILE).isin(*files))), files)

    def apply(self, actions: DataFrame, files_per_merge: int = 64) -> None:
        """Merge every file of ``actions`` not merged yet, in load order.

        The file list (one row per archive) is small; the rows themselves stay on the
        executors.
        """
        order = (actions.groupBy(schemas.SOURCE_FILE).agg(F.max(schemas.LOADED_AT).alias("_at"))
                 .orderBy(F.col("_at").asc_nulls_last(), F.col(schemas.SOURCE_FILE)).collect())
        done = self.merged_files()
        pending = [r[0] for r in order if r[0] not in done]
        for i in range(0, len(pending), files_per_merge):
            self.merge_files(actions, pending[i:i + files_per_merge])

    def staged(self, ownership: DataFrame) -> DataFrame:
        """The staged table: typed latest copies under their owner at the time."""
        return apply_ownership(type_transactions(self.copies.read()), ownership)
