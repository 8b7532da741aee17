"""Streaming ingest of archive rows.

Archive rows arrive as Parquet files in a folder. Each micro-batch is merged into a table that keeps
the latest in-scope copy of every transaction (see :class:`~spendlens.operators.upsert.KeyedTable`).
Progress is checkpointed by Structured Streaming; a batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import functions as fn
from .. import schemas
from ..operators.dedup import KEY, copy_order
from ..operators.upsert import KeyedTable
from ..plans.staging import in_scope_actions


def latest_copy_table(spark: SparkSession, path: str) -> KeyedTable:
    """The upserted table of latest in-scope copies (all 62 raw columns)."""
    return KeyedTable(spark, path, schemas.RAW_SCHEMA, KEY, copy_order)


def _stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_latest_copy_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep the latest in-scope copy of every transaction as files arrive."""
    table = latest_copy_table(spark, table_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(in_scope_actions(batch))

    writer = (_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class CategoryMonthTotals:
    """Net dollars and actions per (group, month) over the latest copies so far.

    A revised copy can move a transaction to another month or group. The totals are taken from the latest copies
    when they are read, so such moves need no correction and no stop can leave them half done.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.copies = latest_copy_table(spark, f"{root.rstrip('/')}/latest")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""
        self.copies.merge(in_scope_actions(batch))

    def latest(self) -> DataFrame:
        """Totals over all merged batches."""
        return self.copies.read().groupBy(
            fn.category_group(F.col("product_or_service_code")).alias("psc_group"),
            fn.month_start(F.col("action_date").cast("date")).alias("action_month")).agg(
            F.sum(F.col("federal_action_obligation").cast(schemas.MONEY)).cast("decimal(38,2)").alias("net_obligation"),
            F.count("*").alias("actions"))


def start_category_month_totals_stream(spark: SparkSession, source_dir: str, root: str, checkpoint_path: str,
                                       max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, CategoryMonthTotals]:
    """Stream running (group, month) totals, correcting months when revised copies arrive."""
    totals = CategoryMonthTotals(spark, root)
    query = (_stream(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(totals.apply).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    return query, totals
