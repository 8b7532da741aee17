"""The raw contract table: the rows of each archive file's latest load, and the load log.

A load validates the archive columns by name and writes the in-scope rows (blanks as NULL, repeats
kept) to a folder of its own, partitioned by archive file. Its log rows, one per file, then make it
visible in one step: the table is the rows of each file's latest load. So a reload replaces a file's
rows, one that keeps no rows clears them, a failed load changes nothing, and the table can be read as
it was after any load.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as fn
from .. import schemas
from ..plans.staging import blank_fields_to_null, filter_scope
from .published import new_folder, publish, published


class MissingColumnsError(ValueError):
    """An archive file lacks required columns."""


def require_columns(columns: Iterable[str], source: str,
                    required: Sequence[str] = schemas.ARCHIVE_COLUMNS) -> None:
    """Fail naming ``source`` and the missing columns; order does not matter."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source}: missing columns {', '.join(missing)}")


def load_log_rows(actions: DataFrame, *by: str) -> DataFrame:
    """Per file, and per value of the columns ``by`` if given: rows read (repeats included), rows kept in scope, net dollars kept
    (values that do not parse are skipped; 0 when nothing is kept) and load time."""
    clean = blank_fields_to_null(actions)
    scope = fn.in_scope(F.col("product_or_service_code"), F.col("naics_code"))
    amount = F.col("federal_action_obligation").try_cast("decimal(28,2)")
    return clean.groupBy(*by, F.col(schemas.SOURCE_FILE).alias("source_file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count_if(scope).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(scope, amount)), F.lit(0)).cast("decimal(28,2)").alias("net_obligation_loaded"),
        F.max(schemas.LOADED_AT).alias("loaded_at"))


class RawStore:
    """Raw table and load log under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str, rows_per_writer: int = 2_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_writer = rows_per_writer
        self.log_path = f"{self.root}/load_log"

    def load(self, actions: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
        """Load archive rows (the 62 raw columns, one archive per ``_source_file``).

        ``files`` restricts the load to those archive names; one of them without any row is loaded as
        an empty archive. Returns this load's log rows.
        """
        require_columns(actions.columns, "contract archive")
        actions = actions.select(*schemas.RAW_COLUMNS)
        if files is not None:
            actions = actions.filter(F.col(schemas.SOURCE_FILE).isin(*files))
        entries = [tuple(e) for e in load_log_rows(actions).collect()]  # one small row per archive
        absent = set(files or ()) - {e[0] for e in entries}
        entries += [(name, 0, 0, Decimal(0), None) for name in sorted(absent)]

        # An archive's partition has one writer for each ``rows_per_writer`` rows.
        folder = new_folder(f"{self.root}/loads")
        writers = self.spark.createDataFrame(
            [(e[0], -(-e[2] // self.rows_per_writer)) for e in entries if e[2]], "_file string, _writers int")
        kept = filter_scope(blank_fields_to_null(actions))
        kept = kept.join(F.broadcast(writers), kept[schemas.SOURCE_FILE].eqNullSafe(writers["_file"])).repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), schemas.SOURCE_FILE,
            F.pmod(F.xxhash64("contract_transaction_unique_key"), "_writers"))
        kept.select(*schemas.RAW_COLUMNS).write.mode("errorifexists").partitionBy(schemas.SOURCE_FILE).parquet(folder)

        number = self.last_load() + 1
        log_rows = self.spark.createDataFrame([(*e, number, folder) for e in entries], schemas.LOAD_LOG_SCHEMA)
        publish(log_rows, self.log_path)
        return log_rows

    def last_load(self) -> int:
        """Number of the latest load; 0 before the first."""
        return self.log().agg(F.coalesce(F.max("load_number"), F.lit(0))).first()[0]

    def raw(self, load_number: int | None = None) -> DataFrame:
        """The raw table with all 62 columns, as it is now or was after an earlier load."""
        current: dict[str, list] = {}
        for row in latest_loads(self.log(), load_number).filter("rows_loaded > 0").collect():  # one per archive
            current.setdefault(row.folder, []).append(row.source_file)
        name = F.col(schemas.SOURCE_FILE)
        tables = [self.spark.read.schema(schemas.RAW_SCHEMA).parquet(folder).filter(
            name.isin(*files) | (name.isNull() if None in files else F.lit(False))).select(*schemas.RAW_COLUMNS)
            for folder, files in sorted(current.items())]
        return reduce(DataFrame.unionByName, tables) if tables else self.spark.createDataFrame([], schemas.RAW_SCHEMA)

    def log(self) -> DataFrame:
        """Every load's log rows, with the load's number and folder."""
        return published(self.spark, self.log_path, schemas.LOAD_LOG_SCHEMA)


FULL_ARCHIVE = re.compile(r"^FY(?P<year>\d{4})_(?P<agency>[^_]+)_actions_full_(?P<date>\d{8})\.zip$")


def latest_full_archives(file_names: DataFrame, fiscal_year: int) -> DataFrame:
    """Per agency, the greatest full-archive name of ``fiscal_year`` in byte order.

    ``file_names`` has one ``_source_file`` column; delta files and other years are ignored.
    """
    pattern = rf"^FY{fiscal_year}_([^_]+)_actions_full_[0-9]{{8}}\.zip$"
    names = file_names.select(F.col(schemas.SOURCE_FILE).alias("name")).distinct()
    matched = names.filter(F.col("name").rlike(pattern)).withColumn(
        "agency", F.regexp_extract("name", pattern, 1))
    return matched.groupBy("agency").agg(F.max("name").alias(schemas.SOURCE_FILE)).select(schemas.SOURCE_FILE)


def reload_fiscal_year(store: RawStore, actions: DataFrame, fiscal_year: int) -> DataFrame:
    """Load the latest full archive per agency of one fiscal year; returns its log rows."""
    chosen = [r[0] for r in latest_full_archives(actions.select(schemas.SOURCE_FILE), fiscal_year).collect()]
    return store.load(actions, files=chosen)


def latest_loads(log: DataFrame, load_number: int | None = None) -> DataFrame:
    """Each file's log row of its latest load, up to ``load_number`` if given."""
    if load_number is not None:
        log = log.filter(F.col("load_number") <= load_number)
    latest = F.max_by(F.struct(*log.columns), "load_number").alias("latest")
    return log.groupBy("source_file").agg(latest).select("latest.*")


def latest_load_totals(log: DataFrame, files: DataFrame) -> DataFrame:
    """Rows and dollars summed over each named file's latest load (0 if never loaded).

    ``files`` has one ``source_file`` column naming the files of a refresh.
    """
    latest = latest_loads(log).join(files.select("source_file").distinct(), "source_file", "left_semi")
    return latest.agg(
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("net_obligation_loaded"), F.lit(0)).cast("decimal(38,2)").alias("net_obligation_loaded"))


def load_changes(log: DataFrame, load_number: int) -> DataFrame:
    """Per file: how often it was loaded, and its rows and net dollars in the raw table after load
    ``load_number`` and now (0 if it had none)."""
    before = latest_loads(log, load_number).select(
        "source_file", F.col("rows_loaded").alias("rows_before"), F.col("net_obligation_loaded").alias("net_before"))
    after = log.groupBy("source_file").agg(
        F.count("*").alias("loads"), F.max_by("rows_loaded", "load_number").alias("rows_after"),
        F.max_by("net_obligation_loaded", "load_number").alias("net_after"))
    return after.join(before, "source_file", "left").select(
        "source_file", "loads", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after",
        F.coalesce("net_before", F.lit(0)).cast("decimal(38,2)").alias("net_before"),
        F.col("net_after").cast("decimal(38,2)").alias("net_after"))
