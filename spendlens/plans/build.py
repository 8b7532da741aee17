"""Materialized models: each table is built once per session and data folder,
written as Parquet under the shared folder and read back by later models.

Writing the models cuts the lineage between layers (an executor lost later never
forces staging to be recomputed) and lets every report reuse the same tables,
just as the marts are read by many reports.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import apply_settings, shared_dir
from ..tables import SourceTables
from . import marts, staging, warehouse

log = logging.getLogger(__name__)

# Row-level tests counted while a model is written.
OBSERVED = {"staging": staging.staging_row_tests}

# Tables written partitioned, by column.
PARTITIONED = {"fact": "fiscal_year"}


class DataTestFailure(RuntimeError):
    """A data test found failing rows while the build was strict."""


class Warehouse:
    """Builds and caches the staging, warehouse and mart tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None,
                 strict_tests: bool = False, actions: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.root = (root or f"{shared_dir(spark)}/warehouse-{uuid.uuid4().hex}").rstrip("/")
        self.strict_tests = strict_tests
        self.sources = SourceTables.read(spark, data_dir)
        if actions is not None:
            self.sources.actions = actions
        self._tables: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {name: threading.Lock() for name in BUILDERS}
        self._suite_lock = threading.Lock()
        self._mart_lock = threading.Lock()
        self.test_results: dict[str, DataFrame] = {}
        self._observed: dict[str, dict] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        """The named model, built and written on first use (safe to call from threads).

        Missing dependencies of the model are built concurrently first, so independent
        branches of the model graph run as parallel Spark jobs.
        """
        if name in self._tables:
            return self._tables[name]
        missing = [d for d in DEPENDS.get(name, ()) if d not in self._tables]
        if len(missing) > 1:
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                list(pool.map(self.table, missing))
        with self._locks[name]:
            if name not in self._tables:
                built = self._write(name, BUILDERS[name](self))
                after = AFTER_BUILD.get(name)
                if after:
                    after(self, built)
                self._tables[name] = built
        return self._tables[name]

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        columns = df.columns
        schema = df.schema
        observation = None
        if name in OBSERVED:
            # Row-level test counts are gathered by the write itself, not by another scan.
            observation = Observation(f"{name}_tests")
            df = df.observe(observation, *[F.count_if(cond).alias(test) for test, cond in OBSERVED[name]().items()])
        writer = df.write.mode("errorifexists")
        if name in PARTITIONED:
            writer = writer.partitionBy(PARTITIONED[name])
        writer.parquet(self.path(name))
        if observation is not None:
            self._observed[name] = observation.get
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*columns)

    def record_tests(self, suite: str, results: DataFrame) -> DataFrame:
        """Write a test suite's (test_name, failures) rows and report failures."""
        path = self.path(f"_tests/{suite}")
        results.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.parquet(path)
        failing = stored.filter(F.col("failures") > 0).collect()
        for row in failing:
            log.warning("data test %s.%s: %d failing rows", suite, row.test_name, row.failures)
        if failing and self.strict_tests:
            names = ", ".join(r.test_name for r in failing)
            raise DataTestFailure(f"{suite}: {names}")
        self.test_results[suite] = stored
        return stored

    def build_all(self, run_tests: bool = True, threads: int = 8) -> dict[str, DataFrame]:
        """Every model and, optionally, the warehouse and mart test suites.

        Each model starts as soon as the models it reads exist, so independent branches
        (dimensions, marts, test suites) run as concurrent Spark jobs.
        """
        tasks = list(BUILD_ORDER)
        if run_tests:
            tasks += ["_warehouse_tests", "_mart_tests"]

        def run(task: str) -> None:
            if task == "_warehouse_tests":
                self.run_warehouse_tests()
            elif task == "_mart_tests":
                self.run_mart_tests()
            else:
                self.table(task)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(run, tasks))
        return {name: self._tables[name] for name in BUILD_ORDER}

    def run_warehouse_tests(self) -> DataFrame:
        """Unique, not-null and relationship tests of the dimensions and the fact."""
        with self._suite_lock:
            return self._warehouse_tests()

    def _warehouse_tests(self) -> DataFrame:
        if "warehouse" not in self.test_results:
            tables = {name: self.table(name) for name in
                      ("dim_date", "dim_supplier", "dim_product_service", "dim_agency",
                       "dim_location", "dim_contract", "price_fact", "fact")}
            self.record_tests("warehouse", warehouse.warehouse_tests(tables))
        return self.test_results["warehouse"]

    def run_mart_tests(self) -> DataFrame:
        """Bounds, reconciliation, naming and rule-overlap tests of the marts."""
        with self._mart_lock:
            return self._mart_tests()

    def _mart_tests(self) -> DataFrame:
        if "marts" not in self.test_results:
            from . import quality
            self.record_tests("marts", quality.mart_tests(
                self.table("fact"), self.table("supplier_monthly_metrics"),
                self.table("category_monthly_metrics"), self.table("category_risk_scores"),
                self.sources.ownership))
        return self.test_results["marts"]


def _staging(w: Warehouse) -> DataFrame:
    return staging.stage_transactions(w.sources.actions, w.sources.ownership)


def _staging_tests(w: Warehouse, staged: DataFrame) -> None:
    from ..operators.checks import check_unique, test_result
    counts = w._observed["staging"]
    rows = w.spark.createDataFrame([(test, int(counts[test])) for test in staging.staging_row_tests()],
                                   "test_name string, failures bigint")
    unique = test_result("unique_transaction_key", check_unique(staged, "transaction_key"))
    w.record_tests("staging", unique.unionByName(rows))


def _score_tests(w: Warehouse, scores: DataFrame) -> None:
    from . import quality
    from ..operators.checks import test_result
    w.record_tests("scores", test_result("risk_score_within_bounds", quality.check_score_bounds(scores))
                   .unionByName(test_result("material_groups_are_named",
                                            quality.check_material_groups_named(scores))))


BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "staging": _staging,
    "dim_date": lambda w: warehouse.dim_date(w.table("staging")),
    "dim_agency": lambda w: warehouse.dim_agency(w.table("staging")),
    "dim_location": lambda w: warehouse.dim_location(w.table("staging")),
    "dim_product_service": lambda w: warehouse.dim_product_service(w.table("staging"), w.sources.category_names),
    "dim_supplier": lambda w: warehouse.dim_supplier(w.table("staging")),
    "dim_contract": lambda w: warehouse.dim_contract(w.table("staging")),
    "fact": lambda w: warehouse.fact_contract_transactions(w.table("staging")),
    "price_index": lambda w: warehouse.load_price_index(w.sources.price_observations, w.sources.price_series),
    "price_fact": lambda w: warehouse.fact_price_index(w.table("price_index")),
    "category_monthly_metrics": lambda w: marts.category_monthly_metrics(w.table("fact")),
    "category_monthly_behavior": lambda w: marts.category_monthly_behavior(w.table("fact")),
    "supplier_monthly_metrics": lambda w: marts.supplier_monthly_metrics(w.table("fact"), w.table("dim_supplier")),
    "category_risk_scores": lambda w: marts.category_risk_scores(
        w.table("category_monthly_metrics"), w.table("category_monthly_behavior"),
        w.sources.price_map, w.table("price_fact"), w.sources.category_names),
    "contract_risk_summary": lambda w: marts.contract_risk_summary(
        w.table("dim_contract"), w.table("dim_supplier"), w.table("dim_product_service")),
}

AFTER_BUILD: dict[str, Callable[[Warehouse, DataFrame], None]] = {
    "staging": _staging_tests,
    "category_risk_scores": _score_tests,
}

# Models each model reads (beyond the input tables).
DEPENDS: dict[str, tuple[str, ...]] = {
    "dim_date": ("staging",), "dim_agency": ("staging",), "dim_location": ("staging",),
    "dim_product_service": ("staging",), "dim_supplier": ("staging",), "dim_contract": ("staging",),
    "fact": ("staging",), "price_fact": ("price_index",),
    "category_monthly_metrics": ("fact",), "category_monthly_behavior": ("fact",),
    "supplier_monthly_metrics": ("fact", "dim_supplier"),
    "category_risk_scores": ("category_monthly_metrics", "category_monthly_behavior", "price_fact"),
    "contract_risk_summary": ("dim_contract", "dim_supplier", "dim_product_service"),
}

BUILD_ORDER = ("staging", "price_index", "price_fact", "dim_date", "dim_agency", "dim_location",
               "dim_product_service", "dim_supplier", "dim_contract", "fact",
               "category_monthly_metrics", "category_monthly_behavior",
               "supplier_monthly_metrics", "category_risk_scores", "contract_risk_summary")

_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The session's warehouse for ``data_dir``, created on first use."""
    apply_settings(spark)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, data_dir)
    return _WAREHOUSES[key]
