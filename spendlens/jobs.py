"""Runnable jobs: each takes a session and a data folder holding the input tables
(``contract_actions``, ``ownership_rules``, ``category_names``, ``price_series``,
``price_series_map``, ``price_observations`` as Parquet) and returns a DataFrame.

Models are built once per session and data folder (see :mod:`spendlens.plans.build`)
and shared by every job that reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .plans import analysis, learning, lineage, market, measures, quality, refresh, reports, staging, warehouse
from .plans.build import warehouse_for
from .session import apply_settings, shared_dir
from .sources.export import export_csv
from .sources.raw_store import RawStore, latest_load_totals, reload_fiscal_year
from .tables import read_contract_actions


def _w(spark: SparkSession, data_dir: str):
    return warehouse_for(spark, data_dir)


def _new_store(spark: SparkSession) -> RawStore:
    apply_settings(spark)
    return RawStore(spark, f"{shared_dir(spark)}/raw-{uuid.uuid4().hex}")


def raw_view(df: DataFrame) -> DataFrame:
    """The 16 columns that show raw rows."""
    return df.select(*schemas.RAW_VIEW_COLUMNS)


# Loading ---------------------------------------------------------------------------------

def load_contract_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archive file into a fresh raw table; show its rows."""
    store = _new_store(spark)
    store.load(read_contract_actions(spark, data_dir))
    return raw_view(store.raw())


def contract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archive file; return the load log (one row per file)."""
    store = _new_store(spark)
    store.load(read_contract_actions(spark, data_dir))
    return store.log().drop("load_number", "folder")


def reload_fiscal_year_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload fiscal year 2024 from the latest full archive per agency; show its rows."""
    store = _new_store(spark)
    reload_fiscal_year(store, read_contract_actions(spark, data_dir), 2024)
    return raw_view(store.raw())


def latest_load_totals_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and dollars of the latest load of every FY2024 file."""
    store = _new_store(spark)
    actions = read_contract_actions(spark, data_dir)
    store.load(actions)
    files = (actions.select(F.col(schemas.SOURCE_FILE).alias("source_file")).distinct()
             .filter(F.col("source_file").startswith("FY2024_")))
    return latest_load_totals(store.log(), files)


def load_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed price observations (gaps dropped) labelled with their series."""
    return _w(spark, data_dir).table("price_index")


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price series: observations kept and first and last dates."""
    return warehouse.price_coverage(_w(spark, data_dir).table("price_index"))


def load_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows, dollars and new or known transactions per day of loading."""
    apply_settings(spark)
    return lineage.load_health_by_day(read_contract_actions(spark, data_dir))


def trace_headline_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action and archive file behind the trailing spend of September 2025."""
    w = _w(spark, data_dir)
    return lineage.trace_trailing_spend(w.table("staging"), w.table("category_risk_scores"), "2025-09-01")


# Staging ---------------------------------------------------------------------------------

def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated transactions under the owner at the time."""
    return _w(spark, data_dir).table("staging")


def latest_transaction_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest in-scope copy of every transaction, as raw text."""
    return raw_view(staging.latest_transaction_copy(read_contract_actions(spark, data_dir)))


def apply_supplier_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged transaction's reported parent and resolved owner."""
    return staging.staged_ownership_view(_w(spark, data_dir).table("staging"))


def check_staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging data tests: unique key, required columns, scope labels."""
    w = _w(spark, data_dir)
    w.table("staging")
    return w.test_results["staging"]


# Warehouse -------------------------------------------------------------------------------

def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calendar with fiscal year and quarter."""
    return _w(spark, data_dir).table("dim_date")


def build_dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency, sub-agency and office dimension with hashed keys."""
    return _w(spark, data_dir).table("dim_agency")


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place-of-performance dimension with a domestic flag."""
    return _w(spark, data_dir).table("dim_location")


def build_dim_product_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and service codes with description, group, name and type."""
    return _w(spark, data_dir).table("dim_product_service")


def build_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated suppliers with identifier counts and home state."""
    return _w(spark, data_dir).table("dim_supplier")


def build_dim_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award dimension from first and latest actions and totals."""
    return _w(spark, data_dir).table("dim_contract")


def build_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact keyed to the dimensions, with end-date moves."""
    return _w(spark, data_dir).table("fact")


def build_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index with the change twelve observations back."""
    return _w(spark, data_dir).table("price_fact")


def check_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse data tests: unique and required keys, relationships."""
    return _w(spark, data_dir).run_warehouse_tests()


# Marts -----------------------------------------------------------------------------------

def category_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month spend, suppliers, HHI, top shares and competition per category-month."""
    return _w(spark, data_dir).table("category_monthly_metrics")


def category_monthly_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month new awards, modifications, extensions and rates per category-month."""
    return _w(spark, data_dir).table("category_monthly_behavior")


def supplier_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier spend per group and month with share and trailing sum."""
    return _w(spark, data_dir).table("supplier_monthly_metrics")


def category_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material-only percentile risk score, band and priority tier per category-month."""
    return _w(spark, data_dir).table("category_risk_scores")


def contract_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award drilldown with supplier, category and dollar growth."""
    return _w(spark, data_dir).table("contract_risk_summary")


# Checks ----------------------------------------------------------------------------------

def check_hhi_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-months whose HHI or top-four share is out of range."""
    return quality.check_hhi_bounds(_w(spark, data_dir).table("category_monthly_metrics"))


def check_score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores out of range or on rows that are not material."""
    return quality.check_score_bounds(_w(spark, data_dir).table("category_risk_scores"))


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marts whose totals differ from the fact's by more than a cent."""
    w = _w(spark, data_dir)
    return quality.check_reconciliation(w.table("fact"), w.table("supplier_monthly_metrics"),
                                        w.table("category_monthly_metrics"))


def check_material_groups_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material product groups without a proper name."""
    return quality.check_material_groups_named(_w(spark, data_dir).table("category_risk_scores"))


def check_ownership_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ownership rules for one name whose intervals overlap."""
    return quality.check_ownership_overlap(_w(spark, data_dir).sources.ownership)


# QA reports ------------------------------------------------------------------------------

def qa_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, contracts, suppliers and dollars by fiscal year and scope."""
    return quality.qa_yearly_totals(_w(spark, data_dir).table("fact"))


def qa_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiscal year: competition not reported, offers missing, program dollars."""
    return quality.qa_field_coverage(_w(spark, data_dir).table("staging"))


def qa_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 largest suppliers by net dollars."""
    w = _w(spark, data_dir)
    return quality.qa_top_suppliers(w.table("fact"), w.table("dim_supplier"))


def qa_supplier_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier-years with at least $50 million in absolute net dollars."""
    w = _w(spark, data_dir)
    return quality.qa_supplier_by_year(w.table("fact"), w.table("dim_supplier"))


def qa_reported_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large dollars by year, resolved and reported names, parent UEI and recipient."""
    return quality.qa_reported_names(_w(spark, data_dir).table("staging"))


def qa_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and stored bytes per written model, largest first."""
    w = _w(spark, data_dir)
    w.build_all()
    return quality.qa_table_sizes(spark, dict(w._tables))


# Report extracts -------------------------------------------------------------------------

def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month table with fiscal labels."""
    return reports.extract_month(_w(spark, data_dir).table("dim_date"))


def extract_category_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category table: name, type and core flag per group."""
    return reports.extract_category_group(_w(spark, data_dir).table("dim_product_service"))


def extract_group_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-level scores with numeric priority rank."""
    return reports.extract_group_monthly(_w(spark, data_dir).table("category_risk_scores"))


def extract_detail_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-level scores with description, group and priority rank."""
    w = _w(spark, data_dir)
    return reports.extract_detail_monthly(w.table("category_risk_scores"), w.table("dim_product_service"))


def extract_supplier_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier spend per group and month, missing not-competed as 0."""
    return reports.extract_supplier_monthly(_w(spark, data_dir).table("supplier_monthly_metrics"))


def extract_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards with at least $1 million in absolute net dollars."""
    w = _w(spark, data_dir)
    return reports.extract_contracts(w.table("contract_risk_summary"), w.table("dim_product_service"))


def extract_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index with year-over-year change."""
    return reports.extract_price_index(_w(spark, data_dir).table("price_fact"))


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report extract, mart dump and QA report as headered CSV (plus the
    table-size report) and list each file's row count."""
    return _export_all(spark, _w(spark, data_dir))


# Report measures -------------------------------------------------------------------------

def headline_measures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive headline measures for every report month."""
    return measures.headline_measures_by_month(
        extract_month(spark, data_dir), extract_group_monthly(spark, data_dir),
        extract_detail_monthly(spark, data_dir))


def supplier_measures_by_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier page measures per group and fiscal year."""
    return measures.supplier_measures_by_group_year(
        extract_supplier_monthly(spark, data_dir), extract_month(spark, data_dir))


def top_suppliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 largest suppliers of each group with shares."""
    return measures.top_suppliers_by_group(extract_supplier_monthly(spark, data_dir))


def top6_supplier_yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly dollar share of the six largest suppliers."""
    return measures.top6_supplier_yearly_share(
        extract_supplier_monthly(spark, data_dir), extract_month(spark, data_dir))


def commodity_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core groups per month: trailing spend, HHI, competition, price exposure."""
    return measures.commodity_cost_matrix(
        extract_group_monthly(spark, data_dir), extract_category_group(spark, data_dir))


def contract_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-competed large awards of group 15, as the drilldown page lists them."""
    return measures.contract_drilldown(extract_contracts(spark, data_dir), psc_group="15",
                                       is_not_competed=True)


def contract_value_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value of large awards per group and competition status."""
    return measures.contract_value_by_group(extract_contracts(spark, data_dir))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model in dependency order with all data tests; list each table's
    rows and the tests' failures."""
    w = _w(spark, data_dir)
    built = w.build_all()
    sizes = [(name, df.count()) for name, df in built.items()]
    tables = spark.createDataFrame(sizes, "name string, rows bigint").select(
        F.lit("table").alias("kind"), "name", F.col("rows").alias("value"))
    tests = None
    for suite, res in w.test_results.items():
        part = res.select(F.lit("test").alias("kind"),
                          F.concat(F.lit(suite + "."), F.col("test_name")).alias("name"),
                          F.col("failures").alias("value"))
        tests = part if tests is None else tests.unionByName(part)
    return tables if tests is None else tables.unionByName(tests)




# Analyses --------------------------------------------------------------------------------

def state_exposure_t12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing dollars per place and group with the place's share."""
    w = _w(spark, data_dir)
    return analysis.state_exposure_t12m(w.table("fact"), w.table("dim_location"))


def agency_concentration_t12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier concentration of each sub-agency's trailing spend."""
    w = _w(spark, data_dir)
    return analysis.agency_concentration_t12m(w.table("fact"), w.table("dim_agency"))


def naics_concentration_t12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier concentration of trailing spend per industry code."""
    return analysis.naics_concentration_t12m(_w(spark, data_dir).table("staging"))


def ownership_consolidation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """HHI with owners resolved versus names as reported, per group-month."""
    return analysis.ownership_consolidation_impact(_w(spark, data_dir).table("staging"))


def real_dollar_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly group dollars in October 2017 prices."""
    w = _w(spark, data_dir)
    return analysis.real_dollar_obligations(w.table("staging"), w.sources.price_map, w.table("price_fact"))


def supplier_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, entering and last-seen suppliers per group and fiscal year."""
    return analysis.supplier_entry_exit(_w(spark, data_dir).table("fact"))


def award_growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards grown to three times their first action by $10 million or more."""
    return analysis.award_growth_outliers(_w(spark, data_dir).table("contract_risk_summary"))


def schedule_slip_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier: modifications, extensions, rate, days added, awards extended."""
    w = _w(spark, data_dir)
    return analysis.schedule_slip_by_supplier(w.table("fact"), w.table("dim_supplier"))


def sole_source_trend_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-competed dollars and share per agency and fiscal year."""
    w = _w(spark, data_dir)
    return analysis.sole_source_trend_by_agency(w.table("fact"), w.table("dim_agency"))


def obligation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars and actions for all subtotals of fiscal year, agency and group."""
    return analysis.obligation_cube(_w(spark, data_dir).table("staging"))


def recipient_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent UEIs that resolve to several supplier names."""
    return analysis.recipient_name_variants(_w(spark, data_dir).table("staging"))


def modification_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modifications far from their group's median by a robust score."""
    return analysis.modification_outliers(_w(spark, data_dir).table("staging"))


def award_vehicle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awards rolled up through parent links to their top vehicle."""
    return analysis.award_vehicle_rollup(_w(spark, data_dir).table("dim_contract"))


def award_vehicle_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each award's top-level vehicle and its depth below it, through order chains and rings."""
    return analysis.award_vehicle_depths(spark.read.parquet(f"{data_dir}/award_links.parquet"))


def ownership_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ultimate owner of each transaction through every ownership hop."""
    w = _w(spark, data_dir)
    return analysis.ownership_chain_closure(w.table("staging"), w.sources.ownership)


def approx_distinct_recipients_by_group_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL estimate of distinct recipients per group and month."""
    return analysis.approx_distinct_recipients_by_group_month(_w(spark, data_dir).table("staging"))


def approx_action_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per group."""
    return analysis.approx_action_size_quantiles(_w(spark, data_dir).table("staging"))


def audit_sample_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform sample of up to 20 transactions per group."""
    return analysis.audit_sample_actions(_w(spark, data_dir).table("staging"), k=20)


def cast_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that staging's strict casts would reject."""
    return analysis.cast_failures(staging.latest_transaction_copy(read_contract_actions(spark, data_dir)))


def transaction_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct in-scope copy of each transaction as a version."""
    return analysis.transaction_revision_history(read_contract_actions(spark, data_dir))


def late_action_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly group dollars from full archives versus all files, where they differ."""
    return analysis.late_action_restatement(read_contract_actions(spark, data_dir))


# Learning --------------------------------------------------------------------------------

def predict_schedule_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a modification extends the end date over 30 days."""
    return learning.predict_schedule_extension(_w(spark, data_dir).table("staging"))


def classify_psc_group_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product group predicted from a base action's description."""
    return learning.classify_psc_group_from_text(_w(spark, data_dir).table("staging"))


# Incremental -----------------------------------------------------------------------------

def incremental_stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every archive file into a fresh incremental staging table, in load order."""
    from .streaming.upsert import StageUpserter
    from .tables import read_ownership_rules
    apply_settings(spark)
    upserter = StageUpserter(spark, f"{shared_dir(spark)}/upsert-{uuid.uuid4().hex}")
    upserter.apply(read_contract_actions(spark, data_dir))
    return upserter.staged(read_ownership_rules(spark, data_dir))


def forecast_group_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecast of each group's monthly dollars."""
    return analysis.forecast_group_obligations(_w(spark, data_dir).table("staging"))


def supplier_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that reduce to one name key, as ownership-rule candidates."""
    return analysis.supplier_name_clusters(_w(spark, data_dir).table("staging"))


# Scheduled runs --------------------------------------------------------------------------

def _run_summary(spark: SparkSession, w, exports: DataFrame) -> DataFrame:
    built = w.build_all()
    rows = [("table", name, df.count()) for name, df in built.items()]
    summary = spark.createDataFrame(rows, "kind string, name string, value bigint")
    for suite, res in w.test_results.items():
        summary = summary.unionByName(res.select(
            F.lit("test").alias("kind"), F.concat(F.lit(suite + "."), F.col("test_name")).alias("name"),
            F.col("failures").alias("value")))
    return summary.unionByName(exports.select(F.lit("export").alias("kind"), F.col("file_name").alias("name"),
                                              F.col("row_count").alias("value")))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild prices, every model, the data tests and all exports from the loaded rows
    (no archive is reloaded); one summary row per table, test and export."""
    from .plans.build import Warehouse
    apply_settings(spark)
    w = Warehouse(spark, data_dir)
    exports = _export_all(spark, w)
    return _run_summary(spark, w, exports)


def fiscal_year_of(day) -> int:
    """Fiscal year (starting 1 October) of a date."""
    return day.year + 1 if day.month >= 10 else day.year


def refresh_reports(spark: SparkSession, data_dir: str, store: RawStore, actions: DataFrame, fiscal_year: int):
    """Reload a year's latest full archives into ``store``, then rebuild all models, tests and exports from it.

    Raises before anything is built if a value doesn't fit its type. Returns the warehouse and the list of exports.
    """
    from .plans.build import Warehouse
    reload_fiscal_year(store, actions, fiscal_year)
    refresh.require_readable(store.raw())
    w = Warehouse(spark, data_dir, actions=store.raw())
    w.build_all()
    return w, _export_all(spark, w)


def monthly_refresh(spark: SparkSession, data_dir: str, run_date=None, first_year: int = 2018, last_year: int = 2026,
                    store: RawStore | None = None) -> DataFrame:
    """The scheduled refresh: reload the current fiscal year's latest full archives (year clamped to [first_year,
    last_year]) into the raw table ``store``, reload prices, rebuild every model and test, and export every report
    file. Without a ``store``, all archives are first loaded into a new one."""
    import datetime as dt
    day = run_date or dt.date.today()
    year = min(max(fiscal_year_of(day), first_year), last_year)
    actions = read_contract_actions(spark, data_dir)
    if store is None:
        store = _new_store(spark)
        store.load(actions)
    return _run_summary(spark, *refresh_reports(spark, data_dir, store, actions, year))


# Row order of the report-sized exports: (column, descending) pairs.
EXPORT_ORDER = {
    "month": [("month_start", False)],
    "category_group": [("psc_group", False)],
    "category_group_monthly": [("month_start", False), ("psc_group", False)],
    "category_detail_monthly": [("month_start", False), ("psc_code", False)],
    "price_index": [("series_id", False), ("month_start", False)],
    "qa_yearly_totals": [("fiscal_year", False), ("scope_basis", False)],
    "qa_field_coverage": [("fiscal_year", False)],
    "qa_top_suppliers": [("net_obligation", True), ("supplier_name", False)],
    "qa_supplier_by_year": [("supplier_name", False), ("fiscal_year", False)],
    "qa_reported_names": [("fiscal_year", False), ("supplier_name", False), ("net_obligation", True)],
}


def _export_all(spark: SparkSession, w) -> DataFrame:
    from .plans import reports as r
    out = f"{shared_dir(spark)}/exports-{uuid.uuid4().hex}"
    products = w.table("dim_product_service")
    scores = w.table("category_risk_scores")
    exports = {
        "month": (r.extract_month(w.table("dim_date")), True),
        "category_group": (r.extract_category_group(products), True),
        "category_group_monthly": (r.extract_group_monthly(scores), True),
        "category_detail_monthly": (r.extract_detail_monthly(scores, products), True),
        "supplier_monthly": (r.extract_supplier_monthly(w.table("supplier_monthly_metrics")), False),
        "contracts": (r.extract_contracts(w.table("contract_risk_summary"), products), False),
        "price_index": (r.extract_price_index(w.table("price_fact")), True),
        "category_monthly_metrics": (w.table("category_monthly_metrics"), True),
        "supplier_monthly_metrics": (w.table("supplier_monthly_metrics"), False),
        "category_risk_scores": (scores, True),
        "fact_price_index": (w.table("price_fact"), True),
        "dim_supplier": (w.table("dim_supplier"), False),
        "dim_product_service": (products, True),
        "qa_yearly_totals": (quality.qa_yearly_totals(w.table("fact")), True),
        "qa_field_coverage": (quality.qa_field_coverage(w.table("staging")), True),
        "qa_top_suppliers": (quality.qa_top_suppliers(w.table("fact"), w.table("dim_supplier")), True),
        "qa_supplier_by_year": (quality.qa_supplier_by_year(w.table("fact"), w.table("dim_supplier")), True),
        "qa_reported_names": (quality.qa_reported_names(w.table("staging")), True),
    }
    counts = [(name, export_csv(r.ordered(df, EXPORT_ORDER[name]) if single and name in EXPORT_ORDER else df,
                                f"{out}/{name}.csv", single_file=single))
              for name, (df, single) in exports.items()]
    w.build_all()
    sizes = quality.qa_table_sizes(spark, dict(w._tables))
    export_csv(sizes, f"{out}/qa_table_sizes.csv")
    return spark.createDataFrame(counts, "file_name string, row_count bigint")


# Report pages ----------------------------------------------------------------------------

def headline_measures_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures for the latest report month (a single-month selection)."""
    months = extract_month(spark, data_dir)
    latest = months.agg(F.max("month_start")).first()[0]
    return measures.headline_measures(months, extract_group_monthly(spark, data_dir),
                                      extract_detail_monthly(spark, data_dir), [latest])


def supplier_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier page table over all years and groups: dollars, share of all supplier
    dollars, not-competed share and modifications."""
    return measures.supplier_risk_by_selection(measures.supplier_selection(
        extract_supplier_monthly(spark, data_dir), extract_month(spark, data_dir))).drop("is_active")


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive page of every month: material codes, with the place of each first-tier code by dollars."""
    return measures.executive_pages(extract_detail_monthly(spark, data_dir))


def supplier_risk_2024_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier page for fiscal years 2024 and 2025 and product groups 14, 15 and 28."""
    return measures.supplier_risk_by_selection(measures.supplier_selection(
        extract_supplier_monthly(spark, data_dir), extract_month(spark, data_dir), [2024, 2025], ["14", "15", "28"]))


def hhi_trend_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration trend per core group, with the index as it would be without the largest award."""
    w = _w(spark, data_dir)
    return market.hhi_trend_with_drivers(w.table("fact"), w.table("category_monthly_metrics"),
                                         extract_category_group(spark, data_dir))


def merger_concentration_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier pairs whose merger would have made a group highly concentrated in September 2025."""
    w = _w(spark, data_dir)
    return market.merger_concentration_screen(w.table("fact"), w.table("dim_supplier"), "2025-09-01")


def price_change_by_series_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity page: mean year-over-year price change per series and month."""
    pages = measures.commodity_cost_risk(
        extract_group_monthly(spark, data_dir), extract_category_group(spark, data_dir),
        extract_price_index(spark, data_dir), None)
    return pages["price_change"]
