"""Worked examples and the semantic rules of staging, the marts and the scores."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import functions as fn
from spendlens.plans import marts, measures

from helpers import fact_frame

D = dt.date.fromisoformat


def test_scope_and_scope_basis(spark):
    pairs = [("1510", "336411"), ("1510", "541330"), ("AC13", "336414"), ("7110", "337214"), (None, None)]
    df = spark.createDataFrame(pairs, "psc string, naics string")
    out = df.select(fn.in_scope(F.col("psc"), F.col("naics")).alias("keep"),
                    fn.scope_basis(F.col("psc"), F.col("naics")).alias("basis")).collect()
    assert [r.keep for r in out] == [True, True, True, False, False]
    assert [r.basis for r in out[:3]] == ["product and industry", "product only", "industry only"]


def test_category_group_and_type(spark):
    df = spark.createDataFrame([("1510",), ("AC13",), ("J015",), ("7A20",), (None,), ("15",), ("J",)], "c string")
    out = df.select(fn.category_group(F.col("c")).alias("g"), fn.category_type(F.col("c")).alias("t")).collect()
    assert [r.g for r in out] == ["15", "AC", "J", "7A", None, "15", "J"]
    assert [r.t for r in out[:3]] == ["Products", "Research and development", "Services"]


def test_competition_offers_program(spark):
    df = spark.createDataFrame([("NOT COMPETED", "3.0", " none "), (" NOT COMPETED", "2.5", "Skylance  "),
                                (None, None, None), ("", "-2.5", "NONE")], "e string, o string, p string")
    out = df.select(fn.competition_status(F.col("e")).alias("s"), fn.is_not_competed(F.col("e")).alias("nc"),
                    fn.offers_count(F.col("o")).alias("o"), fn.acquisition_program(F.col("p")).alias("p")).collect()
    assert [(r.s, r.nc) for r in out] == [("NOT COMPETED", True), ("NOT COMPETED", False),
                                          ("NOT REPORTED", False), ("NOT REPORTED", False)]
    assert [r.o for r in out] == [3, 3, None, -3]
    assert [r.p for r in out] == [None, "SKYLANCE", None, None]


def test_fiscal_period(spark):
    df = spark.createDataFrame([(D("2024-09-30"),), (D("2024-10-01"),)], "d date")
    out = df.select(fn.fiscal_year(F.col("d")).alias("y"), fn.fiscal_quarter(F.col("d")).alias("q")).collect()
    assert [(r.y, r.q) for r in out] == [(2024, 4), (2025, 1)]


def test_modification_flag_is_text(spark):
    df = spark.createDataFrame([("0",), ("00",), ("P00001",), (None,)], "m string")
    assert [r[0] for r in df.select(fn.is_modification(F.col("m"))).collect()] == [False, True, True, None]


def _metrics_row(spark, rows, month="2020-01"):
    m = marts.category_monthly_metrics(fact_frame(spark, rows))
    return m.filter((F.col("category_level") == "psc") & (F.col("month_start") == D(month + "-01"))).first()


def test_concentration_worked_example(spark):
    r = _metrics_row(spark, [("A", "1510", "2020-01", 600, True), ("B", "1510", "2020-01", 300, True),
                             ("C", "1510", "2020-01", 100, False), ("D", "1510", "2020-01", -200, False)])
    assert r.t12m_obligation == Decimal("800.00")
    assert r.t12m_supplier_count == 3
    assert r.hhi == 4600
    assert r.top4_share == pytest.approx(1.0)
    assert r.top_supplier_share == pytest.approx(0.6)
    assert r.not_competed_share == pytest.approx(1.125)


def test_only_negative_supplier_has_no_concentration(spark):
    r = _metrics_row(spark, [("A", "1510", "2020-01", -50, False)])
    assert r.t12m_obligation == Decimal("-50.00")
    assert r.t12m_supplier_count == 0
    assert (r.hhi, r.top4_share, r.top_supplier_share) == (None, None, None)


def test_splitting_a_transaction_keeps_hhi(spark):
    whole = _metrics_row(spark, [("A", "1510", "2020-01", 600, False), ("B", "1510", "2020-01", 300, False)])
    split = _metrics_row(spark, [("A", "1510", "2020-01", 250, False), ("A", "1510", "2020-01", 350, False),
                                 ("B", "1510", "2020-01", 300, False)])
    assert whole.hhi == split.hhi == 5556


def test_trailing_window_over_observed_months(spark):
    fact = fact_frame(spark, [("A", "1510", "2020-01", 100, False), ("B", "1510", "2020-12", 100, False),
                              ("B", "1510", "2021-01", 50, False), ("C", "2840", "2020-06", 10, False)])
    m = marts.category_monthly_metrics(fact).filter(
        (F.col("category_level") == "psc") & (F.col("category_code") == "1510")).orderBy("month_start").collect()
    assert [r.month_start for r in m] == [D("2020-01-01"), D("2020-06-01"), D("2020-12-01"), D("2021-01-01")]
    assert [int(r.t12m_obligation) for r in m] == [100, 100, 200, 150]
    assert [int(r.month_obligation) for r in m] == [100, 0, 100, 50]
    assert [r.hhi for r in m] == [10000, 10000, 5000, 10000]


def test_concentration_band_bounds(spark):
    df = spark.createDataFrame([(1499,), (1500,), (2499,), (2500,), (None,)], "h int")
    assert [r[0] for r in df.select(fn.concentration_band(F.col("h"))).collect()] == \
        ["Low", "Moderate", "Moderate", "High", None]


METRIC_SCHEMA = ("category_level string, category_code string, month_start date, month_obligation decimal(38,2), "
                 "t12m_obligation decimal(38,2), t12m_supplier_count bigint, hhi int, top4_share double, "
                 "top_supplier_share double, not_competed_share double")
BEHAVIOR_SCHEMA = ("category_level string, category_code string, month_start date, t12m_new_awards bigint, "
                   "t12m_modifications bigint, t12m_extensions bigint, modifications_per_new_award double, "
                   "extension_rate double")


def test_tier_uses_unrounded_score(spark):
    df = spark.createDataFrame([(49.6, 2e9), (42.5, 1e8)], "raw double, t double")
    out = df.select(F.bround("raw", 0).cast("int").alias("s"),
                    fn.priority_tier(F.col("raw"), F.col("t"), F.lit(True)).alias("tier")).collect()
    assert [(r.s, r.tier) for r in out] == [(50, "2 Watch: large, lower score"), (42, "4 Monitor")]


def test_active_suppliers_count_any_positive_row(spark):
    rows = spark.createDataFrame(
        [("K", "S", "15", D("2020-01-01"), Decimal("10"), 1, 0, Decimal("0")),
         ("K", "S", "15", D("2020-02-01"), Decimal("-30"), 1, 0, Decimal("0"))],
        "supplier_key string, supplier_name string, psc_group string, month_start date, "
        "net_obligation decimal(28,2), contract_count bigint, modification_count bigint, "
        "not_competed_obligation decimal(28,2)")
    months = spark.createDataFrame([(D("2020-01-01"), 2020), (D("2020-02-01"), 2020)],
                                   "month_start date, fiscal_year int")
    r = measures.supplier_measures_by_group_year(rows, months).first()
    assert (r.active_suppliers, r.supplier_obligation) == (1, Decimal("-20.00"))


def test_snapshot_measures_need_exactly_one_month(spark):
    months = spark.createDataFrame([(D("2020-01-01"),), (D("2020-02-01"),)], "month_start date")
    groups = spark.createDataFrame(
        [("15", D("2020-01-01"), Decimal("10"), Decimal("100"), "High", 0.5, 2.0, 3000),
         ("15", D("2020-02-01"), Decimal("20"), Decimal("110"), "Low", 1.0, 1.0, 1000)],
        "psc_group string, month_start date, month_obligation decimal(38,2), t12m_obligation decimal(38,2), "
        "concentration_band string, not_competed_share double, cost_escalation_exposure double, hhi int")
    details = spark.createDataFrame(
        [("1510", "15", D("2020-01-01"), Decimal("60"), 1)],
        "psc_code string, psc_group string, month_start date, t12m_obligation decimal(38,2), priority_rank int")
    one = measures.headline_measures(months, groups, details, [D("2020-01-01")]).first()
    both = measures.headline_measures(months, groups, details).first()
    empty = measures.headline_measures(months, groups, details, [D("2021-01-01")]).first()
    assert (int(one.total_obligation), int(one.trailing_12m_obligation)) == (10, 100)
    assert (one.concentrated_share, one.tier1_categories, one.tier1_share) == (1.0, 1, 0.6)
    assert one.not_competed_share == 0.5 and one.group_hhi == 3000
    assert int(both.total_obligation) == 30
    assert (both.trailing_12m_obligation, both.concentrated_share, both.tier1_categories) == (None, None, 0)
    assert (empty.total_obligation, empty.trailing_12m_obligation) == (None, None)


def test_lookup_csv_keeps_commas_and_types(spark):
    import tempfile
    from spendlens.sources.lookups import LOOKUP_SCHEMAS, load_lookup
    folder = tempfile.mkdtemp(prefix="spendlens-lookup-")
    with open(f"{folder}/names.csv", "w") as fh:
        fh.write('category_name,psc_group\n"Aircraft, parts",15\nDefense research,AC\n')
    got = load_lookup(spark, f"{folder}/names.csv", LOOKUP_SCHEMAS["category_names"]).collect()
    assert sorted((r.psc_group, r.category_name) for r in got) == [("15", "Aircraft, parts"),
                                                                    ("AC", "Defense research")]
