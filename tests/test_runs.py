"""Whole runs and open-ended analyses, checked by round trips and brute force."""

import datetime as dt
import glob
import re
from collections import defaultdict

import pytest


from spendlens import jobs
from spendlens.plans import analysis
from spendlens.plans.build import Warehouse
from spendlens.sources.export import read_csv_export


@pytest.fixture(scope="module")
def built(spark, data_root):
    w = Warehouse(spark, f"{data_root}/odd")
    w.build_all()
    return w


def test_every_export_reports_its_row_count(spark, built):
    counts = {r.file_name: r.row_count for r in jobs._export_all(spark, built).collect()}
    assert len(counts) == 18
    for name, table in (("category_risk_scores", "category_risk_scores"), ("dim_supplier", "dim_supplier"),
                        ("fact_price_index", "price_fact")):
        assert counts[name] == built.table(table).count()


def test_csv_round_trip_of_models(spark, built):
    import tempfile
    from spendlens.sources.export import export_csv
    out = tempfile.mkdtemp(prefix="spendlens-exports-")
    for name in ("category_risk_scores", "dim_supplier", "dim_product_service", "contract_risk_summary"):
        df = built.table(name)
        assert export_csv(df, f"{out}/{name}.csv", single_file=name != "dim_supplier") == df.count()
        back = read_csv_export(spark, f"{out}/{name}.csv", df.schema, single_file=name != "dim_supplier")
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        if name != "dim_supplier":
            parts = glob.glob(f"{out}/{name}.csv/part-*")
            assert len(parts) == 1
            with open(parts[0], encoding="utf-8") as fh:
                assert fh.readline().rstrip("\n") == ",".join(df.columns)


def test_parts_of_a_large_export_join_into_one_file(spark, tmp_path):
    from spendlens.sources.export import export_csv
    # Made-up names with commas, quotes, padding and line breaks.
    rows = [(i, name) for i, name in enumerate(['a, "b"', " c ", "two\nlines", "", None, "name"] * 20)]
    df = spark.createDataFrame(rows, "number int, name string").repartition(5)
    assert export_csv(df, f"{tmp_path}/large", single_file=False) == 120
    parts = sorted(tmp_path.glob("large/*/part-*"))
    assert len(parts) > 2
    (tmp_path / "joined.csv").write_bytes(b"".join(part.read_bytes() for part in parts))
    back = read_csv_export(spark, f"{tmp_path}/joined.csv", df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def _key(name: str) -> str:
    words = re.sub(r"[^A-Z0-9 ]", " ", name.upper())
    words = re.sub(r"\b(" + "|".join(analysis.LEGAL_FORM_WORDS) + r")\b", " ", words)
    return re.sub(r"\s+", " ", words).strip()


def test_name_clusters_match_brute_force(spark, built):
    staged = built.table("staging")
    rows = staged.select("parent_name_reported", "recipient_name").collect()
    clusters = defaultdict(set)
    for r in rows:
        for n in (r.parent_name_reported, r.recipient_name):
            if n is not None and _key(n):
                clusters[_key(n)].add(n)
    expected = {k: sorted(v) for k, v in clusters.items() if len(v) > 1}
    got = {r.cluster_key: list(r.names) for r in analysis.supplier_name_clusters(staged).collect()}
    assert got == expected


def test_seasonal_forecast_matches_brute_force(spark, built):
    staged = built.table("staging")
    fc = analysis.forecast_group_obligations(staged, cutoff="2025-09-01").collect()
    series = defaultdict(dict)
    for r in analysis.monthly_group_series(staged).collect():
        series[r.psc_group][r.month_start] = float(r.amount)
    for r in fc:
        hist = {m: v for m, v in series[r.psc_group].items() if m <= dt.date(2025, 9, 1)}
        last = max(hist)
        assert r.horizon == (r.month_start.year - last.year) * 12 + r.month_start.month - last.month
        past = [hist[dt.date(r.month_start.year - y, r.month_start.month, 1)] for y in (1, 2, 3)
                if dt.date(r.month_start.year - y, r.month_start.month, 1) in hist]
        if past:
            assert r.method == "seasonal mean" and r.forecast_obligation == pytest.approx(sum(past) / len(past))
    assert len(fc) == 12 * len({r.psc_group for r in fc})


def test_fiscal_year_clamp_for_refresh():
    assert jobs.fiscal_year_of(dt.date(2024, 9, 30)) == 2024
    assert jobs.fiscal_year_of(dt.date(2024, 10, 8)) == 2025


def test_full_build_reports_tables_and_tests(spark, built):
    assert set(built.test_results) >= {"staging", "warehouse", "marts", "scores"}
    warehouse_tests = {r.test_name for r in built.test_results["warehouse"].collect()}
    assert len(warehouse_tests) == 21
    marts = {r.test_name: r.failures for r in built.test_results["marts"].collect()}
    assert marts["marts_reconcile_to_fact"] == 1  # some rows have no supplier


def test_jobs_run_on_empty_actions(spark, data_root):
    import tempfile
    from spendlens.tables import INPUT_TABLES
    folder = tempfile.mkdtemp(prefix="spendlens-empty-")
    for t in INPUT_TABLES:
        df = spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet")
        (df.limit(0) if t == "contract_actions" else df).write.parquet(f"{folder}/{t}.parquet")
    for name in ("category_risk_scores", "headline_measures_by_month", "qa_table_sizes",
                 "transaction_revision_history", "predict_schedule_extension", "build_dim_date"):
        assert getattr(jobs, name)(spark, folder).count() == 0 or name == "qa_table_sizes"
    failing = {r.check_name for r in jobs.check_reconciliation(spark, folder).collect()}
    assert failing == {"supplier_mart", "psc", "psc_group"}
