"""Concentration drivers, mergers, load monitoring, traced spend and report changes, against plain recomputation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from helpers import fact_frame, raw_frame, raw_row
from spendlens.plans import lineage, marts, market, measures, refresh
from spendlens.plans.refresh import UnreadableValuesError, require_readable, score_changes


def index_of(dollars):
    """HHI of the positive values, rounded half up; None without any."""
    positive = [v for v in dollars.values() if v > 0]
    if not positive:
        return None
    squares = Decimal(10000) * sum(v * v for v in positive) / sum(positive) ** 2
    return int(squares.quantize(Decimal(1), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def spend(spark):
    """Made-up spend: few suppliers and awards, with negative amounts and awards that change suppliers."""
    random.seed(11)
    rows = [(f"S{random.randrange(6)}", random.choice(["1510", "1560", "2840", "J177"]),
             f"{random.choice([2023, 2024])}-{random.randint(1, 12):02d}", random.randint(-40, 100), False) for _ in range(250)]
    rows += [("S1", "1610", "2023-03", 50, False), ("S2", "1610", "2023-04", -20, False)]
    fact = fact_frame(spark, rows).withColumn("contract_key", F.expr("concat('C', pmod(hash(transaction_key), 40))"))
    return fact.checkpoint()


def test_trend_without_the_largest_award(spark, spend):
    groups = spark.createDataFrame([("15", "Air", True), ("28", "Engines", True), ("16", "Parts", True), ("J", "Other", False)],
                                   "psc_group string, category_name string, is_core_aerospace_product boolean")
    metrics = marts.category_monthly_metrics(spend)
    found = {(r.psc_group, r.month_start): r for r in market.hhi_trend_with_drivers(spend, metrics, groups).collect()}
    assert {group for group, _ in found} == {"15", "16", "28"}
    rows = [(r.psc_key[:2], r.action_month, r.contract_key, r.supplier_key, r.obligation_amount) for r in spend.collect()]
    for (group, month), r in found.items():
        window = [x for x in rows if x[0] == group and 0 <= (month.year - x[1].year) * 12 + month.month - x[1].month < 12]
        awards, suppliers, others = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
        for _, _, award, supplier, amount in window:
            awards[award] += amount
            suppliers[supplier] += amount
        largest = min(((-v, key) for key, v in awards.items() if v > 0), default=(0, None))[1]
        for _, _, award, supplier, amount in window:
            others[supplier] += amount if award != largest else 0
        assert (r.hhi, r.largest_contract_key, r.hhi_without_largest) == (index_of(suppliers), largest, index_of(others))
        before = found.get((group, (month - dt.timedelta(days=1)).replace(day=1)))
        both = before is not None and before.hhi is not None and r.hhi is not None
        assert r.hhi_change == (r.hhi - before.hhi if both else None)


def test_mergers_equal_all_pairs(spark, spend):
    names = {f"S{i}": f"Supplier {'FEDCBA'[i]}" for i in range(6)}
    suppliers = spark.createDataFrame(list(names.items()), "supplier_key string, supplier_name string")
    found = {tuple(r)[:3]: r for r in market.merger_concentration_screen(spend, suppliers, "2024-06-01").collect()}
    expected = {}
    groups = defaultdict(lambda: defaultdict(float))
    for r in spend.filter("action_month BETWEEN '2023-07-01' AND '2024-06-01'").collect():
        groups[r.psc_key[0] if r.psc_key[0].isalpha() else r.psc_key[:2]][r.supplier_key] += float(r.obligation_amount)
    for group, dollars in groups.items():
        dollars = {s: v for s, v in dollars.items() if v > 0}
        shares = {s: v / sum(dollars.values()) for s, v in dollars.items()}
        before = 10000 * sum(x * x for x in shares.values())
        order = sorted(dollars, key=lambda s: (-dollars[s], names[s]))
        for i, a in enumerate(order):
            for b in order[i + 1:]:
                after = before + 10000 * ((shares[a] + shares[b]) ** 2 - shares[a] ** 2 - shares[b] ** 2)
                if after >= 2500 and after - before >= 200:
                    expected[group, names[a], names[b]] = (shares[a], shares[b], before, after)
    assert found.keys() == expected.keys() and expected
    for key, values in expected.items():
        assert tuple(found[key])[3:] == pytest.approx(values)


def test_new_and_known_transactions_by_day(spark):
    days = [dt.datetime(2024, 1, d, 23, 59) for d in (1, 2, 3)]
    rows = [raw_row(contract_transaction_unique_key=key, _source_file=f"F{day}{key[0]}.zip", _loaded_at=days[day],
                    federal_action_obligation=amount, product_or_service_code=psc, naics_code=None)
            for day, key, amount, psc in ((0, "A", "1.50", "1510"), (0, "A", "2", "1510"), (0, "X", "9", "7110"),
                                          (1, "A", "n/a", "1510"), (1, "B", "-3", "1510"), (1, "X", "1", "1510"),
                                          (2, "Z", "5", "7110"))]
    found = lineage.load_health_by_day(raw_frame(spark, rows)).orderBy("load_date").collect()
    assert [tuple(r)[1:] for r in found] == [(2, 3, 2, Decimal("3.50"), 1, 0), (3, 3, 3, Decimal("-2.00"), 2, 1),
                                             (1, 1, 0, Decimal(0), 0, 0)]


def test_traced_spend_adds_up_to_the_report(spark, data_root):
    from spendlens import jobs
    folder = f"{data_root}/sf0.01"
    traced = jobs.trace_headline_spend(spark, folder)
    month = "month_start = '2025-09-01'"
    by_code = {r[0]: r[1] for r in traced.groupBy("psc_code").agg({"obligation_amount": "sum"}).collect()}
    report = jobs.category_risk_scores(spark, folder).filter(f"{month} AND category_level = 'psc'")
    assert by_code == {r.category_code: r.t12m_obligation for r in report.collect()} and by_code
    first = traced.filter("priority_tier LIKE '1 %'").agg({"obligation_amount": "sum"}).first()[0]
    assert first == jobs.headline_measures_by_month(spark, folder).filter(month).first().tier1_obligation


def test_changed_scores(spark):
    schema = ("category_level string, category_code string, month_start string, t12m_obligation decimal(38,2), "
              "risk_score int, priority_tier string")
    same, gone, new = ("psc", "A", "m", Decimal(1), None, None), ("psc", "B", "m", Decimal(0), None, None), ("psc", "C", "m", None, None, None)
    before = spark.createDataFrame([same, gone, ("psc", "D", "m", Decimal(5), 10, "x")], schema)
    after = spark.createDataFrame([same, new, ("psc", "D", "m", Decimal(5), 12, "x")], schema)
    assert score_changes(before, before).count() == 0
    assert sorted(map(tuple, score_changes(before, after).collect())) == [
        ("psc", "B", "m", 0, None, None, None, None, None), ("psc", "D", "m", 5, 5, 10, 12, "x", "x")]


def test_unreadable_values_stop_a_refresh(spark):
    require_readable(raw_frame(spark, [raw_row()]))
    with pytest.raises(UnreadableValuesError, match="T9: action_date = '2020-13-01'"):
        require_readable(raw_frame(spark, [raw_row(), raw_row(contract_transaction_unique_key="T9", action_date="2020-13-01")]))
    revised = raw_row(action_date="2020-13-01", last_modified_date="2020-01-19 00:00:00")
    require_readable(raw_frame(spark, [raw_row(), revised]))


def test_readable_values_need_no_latest_copies(spark, monkeypatch):
    def unexpected(raw):
        raise AssertionError("latest copies looked up")

    monkeypatch.setattr(refresh, "latest_transaction_copy", unexpected)
    require_readable(raw_frame(spark, [raw_row(), raw_row(product_or_service_code="7035", naics_code="1", action_date="none")]))


def test_executive_pages_number_the_first_tier(spark):
    rows = [("m1", "B", 5, 1, True), ("m1", "A", 5, 1, True), ("m1", "C", 9, 1, True), ("m1", "D", 99, 2, True),
            ("m2", "A", 1, 1, True), ("m2", "B", 7, 1, False)]
    details = spark.createDataFrame(
        [(m, c, None, t, None, None, None, 50, str(rank), rank, material) for m, c, t, rank, material in rows],
        "month_start string, psc_code string, psc_description string, t12m_obligation int, hhi int, not_competed_share double, "
        "extension_rate double, risk_score int, priority_tier string, priority_rank int, is_material boolean")
    found = {(r.month_start, r.psc_code): r.tier1_position for r in measures.executive_pages(details).collect()}
    assert found == {("m1", "C"): 1, ("m1", "A"): 2, ("m1", "B"): 3, ("m1", "D"): None, ("m2", "A"): 1}


def test_supplier_page_for_a_selection(spark):
    months = spark.createDataFrame([("m1", 2024), ("m2", 2025), ("m3", 2026)], "month_start string, fiscal_year int")
    rows = [("a", "m1", "14", 100, 50, 1), ("a", "m2", "15", -150, 0, 2), ("b", "m1", "14", 250, 250, 0), ("b", "m3", "14", 9, 0, 0),
            ("c", "m1", "99", 9, 0, 0), ("d", "m2", "14", 0, 0, 5)]
    supplier_rows = spark.createDataFrame(
        [(k, k.upper(), m, g, Decimal(n), Decimal(c), mods) for k, m, g, n, c, mods in rows],
        "supplier_key string, supplier_name string, month_start string, psc_group string, net_obligation decimal(28,2), "
        "not_competed_obligation decimal(28,2), modification_count bigint")
    table = measures.supplier_risk_by_selection(measures.supplier_selection(supplier_rows, months, [2024, 2025], ["14", "15"]))
    assert sorted(tuple(r)[1:] for r in table.collect()) == [
        ("A", -50, -0.25, -1.0, 3, True), ("B", 250, 1.25, 1.0, 0, True), ("D", 0, 0.0, None, 5, False)]
