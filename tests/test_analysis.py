"""Analyses without a closed-form SQL twin, checked against brute-force answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.plans import analysis

from helpers import rules_frame

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def staged(spark, data_root):
    return jobs.stage_transactions(spark, f"{data_root}/odd")


def test_distinct_recipient_estimates_within_bound(spark, staged):
    est = {(r.psc_group, r.month_start): (r.recipients_estimate, r.actions)
           for r in analysis.approx_distinct_recipients_by_group_month(staged).collect()}
    exact = {(r.psc_group, r.action_month): (r.n, r.a) for r in staged.groupBy("psc_group", "action_month").agg(
        F.count_distinct("recipient_uei").alias("n"), F.count(F.lit(1)).alias("a")).collect()}
    assert est.keys() == exact.keys()
    for key, (n, a) in exact.items():
        e, actions = est[key]
        assert actions == a
        if n < 100:
            assert e == n
        else:
            assert abs(e - n) <= 0.05 * n


def test_quantiles_are_input_values_near_the_exact_rank(spark, staged):
    out = {r.psc_group: r for r in analysis.approx_action_size_quantiles(staged).collect()}
    rows = analysis.one_row_per_transaction(staged).filter(F.col("obligation_amount") > 0)
    by_group = {}
    for r in rows.select("psc_group", "obligation_amount").collect():
        by_group.setdefault(r.psc_group, []).append(r.obligation_amount)
    assert out.keys() == by_group.keys()
    for g, values in by_group.items():
        values.sort()
        n = len(values)
        assert out[g].actions == n
        for q, got in ((0.5, out[g].p50), (0.9, out[g].p90), (0.99, out[g].p99)):
            assert got in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_audit_sample_is_bounded_distinct_and_seeded(spark, staged):
    a = analysis.audit_sample_actions(staged, k=5, seed=1).collect()
    b = analysis.audit_sample_actions(staged, k=5, seed=2).collect()
    counts = {r.psc_group: r.n for r in analysis.one_row_per_transaction(staged)
              .groupBy("psc_group").agg(F.count(F.lit(1)).alias("n")).collect()}
    per_group = {}
    for r in a:
        per_group.setdefault(r.psc_group, []).append(r.transaction_key)
    assert len({r.transaction_key for r in a}) == len(a)
    assert {g: len(v) for g, v in per_group.items()} == {g: min(5, n) for g, n in counts.items()}
    assert {r.transaction_key for r in a} != {r.transaction_key for r in b}


def test_award_vehicle_rollup_counts(spark):
    contracts = spark.createDataFrame(
        [("K1", "V1", None, "S1", Decimal("10")), ("K2", "T1", "V1", "S2", Decimal("5")),
         ("K3", "T2", "T1", "S1", Decimal("1")), ("K4", "T3", "IDV9", "S3", Decimal("7"))],
        "contract_key string, award_piid string, parent_award_piid string, supplier_key string, "
        "net_obligation decimal(28,2)")
    got = {r.root_piid: (r.awards, int(r.net_obligation), r.suppliers, r.max_depth)
           for r in analysis.award_vehicle_rollup(contracts).collect()}
    assert got == {"V1": (3, 16, 2, 2), "IDV9": (1, 7, 1, 1)}


def test_ownership_chain_follows_every_hop(spark):
    staged = spark.createDataFrame(
        [("T1", D("2021-05-01"), "ALPHA", "BETA"), ("T2", D("2019-05-01"), "ALPHA", "ALPHA"),
         ("T3", D("2021-05-01"), "LOOP1", "LOOP2")],
        "transaction_key string, action_date date, parent_name_reported string, parent_name string")
    rules = rules_frame(spark, [("ALPHA", "2020-01-01", "2999-12-31", "BETA"),
                                ("BETA", "1900-01-01", "2999-12-31", "GAMMA"),
                                ("GAMMA", "2021-01-01", "2999-12-31", "DELTA"),
                                ("LOOP1", "1900-01-01", "2999-12-31", "LOOP2"),
                                ("LOOP2", "1900-01-01", "2999-12-31", "LOOP1")])
    got = {r.transaction_key: (r.single_hop_name, r.ultimate_parent_name, r.hops)
           for r in analysis.ownership_chain_closure(staged, rules).collect()}
    assert got == {"T1": ("BETA", "DELTA", 3), "T2": ("ALPHA", "ALPHA", 0), "T3": ("LOOP2", "LOOP2", 1)}


def test_exact_medians_match_brute_force(spark):
    import random
    import statistics
    from spendlens.operators.quantiles import exact_medians
    rng = random.Random(11)
    rows = [("hot", Decimal(rng.randrange(-5000, 5000)) / 100) for _ in range(3000)]
    rows += [("small", Decimal(v)) for v in (5, 1, 3, 3)] + [("one", Decimal("7.25"))]
    rows += [("ties", Decimal("2.00")) for _ in range(50)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {r.g: r.median for r in exact_medians(df, "g", "v", buckets=16).collect()}
    for g in ("hot", "small", "one", "ties"):
        assert got[g] == statistics.median([v for k, v in rows if k == g])


def test_numbering_within_a_hot_key_is_dense_and_ordered(spark):
    from spendlens.operators.sequence import number_within_key
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(7)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(8)
    out = number_within_key(df, "k", [F.col("v").asc()], "n", "total").collect()
    for key, size in (("hot", 5000), ("cold", 7), (None, 2)):
        got = sorted((r.v, r.n, r.total) for r in out if r.k == key)
        assert [n for _, n, _ in got] == list(range(1, size + 1))
        assert {t for _, _, t in got} == {size}


def test_revision_history_agrees_when_keys_are_split(spark, data_root):
    from spendlens.tables import read_contract_actions
    raw = read_contract_actions(spark, f"{data_root}/odd")
    usual = analysis.transaction_revision_history(raw)
    split = analysis.transaction_revision_history(raw, hot_copies=1)
    assert sorted(map(tuple, usual.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_order_numbers_that_repeat_between_vehicles(spark):
    rows = [("0001", "V1", Decimal("5.00"), "s1"), ("0001", "V2", Decimal("7.00"), "s1"), ("V1", None, Decimal("1.00"), "s2")]
    contracts = spark.createDataFrame(
        rows, "award_piid string, parent_award_piid string, net_obligation decimal(28,2), supplier_key string")
    out = {r.root_piid: (r.awards, r.net_obligation, r.max_depth)
           for r in analysis.award_vehicle_rollup(contracts).collect()}
    assert out == {"V1": (2, Decimal("6.00"), 1), "V2": (1, Decimal("7.00"), 1)}


def test_award_depths_through_chains_and_rings(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "gone"), ("e", ""), ("self", "self"), ("under", "self"),
            ("r3", "r1"), ("r1", "r2"), ("r2", "r3"), ("t", "r3"), ("u", "t")]
    links = spark.createDataFrame([(k, "0001", p) for k, p in rows],
                                  "award_key string, award_piid string, parent_award_key string")
    out = {r.award_key: (r.root_award_key, r.depth, r.in_cycle) for r in analysis.award_vehicle_depths(links).collect()}
    assert out == {
        "a": ("a", 0, False), "b": ("a", 1, False), "c": ("a", 2, False), "d": ("gone", 1, False), "e": ("e", 0, False),
        "self": ("self", 0, True), "under": ("self", 1, False), "r1": ("r1", 0, True), "r3": ("r1", 1, True),
        "r2": ("r1", 2, True), "t": ("r1", 2, False), "u": ("r1", 3, False)}


def test_suppliers_without_a_key_neither_enter_nor_leave(spark):
    fact = spark.createDataFrame([("1500", "s1", 2020), ("1500", None, 2020), ("1500", "s1", 2021)],
                                 "psc_key string, supplier_key string, fiscal_year int")
    out = {r.fiscal_year: tuple(r)[2:] for r in analysis.supplier_entry_exit(fact).collect()}
    assert out == {2020: (1, 1, 0), 2021: (1, 0, 1)}


def test_award_that_grew_to_exactly_three_times(spark):
    first = Decimal("5000000.04")
    rows = [("k", "p", "s", "1500", first, first * 3, first * 2, 1)]
    summary = spark.createDataFrame(rows, (
        "contract_key string, award_piid string, supplier_name string, psc_code string, "
        "first_action_obligation decimal(28,2), net_obligation decimal(38,2), "
        "obligation_change_since_first_action decimal(38,2), modification_count long"))
    assert analysis.award_growth_outliers(summary).count() == 1
