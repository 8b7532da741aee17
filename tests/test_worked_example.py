"""Results of the jobs over a few made-up actions, worked out by hand."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from spendlens import jobs
from worked_example import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")))


def key(*parts):
    """Surrogate key: the parts, missing ones as empty text, joined by a bar."""
    return hashlib.md5("|".join(p or "" for p in parts).encode()).hexdigest()


D, HOLDINGS, GROUP, BOLT = dt.date.fromisoformat, "ACME HOLDINGS", "ACME GROUP", "BOLT CORP"
OCT, DEC, JAN = D("2023-10-01"), D("2023-12-01"), D("2024-01-01")
M = 1_000_000

# Job, the columns looked at, and the expected rows in any order.
EXPECTED = [
    ("build_dim_agency", "agency_name sub_agency_name office_code office_name", [
        ("AGENCY A", "SUB A", "OF1", None), ("AGENCY A", "SUB A", "OF2", None)]),
    ("build_dim_location", "country_code state_code is_domestic", [("USA", "CA", True), ("DEU", None, False)]),
    ("build_dim_product_service", "psc_key psc_code psc_description psc_group category_name category_type "
     "is_core_aerospace_product", [("1510", "1510", "FIXED WING", "15", "Aircraft", "Products", True),
                                   ("J015", "J015", "Repair", "J", "Unclassified", "Services", False)]),
    ("build_dim_supplier", "supplier_name parent_uei_count recipient_uei_count recipient_name_count primary_state_code "
     "primary_country_code first_action_date last_action_date", [
         (HOLDINGS, 1, 1, 1, "CA", "USA", D("2023-10-05"), D("2023-10-05")),
         (GROUP, 1, 1, 1, "CA", "USA", D("2023-12-01"), D("2023-12-01")),
         (BOLT, 1, 1, 1, "TX", "USA", D("2023-12-20"), D("2024-01-10"))]),
    ("supplier_monthly_metrics", "supplier_name psc_group month_start net_obligation contract_count modification_count "
     "not_competed_obligation group_month_obligation share_of_group_month trailing_12m_obligation", [
         (HOLDINGS, "15", OCT, 60 * M, 1, 0, 60 * M, 60 * M, 1.0, 60 * M),
         (GROUP, "15", DEC, -10 * M, 1, 1, -10 * M, 20 * M, -0.5, -10 * M),
         (BOLT, "15", DEC, 30 * M, 1, 0, None, 20 * M, 1.5, 30 * M), (BOLT, "J", JAN, 0, 1, 0, None, 0, None, 0)]),
    ("category_monthly_metrics", "category_level category_code month_start month_obligation t12m_obligation "
     "t12m_supplier_count hhi not_competed_share", [
         (level, code, *rest) for level, code, other in (("psc", "1510", "J015"), ("psc_group", "15", "J"))
         for code, *rest in ((code, OCT, 60 * M, 60 * M, 1, 10000, 1.0), (code, DEC, 20 * M, 80 * M, 2, 5556, 0.625),
                             (code, JAN, 0, 80 * M, 2, 5556, 0.625), (other, JAN, 0, 0, 0, None, None))]),
    ("contract_risk_summary", "contract_key supplier_name psc_description category_name acquisition_program "
     "end_date_movement_days first_action_obligation net_obligation obligation_change_since_first_action action_count", [
         ("W1", GROUP, "FIXED WING", "Aircraft", None, 60, 60 * M, 50 * M, -10 * M, 2),
         ("W2", BOLT, "FIXED WING", "Aircraft", None, 0, 30 * M, 30 * M, 0, 1),
         ("W3", BOLT, "Repair", "Unclassified", "TANKER", 0, 0, 0, 0, 1)]),
    ("build_fact_transactions", "transaction_key contract_key psc_key date_key obligation_amount end_date_moved_days", [
        ("T1", "W1", "1510", D("2023-10-05"), 60 * M, None), ("T2", "W1", "1510", D("2023-12-01"), -10 * M, 60),
        ("T3", "W2", "1510", D("2023-12-20"), 30 * M, None), ("T4", "W3", "J015", D("2024-01-10"), 0, None)]),
    ("price_coverage", "series_id month_count first_date last_date", [("PX", 17, D("2022-10-01"), D("2024-02-01"))]),
    ("qa_yearly_totals", "fiscal_year scope_basis transactions contracts suppliers net_obligation deobligations zero_dollar_rows", [
        (2024, "industry only", 1, 1, 1, 0, None, 1), (2024, "product and industry", 3, 2, 3, 80 * M, -10 * M, 0)]),
    ("qa_field_coverage", "fiscal_year transactions competition_not_reported_share offers_missing_share "
     "program_named_dollar_share", [(2024, 4, 0.25, 0.25, 0.0)]),
    ("qa_top_suppliers", "supplier_name parent_uei_count recipient_name_count net_obligation", [
        (HOLDINGS, 1, 1, 60 * M), (BOLT, 1, 1, 30 * M), (GROUP, 1, 1, -10 * M)]),
    ("qa_supplier_by_year", "supplier_name fiscal_year net_obligation", [(HOLDINGS, 2024, 60 * M)]),
    ("qa_reported_names", "fiscal_year supplier_name parent_name_reported parent_uei recipient_name net_obligation", [
        (2024, HOLDINGS, "ACME HOLDINGS", "P1", "ACME ONE", 60 * M)]),
    ("extract_category_group", "psc_group category_name category_type is_core_aerospace_product", [
        ("15", "Aircraft", "Products", True), ("J", "Unclassified", "Services", False)]),
    ("extract_group_monthly", "psc_group month_start t12m_obligation share_of_total_obligation is_material priority_rank", [
        ("15", OCT, 60 * M, 1.0, False, None), ("15", DEC, 80 * M, 1.0, False, None), ("15", JAN, 80 * M, 1.0, False, None),
        ("J", JAN, 0, 0.0, False, None)]),
    ("extract_detail_monthly", "psc_code psc_description psc_group month_start t12m_obligation priority_rank", [
        ("1510", "FIXED WING", "15", OCT, 60 * M, None), ("1510", "FIXED WING", "15", DEC, 80 * M, None),
        ("1510", "FIXED WING", "15", JAN, 80 * M, None), ("J015", "Repair", "J", JAN, 0, None)]),
    ("extract_supplier_monthly", "supplier_name psc_group month_start net_obligation not_competed_obligation", [
        (HOLDINGS, "15", OCT, 60 * M, 60 * M), (GROUP, "15", DEC, -10 * M, -10 * M), (BOLT, "15", DEC, 30 * M, 0),
        (BOLT, "J", JAN, 0, 0)]),
    ("extract_contracts", "award_piid supplier_name psc_group is_not_competed net_obligation", [
        ("W1", GROUP, "15", True, 50 * M), ("W2", BOLT, "15", False, 30 * M)]),
    ("supplier_measures_by_group_year", "psc_group fiscal_year supplier_obligation not_competed_share modifications "
     "active_suppliers", [("15", 2024, 80 * M, 0.625, 1, 2), ("J", 2024, 0, None, 0, 0)]),
    ("supplier_risk_table", "supplier_name supplier_obligation supplier_share not_competed_share modifications", [
        (HOLDINGS, 60 * M, 0.75, 1.0, 0), (BOLT, 30 * M, 0.375, 0.0, 0), (GROUP, -10 * M, -0.125, 1.0, 1)]),
    ("top_suppliers_by_group", "psc_group supplier_name supplier_obligation", [
        ("15", HOLDINGS, 60 * M), ("15", BOLT, 30 * M), ("15", GROUP, -10 * M), ("J", BOLT, 0)]),
    ("contract_drilldown", "award_piid supplier_name psc_code net_obligation end_date_movement_days", [
        ("W1", GROUP, "1510", 50 * M, 60)]),
    ("contract_value_by_group", "psc_group is_not_competed contract_count contract_value", [
        ("15", False, 1, 30 * M), ("15", True, 1, 50 * M)]),
    ("check_hhi_bounds", "category_code", []),
    ("check_score_bounds", "category_code", []),
    ("check_reconciliation", "check_name", []),
    ("check_material_groups_named", "category_code", []),
    ("check_ownership_overlap", "reported_parent_name", []),
]


@pytest.mark.parametrize("job, columns, expected", EXPECTED, ids=[job for job, *_ in EXPECTED])
def test_job(spark, folder, job, columns, expected):
    found = getattr(jobs, job)(spark, folder).select(*columns.split()).collect()
    rows = [tuple(int(v) if isinstance(v, Decimal) else v for v in row) for row in found]  # all amounts are whole
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_surrogate_keys(spark, folder):
    fact = jobs.build_fact_transactions(spark, folder).filter("transaction_key = 'T3'").first()
    assert (fact.supplier_key, fact.agency_key, fact.location_key) == (
        key(BOLT), key("AGENCY A", "SUB A", "OF1"), key("DEU", None))


def test_calendar(spark, folder):
    days = jobs.build_dim_date(spark, folder)
    assert days.count() == (D("2024-01-31") - D("2017-10-01")).days + 1
    rows = {r.date_key: tuple(r)[1:] for r in days.filter("date_key IN ('2023-09-30', '2023-10-01')").collect()}
    assert rows == {D("2023-09-30"): (D("2023-09-01"), 2023, 9, 2023, 4), OCT: (OCT, 2023, 10, 2024, 1)}
    months = {r.month_start: tuple(r)[1:] for r in jobs.extract_month(spark, folder).collect()}
    assert len(months) == 76 and months[OCT] == (2024, 1, "FY2024", "Oct 2023")


def test_yearly_price_change(spark, folder):
    for job in (jobs.build_price_fact, jobs.extract_price_index):
        rows = {r.month_start: r for r in job(spark, folder).collect()}
        assert len(rows) == 17 and rows[D("2023-09-01")].yoy_change is None
        assert (rows[OCT].index_value, rows[OCT].yoy_change) == (121, pytest.approx(121 / 109 - 1))


def test_data_tests_pass(spark, folder):
    for job, count in ((jobs.check_staging_tests, 10), (jobs.check_warehouse_keys, 21)):
        results = job(spark, folder).collect()
        assert len(results) == count and not any(r.failures for r in results)
