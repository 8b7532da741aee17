"""Small input builders for tests. All names, codes and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from spendlens import schemas

LOADED = dt.datetime(2024, 1, 1, 0, 0, 0)


def raw_row(**values) -> dict:
    """A raw action with in-scope defaults; keyword arguments override columns."""
    row = {c: None for c in schemas.RAW_COLUMNS}
    row.update({
        "contract_transaction_unique_key": "T1", "contract_award_unique_key": "AW1",
        "award_id_piid": "PIID1", "modification_number": "0",
        "federal_action_obligation": "100.00", "action_date": "2020-01-15",
        "action_date_fiscal_year": "2020", "period_of_performance_current_end_date": "2021-01-01",
        "awarding_agency_name": "AGENCY A", "awarding_sub_agency_name": "SUB A",
        "awarding_office_code": "OF1", "recipient_uei": "UEI000000001", "recipient_name": "ACME WORKS",
        "recipient_parent_name": "ACME HOLDINGS", "recipient_parent_uei": "UEI000000000",
        "product_or_service_code": "1510", "naics_code": "336411", "extent_competed": "NOT COMPETED",
        "last_modified_date": "2020-01-20 00:00:00", "_source_file": "FY2020_A1_actions_full_20201109.zip",
        "_loaded_at": LOADED,
    })
    row.update(values)
    return row


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in schemas.RAW_COLUMNS) for r in rows], schemas.RAW_SCHEMA)


def rules_frame(spark, rules: list[tuple]):
    """(reported name, valid_from, valid_to, supplier) tuples with ISO dates."""
    return spark.createDataFrame(
        [(n, dt.date.fromisoformat(a), dt.date.fromisoformat(b), s, "test") for n, a, b, s in rules],
        schemas.OWNERSHIP_SCHEMA)


FACT_SCHEMA = T.StructType([
    T.StructField("transaction_key", T.StringType()),
    T.StructField("contract_key", T.StringType()),
    T.StructField("supplier_key", T.StringType()),
    T.StructField("psc_key", T.StringType()),
    T.StructField("action_month", T.DateType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("is_modification", T.BooleanType()),
    T.StructField("is_not_competed", T.BooleanType()),
    T.StructField("obligation_amount", T.DecimalType(18, 2)),
    T.StructField("end_date_moved_days", T.IntegerType()),
])


def fact_frame(spark, rows: list[tuple]):
    """(supplier, psc, month 'YYYY-MM', amount, not_competed) tuples as fact rows."""
    out = []
    for i, (supplier, psc, month, amount, nc) in enumerate(rows):
        first = dt.date.fromisoformat(month + "-01")
        out.append((f"T{i}", f"C{i}", supplier, psc, first, first.year, False, nc, Decimal(str(amount)), None))
    return spark.createDataFrame(out, FACT_SCHEMA)
