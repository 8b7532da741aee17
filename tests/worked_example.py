"""A small data folder whose results can be worked out by hand. All names and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from helpers import raw_frame, raw_row
from spendlens import schemas

ACME = {"recipient_uei": "U1", "recipient_parent_uei": "P1", "recipient_name": "ACME ONE", "recipient_parent_name": "acme holdings ",
        "recipient_state_code": "CA", "recipient_country_code": "USA"}
BOLT = {"recipient_uei": "U2", "recipient_parent_uei": "P2", "recipient_name": "BOLT", "recipient_parent_name": "BOLT CORP",
        "recipient_state_code": "TX", "recipient_country_code": "USA"}
PLACE = {"primary_place_of_performance_country_code": "USA", "primary_place_of_performance_state_code": "CA"}
ABROAD = {"primary_place_of_performance_country_code": "DEU"}


def action(key: str, award: str, day: str, amount: str, **values) -> dict:
    return raw_row(contract_transaction_unique_key=key, contract_award_unique_key=award, award_id_piid=award, action_date=day,
                   action_date_fiscal_year=str(int(day[:4]) + (day[5:7] >= "10")), federal_action_obligation=amount,
                   awarding_agency_code="A1", awarding_sub_agency_code="S1", **values)


ACTIONS = [
    action("T1", "W1", "2023-10-05", "60000000.00", **ACME, **PLACE, product_or_service_code="1510",
           product_or_service_code_description="Fixed wing", number_of_offers_received="1",
           period_of_performance_current_end_date="2024-01-01", transaction_description="First buy"),
    action("T2", "W1", "2023-12-01", "-10000000.00", **ACME, **PLACE, modification_number="P00001", product_or_service_code="1510",
           product_or_service_code_description="FIXED WING", number_of_offers_received="1",
           period_of_performance_current_end_date="2024-03-01"),
    action("T3", "W2", "2023-12-20", "30000000.00", **BOLT, **ABROAD, product_or_service_code="1510",
           product_or_service_code_description="FIXED WING", extent_competed="FULL AND OPEN COMPETITION", naics_code="336412",
           number_of_offers_received="3.0", dod_acquisition_program_description=" none "),
    action("T4", "W3", "2024-01-10", "0.00", **BOLT, **PLACE, product_or_service_code="J015", naics_code="336411",
           product_or_service_code_description="Repair", extent_competed=None, awarding_office_code="OF2",
           dod_acquisition_program_description="Tanker"),
    action("T5", "W4", "2024-01-11", "5.00", **BOLT, product_or_service_code="7110", naics_code="337214"),
]


def write_tables(spark, folder: str) -> str:
    """Write the six input tables and return the folder."""
    day = dt.date.fromisoformat
    tables = {
        "contract_actions": raw_frame(spark, ACTIONS),
        "ownership_rules": spark.createDataFrame(
            [("ACME HOLDINGS", day("2023-11-01"), day("2999-12-31"), "ACME GROUP", "renamed")], schemas.OWNERSHIP_SCHEMA),
        "category_names": spark.createDataFrame([("15", "Aircraft"), ("16", "Parts")], "psc_group string, category_name string"),
        "price_series": spark.createDataFrame([("PX", "Index")], "series_id string, series_name string"),
        "price_series_map": spark.createDataFrame([("DEFAULT", "PX", "all")], "psc_group string, series_id string, basis string"),
        "price_observations": spark.createDataFrame(
            [("PX", f"{2022 + m // 12}-{m % 12 + 1:02d}-01", str(100 + m)) for m in range(9, 26)],
            "series_id string, observation_date string, value string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder
