"""Column lists and Spark schemas of the raw and lookup tables.

Raw archive columns are all text and are matched by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 60 archive columns every contract file must carry, in archive order.
ARCHIVE_COLUMNS = (
    "contract_transaction_unique_key", "contract_award_unique_key", "award_id_piid",
    "modification_number", "transaction_number", "parent_award_id_piid",
    "federal_action_obligation", "total_dollars_obligated",
    "base_and_exercised_options_value", "current_total_value_of_award",
    "base_and_all_options_value", "potential_total_value_of_award",
    "action_date", "action_date_fiscal_year", "period_of_performance_start_date",
    "period_of_performance_current_end_date", "period_of_performance_potential_end_date",
    "awarding_agency_code", "awarding_agency_name", "awarding_sub_agency_code",
    "awarding_sub_agency_name", "awarding_office_code", "awarding_office_name",
    "recipient_uei", "recipient_name", "recipient_name_raw", "cage_code",
    "recipient_parent_uei", "recipient_parent_name", "recipient_country_code",
    "recipient_state_code", "recipient_city_name",
    "primary_place_of_performance_country_code", "primary_place_of_performance_state_code",
    "primary_place_of_performance_city_name",
    "award_type_code", "award_type", "type_of_contract_pricing_code",
    "type_of_contract_pricing", "transaction_description",
    "prime_award_base_transaction_description", "action_type_code", "action_type",
    "product_or_service_code", "product_or_service_code_description",
    "naics_code", "naics_description",
    "dod_acquisition_program_code", "dod_acquisition_program_description",
    "extent_competed_code", "extent_competed", "solicitation_procedures",
    "other_than_full_and_open_competition", "number_of_offers_received",
    "undefinitized_action", "multi_year_contract",
    "contracting_officers_determination_of_business_size",
    "usaspending_permalink", "initial_report_date", "last_modified_date",
)

# Lineage columns added by the loader.
SOURCE_FILE = "_source_file"
LOADED_AT = "_loaded_at"
RAW_COLUMNS = ARCHIVE_COLUMNS + (SOURCE_FILE, LOADED_AT)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ARCHIVE_COLUMNS]
    + [
        T.StructField(SOURCE_FILE, T.StringType(), True),
        T.StructField(LOADED_AT, T.TimestampType(), True),
    ]
)

# Archive columns that staging or the raw views read, in archive order. Copies of one
# transaction that differ only outside these columns stage identically, so ties
# between copies are broken on these alone and the other columns are never scanned.
COPY_TIE_BREAK_COLUMNS = (
    "contract_transaction_unique_key", "contract_award_unique_key", "award_id_piid",
    "modification_number", "parent_award_id_piid", "federal_action_obligation",
    "current_total_value_of_award", "base_and_all_options_value", "potential_total_value_of_award",
    "action_date", "action_date_fiscal_year", "period_of_performance_start_date",
    "period_of_performance_current_end_date", "period_of_performance_potential_end_date",
    "awarding_agency_code", "awarding_agency_name", "awarding_sub_agency_name",
    "awarding_office_code", "awarding_office_name", "recipient_uei", "recipient_name",
    "recipient_parent_uei", "recipient_parent_name", "recipient_country_code", "recipient_state_code",
    "primary_place_of_performance_country_code", "primary_place_of_performance_state_code",
    "award_type", "type_of_contract_pricing", "transaction_description", "action_type",
    "product_or_service_code", "product_or_service_code_description", "naics_code", "naics_description",
    "dod_acquisition_program_description", "extent_competed", "number_of_offers_received",
    "usaspending_permalink", "last_modified_date",
)

# The 16 raw columns the raw-table views show.
RAW_VIEW_COLUMNS = (
    "contract_transaction_unique_key", "contract_award_unique_key", "modification_number",
    "federal_action_obligation", "action_date", "awarding_agency_code", "recipient_uei",
    "recipient_parent_name", "product_or_service_code", "naics_code", "extent_competed",
    "number_of_offers_received", "transaction_description", "last_modified_date",
    SOURCE_FILE, LOADED_AT,
)

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("net_obligation_loaded", T.DecimalType(28, 2), True),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("load_number", T.LongType(), True),
    T.StructField("folder", T.StringType(), True),
])

VERSION_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), True),
    T.StructField("folder", T.StringType(), True),
])

MERGE_LOG_SCHEMA = T.StructType([
    T.StructField("merge_number", T.LongType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("whole", T.BooleanType(), True),
])

PRICE_HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType(), True),
    T.StructField("observation_date", T.DateType(), True),
    T.StructField("index_value", T.DecimalType(18, 6), True),
])

OWNERSHIP_SCHEMA = T.StructType([
    T.StructField("reported_parent_name", T.StringType(), True),
    T.StructField("valid_from", T.DateType(), True),
    T.StructField("valid_to", T.DateType(), True),
    T.StructField("supplier_name", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])

CATEGORY_NAMES_SCHEMA = T.StructType([
    T.StructField("psc_group", T.StringType(), True),
    T.StructField("category_name", T.StringType(), True),
])

PRICE_SERIES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType(), True),
    T.StructField("series_name", T.StringType(), True),
])

PRICE_MAP_SCHEMA = T.StructType([
    T.StructField("psc_group", T.StringType(), True),
    T.StructField("series_id", T.StringType(), True),
    T.StructField("basis", T.StringType(), True),
])

PRICE_OBSERVATION_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType(), True),
    T.StructField("observation_date", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

MONEY = T.DecimalType(18, 2)
INDEX = T.DecimalType(18, 6)
