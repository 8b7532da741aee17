"""Report extracts: the flat tables a report tool imports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from .. import functions as fn
from ..operators.joins import bounded_broadcast

SCORE_COLUMNS = ("month_start", "month_obligation", "t12m_obligation", "t12m_supplier_count",
                 "hhi", "concentration_band", "top4_share", "top_supplier_share",
                 "not_competed_share", "modifications_per_new_award", "extension_rate",
                 "price_yoy_change", "cost_escalation_exposure", "is_material", "risk_score",
                 "share_of_total_obligation", "priority_tier")


def extract_month(dates: DataFrame) -> DataFrame:
    """One row per calendar month with fiscal year and quarter and display labels."""
    months = dates.groupBy("month_start").agg(F.max("fiscal_year").alias("fiscal_year"),
                                              F.max("fiscal_quarter").alias("fiscal_quarter"))
    return months.select(
        "month_start", "fiscal_year", "fiscal_quarter",
        F.concat(F.lit("FY"), F.col("fiscal_year").cast("string")).alias("fiscal_year_label"),
        F.date_format("month_start", "MMM yyyy").alias("month_label"))


def extract_category_group(products: DataFrame) -> DataFrame:
    """One row per product group: name, type and core flag."""
    return products.groupBy("psc_group").agg(
        F.max("category_name").alias("category_name"),
        F.max("category_type").alias("category_type"),
        F.bool_or("is_core_aerospace_product").alias("is_core_aerospace_product"))


def extract_group_monthly(scores: DataFrame) -> DataFrame:
    """Group-level scores with the tier's leading digit as ``priority_rank``."""
    return scores.filter(F.col("category_level") == "psc_group").select(
        F.col("category_code").alias("psc_group"), *SCORE_COLUMNS,
        fn.priority_rank(F.col("priority_tier")).alias("priority_rank"))


def extract_detail_monthly(scores: DataFrame, products: DataFrame) -> DataFrame:
    """Code-level scores with description, group and ``priority_rank``."""
    p = bounded_broadcast(products.select("psc_code", "psc_description", "psc_group"))
    codes = scores.filter(F.col("category_level") == "psc")
    joined = codes.join(p, codes["category_code"] == p["psc_code"], "inner")
    return joined.select("psc_code", "psc_description", "psc_group", *SCORE_COLUMNS,
                         fn.priority_rank(F.col("priority_tier")).alias("priority_rank"))


def extract_supplier_monthly(supplier_mart: DataFrame) -> DataFrame:
    """The supplier mart's additive columns, missing not-competed dollars as 0."""
    return supplier_mart.select(
        "supplier_key", "supplier_name", "psc_group", "month_start", "net_obligation",
        "contract_count", "modification_count",
        F.coalesce(F.col("not_competed_obligation"), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)").alias("not_competed_obligation"))


CONTRACT_COLUMNS = ("award_piid", "supplier_name", "psc_code", "psc_description", "psc_group",
                    "acquisition_program", "award_type", "pricing_type", "extent_competed",
                    "is_not_competed", "offers_received", "first_action_date", "last_action_date",
                    "first_recorded_end_date", "latest_end_date", "end_date_movement_days",
                    "first_action_obligation", "net_obligation", "action_count",
                    "modification_count", "has_base_action_in_window", "usaspending_permalink")


def extract_contracts(summary: DataFrame, products: DataFrame,
                      minimum: float = config.CONTRACT_EXTRACT_MINIMUM) -> DataFrame:
    """Awards whose absolute net dollars reach ``minimum``, with their product group."""
    p = bounded_broadcast(products.select(F.col("psc_code").alias("_code"), "psc_group"))
    large = summary.filter(F.abs("net_obligation") >= minimum)
    joined = large.join(p, large["psc_code"] == p["_code"], "inner")
    return joined.select(*CONTRACT_COLUMNS)


def extract_price_index(price_fact: DataFrame) -> DataFrame:
    return price_fact.select("series_id", "series_name", "month_start", "index_value", "yoy_change")


def ordered(df: DataFrame, keys: list[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, descending) pairs with NULLs after values ascending and before
    values descending."""
    cols = [F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in keys]
    return df.orderBy(*cols)
