"""Where report figures come from: daily loads, and the actions behind a month's trailing spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config, schemas
from ..sources.raw_store import load_log_rows
from .staging import in_scope_actions


def load_health_by_day(raw: DataFrame) -> DataFrame:
    """Per day of loading: files, rows, dollars, and how many transactions were new or known from earlier days.

    One aggregation collects the days that loaded each transaction; the first of them saw it as new.
    """
    day = F.to_date(schemas.LOADED_AT)
    log = load_log_rows(raw.withColumn("load_date", day), "load_date")
    files = log.groupBy("load_date").agg(
        F.count("source_file").alias("files"), F.sum("rows_read").alias("rows_read"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("net_obligation_loaded").cast("decimal(38,2)").alias("net_obligation_loaded"))
    days = in_scope_actions(raw).filter("contract_transaction_unique_key IS NOT NULL").groupBy(
        "contract_transaction_unique_key").agg(F.sort_array(F.collect_set(day)).alias("days"))
    seen = days.select(F.posexplode("days").alias("place", "load_date")).groupBy("load_date").agg(
        F.count_if(F.col("place") == 0).alias("new_transactions"),
        F.count_if(F.col("place") > 0).alias("known_transactions"))
    return files.join(seen, "load_date", "left").fillna(0, ["new_transactions", "known_transactions"])


def trace_trailing_spend(staged: DataFrame, scores: DataFrame, month: str,
                         months: int = config.TRAILING_MONTHS) -> DataFrame:
    """Every staged action in the trailing window of ``month``, with its archive file and its code's priority tier.

    The amounts of a code add up to its trailing obligation in the report, and those of the first tier to the
    headline figure.
    """
    last = F.lit(month).cast("date")
    tiers = scores.filter((F.col("category_level") == "psc") & (F.col("month_start") == last)).select(
        F.col("category_code").alias("psc_code"), "priority_tier")
    return staged.filter(F.col("action_month").between(F.add_months(last, 1 - months), last)).join(
        tiers, "psc_code", "left").select(
        "transaction_key", "parent_name", "award_key", "psc_code", "action_date", "obligation_amount", "source_file",
        "priority_tier")
