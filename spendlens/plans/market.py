"""What single awards and single mergers do to the concentration of a product group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from .. import functions as fn
from ..operators.trailing import expand_trailing
from .marts import observed_months

GROUP_MONTH = ("psc_group", "month_start")


def _index(squares: Column, total: Column) -> Column:
    """The index of positive supplier dollars from their squares' sum and their sum; NULL without any."""
    return F.when(total > 0, F.round(F.lit(10000) * squares / (total * total), 0)).cast("int")


def hhi_trend_with_drivers(fact: DataFrame, metrics: DataFrame, groups: DataFrame,
                           months: int = config.TRAILING_MONTHS) -> DataFrame:
    """HHI trend of each core product group, with the award that has the most trailing dollars.

    ``hhi_without_largest`` leaves that award out: only the suppliers it was placed with change, so the
    two sums behind the index are corrected for them instead of computed anew for each award.
    """
    core = groups.filter("is_core_aerospace_product").select("psc_group", "category_name")
    trend = metrics.filter("category_level = 'psc_group'").select(
        F.col("category_code").alias("psc_group"), "month_start", "hhi").join(core, "psc_group")
    earlier = trend.select("psc_group", F.add_months("month_start", 1).alias("month_start"), F.col("hhi").alias("_before"))

    spend = fact.withColumn("psc_group", fn.category_group(F.col("psc_key"))).join(core, "psc_group", "left_semi")
    monthly = spend.groupBy("psc_group", "contract_key", "supplier_key", "action_month").agg(
        F.sum("obligation_amount").alias("_amount"))
    trailing = expand_trailing(monthly, "action_month", observed_months(fact), months)
    placed = trailing.groupBy(*GROUP_MONTH, "contract_key", "supplier_key").agg(
        F.sum("_amount").cast("decimal(28,2)").alias("_placed"))
    awards = placed.groupBy(*GROUP_MONTH, "contract_key").agg(F.sum("_placed").alias("_award"))
    largest = awards.filter("_award > 0").groupBy(*GROUP_MONTH).agg(
        F.min_by("contract_key", F.struct(-F.col("_award"), F.col("contract_key"))).alias("largest_contract_key"))

    # Each supplier's dollars with and without the largest award.
    with_largest = placed.join(largest, list(GROUP_MONTH), "left")
    own = F.when(F.col("contract_key") == F.col("largest_contract_key"), F.col("_placed"))
    suppliers = with_largest.groupBy(*GROUP_MONTH, "supplier_key").agg(
        F.sum("_placed").cast("decimal(28,2)").alias("_all"), F.sum(own).cast("decimal(28,2)").alias("_own"),
        F.max("largest_contract_key").alias("largest_contract_key"))
    full = F.greatest("_all", F.lit(0)).cast("decimal(18,2)")
    rest = F.greatest(F.col("_all") - F.col("_own"), F.lit(0)).cast("decimal(18,2)")
    change = F.when(F.col("_own").isNotNull(), rest - full)
    square_change = F.when(F.col("_own").isNotNull(), rest * rest - full * full)
    sums = suppliers.groupBy(*GROUP_MONTH).agg(
        F.max("largest_contract_key").alias("largest_contract_key"),
        (F.sum(full) + F.coalesce(F.sum(change), F.lit(0))).cast("decimal(19,2)").alias("_total"),
        (F.sum(full * full) + F.coalesce(F.sum(square_change), F.lit(0))).alias("_squares"))
    return trend.join(earlier, list(GROUP_MONTH), "left").join(sums, list(GROUP_MONTH), "left").select(
        "psc_group", "month_start", "category_name", "hhi", (F.col("hhi") - F.col("_before")).alias("hhi_change"),
        "largest_contract_key", F.when(F.col("largest_contract_key").isNull(), F.col("hhi")).otherwise(
            _index(F.col("_squares"), F.col("_total"))).alias("hhi_without_largest"))


def merger_concentration_screen(fact: DataFrame, suppliers: DataFrame, month: str, min_hhi: float = 2500,
                                min_rise: float = 200, months: int = config.TRAILING_MONTHS) -> DataFrame:
    """Supplier pairs of a product group whose merger would lift its HHI by ``min_rise`` to ``min_hhi`` or more.

    A merger lifts the index by 20,000 times the product of the two shares. So both suppliers need a share of
    ``min_rise`` / 20,000 at least, and a group has at most 20,000 / ``min_rise`` such suppliers to pair up, however
    many it has in all.
    """
    last = F.lit(month).cast("date")
    window = fact.filter(F.col("action_month").between(F.add_months(last, 1 - months), last))
    spend = window.filter("supplier_key IS NOT NULL").groupBy(fn.category_group(F.col("psc_key")).alias("psc_group"), "supplier_key").agg(
        F.sum("obligation_amount").alias("dollars")).filter("dollars > 0")
    totals = spend.groupBy("psc_group").agg(
        F.sum("dollars").cast("double").alias("total"),
        F.sum(F.col("dollars").cast("double") * F.col("dollars").cast("double")).alias("squares"))
    shares = spend.join(totals, "psc_group").select(
        "psc_group", "supplier_key", "dollars", (F.col("dollars").cast("double") / F.col("total")).alias("share"),
        (10000 * F.col("squares") / (F.col("total") * F.col("total"))).alias("hhi_before"))
    # A little below the bound, as shares are rounded; the exact test follows.
    able = shares.filter(F.col("share") >= 0.999 * min_rise / 20000).join(
        suppliers.select("supplier_key", F.col("supplier_name").alias("name")), "supplier_key").drop("supplier_key")
    other = able.select("psc_group", *(F.col(c).alias(f"other_{c}") for c in ("name", "dollars", "share")))
    first = (F.col("dollars") > F.col("other_dollars")) | (
        (F.col("dollars") == F.col("other_dollars")) & (F.col("name") < F.col("other_name")))
    after = F.col("hhi_before") + 20000 * F.col("share") * F.col("other_share")
    return able.join(other, "psc_group").filter(first).select(
        "psc_group", F.col("name").alias("supplier_a"), F.col("other_name").alias("supplier_b"),
        F.col("share").alias("share_a"), F.col("other_share").alias("share_b"), "hhi_before",
        after.alias("hhi_after")).filter(
        (F.col("hhi_after") >= min_hhi) & (F.col("hhi_after") - F.col("hhi_before") >= min_rise))
