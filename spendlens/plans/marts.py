"""Marts: trailing 12-month category indicators, supplier spend, risk scores and the
award drilldown.

Both category levels (PSC code and PSC group) are built in one pass by exploding
each code's sums into their two (level, code) pairs. Dollars are summed per category,
supplier and month *before* the trailing expansion, so the expansion multiplies a
pre-aggregated table, never the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .. import functions as fn
from ..operators.concentration import concentration
from ..operators.joins import bounded_broadcast
from ..operators.trailing import expand_trailing

CATEGORY_KEYS = ("category_level", "category_code", "month_start")


def observed_months(fact: DataFrame) -> DataFrame:
    """Distinct action months of the fact: the month list of every trailing mart."""
    return fact.select(F.col("action_month").alias("month_start")).distinct()


def with_levels(fact: DataFrame) -> DataFrame:
    """Each fact row once per category level: ('psc', code) and ('psc_group', group)."""
    code = F.col("psc_key")
    levels = F.array(
        F.struct(F.lit("psc").alias("category_level"), code.alias("category_code")),
        F.struct(F.lit("psc_group").alias("category_level"), fn.category_group(code).alias("category_code")))
    return fact.withColumn("_level", F.explode(levels)).select("*", "_level.*").drop("_level")


def category_monthly_metrics(fact: DataFrame, months: int = config.TRAILING_MONTHS) -> DataFrame:
    """Trailing spend, supplier count, HHI, top shares and not-competed share per
    (level, code, observed month). A category has a row in month m when it had any
    action in the window ending at m, so idle months appear with month_obligation 0."""
    by_code = fact.groupBy("psc_key", "supplier_key", "action_month").agg(
        F.sum("obligation_amount").alias("_amount"),
        F.sum(F.when(F.col("is_not_competed"), F.col("obligation_amount"))).alias("_nc_amount"))
    # Dealt without the month, a supplier's months lie together, and the copies that the expansion makes need no shuffle.
    # The number is given, since parts joined up by their size before the expansion would be too large after it.
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_levels(by_code).repartition(parts, "category_level", "category_code", "supplier_key")
    monthly = dealt.groupBy("category_level", "category_code", "supplier_key", "action_month").agg(
        F.sum("_amount").cast("decimal(28,2)").alias("_amount"), F.sum("_nc_amount").cast("decimal(28,2)").alias("_nc_amount"))
    trailing = expand_trailing(monthly, "action_month", observed_months(fact), months)
    per_supplier = trailing.groupBy(*CATEGORY_KEYS, "supplier_key").agg(
        F.sum("_amount").alias("_t12m"),
        F.sum("_nc_amount").alias("_nc"),
        F.sum(F.when(F.col("_offset") == 0, F.col("_amount"))).alias("_current"))
    stats = concentration(
        per_supplier, CATEGORY_KEYS, "supplier_key", "_t12m",
        extra_aggs=[F.sum("_nc").alias("_nc_total"), F.sum("_current").alias("_month_total")])
    return stats.select(
        *CATEGORY_KEYS,
        F.coalesce(F.col("_month_total"), F.lit(0)).cast("decimal(38,2)").alias("month_obligation"),
        "t12m_obligation", "t12m_supplier_count", "hhi", "top4_share", "top_supplier_share",
        fn.safe_ratio(F.coalesce(F.col("_nc_total"), F.lit(0)), F.col("t12m_obligation")).alias("not_competed_share"))


def category_monthly_behavior(fact: DataFrame, months: int = config.TRAILING_MONTHS,
                              extension_days: int = config.EXTENSION_DAYS) -> DataFrame:
    """Trailing counts of new awards, modifications and end-date extensions over
    ``extension_days``, with modifications per new award and the extension rate."""
    mod = F.col("is_modification")
    monthly = with_levels(fact).groupBy("category_level", "category_code", "action_month").agg(
        F.count_if(~mod).alias("_new"),
        F.count_if(mod).alias("_mods"),
        F.count_if(mod & (F.col("end_date_moved_days") > extension_days)).alias("_ext"))
    trailing = expand_trailing(monthly, "action_month", observed_months(fact), months)
    agg = trailing.groupBy(*CATEGORY_KEYS).agg(
        F.sum("_new").cast("bigint").alias("t12m_new_awards"),
        F.sum("_mods").cast("bigint").alias("t12m_modifications"),
        F.sum("_ext").cast("bigint").alias("t12m_extensions"))
    return agg.select(
        *CATEGORY_KEYS, "t12m_new_awards", "t12m_modifications", "t12m_extensions",
        fn.safe_ratio(F.col("t12m_modifications"), F.col("t12m_new_awards")).alias("modifications_per_new_award"),
        fn.safe_ratio(F.col("t12m_extensions"), F.col("t12m_modifications")).alias("extension_rate"))


def supplier_monthly_metrics(fact: DataFrame, suppliers: DataFrame,
                             months: int = config.TRAILING_MONTHS) -> DataFrame:
    """Supplier spend per (supplier, group, month) with its share of the group's month
    and a calendar trailing sum over the supplier's own active months."""
    grouped = fact.withColumn("psc_group", fn.category_group(F.col("psc_key")))
    monthly = grouped.groupBy("supplier_key", "psc_group", F.col("action_month").alias("month_start")).agg(
        F.sum("obligation_amount").cast("decimal(28,2)").alias("net_obligation"),
        F.count_distinct("contract_key").cast("bigint").alias("contract_count"),
        F.count_if(F.col("is_modification")).cast("bigint").alias("modification_count"),
        F.sum(F.when(F.col("is_not_competed"), F.col("obligation_amount"))).cast("decimal(28,2)").alias("not_competed_obligation"))
    names = bounded_broadcast(suppliers.select("supplier_key", "supplier_name"))
    named = monthly.join(names, "supplier_key", "inner")
    totals = named.groupBy("psc_group", "month_start").agg(
        F.sum("net_obligation").cast("decimal(38,2)").alias("group_month_obligation"))
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing = (Window.partitionBy("supplier_key", "psc_group").orderBy(month_index)
                .rangeBetween(-(months - 1), 0))
    return named.join(totals, ["psc_group", "month_start"]).select(
        "supplier_key", "psc_group", "month_start", "net_obligation", "contract_count",
        "modification_count", "not_competed_obligation", "supplier_name",
        "group_month_obligation",
        fn.safe_ratio(F.col("net_obligation"), F.col("group_month_obligation")).alias("share_of_group_month"),
        F.sum("net_obligation").over(trailing).cast("decimal(38,2)").alias("trailing_12m_obligation"))


def default_series(price_map: DataFrame) -> str | None:
    """The series of the DEFAULT mapping row (one value, read once)."""
    return price_map.filter(F.col("psc_group") == "DEFAULT").agg(F.min("series_id")).first()[0]


def attach_price_change(metrics: DataFrame, price_map: DataFrame, price_fact: DataFrame) -> DataFrame:
    """The group's price series (else the DEFAULT series) and its change that month.

    ``price_series_id`` comes from the matched price row, so a missing month leaves it
    NULL along with the change.
    """
    mapped = bounded_broadcast(price_map.select(F.col("psc_group").alias("_map_group"),
                                                F.col("series_id").alias("_mapped_series")))
    default = default_series(price_map)
    prices = bounded_broadcast(price_fact.select(
        F.col("series_id").alias("price_series_id"), F.col("month_start").alias("_price_month"),
        F.col("yoy_change").alias("price_yoy_change")))
    group = fn.category_group(F.col("category_code"))
    with_series = (metrics.join(mapped, group == F.col("_map_group"), "left")
                          .withColumn("_series", F.coalesce(F.col("_mapped_series"), F.lit(default))))
    return (with_series.join(prices, (F.col("_series") == F.col("price_series_id"))
                             & (F.col("month_start") == F.col("_price_month")), "left")
                       .drop("_map_group", "_mapped_series", "_series", "_price_month"))


RANKED_INDICATORS = ("hhi", "not_competed_share", "modifications_per_new_award",
                     "extension_rate", "price_yoy_change")


def category_risk_scores(metrics: DataFrame, behavior: DataFrame, price_map: DataFrame,
                         price_fact: DataFrame, names: DataFrame,
                         material: float = config.MATERIAL_T12M, score: float = config.HIGH_SCORE,
                         spend: float = config.LARGE_T12M) -> DataFrame:
    """Indicators, concentration band, material-only percentile score and priority tier
    per (level, code, month).

    Material rows (trailing spend at least ``material``) get five ascending percent
    ranks within their level and month; NULL indicators rank as 0 but stay NULL.
    The raw score is 100 x the rank sum / 5; the tier uses the raw score, the
    displayed score is rounded half to even.
    """
    rates = behavior.select(*CATEGORY_KEYS, "modifications_per_new_award", "extension_rate")
    base = (metrics.withColumn("not_competed_share", fn.clamp_share(F.col("not_competed_share")))
                   .join(rates, list(CATEGORY_KEYS), "left"))
    priced = attach_price_change(base, price_map, price_fact)
    t12m = F.col("t12m_obligation")
    is_material = F.coalesce(t12m >= F.lit(material), F.lit(False))
    scored_input = (priced
                    .withColumn("cost_escalation_exposure", t12m.cast("double") * F.col("price_yoy_change"))
                    .withColumn("is_material", is_material))
    level_month = Window.partitionBy("category_level", "month_start", "is_material")
    ranks = [F.percent_rank().over(level_month.orderBy(F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
             for c in RANKED_INDICATORS]
    rank_sum = ranks[0] + ranks[1] + ranks[2] + ranks[3] + ranks[4]
    raw = F.when(F.col("is_material"), F.lit(100.0) * rank_sum / F.lit(5.0))
    scored = scored_input.withColumn("_raw_score", raw)
    totals = Window.partitionBy("category_level", "month_start")
    level_total = F.sum(t12m).over(totals)
    group_names = name_categories_by_code(scored, names)
    return group_names.select(
        *CATEGORY_KEYS, "month_obligation", "t12m_obligation", "t12m_supplier_count", "hhi",
        "top4_share", "top_supplier_share", "not_competed_share", "modifications_per_new_award",
        "extension_rate", "price_series_id", "price_yoy_change", "cost_escalation_exposure",
        "is_material", "category_name",
        fn.concentration_band(F.col("hhi")).alias("concentration_band"),
        F.bround(F.col("_raw_score"), 0).cast("int").alias("risk_score"),
        fn.safe_ratio(t12m, level_total).alias("share_of_total_obligation"),
        fn.priority_tier(F.col("_raw_score"), t12m, F.col("is_material"), score, spend).alias("priority_tier"))


def name_categories_by_code(df: DataFrame, names: DataFrame) -> DataFrame:
    """The name of the group a category code belongs to (codes and groups alike)."""
    from .warehouse import name_categories
    with_group = df.withColumn("_group", fn.category_group(F.col("category_code")))
    return name_categories(with_group, names, "_group").drop("_group")


def contract_risk_summary(contracts: DataFrame, suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Award drilldown: the contract dimension with supplier and category names and the
    growth of net dollars since the first action."""
    s = bounded_broadcast(suppliers.select("supplier_key", "supplier_name"))
    p = bounded_broadcast(products.select("psc_key", "psc_code", "psc_description", "category_name"))
    joined = contracts.join(s, "supplier_key", "inner").join(p, "psc_key", "inner")
    return joined.select(
        "contract_key", "award_piid", "supplier_name", "psc_code", "psc_description",
        "category_name", "acquisition_program", "award_type", "pricing_type", "extent_competed",
        "is_not_competed", "offers_received", "first_action_date", "last_action_date",
        "first_recorded_end_date", "latest_end_date", "end_date_movement_days",
        "first_action_obligation", "net_obligation",
        (F.col("net_obligation") - F.col("first_action_obligation")).cast("decimal(29,2)")
        .alias("obligation_change_since_first_action"),
        "action_count", "modification_count", "has_base_action_in_window", "usaspending_permalink")
