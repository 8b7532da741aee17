"""Report measures re-expressed as aggregations with explicit grouping and filters.

Snapshot measures (trailing sums, shares, HHI) are meaningful for one month only;
every function here groups by month whenever it uses them, so the single-month
condition always holds. Sums over no rows are NULL and counts are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as fn
from ..operators.joins import bounded_broadcast, calendar_broadcast


def total_obligation() -> Column:
    return F.sum("month_obligation").cast("decimal(38,2)")


def trailing_12m_obligation() -> Column:
    return F.sum("t12m_obligation").cast("decimal(38,2)")


def concentrated_obligation(band: str = "High") -> Column:
    return F.sum(F.when(F.col("concentration_band") == band, F.col("t12m_obligation"))).cast("decimal(38,2)")


def weighted_not_competed() -> Column:
    """Sum of the clamped share weighted by trailing dollars (divide by the trailing sum)."""
    return F.sum(F.col("not_competed_share") * F.col("t12m_obligation").cast("double"))


def total_cost_escalation_exposure() -> Column:
    return F.sum("cost_escalation_exposure")


def tier1_obligation() -> Column:
    return F.sum(F.when(F.col("priority_rank") == 1, F.col("t12m_obligation"))).cast("decimal(38,2)")


def tier1_categories() -> Column:
    return F.count_distinct(F.when(F.col("priority_rank") == 1, F.col("psc_code"))).cast("bigint")


def supplier_obligation() -> Column:
    return F.sum("net_obligation").cast("decimal(38,2)")


def active_suppliers() -> Column:
    """Suppliers with any positive supplier-group-month row, whatever their total."""
    return F.count_distinct(F.when(F.col("net_obligation") > 0, F.col("supplier_key"))).cast("bigint")


def headline_measures_by_month(months: DataFrame, groups: DataFrame, details: DataFrame) -> DataFrame:
    """Executive headline measures per report month: trailing spend, concentrated
    share, not-competed share, price exposure and tier 1 spend.

    Group-level extracts give the totals; code-level extracts give the tier 1 figures.
    """
    g = groups.groupBy("month_start").agg(
        total_obligation().alias("total_obligation"),
        trailing_12m_obligation().alias("trailing_12m_obligation"),
        concentrated_obligation().alias("concentrated_obligation"),
        weighted_not_competed().alias("_weighted_nc"),
        total_cost_escalation_exposure().alias("total_cost_escalation_exposure"))
    c = details.groupBy("month_start").agg(
        tier1_obligation().alias("tier1_obligation"),
        tier1_categories().alias("tier1_categories"))
    m = calendar_broadcast(months.select("month_start"))
    joined = m.join(g, "month_start", "left").join(c, "month_start", "left")
    t = F.col("trailing_12m_obligation")
    return joined.select(
        "month_start", "total_obligation", "trailing_12m_obligation", "concentrated_obligation",
        fn.safe_ratio(F.col("concentrated_obligation"), t).alias("concentrated_share"),
        fn.safe_ratio(F.col("_weighted_nc"), t).alias("not_competed_share"),
        "total_cost_escalation_exposure", "tier1_obligation",
        F.coalesce(F.col("tier1_categories"), F.lit(0)).cast("bigint").alias("tier1_categories"),
        fn.safe_ratio(F.col("tier1_obligation"), t).alias("tier1_share"))


def with_fiscal_year(supplier_rows: DataFrame, months: DataFrame) -> DataFrame:
    m = calendar_broadcast(months.select("month_start", "fiscal_year"))
    return supplier_rows.join(m, "month_start", "inner")


def supplier_measures_by_group_year(supplier_rows: DataFrame, months: DataFrame) -> DataFrame:
    """Supplier page measures per product group and fiscal year."""
    rows = with_fiscal_year(supplier_rows, months)
    agg = rows.groupBy("psc_group", "fiscal_year").agg(
        supplier_obligation().alias("supplier_obligation"),
        F.sum("not_competed_obligation").alias("_nc"),
        F.sum("modification_count").cast("bigint").alias("modifications"),
        active_suppliers().alias("active_suppliers"))
    return agg.select("psc_group", "fiscal_year", "supplier_obligation",
                      fn.safe_ratio(F.col("_nc"), F.col("supplier_obligation")).alias("not_competed_share"),
                      "modifications", "active_suppliers")


def top_suppliers_by_group(supplier_rows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest suppliers of each group with their share of the group
    (computed before the top-k cut), not-competed share and modifications."""
    per = supplier_rows.groupBy("psc_group", "supplier_key", "supplier_name").agg(
        supplier_obligation().alias("supplier_obligation"),
        F.sum("not_competed_obligation").alias("_nc"),
        F.sum("modification_count").cast("bigint").alias("modifications"))
    totals = per.groupBy("psc_group").agg(F.sum("supplier_obligation").alias("_group_total"))
    by_dollars = Window.partitionBy("psc_group").orderBy(
        F.col("supplier_obligation").desc_nulls_last(), F.col("supplier_name").asc_nulls_last(),
        F.col("supplier_key").asc_nulls_last())
    top = per.withColumn("rank_in_group", F.row_number().over(by_dollars)).filter(F.col("rank_in_group") <= k)
    return top.join(totals, "psc_group").select(
        "psc_group", "supplier_key", "supplier_name", "supplier_obligation",
        fn.safe_ratio(F.col("supplier_obligation"), F.col("_group_total")).alias("supplier_share"),
        fn.safe_ratio(F.col("_nc"), F.col("supplier_obligation")).alias("not_competed_share"),
        "modifications", F.col("rank_in_group").cast("int").alias("rank_in_group"))


def top6_supplier_yearly_share(supplier_rows: DataFrame, months: DataFrame, k: int = 6) -> DataFrame:
    """Each fiscal year's share held by each of the ``k`` largest suppliers overall.

    The top ``k`` (a bounded list) is attached to every year as a literal array, so
    the year-by-supplier grid needs no cross join.
    """
    rows = with_fiscal_year(supplier_rows, months)
    overall = supplier_rows.groupBy("supplier_key", "supplier_name").agg(F.sum("net_obligation").alias("_total"))
    top = overall.orderBy(F.col("_total").desc_nulls_last(), F.col("supplier_name").asc_nulls_last(),
                          F.col("supplier_key").asc_nulls_last()).limit(k).collect()
    years = rows.groupBy("fiscal_year").agg(F.sum("net_obligation").alias("_year_total"))
    top_array = F.array(*[F.struct(F.lit(r.supplier_key).alias("supplier_key"),
                                   F.lit(r.supplier_name).alias("supplier_name")) for r in top]) if top else \
        F.array().cast("array<struct<supplier_key:string,supplier_name:string>>")
    grid = years.select("fiscal_year", "_year_total", F.explode(top_array).alias("_s")).select(
        "fiscal_year", "_year_total", "_s.supplier_key", "_s.supplier_name")
    per_year = rows.groupBy("supplier_key", "fiscal_year").agg(F.sum("net_obligation").alias("_amount"))
    joined = grid.join(per_year, ["supplier_key", "fiscal_year"], "left")
    amount = F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(38,2)")
    return joined.select("supplier_key", "supplier_name", "fiscal_year",
                         amount.alias("supplier_obligation"),
                         fn.safe_ratio(amount, F.col("_year_total")).alias("yearly_share"))


def commodity_cost_matrix(groups: DataFrame, categories: DataFrame) -> DataFrame:
    """Core aerospace groups per month: trailing spend, HHI, not-competed share and
    price exposure."""
    core = bounded_broadcast(categories.filter(F.col("is_core_aerospace_product"))
                              .select("psc_group", "category_name"))
    return groups.join(core, "psc_group", "inner").select(
        "psc_group", "month_start", "category_name", "t12m_obligation", "hhi",
        "not_competed_share", "price_yoy_change", "cost_escalation_exposure")


def contract_drilldown(contracts: DataFrame, psc_group: str | None = "15",
                       is_not_competed: bool | None = True, supplier_name: str | None = None,
                       acquisition_program: str | None = None) -> DataFrame:
    """The drilldown page's award list under its filters (no month filter applies)."""
    cond = F.lit(True)
    if psc_group is not None:
        cond = cond & (F.col("psc_group") == psc_group)
    if is_not_competed is not None:
        cond = cond & (F.col("is_not_competed") == F.lit(is_not_competed))
    if supplier_name is not None:
        cond = cond & (F.col("supplier_name") == supplier_name)
    if acquisition_program is not None:
        cond = cond & (F.col("acquisition_program") == acquisition_program)
    return contracts.filter(cond).select(
        "award_piid", "supplier_name", "psc_code", "acquisition_program", "extent_competed",
        "net_obligation", "end_date_movement_days", "usaspending_permalink")


def contract_value_by_group(contracts: DataFrame) -> DataFrame:
    """Count and value of the extracted awards per group and competition status."""
    return contracts.groupBy("psc_group", "is_not_competed").agg(
        F.count(F.lit(1)).cast("bigint").alias("contract_count"),
        F.sum("net_obligation").cast("decimal(38,2)").alias("contract_value"))


def group_hhi() -> Column:
    """Mean HHI of the selected rows; meaningful when one group is selected."""
    return F.avg("hhi")


def headline_measures(months: DataFrame, groups: DataFrame, details: DataFrame,
                      selected_months: list | None = None, psc_groups: list[str] | None = None) -> DataFrame:
    """The headline measures for one report selection, as one row.

    Month and group selections filter the group- and code-level extracts. Snapshot
    measures (trailing sums, shares, exposure, tier 1) are NULL unless exactly one
    month is selected; the count is of selected months, not of months with data.
    """
    month_table = months.select("month_start")
    if selected_months is not None:
        month_table = month_table.filter(F.col("month_start").isin(*selected_months))
    g = groups.join(calendar_broadcast(month_table), "month_start", "left_semi")
    c = details.join(calendar_broadcast(month_table), "month_start", "left_semi")
    if psc_groups is not None:
        g = g.filter(F.col("psc_group").isin(*psc_groups))
        c = c.filter(F.col("psc_group").isin(*psc_groups))
    one_month = month_table.agg((F.count(F.lit(1)) == 1).alias("_one")).first()["_one"]
    ga = g.agg(total_obligation().alias("total_obligation"),
               trailing_12m_obligation().alias("_t"), concentrated_obligation().alias("_conc"),
               weighted_not_competed().alias("_nc"), total_cost_escalation_exposure().alias("_exp"),
               group_hhi().alias("_hhi"))
    ca = c.agg(tier1_obligation().alias("_tier1"), tier1_categories().alias("_tier1_n"))
    row_g, row_c = ga.first(), ca.first()

    def snap(v):
        return v if one_month else None

    t = snap(row_g["_t"])
    spark = groups.sparkSession
    ratio = (lambda a, b: None if a is None or b in (None, 0) else float(a) / float(b))
    values = [(row_g["total_obligation"], t, snap(row_g["_conc"]), ratio(snap(row_g["_conc"]), t),
               ratio(snap(row_g["_nc"]), t), snap(row_g["_exp"]), snap(row_c["_tier1"]),
               int(row_c["_tier1_n"] or 0) if one_month else 0, ratio(snap(row_c["_tier1"]), t),
               snap(row_g["_hhi"]))]
    return spark.createDataFrame(values, "total_obligation decimal(38,2), trailing_12m_obligation decimal(38,2), "
                                         "concentrated_obligation decimal(38,2), concentrated_share double, "
                                         "not_competed_share double, total_cost_escalation_exposure double, "
                                         "tier1_obligation decimal(38,2), tier1_categories bigint, "
                                         "tier1_share double, group_hhi double")


def executive_pages(details: DataFrame) -> DataFrame:
    """The executive page's table for every month: material codes with their figures, and the place of each
    first-tier code by trailing dollars.

    Filter ``month_start`` for one page; its cards are that month's row of :func:`headline_measures_by_month`.
    """
    first_tier = F.col("priority_rank") == 1
    # Codes of one month and tier; there are at most a few thousand codes.
    by_dollars = Window.partitionBy("month_start", first_tier).orderBy(F.col("t12m_obligation").desc(), "psc_code")
    return details.filter("is_material").select(
        "month_start", "psc_code", "psc_description", "t12m_obligation", "hhi", "not_competed_share", "extension_rate",
        "risk_score", "priority_tier", F.when(first_tier, F.row_number().over(by_dollars)).alias("tier1_position"))


def supplier_selection(supplier_rows: DataFrame, months: DataFrame, fiscal_years: list[int] | None = None,
                       psc_groups: list[str] | None = None) -> DataFrame:
    """The supplier mart's rows of the chosen years and product groups (all if None), with their fiscal year."""
    rows = with_fiscal_year(supplier_rows, months)
    if fiscal_years is not None:
        rows = rows.filter(F.col("fiscal_year").isin(*fiscal_years))
    if psc_groups is not None:
        rows = rows.filter(F.col("psc_group").isin(*psc_groups))
    return rows


def supplier_risk_by_selection(selected: DataFrame) -> DataFrame:
    """The supplier page's table: dollars, share of the selection, not-competed share and modifications.

    A supplier is active if it has positive dollars in any selected month and group. The page's 15 largest suppliers
    are the table's top rows, and its card counts the active ones.
    """
    total = selected.agg(F.sum("net_obligation")).first()[0]
    table = selected.groupBy("supplier_key", "supplier_name").agg(
        supplier_obligation().alias("supplier_obligation"), F.sum("not_competed_obligation").alias("_nc"),
        F.sum("modification_count").cast("bigint").alias("modifications"),
        F.max(F.coalesce(F.col("net_obligation") > 0, F.lit(False))).alias("is_active"))
    return table.select(
        "supplier_key", "supplier_name", "supplier_obligation",
        fn.safe_ratio(F.col("supplier_obligation"), F.lit(total)).alias("supplier_share"),
        fn.safe_ratio(F.col("_nc"), F.col("supplier_obligation")).alias("not_competed_share"), "modifications", "is_active")


def commodity_cost_risk(groups: DataFrame, categories: DataFrame, prices: DataFrame, month,
                        core_only: bool = True) -> dict[str, DataFrame]:
    """The commodity page: HHI trend per group, the category matrix for one month, and
    the mean price change per series and month."""
    cats = categories.filter(F.col("is_core_aerospace_product")) if core_only else categories
    matrix = commodity_cost_matrix(groups, cats) if core_only else groups.join(
        bounded_broadcast(cats.select("psc_group", "category_name")), "psc_group", "inner").select(
        "psc_group", "month_start", "category_name", "t12m_obligation", "hhi", "not_competed_share",
        "price_yoy_change", "cost_escalation_exposure")
    return {
        "hhi_trend": matrix.select("psc_group", "category_name", "month_start", "hhi"),
        "category_matrix": matrix.filter(F.col("month_start") == F.lit(month)),
        "price_change": prices.groupBy("series_id", "month_start").agg(F.avg("yoy_change").alias("yoy_change")),
    }
