"""Analyses built on the staged transactions, the fact and the dimensions: trailing
concentration by buyer, industry and place, ownership effects, constant-price spend,
supplier entry and exit, award growth, schedule slip, competition trends, cubes,
robust outliers, award hierarchies and sketches."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config, schemas
from .. import functions as fn
from ..operators.concentration import concentration
from ..operators.dedup import oldest_copy_first
from ..operators.graphs import follow_parent_links
from ..operators.joins import bounded_broadcast
from ..operators.quantiles import exact_medians
from ..operators.trailing import expand_trailing
from .staging import in_scope_actions, latest_transaction_copy


def _months(rows: DataFrame, month_col: str = "action_month") -> DataFrame:
    return rows.select(F.col(month_col).alias("month_start")).distinct()


def trailing_concentration(rows: DataFrame, group_cols: Sequence[str], supplier_col: str,
                           month_col: str = "action_month", amount_col: str = "obligation_amount",
                           not_competed_col: str | None = None,
                           months: int = config.TRAILING_MONTHS) -> DataFrame:
    """Trailing supplier concentration per group and observed month.

    Dollars are summed per (group, supplier, month) first; each monthly sum is then
    copied to the observed months whose window it falls in. A group has a row in month
    m when it had any action in the window ending at m (NULL group values are values).
    """
    aggs = [F.sum(amount_col).alias("_amount")]
    if not_competed_col:
        aggs.append(F.sum(F.when(F.col(not_competed_col), F.col(amount_col))).alias("_nc_amount"))
    monthly = rows.groupBy(*group_cols, supplier_col, month_col).agg(*aggs)
    trailing = expand_trailing(monthly, month_col, _months(rows, month_col), months)
    per_aggs = [F.sum("_amount").alias("_t12m")]
    extra = []
    if not_competed_col:
        per_aggs.append(F.sum("_nc_amount").alias("_nc"))
        extra.append(F.sum("_nc").alias("_nc_total"))
    per_supplier = trailing.groupBy(*group_cols, "month_start", supplier_col).agg(*per_aggs)
    stats = concentration(per_supplier, [*group_cols, "month_start"], supplier_col, "_t12m", extra_aggs=extra)
    if not_competed_col:
        stats = stats.withColumn("not_competed_share", fn.safe_ratio(
            F.coalesce(F.col("_nc_total"), F.lit(0)), F.col("t12m_obligation"))).drop("_nc_total")
    return stats


def state_exposure_t12m(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trailing dollars per place of performance and product group, with the place's
    share of the group's trailing spend."""
    loc = bounded_broadcast(locations.select("location_key", "country_code", "state_code"))
    rows = (fact.join(loc, "location_key", "left")
                .withColumn("psc_group", fn.category_group(F.col("psc_key"))))
    keys = ["country_code", "state_code", "psc_group"]
    monthly = rows.groupBy(*keys, "action_month").agg(F.sum("obligation_amount").alias("_amount"))
    trailing = expand_trailing(monthly, "action_month", _months(rows))
    agg = trailing.groupBy(*keys, "month_start").agg(
        F.coalesce(F.sum(F.when(F.col("_offset") == 0, F.col("_amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("month_obligation"),
        F.sum("_amount").cast("decimal(38,2)").alias("t12m_obligation"))
    group_total = F.sum("t12m_obligation").over(Window.partitionBy("psc_group", "month_start"))
    return agg.select(*keys, "month_start", "month_obligation", "t12m_obligation",
                      fn.safe_ratio(F.col("t12m_obligation"), group_total).alias("share_of_group"))


def _with_agency_names(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    names = bounded_broadcast(agencies.filter(F.col("agency_key").isNotNull())
                              .select("agency_key", "agency_name", "sub_agency_name"))
    return fact.join(names, "agency_key", "left")


def agency_concentration_t12m(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Supplier concentration of each buying sub-agency's trailing spend."""
    rows = _with_agency_names(fact, agencies)
    stats = trailing_concentration(rows, ["agency_name", "sub_agency_name"], "supplier_key",
                                   not_competed_col="is_not_competed")
    return stats.select("agency_name", "sub_agency_name", "month_start", "t12m_obligation",
                        "t12m_supplier_count", "hhi", "top_supplier_share", "not_competed_share")


def naics_concentration_t12m(staged: DataFrame) -> DataFrame:
    """Supplier (consolidated parent) concentration of trailing spend per industry code."""
    stats = trailing_concentration(staged, ["naics_code"], "parent_name")
    return stats.select("naics_code", "month_start", "t12m_obligation", "t12m_supplier_count", "hhi",
                        "top_supplier_share")


def ownership_consolidation_impact(staged: DataFrame) -> DataFrame:
    """Group-level trailing HHI with suppliers as resolved by the ownership rules versus
    as reported, and the change between them."""
    resolved = trailing_concentration(staged, ["psc_group"], "parent_name").select(
        "psc_group", "month_start", F.col("hhi").alias("hhi_resolved"),
        F.col("t12m_supplier_count").alias("suppliers_resolved"))
    reported = trailing_concentration(staged, ["psc_group"], "parent_name_reported").select(
        "psc_group", "month_start", F.col("hhi").alias("hhi_reported"),
        F.col("t12m_supplier_count").alias("suppliers_reported"))
    joined = resolved.join(reported, [resolved["psc_group"].eqNullSafe(reported["psc_group"]),
                                      resolved["month_start"] == reported["month_start"]], "inner")
    return joined.select(resolved["psc_group"], resolved["month_start"], "hhi_resolved", "hhi_reported",
                         (F.col("hhi_resolved") - F.col("hhi_reported")).alias("hhi_change"),
                         "suppliers_resolved", "suppliers_reported")


def group_series(groups: DataFrame, price_map: DataFrame, group_col: str = "psc_group") -> DataFrame:
    """Attach the group's price series, or the DEFAULT series for unmapped groups."""
    mapped = bounded_broadcast(price_map.select(F.col("psc_group").alias("_map_group"),
                                                F.col("series_id").alias("_mapped")))
    from .marts import default_series
    default = default_series(price_map)
    return (groups.join(mapped, F.col(group_col) == F.col("_map_group"), "left")
                  .withColumn("series_id", F.coalesce(F.col("_mapped"), F.lit(default)))
                  .drop("_map_group", "_mapped"))


def real_dollar_obligations(staged: DataFrame, price_map: DataFrame, price_fact: DataFrame,
                            base_month: str = config.DATA_START) -> DataFrame:
    """Monthly group dollars restated in ``base_month`` prices with the group's index."""
    nominal = staged.groupBy("psc_group", F.col("action_month").alias("month_start")).agg(
        F.sum("obligation_amount").cast("decimal(38,2)").alias("nominal_obligation"))
    with_series = group_series(nominal, price_map)
    index = bounded_broadcast(price_fact.select(F.col("series_id").alias("_s"), F.col("month_start").alias("_m"),
                                                F.col("index_value")))
    base = bounded_broadcast(price_fact.filter(F.col("month_start") == F.lit(base_month).cast("date"))
                             .select(F.col("series_id").alias("_bs"), F.col("index_value").alias("_base")))
    joined = (with_series.join(index, (F.col("series_id") == F.col("_s")) & (F.col("month_start") == F.col("_m")), "left")
                         .join(base, F.col("series_id") == F.col("_bs"), "left"))
    real = F.when(F.col("index_value").isNotNull() & F.col("_base").isNotNull() & (F.col("index_value") != 0),
                  F.col("nominal_obligation").cast("double") * F.col("_base").cast("double")
                  / F.col("index_value").cast("double"))
    return joined.select("psc_group", "month_start", "series_id", "nominal_obligation", "index_value",
                         real.alias("real_obligation"))


def supplier_entry_exit(fact: DataFrame) -> DataFrame:
    """Per product group and fiscal year: active suppliers, first-time suppliers and
    suppliers seen for the last time (NULL years count as active only)."""
    years = (fact.select(fn.category_group(F.col("psc_key")).alias("psc_group"), "supplier_key", "fiscal_year")
                 .distinct())
    span = Window.partitionBy("psc_group", "supplier_key")
    known = F.col("supplier_key").isNotNull()
    marked = years.select("*", F.min("fiscal_year").over(span).alias("_first"),
                          F.max("fiscal_year").over(span).alias("_last"))
    return marked.groupBy("psc_group", "fiscal_year").agg(
        F.count_distinct("supplier_key").cast("bigint").alias("active_suppliers"),
        F.count_if(known & (F.col("fiscal_year") == F.col("_first"))).cast("bigint").alias("entering_suppliers"),
        F.count_if(known & (F.col("fiscal_year") == F.col("_last"))).cast("bigint").alias("last_seen_suppliers"))


def award_growth_outliers(summary: DataFrame, ratio: float = 3.0, minimum: float = 10_000_000) -> DataFrame:
    """Awards whose net dollars reached ``ratio`` times a positive first action and grew
    by at least ``minimum``."""
    first = F.col("first_action_obligation")
    net = F.col("net_obligation")
    kept = summary.filter((first > 0) & (net >= F.lit(Decimal(str(ratio))) * first)
                          & (F.col("obligation_change_since_first_action") >= minimum))
    return kept.select("contract_key", "award_piid", "supplier_name", "psc_code", "first_action_obligation",
                       "net_obligation", "obligation_change_since_first_action",
                       (net.cast("double") / first.cast("double")).alias("growth_ratio"), "modification_count")


def schedule_slip_by_supplier(fact: DataFrame, suppliers: DataFrame,
                              extension_days: int = config.EXTENSION_DAYS) -> DataFrame:
    """Per supplier: modifications, extensions over ``extension_days``, their rate, days
    added by modifications and awards extended."""
    mod = F.coalesce(F.col("is_modification"), F.lit(False))
    moved = F.col("end_date_moved_days")
    ext = mod & F.coalesce(moved > extension_days, F.lit(False))
    agg = fact.groupBy("supplier_key").agg(
        F.count_if(mod).cast("bigint").alias("modifications"),
        F.count_if(ext).cast("bigint").alias("extensions"),
        F.coalesce(F.sum(F.when(mod & (moved > 0), moved)), F.lit(0)).cast("bigint").alias("days_added"),
        F.count_distinct(F.when(ext, F.col("contract_key"))).cast("bigint").alias("awards_extended"))
    names = bounded_broadcast(suppliers.select("supplier_key", "supplier_name"))
    return agg.join(names, "supplier_key").select(
        "supplier_key", "supplier_name", "modifications", "extensions",
        fn.safe_ratio(F.col("extensions"), F.col("modifications")).alias("extension_rate"),
        "days_added", "awards_extended")


def sole_source_trend_by_agency(fact: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per awarding agency and fiscal year: dollars, not-competed dollars and share."""
    pre = fact.groupBy("agency_key", "fiscal_year").agg(
        F.sum("obligation_amount").alias("_total"),
        F.sum(F.when(F.col("is_not_competed"), F.col("obligation_amount"))).alias("_nc"))
    names = bounded_broadcast(agencies.filter(F.col("agency_key").isNotNull()).select("agency_key", "agency_name"))
    agg = pre.join(names, "agency_key", "left").groupBy("agency_name", "fiscal_year").agg(
        F.sum("_total").cast("decimal(38,2)").alias("total_obligation"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("decimal(38,2)").alias("not_competed_obligation"))
    return agg.withColumn("not_competed_share",
                          fn.safe_ratio(F.col("not_competed_obligation"), F.col("total_obligation")))


def obligation_cube(staged: DataFrame) -> DataFrame:
    """Dollars and actions for every combination of fiscal year, agency and group,
    with all subtotals; ``rollup_mask`` marks rolled-up columns (4, 2, 1)."""
    cube = staged.cube("fiscal_year", "agency_name", "psc_group").agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        F.sum("obligation_amount").cast("decimal(38,2)").alias("net_obligation"),
        F.count(F.lit(1)).cast("bigint").alias("actions"))
    return cube.select("fiscal_year", "agency_name", "psc_group", "rollup_mask", "net_obligation", "actions")


def recipient_name_variants(staged: DataFrame) -> DataFrame:
    """Parent UEIs whose rows resolve to more than one supplier name."""
    with_uei = staged.filter(F.col("parent_uei").isNotNull())
    agg = with_uei.groupBy("parent_uei").agg(
        F.count_distinct("parent_name").cast("bigint").alias("parent_name_count"),
        F.count_distinct("parent_name_reported").cast("bigint").alias("reported_name_count"),
        F.sum("obligation_amount").cast("decimal(38,2)").alias("net_obligation"))
    variants = agg.filter(F.col("parent_name_count") > 1)
    names = (with_uei.select("parent_uei", "parent_name").filter(F.col("parent_name").isNotNull()).distinct()
             .join(variants.select("parent_uei"), "parent_uei", "left_semi")
             .groupBy("parent_uei").agg(F.sort_array(F.collect_list("parent_name")).alias("names")))
    return variants.join(names, "parent_uei", "inner").select(
        "parent_uei", "parent_name_count", "names", "reported_name_count", "net_obligation")


def one_row_per_transaction(staged: DataFrame) -> DataFrame:
    """Staged rows with overlapping-ownership repeats dropped (one per transaction key)."""
    w = Window.partitionBy("transaction_key").orderBy(F.col("parent_name").asc_nulls_last())
    return staged.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def modification_outliers(staged: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Non-zero modifications whose amount is more than ``threshold`` median absolute
    deviations from their group's median.

    The modifications and their deviations are checkpointed once each, since both
    median passes read them several times.
    """
    from ..session import shared_dir
    shared_dir(staged.sparkSession)
    mods = (one_row_per_transaction(staged)
            .filter(F.col("is_modification") & (F.col("obligation_amount") != 0))
            .select("transaction_key", "psc_group", "obligation_amount")).checkpoint(eager=True)
    med = bounded_broadcast(exact_medians(mods, "psc_group", "obligation_amount")
                            .withColumnRenamed("median", "_med").checkpoint(eager=True))
    with_med = (mods.join(med, "psc_group", "inner")
                .withColumn("_dev", F.abs(F.col("obligation_amount") - F.col("_med")))).checkpoint(eager=True)
    mad = bounded_broadcast(exact_medians(with_med.select("psc_group", "_dev"), "psc_group", "_dev")
                            .withColumnRenamed("median", "_mad").checkpoint(eager=True))
    scored = with_med.join(mad, "psc_group", "inner")
    kept = scored.filter((F.col("_mad") > 0) & (F.col("_dev") > F.lit(Decimal(str(threshold))) * F.col("_mad")))
    return kept.select(
        "transaction_key", "psc_group", "obligation_amount",
        F.col("_med").cast("double").alias("group_median"), F.col("_mad").cast("double").alias("group_mad"),
        ((F.col("obligation_amount") - F.col("_med")).cast("double") / F.col("_mad").cast("double"))
        .alias("robust_score"))


def approx_distinct_recipients_by_group_month(staged: DataFrame, lg_k: int = 14) -> DataFrame:
    """Mergeable HLL sketches of recipient UEIs per group and month (small sets are
    counted exactly by the sketch's list mode; relative error about 0.8% at lg_k 14)."""
    agg = staged.groupBy("psc_group", F.col("action_month").alias("month_start")).agg(
        F.hll_sketch_agg(F.col("recipient_uei"), lg_k).alias("_sketch"),
        F.count(F.lit(1)).cast("bigint").alias("actions"))
    return agg.select("psc_group", "month_start",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("recipients_estimate"), "actions")


def approx_action_size_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of positive amounts per group
    (rank error at most n / ``accuracy``)."""
    rows = one_row_per_transaction(staged).filter(F.col("obligation_amount") > 0)
    agg = rows.groupBy("psc_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("actions"),
        F.percentile_approx("obligation_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("psc_group", "actions", F.col("_q")[0].cast(schemas.MONEY).alias("p50"),
                      F.col("_q")[1].cast(schemas.MONEY).alias("p90"), F.col("_q")[2].cast(schemas.MONEY).alias("p99"))


def audit_sample_actions(staged: DataFrame, k: int = 20, seed: int = 17) -> DataFrame:
    """Up to ``k`` transactions per group drawn uniformly without replacement.

    Each transaction gets a seeded hash as its random key, so a rerun (or a retried
    task) draws the same sample and a different seed draws another.
    """
    rows = one_row_per_transaction(staged)
    w = Window.partitionBy("psc_group").orderBy(F.xxhash64(F.col("transaction_key"), F.lit(seed)),
                                               F.col("transaction_key"))
    return (rows.withColumn("_draw", F.row_number().over(w)).filter(F.col("_draw") <= k)
                .select("transaction_key", "psc_group", "action_date", "obligation_amount", "parent_name"))


DATE_COLUMNS = ("action_date", "period_of_performance_start_date", "period_of_performance_current_end_date",
                "period_of_performance_potential_end_date")
MONEY_COLUMNS = ("federal_action_obligation", "base_and_all_options_value", "current_total_value_of_award",
                 "potential_total_value_of_award")


def cast_failures(latest: DataFrame) -> DataFrame:
    """(transaction_key, column_name, value) for non-NULL values that staging's strict
    conversion would reject."""
    def check(name: str, ok: Column) -> Column:
        value = F.col(name)
        return F.struct(F.lit(name).alias("column_name"), value.alias("value"),
                        (value.isNotNull() & ~F.coalesce(ok, F.lit(False))).alias("bad"))

    checks = [check(c, F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col(c).try_cast("date").isNotNull())
              for c in DATE_COLUMNS]
    checks += [check(c, F.col(c).try_cast(schemas.MONEY).isNotNull()) for c in MONEY_COLUMNS]
    checks.append(check("action_date_fiscal_year", F.col("action_date_fiscal_year").try_cast("int").isNotNull()))
    checks.append(check("number_of_offers_received",
                        F.col("number_of_offers_received").try_cast("decimal(28,6)").isNotNull()))
    checks.append(check("last_modified_date", F.col("last_modified_date").try_cast("timestamp").isNotNull()))
    exploded = latest.select(F.col("contract_transaction_unique_key").alias("transaction_key"),
                             F.explode(F.array(*checks)).alias("_c"))
    return exploded.filter("_c.bad").select("transaction_key", "_c.column_name", "_c.value")


def transaction_revision_history(raw: DataFrame, hot_copies: int = 1_000_000) -> DataFrame:
    """Every distinct in-scope copy of each transaction as a numbered version, oldest
    first, with its dollar change; the latest copy is current.

    Transactions with more than ``hot_copies`` copies are numbered by a distributed
    sort, so they are spread over many tasks; the previous version's amount comes from
    a join on (key, version).
    """
    from ..operators.sequence import number_within_key
    key = "contract_transaction_unique_key"
    copies = in_scope_actions(raw).dropDuplicates()
    versioned = number_within_key(copies, key, oldest_copy_first(copies), "version", "_n",
                                  hot_rows=hot_copies).select(
        F.col(key).alias("transaction_key"), "version",
        F.col(schemas.SOURCE_FILE).alias("source_file"),
        F.col("last_modified_date").try_cast("timestamp").alias("last_modified_at"),
        F.col(schemas.LOADED_AT).alias("loaded_at"),
        F.col("federal_action_obligation").cast(schemas.MONEY).alias("obligation_amount"), "_n")
    previous = versioned.select(F.col("transaction_key").alias("_k"), (F.col("version") + 1).alias("_v"),
                                F.col("obligation_amount").alias("_prev"))
    joined = versioned.join(previous, (F.col("transaction_key").eqNullSafe(F.col("_k")))
                            & (F.col("version") == F.col("_v")), "left")
    return joined.select(
        "transaction_key", "version", "source_file", "last_modified_at", "loaded_at", "obligation_amount",
        (F.col("obligation_amount") - F.col("_prev")).cast("decimal(19,2)").alias("obligation_change"),
        (F.col("version") == F.col("_n")).alias("is_current"))


def monthly_group_totals(latest: DataFrame) -> DataFrame:
    """Net dollars and actions per (group, action month) of raw latest copies."""
    return latest.groupBy(
        fn.category_group(F.col("product_or_service_code")).alias("psc_group"),
        fn.month_start(F.col("action_date").cast("date")).alias("action_month")).agg(
        F.sum(F.col("federal_action_obligation").cast(schemas.MONEY)).cast("decimal(38,2)").alias("net_obligation"),
        F.count(F.lit(1)).cast("bigint").alias("actions"))


def late_action_restatement(raw: DataFrame) -> DataFrame:
    """Monthly group dollars from the full archives alone versus all files, where they differ."""
    full = monthly_group_totals(latest_transaction_copy(
        raw.filter(F.col(schemas.SOURCE_FILE).contains("_actions_full_")))).select(
        "psc_group", "action_month", F.col("net_obligation").alias("_full"))
    every = monthly_group_totals(latest_transaction_copy(raw)).select(
        "psc_group", "action_month", F.col("net_obligation").alias("_all"))
    joined = full.join(every, [full["psc_group"].eqNullSafe(every["psc_group"]),
                               full["action_month"].eqNullSafe(every["action_month"])], "full")
    a = F.coalesce(F.col("_full"), F.lit(0)).cast("decimal(38,2)")
    b = F.coalesce(F.col("_all"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        F.coalesce(full["psc_group"], every["psc_group"]).alias("psc_group"),
        F.coalesce(full["action_month"], every["action_month"]).alias("action_month"),
        a.alias("full_only_obligation"), b.alias("all_files_obligation"),
        (b - a).cast("decimal(38,2)").alias("difference")).filter(F.col("difference") != 0)


def ownership_chain_closure(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Each transaction's ultimate owner after following the dated rules through every hop."""
    from ..operators.graphs import resolve_rename_chains
    rows = one_row_per_transaction(staged).select("transaction_key", "action_date", "parent_name_reported")
    chains = resolve_rename_chains(rows, rules, "parent_name_reported", "action_date")
    joined = rows.join(chains, [rows["parent_name_reported"].eqNullSafe(chains["parent_name_reported"]),
                                rows["action_date"] == chains["action_date"]], "left")
    return joined.select(
        "transaction_key", rows["action_date"], rows["parent_name_reported"],
        F.coalesce(F.col("_first"), rows["parent_name_reported"]).alias("single_hop_name"),
        F.col("_final").alias("ultimate_parent_name"), F.col("_hops").cast("int").alias("hops"))


def award_vehicle_rollup(contracts: DataFrame) -> DataFrame:
    """Awards rolled up through parent award links to their top-level vehicle.

    Each award starts from its own parent, since order numbers repeat between vehicles.
    """
    nodes = (contracts.filter(F.col("award_piid").isNotNull())
             .groupBy("award_piid").agg(F.min("parent_award_piid").alias("parent_award_piid")))
    roots = follow_parent_links(nodes, "award_piid", "parent_award_piid").select(
        F.col("award_piid").alias("_parent"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
    parent = F.col("parent_award_piid")
    awards = contracts.join(roots, parent == F.col("_parent"), "left").select(
        "net_obligation", "supplier_key", F.coalesce("_root", parent, "award_piid").alias("root_piid"),
        F.when(parent.isNull(), 0).when(F.col("_parent").isNull(), 1).otherwise(F.col("_depth") + 1).alias("depth"))
    return awards.groupBy("root_piid").agg(
        F.count(F.lit(1)).cast("bigint").alias("awards"),
        F.sum("net_obligation").cast("decimal(38,2)").alias("net_obligation"),
        F.count_distinct("supplier_key").cast("bigint").alias("suppliers"),
        F.max("depth").cast("int").alias("max_depth"))


def award_vehicle_depths(links: DataFrame) -> DataFrame:
    """Top-level vehicle of each award, its depth below it, and whether the award lies on a ring.

    The root of a ring, and of the awards that lead into it, is the ring's smallest key. Its link is
    cut, after which their chains end and have a depth.
    """
    parent = F.nullif("parent_award_key", F.lit(""))
    nodes = links.select("award_key", parent.alias("parent"))
    found = follow_parent_links(nodes, "award_key", "parent")
    endless = found.filter("depth IS NULL").select("award_key", "in_cycle", (
        F.col("in_cycle") & (F.col("award_key") == F.col("root"))).alias("_cut"))
    cut = nodes.join(endless, "award_key").select("award_key", F.when(~F.col("_cut"), F.col("parent")).alias("parent"))
    ended = follow_parent_links(cut, "award_key", "parent").drop("in_cycle").join(
        endless.select("award_key", "in_cycle"), "award_key")
    return found.filter("depth IS NOT NULL").unionByName(ended).withColumnRenamed("root", "root_award_key")


def monthly_group_series(staged: DataFrame) -> DataFrame:
    """Each group's monthly dollars on a complete calendar from its first to the data's
    last month (idle months as 0). Bounded by groups x calendar months."""
    sums = staged.groupBy("psc_group", F.col("action_month").alias("month_start")).agg(
        F.sum("obligation_amount").alias("amount"))
    last = staged.agg(F.max("action_month")).first()[0]
    spans = sums.groupBy("psc_group").agg(F.min("month_start").alias("_first"))
    grid = spans.select("psc_group", F.explode(F.sequence(
        F.col("_first"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return (grid.join(sums, ["psc_group", "month_start"], "left")
                .select("psc_group", "month_start",
                        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


def forecast_group_obligations(staged: DataFrame, horizon: int = 12, seasons: int = 3,
                               cutoff: str | None = None) -> DataFrame:
    """Forecast each group's monthly dollars for ``horizon`` months after its history.

    The forecast for a month is the mean of the same calendar month in the last
    ``seasons`` years of history; when no such month exists it is the trailing 12-month
    mean. ``cutoff`` (a first-of-month date) truncates the history for back-testing.
    """
    series = monthly_group_series(staged)
    if cutoff:
        series = series.filter(F.col("month_start") <= F.lit(cutoff).cast("date"))
    last = series.groupBy("psc_group").agg(F.max("month_start").alias("_last"))
    future = last.select("psc_group", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    future = future.withColumn("month_start", F.add_months("_last", F.col("horizon")))
    lags = future.select("psc_group", "month_start", "horizon", "_last",
                         F.explode(F.sequence(F.lit(1), F.lit(seasons))).alias("_years"))
    lags = lags.withColumn("_past", F.add_months("month_start", -12 * F.col("_years"))).filter(
        F.col("_past") <= F.col("_last"))
    hist = series.select("psc_group", F.col("month_start").alias("_past"), F.col("amount").alias("_v"))
    seasonal = lags.join(hist, ["psc_group", "_past"], "inner").groupBy("psc_group", "month_start").agg(
        F.avg(F.col("_v").cast("double")).alias("_seasonal"))
    recent = (series.join(last, "psc_group")
              .filter(F.col("month_start") > F.add_months("_last", -12))
              .groupBy("psc_group").agg(F.avg(F.col("amount").cast("double")).alias("_recent")))
    out = future.join(seasonal, ["psc_group", "month_start"], "left").join(recent, "psc_group", "left")
    return out.select(
        "psc_group", "month_start", F.col("horizon").cast("int").alias("horizon"),
        F.coalesce("_seasonal", "_recent").alias("forecast_obligation"),
        F.when(F.col("_seasonal").isNotNull(), F.lit("seasonal mean")).otherwise(F.lit("trailing mean"))
        .alias("method"))


# Legal-form words dropped when comparing company names (whole words only).
LEGAL_FORM_WORDS = ("CORPORATION", "CORP", "INCORPORATED", "INC", "LLC", "LLP", "LP", "LTD", "LIMITED",
                    "COMPANY", "CO", "PLC")


def name_key(name: Column, legal_forms: Sequence[str] = LEGAL_FORM_WORDS) -> Column:
    """Upper-case words of a company name without punctuation or legal-form words."""
    words = F.regexp_replace(F.upper(name), r"[^A-Z0-9 ]", " ")
    pattern = r"\b(" + "|".join(legal_forms) + r")\b"
    return F.trim(F.regexp_replace(F.regexp_replace(words, pattern, " "), r"\s+", " "))


def supplier_name_clusters(staged: DataFrame) -> DataFrame:
    """Reported parent and recipient names that reduce to the same name key, with the
    dollars behind each; clusters whose names resolve to several suppliers suggest
    ownership rules."""
    names = (staged.select(F.col("parent_name_reported").alias("name"), "parent_name", "obligation_amount")
             .unionByName(staged.select(F.col("recipient_name").alias("name"), "parent_name", "obligation_amount"))
             .filter(F.col("name").isNotNull()))
    keyed = names.withColumn("cluster_key", name_key(F.col("name"))).filter(F.col("cluster_key") != "")
    per_name = keyed.groupBy("cluster_key", "name").agg(
        F.sum("obligation_amount").alias("_dollars"), F.count(F.lit(1)).alias("_rows"))
    clusters = per_name.groupBy("cluster_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("name_count"),
        F.sort_array(F.collect_list("name")).alias("names"),
        F.max_by("name", F.struct(F.abs("_dollars"), F.col("name"))).alias("suggested_name"),
        F.sum("_rows").cast("bigint").alias("rows"))
    owners = keyed.groupBy("cluster_key").agg(
        F.count_distinct("parent_name").cast("bigint").alias("resolved_supplier_count"))
    return (clusters.filter(F.col("name_count") > 1).join(owners, "cluster_key", "inner")
            .select("cluster_key", "names", "name_count", "suggested_name", "resolved_supplier_count", "rows"))
