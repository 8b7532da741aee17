"""Effective-dated lookups: a name is renamed by the rules valid on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import bounded_broadcast


def _rules(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.col("reported_parent_name").alias("_rule_name"),
        F.col("valid_from").alias("_rule_from"),
        F.col("valid_to").alias("_rule_to"),
        F.col("supplier_name").alias("_rule_supplier"),
    )


def apply_ownership(df: DataFrame, rules: DataFrame, name_col: str = "parent_name_reported",
                    date_col: str = "action_date", out_col: str = "parent_name") -> DataFrame:
    """Left interval join: each rule with ``name == reported name`` and
    ``valid_from <= date < valid_to`` yields a row named by the rule's supplier;
    rows with no match keep their name. One hop only: results are not looked up again,
    and overlapping rules repeat the row.

    The rules side is broadcast after a size check, so the join is a hash join on the
    name with a residual date condition and the skewed names never shuffle.
    """
    r = bounded_broadcast(_rules(rules))
    cond = ((F.col(name_col) == F.col("_rule_name"))
            & (F.col("_rule_from") <= F.col(date_col))
            & (F.col(date_col) < F.col("_rule_to")))
    joined = df.join(r, cond, "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_rule_supplier"), F.col(name_col)))
                  .drop("_rule_name", "_rule_from", "_rule_to", "_rule_supplier"))
