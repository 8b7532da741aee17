"""Band, tier and ratio helpers used by the risk scores and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def clamp_share(share: Column) -> Column:
    """Clamp to [0, 1]; NULL becomes 0 because greatest skips NULLs."""
    return F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))


def concentration_band(hhi: Column, moderate: int = config.HHI_MODERATE,
                       high: int = config.HHI_HIGH) -> Column:
    """High, Moderate or Low with inclusive lower bounds; NULL for a NULL HHI."""
    return (F.when(hhi >= high, F.lit("High"))
            .when(hhi >= moderate, F.lit("Moderate"))
            .when(hhi.isNotNull(), F.lit("Low")))


def priority_tier(raw_score: Column, t12m: Column, is_material: Column,
                  score: float = config.HIGH_SCORE, spend: float = config.LARGE_T12M) -> Column:
    """Tier from the unrounded score and trailing spend; NULL unless material."""
    high = raw_score >= score
    large = t12m >= spend
    return (F.when(~is_material | is_material.isNull(), F.lit(None).cast("string"))
            .when(high & large, F.lit(config.TIER_ACT))
            .when(large, F.lit(config.TIER_WATCH))
            .when(high, F.lit(config.TIER_REVIEW))
            .otherwise(F.lit(config.TIER_MONITOR)))


def priority_rank(tier: Column) -> Column:
    """The tier's leading digit as an int; NULL for a NULL tier."""
    return F.substring(tier, 1, 1).cast("int")
