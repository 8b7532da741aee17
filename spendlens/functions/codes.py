"""Product/service code (PSC) and industry code helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def category_group(code: Column) -> Column:
    """Group of a PSC: the first character for codes starting B-Z, else the first two.

    Applying it to a group returns the same group, so both category levels share it.
    """
    return F.when(code.rlike("^[B-Z]"), F.substring(code, 1, 1)).otherwise(F.substring(code, 1, 2))


def _in_scope_group(code: Column, groups=config.SCOPE_PSC_GROUPS) -> Column:
    return F.substring(code, 1, 2).isin(*groups)


def _in_scope_industry(naics: Column, prefix: str = config.SCOPE_NAICS_PREFIX) -> Column:
    return naics.startswith(prefix)


def in_scope(psc: Column, naics: Column, groups=config.SCOPE_PSC_GROUPS,
             naics_prefix: str = config.SCOPE_NAICS_PREFIX) -> Column:
    """True when the PSC is in a scope group or the NAICS code has the scope prefix.

    NULL codes count as not matching, so the result is never NULL.
    """
    return F.coalesce(_in_scope_group(psc, groups), F.lit(False)) | F.coalesce(
        _in_scope_industry(naics, naics_prefix), F.lit(False))


def scope_basis(psc: Column, naics: Column, groups=config.SCOPE_PSC_GROUPS,
                naics_prefix: str = config.SCOPE_NAICS_PREFIX) -> Column:
    """Why an action is in scope: product and industry, product only, or industry only."""
    product = F.coalesce(_in_scope_group(psc, groups), F.lit(False))
    industry = F.coalesce(_in_scope_industry(naics, naics_prefix), F.lit(False))
    return (F.when(product & industry, F.lit(config.SCOPE_BASIS_LABELS[0]))
            .when(product, F.lit(config.SCOPE_BASIS_LABELS[1]))
            .otherwise(F.lit(config.SCOPE_BASIS_LABELS[2])))


def category_type(code: Column) -> Column:
    """Research and development for A codes, Services for B-Z, Products otherwise."""
    return (F.when(code.rlike("^A"), F.lit("Research and development"))
            .when(code.rlike("^[B-Z]"), F.lit("Services"))
            .otherwise(F.lit("Products")))


def is_core_group(group: Column, groups=config.SCOPE_PSC_GROUPS) -> Column:
    """True for the core aerospace product groups."""
    return F.coalesce(group.isin(*groups), F.lit(False))
