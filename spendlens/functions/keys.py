"""Hashed surrogate keys (lowercase hex MD5 of pipe-joined UTF-8 text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def supplier_key(parent_name: Column) -> Column:
    return F.md5(parent_name)


def agency_key(agency: Column, sub_agency: Column, office_code: Column) -> Column:
    """NULL when the agency or sub-agency name is NULL; a NULL office code is ''."""
    return F.md5(F.concat(agency, F.lit("|"), sub_agency, F.lit("|"),
                          F.coalesce(office_code, F.lit(""))))


def location_key(country: Column, state: Column) -> Column:
    return F.md5(F.concat(F.coalesce(country, F.lit("")), F.lit("|"),
                          F.coalesce(state, F.lit(""))))
