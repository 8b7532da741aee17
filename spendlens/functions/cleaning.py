"""Text cleaning applied while staging raw actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def blank_to_null(c: Column) -> Column:
    """The empty field becomes NULL; any other text, 'NA' included, is kept as is."""
    return F.nullif(c, F.lit(""))


def normalize_name(c: Column) -> Column:
    """Upper case with leading and trailing spaces removed (spaces only)."""
    return F.upper(F.trim(c))


def is_modification(number: Column) -> Column:
    """True unless the modification number is exactly '0'; NULL stays NULL."""
    return number != F.lit("0")


def competition_status(extent: Column) -> Column:
    """Trimmed extent-competed text; blank or NULL becomes NOT REPORTED."""
    return F.coalesce(F.nullif(F.trim(extent), F.lit("")), F.lit("NOT REPORTED"))


def is_not_competed(raw_extent: Column, values=config.NOT_COMPETED_VALUES) -> Column:
    """Tested on the untrimmed raw value; never NULL."""
    return F.coalesce(raw_extent.isin(*values), F.lit(False))


def offers_count(text: Column) -> Column:
    """Offer count text such as '3', '3.0' or '2.5' as an int, rounded half away from zero."""
    return F.round(text.cast("decimal(38,18)"), 0).cast("int")


def acquisition_program(text: Column) -> Column:
    """Upper-cased, trimmed program name; NONE becomes NULL."""
    return F.nullif(F.upper(F.trim(text)), F.lit("NONE"))
