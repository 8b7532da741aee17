"""Column expressions: pure `Column -> Column` helpers evaluated inside whole-stage codegen."""

from .calendar import fiscal_quarter, fiscal_year, month_start
from .cleaning import (
    acquisition_program,
    blank_to_null,
    competition_status,
    is_modification,
    is_not_competed,
    normalize_name,
    offers_count,
)
from .codes import category_group, category_type, in_scope, is_core_group, scope_basis
from .keys import agency_key, location_key, supplier_key
from .scoring import clamp_share, concentration_band, priority_rank, priority_tier, safe_ratio

__all__ = [
    "acquisition_program", "agency_key", "blank_to_null", "category_group", "category_type",
    "clamp_share", "competition_status", "concentration_band", "fiscal_quarter", "fiscal_year",
    "in_scope", "is_core_group", "is_modification", "is_not_competed", "location_key",
    "month_start", "normalize_name", "offers_count", "priority_rank", "priority_tier",
    "safe_ratio", "scope_basis", "supplier_key",
]
