"""Scope, thresholds and column lists shared by every job.

Everything here is a keyword default somewhere else; callers may override it.
"""

from __future__ import annotations

# Product/service groups (first two PSC characters) that put an action in scope.
SCOPE_PSC_GROUPS = ("14", "15", "16", "17", "18", "28")
# NAICS prefix (aerospace product and parts manufacturing) that puts an action in scope.
SCOPE_NAICS_PREFIX = "3364"

# Extent-competed values that mark an action as not competed (tested on the raw text).
NOT_COMPETED_VALUES = (
    "NOT COMPETED",
    "NOT COMPETED UNDER SAP",
    "NOT AVAILABLE FOR COMPETITION",
)

# Labels of the scope basis column.
SCOPE_BASIS_LABELS = ("product and industry", "product only", "industry only")

# First day of the calendar dimension and of the constant-price base.
DATA_START = "2017-10-01"

# Trailing window length in months.
TRAILING_MONTHS = 12

# Materiality and tier thresholds in dollars, score threshold in points.
MATERIAL_T12M = 100_000_000
LARGE_T12M = 1_000_000_000
HIGH_SCORE = 50

# HHI band lower bounds (inclusive).
HHI_MODERATE = 1500
HHI_HIGH = 2500

# Extension threshold for end-date moves, in days.
EXTENSION_DAYS = 30

# Dollar thresholds used by the QA reports and report extracts.
QA_LARGE_DOLLARS = 50_000_000
CONTRACT_EXTRACT_MINIMUM = 1_000_000

# Fallback category names when a group has no name in the lookup.
RD_FALLBACK_NAME = "Other research and development"
UNCLASSIFIED_NAME = "Unclassified"

# Priority tier labels, best first.
TIER_ACT = "1 Act first: large and high score"
TIER_WATCH = "2 Watch: large, lower score"
TIER_REVIEW = "3 Review: smaller, high score"
TIER_MONITOR = "4 Monitor"

# Lookup rows up to this many are broadcast; larger lookups are shuffled instead.
BROADCAST_MAX_ROWS = 2_000_000
