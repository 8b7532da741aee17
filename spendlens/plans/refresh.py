"""Refreshing the reports from a raw table that has changed, and what changed in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analysis import cast_failures
from .staging import in_scope_actions, latest_transaction_copy

SCORE_KEYS = ("category_level", "category_code", "month_start")
SHOWN = {"t12m": "t12m_obligation", "score": "risk_score", "tier": "priority_tier"}


class UnreadableValuesError(ValueError):
    """Raw values don't fit their column's type."""


def require_readable(raw: DataFrame, shown: int = 5) -> None:
    """Raise if a value that staging converts doesn't fit its type, naming a few of them.

    Only latest copies are converted. They are looked up, which shuffles the table, only if some copy has such a value.
    """
    if cast_failures(in_scope_actions(raw)).isEmpty():
        return
    bad = cast_failures(latest_transaction_copy(raw)).orderBy("transaction_key", "column_name").take(shown)
    if bad:
        raise UnreadableValuesError("; ".join(f"{r.transaction_key}: {r.column_name} = {r.value!r}" for r in bad))


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Category-months whose trailing dollars, score or tier differ between two builds of the risk scores.

    A row that one build lacks counts as three NULLs there, and NULL equals NULL.
    """
    values = F.struct(*[F.col(column).alias(name) for name, column in SHOWN.items()])
    none = F.lit(None)

    def side(scores: DataFrame, name: str) -> DataFrame:
        return scores.select(*SCORE_KEYS, *[(values if name == s else none.cast(
            scores.select(values.alias("v")).schema["v"].dataType)).alias(s) for s in ("before", "after")])

    both = side(before, "before").unionByName(side(after, "after")).groupBy(*SCORE_KEYS).agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    differs = [~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")) for name in SHOWN]
    return both.filter(differs[0] | differs[1] | differs[2]).select(
        *SCORE_KEYS, *[F.col(f"{s}.{name}").alias(f"{name}_{s}") for name in SHOWN for s in ("before", "after")])
