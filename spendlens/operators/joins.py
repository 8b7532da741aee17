"""Join helpers that decide between broadcast and shuffle from a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config


_SMALL: dict[tuple[str, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; larger inputs stay shuffled.

    Lookups (ownership rules, category names, price maps, dimensions) are small, but
    they are inputs, so their size is checked rather than assumed. The check counts at
    most ``max_rows + 1`` rows and is remembered per plan within the session.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _SMALL:
        _SMALL[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _SMALL[key] else df


def calendar_broadcast(months: DataFrame) -> DataFrame:
    """Broadcast a list of distinct calendar months.

    Its size is bounded by the calendar span of the data (twelve rows a year),
    not by the number of transactions.
    """
    return F.broadcast(months)
