"""Compact forms of query results, for comparing them with stored ones."""

from __future__ import annotations

import hashlib
from decimal import Decimal


def plain(value) -> str:
    """Text of a value that doesn't depend on its numeric type; doubles count to nine digits."""
    if isinstance(value, float):
        return str(int(value)) if value == value and abs(value) < 1e15 and value == int(value) else f"{value:.9g}"
    if isinstance(value, Decimal):
        return f"{value.normalize():f}" if value else "0"
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(map(plain, value)) + "]"
    return str(value)


def digest(columns, rows) -> str:
    """A short digest of column names and rows, in any order of the rows."""
    lines = sorted("\x1f".join(map(plain, row)) for row in rows)
    return hashlib.sha256("\n".join([",".join(columns), *lines]).encode()).hexdigest()[:16]
