"""Aggregates with portable NULL handling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def bool_or(c: Column | str) -> Column:
    """OR over the group, skipping NULLs: {false, NULL} is false, all NULL is NULL."""
    return F.bool_or(F.col(c) if isinstance(c, str) else c)


def any_value(c: Column | str) -> Column:
    """Some non-NULL value of the group (NULL only when all are NULL)."""
    return F.any_value(F.col(c) if isinstance(c, str) else c, ignoreNulls=True)
