"""Retention: remove rows older than a time-to-live before a given moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F
from wharf.functions.dates import ntz


def kept(col: str, ttl: dt.timedelta, as_of: dt.datetime) -> Column:
    """Rows to keep: ``col`` is NULL or ``col + ttl > as_of``.

    Written as ``col > as_of - ttl``, a comparison with a constant, so the
    filter reaches the Parquet scan and prunes time partitions.
    """
    cutoff = ntz(as_of - ttl)
    return F.col(col).isNull() | (F.col(col) > cutoff)


def expire(df: DataFrame, col: str, ttl: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """The rows that survive the retention rule; running it again removes nothing more."""
    return df.where(kept(col, ttl, as_of))


def expire_partitions(warehouse, name: str, col: str, ttl: dt.timedelta, as_of: dt.datetime,
                      partition_col: str) -> DataFrame:
    """Apply the retention rule to a partition-scoped table, touching as little as possible.

    One aggregate over the time and partition columns counts kept rows per
    partition.  Partitions with nothing kept are dropped without being
    rewritten, partitions with everything kept carry over untouched, and
    only partitions with both are rewritten.  Removing rows cannot break
    the key, so it is not checked again.
    """
    table = warehouse.read(name)
    rule = kept(col, ttl, as_of)
    stats = table.groupBy(partition_col).agg(F.count_if(rule).alias("kept"), F.count(F.lit(1)).alias("n")).collect()
    dropped = [r[partition_col] for r in stats if r["kept"] == 0]
    mixed = [r[partition_col] for r in stats if 0 < r["kept"] < r["n"]]
    if not dropped and not mixed:
        return table
    rows = warehouse.read(name, partitions=mixed).where(rule) if mixed else table.limit(0)
    key = warehouse.props(name).get("key")
    return warehouse.write_partitions(name, rows, partition_col, replace=dropped + mixed, key=key,
                                      key_verified=True)
