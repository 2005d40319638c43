"""Data-quality tests.  Each returns the offending rows; an empty result is a pass.

All checks are lazy DataFrames.  Aggregating checks filter first so the
scan only passes candidate rows, then aggregate with a map-side partial
step, so one very frequent value costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def accepted_values(df: DataFrame, column: str, values: Sequence, quote: bool = True) -> DataFrame:
    """One ``(value_field, n_records)`` row per non-NULL value outside ``values``.

    Comparison is exact: case, blanks and empty text make a value different.
    With ``quote=False`` the listed values are compared as numbers.
    """
    allowed = [str(v) for v in values] if quote else list(values)
    col = F.col(column)
    return (
        df.where(col.isNotNull() & ~col.isin(allowed))
        .groupBy(col.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One ``from_field`` row per non-NULL child value with no parent row; repeats kept.

    A left anti join streams the child side, so a hot child key is never
    buffered; adaptive execution splits a skewed child partition.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    children = child.select(F.col(column).alias("from_field")).where(F.col("from_field").isNotNull())
    return children.join(keys, children["from_field"] == keys["__parent_key"], "left_anti")


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, as ``(unique_field, n_records)``."""
    col = F.col(column)
    return (
        df.where(col.isNotNull())
        .groupBy(col.alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns unchanged."""
    return df.where(F.col(column).isNull())


def expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows that break a predicate (a NULL outcome also breaks it)."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(cond, F.lit(False)))


def assert_equal(df: DataFrame, actual: str, expected: str) -> DataFrame:
    """Rows where two columns differ, two NULLs counting as equal."""
    return df.where(~F.col(actual).eqNullSafe(F.col(expected)))


def primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL in any part or occur more than once, with ``n_records``."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(any_null | (F.col("n_records") > 1))
    )


def table_diff(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
               null_safe: bool = True) -> DataFrame:
    """One row: ``row_count_difference`` (a minus b) and ``num_mismatched``.

    ``num_mismatched`` counts rows of either side that have no equal row on
    the other, ignoring multiplicity.  Rows are compared on ``columns``
    (default: all columns of ``a``); with ``null_safe`` two NULLs are equal.
    Both tables are read once and meet in one aggregate over the compared
    columns, which holds how often each side has a row.
    """
    cols = list(columns) if columns else list(a.columns)
    rows = (a.select(*cols, F.lit(1).alias("__in_a"), F.lit(0).alias("__in_b"))
            .unionByName(b.select(*cols, F.lit(0).alias("__in_a"), F.lit(1).alias("__in_b"))))
    counted = rows.groupBy(*cols).agg(F.sum("__in_a").alias("__in_a"), F.sum("__in_b").alias("__in_b"))
    matched = (F.col("__in_a") > 0) & (F.col("__in_b") > 0)
    if not null_safe:
        for c in cols:
            matched = matched & F.col(c).isNotNull()
    unmatched = F.when(matched, F.lit(0)).otherwise(F.col("__in_a") + F.col("__in_b"))
    return counted.agg(
        F.coalesce(F.sum(F.col("__in_a") - F.col("__in_b")), F.lit(0)).cast("bigint").alias("row_count_difference"),
        F.coalesce(F.sum(unmatched), F.lit(0)).cast("bigint").alias("num_mismatched"),
    )


class KeyViolation(ValueError):
    """A keyed write met a NULL or repeated key."""
