"""A catalog of tables with a profile of every column."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from wharf.operators.scd2 import timestamp_text
from wharf.sources.scan import read_table

SHOP_TABLES = ["shop_customers", "shop_orders", "shop_payments", "order_batches", "order_images"]


def _as_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(value)
    return value.cast("string")


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: type, rows, NULLs, exact distinct values, least and greatest value, fitness as a key.

    One aggregate reads the table once; values are counted where they are
    before distinct ones move.  A table without rows has zeros and no range.
    """
    fields = list(table.schema.fields)
    column = lambda f: F.col(f"`{f.name}`")
    counts = table.agg(F.count(F.lit(1)).alias("n"), *[
        a.alias(f"{a_name}{i}") for i, f in enumerate(fields) for a_name, a in (
            ("filled", F.count(column(f))), ("distinct", F.count_distinct(column(f))), ("min", F.min(column(f))), ("max", F.max(column(f))))])
    rows = [F.struct(
        F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i).alias("column_index"),
        F.lit(f.dataType.simpleString().removesuffix("_ntz")).alias("column_type"), F.col("n").alias("n_rows"),
        (F.col("n") - F.col(f"filled{i}")).alias("n_nulls"), F.col(f"distinct{i}").alias("n_distinct"),
        _as_text(F.col(f"min{i}"), f.dataType).alias("min_value"), _as_text(F.col(f"max{i}"), f.dataType).alias("max_value"),
        (F.col(f"distinct{i}") == F.col("n")).alias("can_be_key")) for i, f in enumerate(fields)]
    return counts.select(F.inline(F.array(*rows)))


def profile_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the shop's tables."""
    return functools.reduce(DataFrame.unionByName, (profile(read_table(spark, data_dir, t), t) for t in SHOP_TABLES))


# ---------------------------------------- expected result as SQL (DuckDB)
_COLUMNS = {
    "shop_customers": "id first_name last_name email updated_at",
    "shop_orders": "id user_id order_date status updated_at channel",
    "shop_payments": "id order_id payment_method amount created_at",
    "order_batches": "batch_id loaded_at order_id user_id order_date status updated_at channel",
    "order_images": "image_at order_id customer_id order_date status amount updated_at",
}


def _text_sql(value: str, column: str) -> str:
    return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if column.endswith("_at") else f"cast({value} as varchar)"


PROFILE_SHOP_TABLES_SQL = " union all ".join(
    f"""select '{t}' as table_name, '{c}' as column_name, {i} as column_index,
    case any_value(typeof({c})) when 'VARCHAR' then 'string' else lower(any_value(typeof({c}))) end as column_type, count(*) as n_rows,
    count(*) - count({c}) as n_nulls, count(distinct {c}) as n_distinct,
    {_text_sql(f'min({c})', c)} as min_value, {_text_sql(f'max({c})', c)} as max_value,
    count(distinct {c}) = count(*) as can_be_key from {t}""" for t, columns in _COLUMNS.items() for i, c in enumerate(columns.split()))
