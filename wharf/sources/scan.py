"""Scans of the raw tables a job receives.

Tables are Parquet, one dataset per name below a data folder.  Selecting
columns here lets Spark read only those columns from the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """The raw table ``name`` from ``data_dir``, optionally only some columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
